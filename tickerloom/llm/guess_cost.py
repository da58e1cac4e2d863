"""Estimate the guesses needed to crack a password, based on Wheeler's zxcvbn (USENIX Security 2016).

A value is segmented into dictionary words, dates, repeats, keyboard walks, character sequences and
brute-force spans. Each match costs log2 of the guesses it requires, and dynamic programming finds
the minimum-cost segmentation. Time and memory are linear in the length of the value.
"""

import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf, log2
from typing import NamedTuple

# Widely used passwords and their stems, roughly in order of popularity.
COMMON_PASSWORDS = (
    "password qwerty admin welcome letmein iloveyou monkey dragon login master football baseball "
    "princess sunshine shadow superman trustno hunter secret root guest test user pass default "
    "summer winter spring autumn hello freedom whatever"
).split()

# US keyboard rows, unshifted and shifted. Leading spaces align each key with its upper-left neighbour.
_UNSHIFTED_KEYS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_UNSHIFTED_KEYS, _SHIFTED_KEYS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_MONTH_PATTERN = f"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})"
# Date formats, each with log2 of the approximate number of dates it can represent.
_DATE_PATTERNS = [
    (re.compile(pattern), log2(count))
    for pattern, count in (
        (_YEAR, 200),
        (f"{_DAY_MONTH_PATTERN}[-/._]?[0-9]{{2}}", 2 * 366 * 100),
        (f"{_DAY_MONTH_PATTERN}[-/._]?{_YEAR}", 2 * 366 * 200),
        (f"{_YEAR}[-/._]?{_MONTH}[-/._]?{_DAY}", 366 * 200),
    )
]
_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1++", re.DOTALL)

_MIN_PATTERN_LENGTH = 3
# Per-match penalty: an attacker must also guess which pattern type comes next.
_BITS_PER_MATCH = 2.0


class PatternMatch(NamedTuple):
    """A span of a value that matches one `kind` of pattern, with its cost in `bits`."""

    kind: str
    start: int
    end: int
    bits: float


class GuessModel:
    """Models an attacker who tries common passwords first, then `words` in order."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        vocabulary = (
            word
            for word in chain(COMMON_PASSWORDS, words)
            if len(word) >= _MIN_PATTERN_LENGTH
        )
        self._ranks = {
            word: rank for rank, word in enumerate(dict.fromkeys(vocabulary), 1)
        }
        self._longest = max(map(len, self._ranks))
        # Word lengths indexed by prefix.
        self._lengths: dict[str, set[int]] = {}
        for word in self._ranks:
            self._lengths.setdefault(word[:_MIN_PATTERN_LENGTH], set()).add(len(word))

    def bits(self, value: str) -> float:
        """Return the cost in bits of the minimum-cost segmentation, or 0 for an empty value."""
        return sum(match.bits for match in self.segment(value))

    def segment(self, value: str) -> list[PatternMatch]:
        """Return the matches in the minimum-cost segmentation, in order."""
        # For each prefix length, track the minimum cost so far and the kind and start of the last
        # match. Flat arrays keep memory usage low for multi-megabyte values.
        min_costs = array("d", [0]) + array("d", [inf]) * len(value)
        kinds = [""] * len(min_costs)
        starts = array("q", [0]) * len(min_costs)

        def update_min_cost(kind: str, start: int, end: int, bits: float) -> None:
            if (cost := min_costs[start] + bits) < min_costs[end]:
                min_costs[end], kinds[end], starts[end] = cost, kind, start

        matches = self.patterns(value)
        match = next(matches, None)
        brute_start = 0
        brute_bits = _BITS_PER_MATCH
        for pos, character in enumerate(value):
            while match and match.start == pos:
                update_min_cost(*match)
                match = next(matches, None)
            # Extend the current brute-force span or start a new one here, whichever costs less.
            if min_costs[brute_start] + brute_bits > min_costs[pos] + _BITS_PER_MATCH:
                brute_start, brute_bits = pos, _BITS_PER_MATCH
            brute_bits += character_bits(character)
            update_min_cost("brute_force", brute_start, pos + 1, brute_bits)

        segments, end = [], len(value)
        while end:
            start = starts[end]
            segments.append(
                PatternMatch(kinds[end], start, end, min_costs[end] - min_costs[start])
            )
            end = start
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[PatternMatch]:
        """Return all candidate matches except brute-force spans, ordered by start position."""
        matches = heapq.merge(
            self._words(value),
            _find_date_matches(value),
            self._repeats(value),
            self._walks(
                value, "keyboard_walk", _keyboard_step, log2(len(_ADJACENT_KEY_OFFSETS))
            ),
            self._walks(value, "sequence", _alphabet_step, 1.0),
            key=lambda match: match.start,
        )
        return (match._replace(bits=match.bits + _BITS_PER_MATCH) for match in matches)

    def _words(self, value: str) -> Iterator[PatternMatch]:
        lower = value.translate(_LOWER_CASE)
        variants = dict.fromkeys([lower, lower.translate(_LEET_SUBSTITUTIONS)])
        for start in range(len(value)):
            for variant in variants:
                for length in self._lengths.get(
                    variant[start : start + _MIN_PATTERN_LENGTH], ()
                ):
                    end = start + length
                    if end <= len(value) and (
                        rank := self._ranks.get(variant[start:end])
                    ):
                        n_substitutions = sum(
                            map(str.__ne__, variant[start:end], lower[start:end])
                        )
                        bits = (
                            log2(rank)
                            + n_substitutions
                            + _capitalization_bits(value[start:end])
                        )
                        yield PatternMatch("word", start, end, bits)

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        for match in _REPEAT_PATTERN.finditer(value):
            n_repeats = len(match[0]) // len(match[1])
            unit_bits = self.bits(match[1]) - _BITS_PER_MATCH
            yield PatternMatch("repeat", *match.span(), unit_bits + log2(n_repeats))

    def _walks(
        self, value: str, kind: str, step_fn, turn_bits: float
    ) -> Iterator[PatternMatch]:
        """Yield walks, scored by first character, length, and each turn's position and direction."""
        steps = list(map(step_fn, value, value[1:]))
        for start in range(len(steps)):
            turns = 0
            # Within a walk, only start a match where a word overlapping its beginning could end.
            if start > self._longest and all(steps[start - self._longest : start]):
                continue
            for pos in range(start, len(steps)):
                if not steps[pos]:
                    break
                turns += pos > start and steps[pos] != steps[pos - 1]
                if (length := pos + 2 - start) >= _MIN_PATTERN_LENGTH:
                    bits = character_bits(value[start]) + (1 + turns) * (
                        turn_bits + log2(length)
                    )
                    yield PatternMatch(kind, start, pos + 2, bits)


def character_bits(character: str) -> float:
    """Return the brute-force cost in bits of one character, based on its character class."""
    if not character.isascii():
        return log2(100)
    if character.isalpha():
        return log2(26 if character.islower() else 52)
    return log2(10 if character.isdigit() else 33)


def _capitalization_bits(word: str) -> float:
    n_uppercase = sum(map(str.isupper, word))
    return min(n_uppercase, 1) if word.istitle() or word.isupper() else 2 * n_uppercase


def _find_date_matches(value: str) -> Iterator[PatternMatch]:
    for digit in re.finditer("[0-9]", value):
        for pattern, bits in _DATE_PATTERNS:
            if match := pattern.match(value, digit.start()):
                yield PatternMatch("date", *match.span(), bits)


def _keyboard_step(one: str, other: str) -> tuple[int, int] | None:
    if one not in _KEY_POSITIONS or other not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = _KEY_POSITIONS[one], _KEY_POSITIONS[other]
    step = next_row - row, next_column - column
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _alphabet_step(one: str, other: str) -> int | None:
    step = ord(other) - ord(one)
    return step if abs(step) == 1 and (one + other).isalnum() else None
