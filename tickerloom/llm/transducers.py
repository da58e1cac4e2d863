"""A weighted finite-state grammar for abusive clauses, composed from five small transducers.

Each word in a clause is first mapped to a symbol. Each transducer reads symbols, emits symbols for
the next stage, and assigns a weight to every arc. Composition multiplies the weights, and an arc
that emits `ABUSE` adds its weight to the clause score. As a result, "you idiot" scores higher than
"idiot", which scores higher than "that was stupid", "not an idiot" and "he said idiot". "kill"
scores only when it targets a person.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

SYMBOLS = (
    OTHER := "other",
    INSULT := "insult",
    VIOLENCE := "violence",
    INTENT := "intent",
    PERSON := "person",
    QUANTIFIER := "quantifier",
    THING := "thing",
    COPULA := "copula",
    PAUSE := "pause",
    NEGATION := "negation",
    REPORT := "report",
    QUOTE := "quote",
    ABUSE := "abuse",
)
PATTERNS = ("aimed", "threat", "impersonal", "negated", "reported")


class Arc(NamedTuple):
    """A weighted transition to the next `state` that emits the `output` symbol.

    `patterns` is a bitmask of the `PATTERNS` that contribute to the arc's weight.
    """

    state: Hashable
    output: str
    weight: float = 1.0
    patterns: int = 0


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer, with an arc for every state and symbol."""

    start: Hashable
    arcs: dict[tuple[Hashable, str], Arc]

    @classmethod
    def from_rule(
        cls, start: Hashable, transition: Callable[[Hashable, str], Arc]
    ) -> Self:
        """Build the transition table by evaluating `transition` on every reachable state."""
        arcs, pending_states = {}, [start]
        while pending_states:
            state = pending_states.pop()
            if (state, OTHER) not in arcs:
                arcs |= {
                    (state, symbol): transition(state, symbol) for symbol in SYMBOLS
                }
                pending_states += [arcs[state, symbol].state for symbol in SYMBOLS]
        return cls(start, arcs)

    def compose(self, other: Self) -> Self:
        """Return the composition that feeds this transducer's output into `other`."""

        def transition(state: tuple, symbol: str) -> Arc:
            first = self.arcs[state[0], symbol]
            second = other.arcs[state[1], first.output]
            weight = first.weight * second.weight
            patterns = first.patterns | second.patterns
            return Arc((first.state, second.state), second.output, weight, patterns)

        return self.from_rule((self.start, other.start), transition)

    def matches(
        self, clause: Iterable[tuple[str, float]]
    ) -> Iterator[tuple[Arc, float]]:
        """Yield each arc that emits `ABUSE` in `clause`, with the strength of its input symbol."""
        state = self.start
        for symbol, strength in clause:
            arc = self.arcs[state, symbol]
            state = arc.state
            if arc.output == ABUSE:
                yield arc, strength

    def score(self, clause: Iterable[tuple[str, float]]) -> float:
        """Return the weighted sum of the `ABUSE` matches in `clause`."""
        return sum(arc.weight * strength for arc, strength in self.matches(clause))


@dataclass(frozen=True)
class Grammar:
    """Pattern weights, and `reach`, the size of a cue's context window in words."""

    aimed: float = 3.0
    threat: float = 4.0
    impersonal: float = 0.2
    negated: float = 0.05
    reported: float = 0.1
    reach: int = 4

    def compile(self) -> Transducer:
        """Compose the five stages into a single transducer."""
        stages = [
            Transducer.from_rule("direct", self._reported_speech),
            Transducer.from_rule(0, self._negation),
            Transducer.from_rule((OTHER, 0), self._target),
            Transducer.from_rule((OTHER, 0), self._threat),
            Transducer.from_rule(0, self._insult),
        ]
        return reduce(Transducer.compose, stages)

    def _weighed(self, state: Hashable, output: str, pattern: str | None) -> Arc:
        """Build an arc with the weight of `pattern`, or unit weight if `pattern` is None."""
        if pattern is None:
            return Arc(state, output)
        return Arc(state, output, getattr(self, pattern), 1 << PATTERNS.index(pattern))

    def _reported_speech(self, speech_mode: str, symbol: str) -> Arc:
        """Apply the `reported` weight to words in quotes or after a reporting verb."""
        if symbol == QUOTE:
            return Arc("direct" if speech_mode == "quoted" else "quoted", OTHER)
        if symbol == REPORT:
            return Arc("reported" if speech_mode == "direct" else speech_mode, OTHER)
        return self._weighed(
            speech_mode, symbol, None if speech_mode == "direct" else "reported"
        )

    def _negation(self, words_left: int, symbol: str) -> Arc:
        """Apply the `negated` weight to the `reach` words after a negation, stopping at a pause."""
        if symbol == NEGATION:
            return Arc(self.reach, OTHER)
        if symbol == PAUSE:
            return Arc(0, symbol)
        if symbol == QUANTIFIER:
            return Arc(words_left, symbol)
        return self._weighed(
            max(words_left - 1, 0), symbol, "negated" if words_left else None
        )

    def _target(self, state: tuple[str, int], symbol: str) -> Arc:
        """Weight an insult as `aimed` shortly after a person, or `impersonal` after "that is".

        Subsequent insults inherit the same target.
        """
        target, words_left = state
        if symbol == PERSON or (symbol == COPULA and target == THING):
            return Arc((symbol, self.reach), symbol)
        if symbol == THING and target == OTHER:
            return Arc((THING, 1), symbol)
        if symbol == INSULT and target in (PERSON, COPULA):
            pattern = "aimed" if target == PERSON else "impersonal"
            return self._weighed((target, self.reach), symbol, pattern)
        if symbol == PAUSE:
            return Arc(state if target == PERSON else (OTHER, 0), symbol)
        return Arc((target, words_left - 1) if words_left > 1 else (OTHER, 0), symbol)

    def _threat(self, state: tuple[str, int], symbol: str) -> Arc:
        """Match the sequence intent, violence, person, as in "will hurt every one of you"."""
        last_cue, words_left = state
        if symbol == QUANTIFIER:
            return Arc(state, OTHER)
        if symbol == INTENT:
            return Arc((INTENT, self.reach), OTHER)
        if symbol == VIOLENCE and last_cue != OTHER:
            return Arc((VIOLENCE, 1), OTHER)
        if symbol == PERSON and last_cue == VIOLENCE:
            return self._weighed((INTENT, self.reach), ABUSE, "threat")
        return Arc((last_cue, words_left - 1) if words_left > 1 else (OTHER, 0), symbol)

    def _insult(self, state: int, symbol: str) -> Arc:
        """Emit `ABUSE` for each insult, keeping the weight assigned by earlier stages."""
        return Arc(state, ABUSE if symbol == INSULT else symbol)
