"""Detect credentials in text using regex patterns and guess-cost estimation."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.columns import doc_id, text_bytes
from tickerloom.llm.guess_cost import COMMON_PASSWORDS, GuessModel, PatternMatch


class _SecretPattern(NamedTuple):
    pattern: str
    shortest: int


# Patterns reported regardless of guess cost. Each has a single capture group for the secret.
_SECRET_PATTERNS = {
    "assign": _SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": _SecretPattern(r"(AKIA[A-Z0-9]+)", 20),
    "hex": _SecretPattern(r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)
SECRET_KINDS = (*PATTERN_KINDS, "strong", "weak")

_KEY_NAME_REGEX = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret)[_-]?key)"
_VALUE_REGEX = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
# Contexts where a credential may appear. Whichever capture group matches holds the value.
_CONTEXT_REGEXES = (
    rf"""{_KEY_NAME_REGEX}["']?(?:[ \t]*(?:=>|:=|[:=])[ \t]*| (?:is|was):? ){_VALUE_REGEX}""",
    rf"--{_KEY_NAME_REGEX} +{_VALUE_REGEX}",
    r"://[^\s:/@]*:([^\s/@]+)@",
    r"(?:Bearer|Authorization: Basic) +([A-Za-z0-9+/_.=~-]+)",
)
_PLACEHOLDER_RE = re.compile(
    r"<[\w -]*>?|\$?\{.*\}|\$[A-Z_]+|%\w+%|[*xX.#_-]+|[A-Za-z_.]+[(\[].*"
)
_PROSE_RE = re.compile(r"[^\W\d_]+(?:[ '-][^\W\d_]+)*[!?:]?")
_MIN_VALUE_LENGTH = 4

_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bits": pa.float64(),
        "patterns": pa.list_(pa.string()),
        "match_start": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "secrets": pa.list_(_SECRET_TYPE)})


class Secret(NamedTuple):
    """A detected secret: its end-exclusive span in code points, guess cost and component patterns.

    The span covers only the secret value. For an assignment, `match_start` is the start of the full
    match, which includes the key name; for every other kind it equals `start`.
    """

    kind: str
    start: int
    end: int
    bits: float
    patterns: list[str]
    match_start: int


def find_secrets(
    docs: DataFrame, words: Iterable[str] = (), strong_bits: float = 40
) -> DataFrame:
    """Return each row's `doc_id` and the `secrets` in its full `text`, sorted by start and kind.

    Assignments, access keys and long hex strings are detected by regex. Any other value in a
    credential context is scored by its minimum-cost segmentation, using `words` (most frequent
    first) as the dictionary. It is `strong` if it costs at least `strong_bits`, and `weak` if it
    costs less but looks like a password. Placeholders and ordinary words, as in "the password is
    required", are ignored.

    Null or empty text has no secrets. Ids are passed through, so they may be null or duplicated.
    No shuffle is needed, and the output never contains the secret values.
    """
    model = GuessModel(words)
    prefilter_regex = "|".join(
        [*(rule.pattern for rule in _SECRET_PATTERNS.values()), *_CONTEXT_REGEXES]
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secrets = [[]] * len(batch)
            # Prefilter with a single pass of a compiled regex to skip texts that match no pattern.
            for row in np.flatnonzero(
                pc.match_substring_regex(batch["text"], prefilter_regex)
            ):
                text = batch["text"][row].as_py().decode(errors="replace")
                secrets[row] = scan_text(text, model, strong_bits)
            yield pa.record_batch([batch["doc_id"], secrets], _RESULT_SCHEMA)

    return docs.select(doc_id(), text_bytes()).mapInArrow(
        scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def scan_text(text: str, model: GuessModel, strong_bits: float) -> list[Secret]:
    """Return the secrets found in a single text."""
    secrets = [
        _build_secret(kind, match.span(1), model.segment(match[1]), match.start())
        for kind, rule in _SECRET_PATTERNS.items()
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.shortest
    ]
    candidate_spans = {
        match.span(match.lastindex)
        for context_regex in _CONTEXT_REGEXES
        for match in re.finditer(context_regex, text, re.ASCII)
    }
    for start, end in candidate_spans - {
        (secret.start, secret.end) for secret in secrets
    }:
        segments = model.segment(text[start:end])
        if kind := _classify_value(text[start:end], segments, strong_bits):
            secrets.append(_build_secret(kind, (start, end), segments, start))
    return sorted(
        secrets,
        key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind), secret.end),
    )


def _build_secret(
    kind: str, span: tuple[int, int], segments: list[PatternMatch], match_start: int
) -> Secret:
    patterns = list(dict.fromkeys(segment.kind for segment in segments))
    return Secret(
        kind, *span, sum(segment.bits for segment in segments), patterns, match_start
    )


def _classify_value(
    value: str, segments: list[PatternMatch], strong_bits: float
) -> str | None:
    if len(value) < _MIN_VALUE_LENGTH or _PLACEHOLDER_RE.fullmatch(value):
        return None
    if sum(segment.bits for segment in segments) >= strong_bits:
        return "strong"
    is_prose = _PROSE_RE.fullmatch(value) and {
        segment.kind for segment in segments
    } <= {"word", "brute_force"}
    return None if is_prose and value.lower() not in COMMON_PASSWORDS else "weak"
