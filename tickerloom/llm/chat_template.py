r"""Chat template that formats canonical turns as training text with a loss mask, and parses it back.

    ### user:
    What is 2 + 2?</turn>
    ### assistant:
    4</turn>

Control sequences inside roles and texts are escaped as a backslash and a digit, so content cannot
inject a turn and every text round-trips exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import let, exclusive_scan

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ":\n", "</turn>\n"

# The backslash must come first, so it is escaped before the others and unescaped after them.
_TEXT_CONTROL_SEQUENCES = ("\\", "###", "</turn>")
_ROLE_CONTROL_SEQUENCES = (*_TEXT_CONTROL_SEQUENCES, "\n")


def format_chats(
    chats: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Apply the template to each row's `turns`, returning `conv_id`, `formatted` and `loss_spans`.

    Each span is the `start` and `length`, in UTF-8 bytes, of the text of a turn whose role is in
    `loss_roles`, excluding template markers. Empty `turns` give an empty string; null gives null.
    """

    def to_segment(turn: Column) -> Column:
        role = _escape(turn.role, _ROLE_CONTROL_SEQUENCES)
        return F.struct(
            F.concat(F.lit(_OPEN), role, F.lit(_AFTER_ROLE)).alias("head"),
            _escape(turn.text, _TEXT_CONTROL_SEQUENCES).alias("body"),
            turn.role.isin(*loss_roles).alias("bears_loss"),
        )

    def advance_offset(offset: Column, segment: Column) -> Column:
        return (
            offset
            + F.octet_length(segment.head)
            + F.octet_length(segment.body)
            + len(_CLOSE)
        )

    def to_loss_span(offset: Column, segment: Column) -> Column:
        start = offset + F.octet_length(segment.head)
        length = F.octet_length(segment.body)
        return F.when(
            segment.bears_loss, F.struct(start.alias("start"), length.alias("length"))
        )

    offsets = exclusive_scan(F.col("pieces"), F.lit(0), advance_offset)
    texts = F.transform(
        "pieces", lambda segment: F.concat(segment.head, segment.body, F.lit(_CLOSE))
    )
    return chats.select(
        "conv_id", F.transform("turns", to_segment).alias("pieces")
    ).select(
        "conv_id",
        F.array_join(texts, "").alias("formatted"),
        F.array_compact(F.zip_with(offsets, "pieces", to_loss_span)).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its turns."""

    def parse_segment(segment: Column) -> Column:
        header = F.substring_index(segment, _AFTER_ROLE, 1)
        role = F.substr(header, F.lit(len(_OPEN) + 1))
        body = F.substr(segment, F.length(header) + len(_AFTER_ROLE) + 1)
        return F.struct(
            _unescape(role, _ROLE_CONTROL_SEQUENCES).alias("role"),
            _unescape(body, _TEXT_CONTROL_SEQUENCES).alias("text"),
        )

    return F.transform(
        F.filter(F.split(formatted, _CLOSE), lambda segment: segment != ""),
        parse_segment,
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(data: Column) -> Column:
        texts = F.transform(
            spans, lambda span: data.substr(span.start + 1, span.length)
        )
        return F.array_join(texts.cast("array<string>"), "")

    return _unescape(
        let(formatted.cast("binary"), concat_spans), _TEXT_CONTROL_SEQUENCES
    )


def audit_formatted_chats(formatted: DataFrame) -> DataFrame:
    """Return counts and digests of the turns and loss text parsed from `format_chats` output."""
    parsed = formatted.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape(text: Column, control_sequences: Sequence[str]) -> Column:
    text = F.coalesce(text, F.lit(""))
    for code, sequence in enumerate(control_sequences):
        text = F.replace(text, F.lit(sequence), F.lit(f"\\{code}"))
    return text


def _unescape(text: Column, control_sequences: Sequence[str]) -> Column:
    for code, sequence in reversed(list(enumerate(control_sequences))):
        text = F.replace(text, F.lit(f"\\{code}"), F.lit(sequence))
    return text
