"""Normalization of mixed-layout JSON chat records into canonical turns by schema fingerprint.

A record's nested field paths, such as `messages[].role`, are sorted and hashed. The hash selects a
declarative `Layout`, which specifies the fields that hold the turns. To support another dataset,
add an entry to `LAYOUTS`. Everything runs as native Spark expressions.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
# By default the JSON parser rejects strings longer than 20 million characters.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false"}
# Variants are limited to 128 MiB. Above half that size, a parse failure may be due to size alone.
_MAX_SAFE_RECORD_BYTES = 64 << 20


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed `role`, whose text is the non-empty `fields` joined by blank lines.

    An `optional` turn is omitted when its text is empty.
    """

    role: str
    fields: Sequence[str]
    optional: bool = False

    def paths(self) -> list[str]:
        """Return the field paths this part reads."""
        return list(self.fields)

    def required(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [] if self.optional else [self.fields[0]]

    def turns(self, record: Column) -> Column:
        """Return an array containing the turn, or an empty array if it is omitted."""
        texts = (
            F.nullif(_get_string_field(record, path), F.lit("")) for path in self.fields
        )
        turns = F.array(_make_turn(F.lit(self.role), F.concat_ws("\n\n", *texts)))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class Messages:
    """One turn per object in the `array` field, with role names mapped through `roles`."""

    array: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """Return the field paths this part reads."""
        return [
            self.array,
            f"{self.array}[].{self.role}",
            f"{self.array}[].{self.text}",
        ]

    def required(self) -> list[str]:
        """Return the field paths a record must contain."""
        return self.paths()

    def turns(self, record: Column) -> Column:
        """Return an array with one turn per message."""

        def to_turn(message: Column) -> Column:
            role = _get_string_field(message, self.role)
            if self.roles:
                role = F.coalesce(_map_lookup(self.roles, role), role)
            return _make_turn(role, _get_string_field(message, self.text))

        return F.transform(
            F.try_variant_get(record, f"$.{self.array}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A named conversation format, defined by the ordered `parts` that produce its turns."""

    name: str
    parts: Sequence[Turn | Messages]

    def paths(self) -> set[str]:
        """Return the field paths read by any part."""
        return {path for part in self.parts for path in part.paths()}

    def fingerprints(self) -> Iterator[str]:
        """Yield one fingerprint per subset of the optional fields."""
        required = {path for part in self.parts for path in part.required()}
        optional = self.paths() - required
        for count in range(len(optional) + 1):
            for subset in combinations(optional, count):
                yield hashlib.sha256(
                    "\n".join(sorted([*required, *subset])).encode()
                ).hexdigest()


_SYSTEM_TURN = Turn("system", ["system"], optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
LAYOUTS = (
    Layout("turns", [Messages("turns", "role", "text")]),
    Layout("messages", [_SYSTEM_TURN, Messages("messages", "role", "content")]),
    Layout(
        "speakers",
        [_SYSTEM_TURN, Messages("conversations", "from", "value", _ROLE_ALIASES)],
    ),
    Layout("thread", [Messages("thread.posts", "author.role", "body", _ROLE_ALIASES)]),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["response"])],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
    ),
    Layout(
        "question",
        [
            _SYSTEM_TURN,
            Turn("user", ["question", "context"]),
            Turn("assistant", ["answer"]),
        ],
    ),
    Layout("prompt only", [_SYSTEM_TURN, Turn("user", ["prompt"])]),
    Layout("instruction only", [_SYSTEM_TURN, Turn("user", ["instruction", "input"])]),
    Layout("completion only", [Turn("assistant", ["completion"])]),
)


def aggregate_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into a `turns` array per `conv_id`.

    Turns are ordered by number (nulls last), then by role and text. Null roles and texts become
    empty strings, duplicate rows are kept, and rows with a null id form one conversation. Each
    conversation becomes one training text, so like a document it must fit in a single row.
    """
    entry = F.struct(
        F.col("turn").isNull(),
        "turn",
        _make_turn(F.col("role"), F.col("text")).alias("said"),
    )
    return df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(entry)).said.alias("turns")
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each row's `conv_id` and the `fingerprint`, `layout` and `turns` of its JSON `record`.

    Fields that no layout reads, such as metadata, are ignored. Null roles and texts become empty
    strings. Null, malformed and unrecognized records are kept with null `layout` and `turns`;
    `paths` lists the fields a new layout would need to read. A record over Spark's 128 MiB variant
    limit raises an error; split such a conversation into parts and use `merge_record_parts`
    instead.
    """
    mapped = _apply_layouts(records.select("conv_id", "record"), layouts)
    return mapped.select("conv_id", "fingerprint", "layout", "turns", "paths")


def merge_record_parts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Merge JSON `record`s, numbered by `part`, into one `turns` array per `conv_id`.

    Each record is mapped independently, as in `normalize_turns`, so parts may differ in layout and
    their total size may exceed the variant limit. Parts are ordered as in `aggregate_turns`. A
    record that matches no layout raises an error, since it would leave a gap in its conversation.
    """
    mapped = _apply_layouts(records.select("conv_id", "part", "record"), layouts)
    error_message = F.format_string(
        "no layout fits part %s of conversation %s", "part", "conv_id"
    )
    turns = F.posexplode(F.coalesce("turns", F.raise_error(error_message))).alias(
        "place", "said"
    )
    sort_key = "struct(part is null, part, place) as turn"
    return aggregate_turns(
        mapped.select("*", turns).selectExpr("conv_id", sort_key, "said.*")
    )


def _apply_layouts(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    layout_names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{layout.name} has the same fields as {layout_names[fingerprint]}"
                )
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    depth = 1 + max(path.count(".") + path.count("[]") for path in known_paths)

    record = F.col("record")
    turns = F.lit(None).cast(_TURNS_SCHEMA)
    for layout in layouts:
        layout_turns = F.concat(*(part.turns(record) for part in layout.parts))
        turns = F.when(F.col("layout") == layout.name, layout_turns).otherwise(turns)
    fields = F.from_json("record", "map<string, variant>", _JSON_OPTIONS)
    error_message = F.format_string(
        "a record of conversation %s is too large to parse", "conv_id"
    )
    size_check = F.when(
        F.octet_length("record") > _MAX_SAFE_RECORD_BYTES, F.raise_error(error_message)
    )
    matched_paths = F.array_join(F.array_intersect(F.lit(known_paths), "paths"), "\n")
    return (
        records.withColumn(
            "record", F.coalesce(F.to_variant_object(fields), size_check)
        )
        .withColumn("paths", F.sort_array(_nested_field_paths(record, None, depth)))
        .withColumn("fingerprint", F.sha2(matched_paths, 256))
        .withColumn("layout", _map_lookup(layout_names, F.col("fingerprint")))
        .withColumn("turns", turns)
    )


def _nested_field_paths(value: Column, path: Column | None, depth: int) -> Column:
    """Return the distinct field paths nested in the variant `value`, prefixed with `path`."""
    empty_array = F.array().cast("array<string>")
    if depth == 0:
        return empty_array

    def get_field_paths(entry: Column) -> Column:
        child_path = (
            entry.key if path is None else F.concat(path, F.lit("."), entry.key)
        )
        return F.concat(
            F.array(child_path), _nested_field_paths(entry.value, child_path, depth - 1)
        )

    def get_element_paths(element: Column) -> Column:
        return _nested_field_paths(element, F.concat(path, F.lit("[]")), depth - 1)

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    nested_paths = F.transform(fields, get_field_paths)
    if path is not None and depth > 1:
        elements = F.try_variant_get(value, "$", "array<variant>")
        nested_paths = F.coalesce(
            nested_paths, F.transform(elements, get_element_paths)
        )
    return F.coalesce(F.array_distinct(F.flatten(nested_paths)), empty_array)


def _get_string_field(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)
