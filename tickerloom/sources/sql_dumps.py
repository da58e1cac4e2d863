r"""Parse SQL text dumps of a database with one table per symbol and one INSERT per line.

    INSERT INTO "table_0050" VALUES('2024-01-05',34.5,35.0,34.049999999999997,34.5,1000);
    INSERT INTO `0050` VALUES ('2024-01-05','O\'Hare, Ltd',34.5,2000,0),(...);

Lines are independent, so a dump of any size can be split across tasks, and all parsing uses
built-in Spark expressions. Lines containing other statements are skipped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.columns import first_matching_case, evaluate_once
from tickerloom.functions.numbers import plain_integer
from tickerloom.schemas import PRICE_TYPE, PRICE_COLUMNS

_INSERT_PATTERN = r"(?i)\A\s*INSERT\b"
_INSERT_PREFIX_PATTERN = (
    r'(?i)\A\s*INSERT INTO ("(?:[^"]++|"")*+"|`(?:[^`]++|``)*+`|\w++) VALUES ?'
)
# Possessive quantifiers avoid backtracking and deep recursion on long lines.
_VALUE_PATTERN = r"(?:'(?:[^'\\]++|\\(?s:.)|'')*+'|[^,'()]*+)"
_FLOAT_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?\z"
_DATE_PATTERN = r"\A'((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})'\z"
# Backslash escape sequences in string literals. Any other escaped character maps to itself.
_ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}
_REJECTION_COLUMNS = ("line_id", "reason", "content")


def _parse_date(value: Column) -> Column:
    return F.regexp_extract(value, _DATE_PATTERN, 1).try_cast("date")


def _parse_price(value: Column) -> Column:
    return F.when(value.rlike(_FLOAT_PATTERN), value.try_cast(PRICE_TYPE))


def _parse_text(value: Column) -> Column:
    def unescape(segment: Column) -> Column:
        for escape_code, replacement in _ESCAPES.items():
            segment = F.replace(segment, F.lit(f"\\{escape_code}"), F.lit(replacement))
        return F.regexp_replace(segment, r"(?s)[\\'](.)", "$1")

    unquoted = _strip_quotes(value)
    unescaped_segments = F.transform(F.split(unquoted, r"\\\\"), unescape)
    has_no_escapes = ~unquoted.contains("\\") & ~unquoted.contains("'")
    text = F.when(has_no_escapes, unquoted).otherwise(
        F.array_join(unescaped_segments, "\\")
    )
    return F.when(value.startswith("'"), text)


def _strip_quotes(quoted: Column) -> Column:
    return F.substring(quoted, 2, F.length(quoted) - 2)


@dataclass(frozen=True)
class DumpLayout:
    """The table name prefix that precedes the symbol, and a parser for each of the `columns`."""

    table_prefix: str
    columns: Mapping[str, Callable[[Column], Column]]


DUMP_LAYOUTS = {
    "prices": DumpLayout(
        "table_",
        {
            "trade_date": _parse_date,
            **dict.fromkeys(PRICE_COLUMNS, _parse_price),
            "volume": plain_integer,
        },
    ),
    "brokers": DumpLayout(
        "",
        {"trade_date": _parse_date, "broker": _parse_text, "price": _parse_price}
        | dict.fromkeys(["buy", "sell"], plain_integer),
    ),
}


def read_inserts(spark: SparkSession, location: str, layout: DumpLayout) -> DataFrame:
    """Parse each INSERT line in the files at or under `location` into `symbol` and typed `records`.

    Prices are rounded half up to four decimal places. Each line is accepted or rejected as a whole.
    A rejected line keeps its raw `content` and gets a `line_id` and a `reason`: 'bad_bytes',
    'bad_table', 'bad_syntax' or 'bad_value'.
    """
    n_columns = len(layout.columns)
    row_pattern = rf"\({_VALUE_PATTERN}(?:,{_VALUE_PATTERN}){{{n_columns - 1}}}\)"

    def parse_record(start_index: Column) -> Column:
        fields = [
            parse(F.get("values", start_index + offset)).alias(column)
            for offset, (column, parse) in enumerate(layout.columns.items())
        ]
        return F.struct(*fields)

    raw_table = F.col("table")
    quote_char = F.left("table", F.lit(1))
    unquoted = F.replace(_strip_quotes(raw_table), F.repeat(quote_char, 2), quote_char)
    table_name = F.when(quote_char.isin('"', "`"), unquoted).otherwise(raw_table)
    is_valid_table = (raw_table != "") & table_name.startswith(layout.table_prefix)
    values = F.regexp_extract_all(
        "rows", F.lit(rf"\G(?:\A\(|\),\(|,)({_VALUE_PATTERN})"), 1
    )
    values = F.when(
        F.col("rows").rlike(rf"\A{row_pattern}(?:,{row_pattern})*+;\s*\z"), values
    )
    start_indices = F.sequence(F.lit(0), F.array_size("values") - 1, F.lit(n_columns))
    has_null_field = " or ".join(
        f"record.{column} is null" for column in layout.columns
    )
    reason = first_matching_case(
        {
            "bad_bytes": ~F.is_valid_utf8("line"),
            "bad_table": ~is_valid_table,
            "bad_syntax": F.col("records").isNull(),
            "bad_value": F.expr(f"exists(records, record -> {has_null_field})"),
        }
    )
    return (
        spark.read.text(location, recursiveFileLookup=True)
        .toDF("line")
        .filter(F.col("line").rlike(_INSERT_PATTERN))
        .withColumn("table", F.regexp_extract("line", _INSERT_PREFIX_PATTERN, 1))
        .withColumn("rows", F.regexp_replace("line", _INSERT_PREFIX_PATTERN, ""))
        .withColumn("values", evaluate_once(values))
        .withColumn("records", evaluate_once(F.transform(start_indices, parse_record)))
        .withColumn("reason", reason)
        .select(
            F.expr("if(reason is null, null, xxhash64(line)) as line_id"),
            F.substr(table_name, F.lit(len(layout.table_prefix) + 1)).alias("symbol"),
            F.expr("if(reason is null, records, null) as records"),
            "reason",
            F.expr("if(reason is null, null, line) as content"),
        )
    )


def explode_dump_entries(inserts_df: DataFrame) -> DataFrame:
    """Flatten parsed INSERTs into one row per record and one row per rejected line."""
    return inserts_df.selectExpr("symbol", "inline_outer(records)", *_REJECTION_COLUMNS)


def filter_dump_records(entries_df: DataFrame) -> DataFrame:
    """Return the valid records, without the rejection columns."""
    return entries_df.filter("reason is null").drop(*_REJECTION_COLUMNS)
