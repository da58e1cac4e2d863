"""Parse quote snapshots: JSON arrays with one object per security and all values as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import first_matching_case, evaluate_once
from tickerloom.functions.dates import is_weekend, publication_date, snapshot_date
from tickerloom.functions.numbers import plain_decimal, plain_integer
from tickerloom.schemas import UNLIMITED_JSON_STRING_OPTIONS, PRICE_COLUMNS

# Maps output column names to the feed's JSON keys. Other keys are ignored.
_JSON_KEYS = {
    "symbol": "Code",
    "open_price": "OpeningPrice",
    "high_price": "HighestPrice",
    "low_price": "LowestPrice",
    "close_price": "ClosingPrice",
    "volume": "TradeVolume",
}
_RECORD_SCHEMA = f"struct<{', '.join(f'{key}: string' for key in _JSON_KEYS.values())}>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_JSON_STRING_OPTIONS,
}
_UNQUOTED_NUMBER_PATTERN = (
    rf'("(?:{"|".join(_JSON_KEYS.values())})"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)


def _with_records(snapshots: DataFrame) -> DataFrame:
    """Add `records`, which is null unless `body` is exactly one complete JSON array of objects.

    Spark's parser accepts a single object as an array and ignores text after the closing bracket.
    To detect both, the body is wrapped as the first element of a two-element array. The second is
    a sentinel containing the body's hash, which the body cannot forge. Numbers are quoted first,
    as the parser would otherwise reformat them.
    """
    quoted_body = F.regexp_replace("body", _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    sentinel = F.format_string(f',[{{"{_JSON_KEYS["symbol"]}":"%s"}}]]', F.md5("body"))
    wrapped_body = F.concat(F.lit("["), quoted_body, sentinel)
    parsed_pair = F.from_json(
        wrapped_body, f"array<array<{_RECORD_SCHEMA}>>", _STRICT_JSON_OPTIONS
    )
    is_complete = f"""size(_pair) = 2 and get(_pair[1], 0).{_JSON_KEYS["symbol"]} = md5(body)
        and forall(_pair[0], record -> record is not null)"""
    return (
        snapshots.withColumn("_pair", evaluate_once(parsed_pair))
        .withColumn("records", F.expr(f"if({is_complete}, _pair[0], null)"))
        .drop("_pair")
    )


def with_record_count(snapshots: DataFrame) -> DataFrame:
    """Add `n_records`, which is null unless `body` is a complete JSON array of objects."""
    record_count = F.expr("bigint(array_size(records))")
    return (
        _with_records(snapshots).withColumn("n_records", record_count).drop("records")
    )


def check_responses(responses: DataFrame) -> DataFrame:
    """Add `trade_date` and `n_records` to each feed response, plus a `reason` if it is invalid."""
    reason = first_matching_case(
        {
            "bad_status": F.expr("not (http_status <=> 200)"),
            "bad_date": F.expr("trade_date is null"),
            "bad_body": F.expr("n_records is null"),
        }
    )
    return (
        with_record_count(responses)
        .withColumn("trade_date", publication_date(F.col("last_modified")))
        .withColumn("reason", reason)
    )


def snapshot_lines(files: DataFrame) -> DataFrame:
    """Return one typed row per record, or one row with a null `record_no` for a file with none.

    `outcome` is the file-level status: 'bad_name', 'weekend', 'bad_body' or 'read'. Blank numbers
    become 0 and malformed ones null. Invalid files and rejected records have a `reason` and keep
    their `content`.
    """
    outcome = first_matching_case(
        {
            "bad_name": F.expr("trade_date is null"),
            "weekend": is_weekend("trade_date"),
            "bad_body": F.expr("records is null"),
        },
        "read",
    )

    def get_field_or_zero(column: str) -> Column:
        return F.expr(
            f"if(record.{_JSON_KEYS[column]} <> '', record.{_JSON_KEYS[column]}, '0')"
        )

    typed_record = F.struct(
        F.expr(f"nullif(record.{_JSON_KEYS['symbol']}, '') as symbol"),
        *[
            plain_decimal(get_field_or_zero(price)).alias(price)
            for price in PRICE_COLUMNS
        ],
        plain_integer(get_field_or_zero("volume")).alias("volume"),
    )
    validation_error = first_matching_case(
        {
            "no_symbol": F.expr("symbol is null"),
            "bad_price": F.expr(
                " or ".join(f"{price} is null" for price in PRICE_COLUMNS)
            ),
            "bad_volume": F.expr("volume is null"),
        }
    )
    reason = """case when outcome in ('bad_name', 'bad_body') then outcome
                     when outcome = 'read' and position is not null then flaw end"""
    return (
        _with_records(files.withColumn("trade_date", snapshot_date("file_name")))
        .withColumn("outcome", outcome)
        .withColumn(
            "body", F.expr("if(outcome in ('bad_name', 'bad_body'), body, null)")
        )
        .selectExpr(
            "*",
            "posexplode_outer(if(trade_date is null, null, records)) as (position, record)",
        )
        .select("*", F.inline(F.array(typed_record)))
        .withColumn("flaw", validation_error)
        .withColumn("reason", F.expr(reason))
        .selectExpr(
            "file_id",
            "board",
            "landed_at",
            "outcome",
            "position + 1 as record_no",
            "trade_date",
            *_JSON_KEYS,
            "position is not null and flaw is not null as rejected",
            "reason",
            "if(reason is null, null, coalesce(body, to_json(record))) as content",
        )
    )


def filter_accepted_quotes(records: DataFrame) -> DataFrame:
    """Filter the output of `snapshot_lines` to weekday records that were not rejected."""
    return records.filter(
        "outcome = 'read' and record_no is not null and not rejected"
    ).drop("outcome", "rejected", "reason", "content")


def normalize_quotes(files: DataFrame) -> DataFrame:
    """Return the typed records of all parseable snapshots, flagging weekend and rejected records."""
    return (
        snapshot_lines(files)
        .filter("record_no is not null")
        .selectExpr(
            "file_id",
            "record_no",
            "trade_date",
            "outcome = 'weekend' as is_weekend",
            *_JSON_KEYS,
            "rejected",
        )
    )
