"""DuckDB reference queries for `plans.quotes`, written for clarity rather than scale."""

from tickerloom.plans.prices_sql import ALL_PRICES_POSITIVE, ONE_BAR_PER_DAY
from tickerloom.plans.screening_sql import build_screen_sql

_PRICES = "open_price, high_price, low_price, close_price"
_BAR = f"symbol, trade_date, {_PRICES}, volume"

# Extracts the elements of `body` if it is a valid JSON array of objects; null otherwise.
_ELEMENTS = """CASE WHEN json_valid(body) THEN
    CASE WHEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]'))
         THEN json_extract(body, '$[*]') END END"""


def _parse_number_sql(key: str, pattern: str, data_type: str) -> str:
    raw_value = f"coalesce(nullif(element ->> '$.{key}', ''), '0')"
    return f"""CASE WHEN regexp_full_match({raw_value}, ' *-?{pattern} *')
                    THEN TRY_CAST(trim({raw_value}) AS {data_type}) END"""


def _parse_price_sql(key: str) -> str:
    return _parse_number_sql(key, r"[0-9]+(\.[0-9]+)?", "DECIMAL(18, 4)")


def _files(table: str) -> str:
    return f"""(
    SELECT *, {_ELEMENTS} AS elements,
        CASE WHEN regexp_full_match(file_name, 'trading_[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND file_name >= 'trading_0001'
             THEN TRY_CAST(file_name[9:] AS DATE) END AS trade_date
    FROM {table})"""


def _records_sql(table: str = "quote_files") -> str:
    return f"""(
    SELECT *, symbol IS NULL OR open_price IS NULL OR high_price IS NULL OR low_price IS NULL
        OR close_price IS NULL OR volume IS NULL AS rejected
    FROM (
        SELECT file_id, landed_at, CAST(position AS INT) AS record_no, trade_date,
            isodow(trade_date) > 5 AS is_weekend, nullif(element ->> '$.Code', '') AS symbol,
            {_parse_price_sql("OpeningPrice")} AS open_price, {_parse_price_sql("HighestPrice")} AS high_price,
            {_parse_price_sql("LowestPrice")} AS low_price, {_parse_price_sql("ClosingPrice")} AS close_price,
            {_parse_number_sql("TradeVolume", "[0-9]+", "BIGINT")} AS volume
        FROM (SELECT file_id, landed_at, trade_date, unnest(elements) AS element,
                  generate_subscripts(elements, 1) AS position
              FROM {_files(table)} WHERE trade_date IS NOT NULL)))"""


def _accepted_records_sql(table: str = "quote_files") -> str:
    return (
        f"(SELECT * FROM {_records_sql(table)} WHERE NOT rejected AND NOT is_weekend)"
    )


def _new_bars_sql(
    table: str = "quote_files", store: str = "daily_bars", first: str = "trade_date"
) -> str:
    return f"""(
    SELECT {_BAR}, file_id FROM {_accepted_records_sql(table)} ANTI JOIN {store} USING (symbol, {_PRICES})
    QUALIFY row_number() OVER (
        PARTITION BY symbol, {_PRICES} ORDER BY {first}, landed_at, file_id, record_no) = 1)"""


_RESPONSES = f"""(
    SELECT *, {_ELEMENTS} AS elements,
        CASE WHEN regexp_full_match(last_modified,
            '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{{2}} [A-Z][a-z]{{2}} [0-9]{{4}} [0-9:]{{8}} GMT')
        THEN CAST(try_strptime(last_modified[6:], '%d %b %Y %H:%M:%S GMT') AS DATE)
        END AS trade_date
    FROM quote_responses)"""

_ARCHIVED = f"""(
    SELECT *, 'trading_' || trade_date AS file_name, count(*) OVER w - 1 AS n_replaced
    FROM {_RESPONSES}
    WHERE http_status = 200 AND elements IS NOT NULL AND trade_date IS NOT NULL
    WINDOW w AS (PARTITION BY board, trade_date)
    QUALIFY row_number() OVER (w ORDER BY fetched_at DESC, response_id DESC) = 1)"""

QUOTE_RESPONSE_AUDIT = f"""
SELECT response_id, board, trade_date,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
         WHEN trade_date IS NULL THEN 'bad_date' WHEN elements IS NULL THEN 'bad_body'
         WHEN response_id IN (SELECT response_id FROM {_ARCHIVED}) THEN 'archived'
         ELSE 'replaced' END AS outcome
FROM {_RESPONSES}"""

ARCHIVE_DAILY_QUOTES = f"""
SELECT board, trade_date, file_name, response_id, len(elements) AS n_records, n_replaced
FROM {_ARCHIVED}"""

ARCHIVE_INTEGRITY_AUDIT = f"""
SELECT board, trade_date, response_id, len(elements) AS n_records, strlen(body) AS n_bytes,
    sha256(body) AS body_sha256, 'intact' AS outcome
FROM {_ARCHIVED}"""

NORMALIZE_QUOTES = f"SELECT * EXCLUDE (landed_at) FROM {_records_sql()}"

LOAD_DAILY_QUOTES = (
    f"SELECT * FROM {_new_bars_sql()} UNION ALL SELECT {_BAR}, NULL FROM daily_bars"
)

REBUILD_PRICES_FROM_ARCHIVE = f"""
WITH snapshots AS (
    SELECT response_id AS file_id, board, file_name, fetched_at AS landed_at, body FROM {_ARCHIVED}
)
SELECT {_BAR}, board, file_name, record_no
FROM {_accepted_records_sql("snapshots")} JOIN snapshots USING (file_id)
QUALIFY row_number() OVER (
    PARTITION BY symbol, {_PRICES} ORDER BY trade_date, board, record_no) = 1"""

INGEST_QUOTES_STREAM = f"SELECT * FROM {_new_bars_sql(first='landed_at')}"

QUOTE_FILE_AUDIT = f"""WITH records AS {_records_sql()}, added AS {_new_bars_sql()},
counted AS (
    SELECT file_id, trade_date,
        CASE WHEN trade_date IS NULL THEN 'bad_name' WHEN isodow(trade_date) > 5 THEN 'weekend'
             WHEN elements IS NULL THEN 'bad_body' ELSE 'read' END AS outcome,
        (SELECT count(*) FROM records r WHERE r.file_id = f.file_id AND NOT is_weekend)
            AS n_records,
        (SELECT count(*) FROM records r WHERE r.file_id = f.file_id AND NOT is_weekend AND rejected)
            AS n_rejected,
        (SELECT count(*) FROM added a WHERE a.file_id = f.file_id) AS n_added
    FROM {_files("quote_files")} f
)
SELECT * EXCLUDE (n_added), n_records - n_rejected - n_added AS n_duplicate, n_added FROM counted"""

UPSERT_BARS_BY_DATE = f"""
WITH stored AS (SELECT {_BAR} FROM daily_bars WHERE {ALL_PRICES_POSITIVE} {ONE_BAR_PER_DAY}),
latest AS (
    SELECT {_BAR} FROM {_accepted_records_sql()} WHERE {ALL_PRICES_POSITIVE}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY landed_at DESC, file_id DESC, record_no DESC) = 1
)
SELECT *, 'inserted' AS outcome FROM latest ANTI JOIN stored USING (symbol, trade_date)
UNION ALL
SELECT *, 'updated' FROM (FROM latest EXCEPT FROM stored)
SEMI JOIN stored USING (symbol, trade_date)
UNION ALL
SELECT *, 'kept' FROM (FROM latest INTERSECT FROM stored)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN latest USING (symbol, trade_date)"""

WITHDRAW_MISDATED_SNAPSHOTS = f"""
WITH rightly_dated AS (
    SELECT file_id, file_name, landed_at, body FROM {_files("quote_files")}
    WHERE isodow(trade_date) <= 5 AND elements IS NOT NULL
    QUALIFY trade_date = first(trade_date) OVER (
        PARTITION BY board, body ORDER BY landed_at, file_id)
), old AS {_new_bars_sql()}, new AS {_new_bars_sql("rightly_dated")}
SELECT 'removed' AS outcome, * FROM (FROM old EXCEPT FROM new)
UNION ALL
SELECT 'restored', * FROM (FROM new EXCEPT FROM old)"""

INCREMENTAL_SCREEN = f"""
WITH loaded AS ({LOAD_DAILY_QUOTES}),
outcomes AS (
    SELECT symbol, count(file_id) AS n_new,
        min(trade_date) FILTER (file_id IS NOT NULL) AS earliest,
        list(trade_date ORDER BY trade_date DESC) FILTER (file_id IS NULL) AS old_dates
    FROM loaded GROUP BY symbol
)
SELECT symbol, CAST(bar_no AS BIGINT) AS n_bars, trade_date, close_price,
    short_mean AS ma5, long_mean AS ma63, slope, is_above, is_rising, has_dip, passes,
    CASE WHEN n_new = 0 THEN 'kept'
         WHEN n_new > 63 OR (len(old_dates) > 63 AND earliest <= old_dates[63]) THEN 'rebuilt'
         ELSE 'extended' END AS outcome
FROM {build_screen_sql("loaded")} JOIN outcomes USING (symbol) WHERE is_last"""

DAILY_CLOSE_RUN = f"""
WITH snapshots AS (
    SELECT response_id AS file_id, file_name, fetched_at AS landed_at, body FROM {_ARCHIVED}
), loaded AS ({LOAD_DAILY_QUOTES}),
final AS (SELECT * FROM loaded UNION ALL SELECT * FROM {_new_bars_sql("snapshots", "loaded")})
SELECT symbol, count(*) AS n_bars, count(file_id) AS n_added, max(trade_date) AS last_date,
    symbol IN (SELECT symbol FROM {build_screen_sql()} WHERE is_last AND passes) AS passed_before,
    bool_or(is_last AND passes) AS passes
FROM {build_screen_sql("final")} WHERE symbol IN (SELECT symbol FROM watchlist) GROUP BY symbol"""

STREAM_LATEST_QUOTES = f"""
SELECT {_BAR}, file_id FROM {_accepted_records_sql()} WHERE close_price > 0
QUALIFY row_number() OVER (PARTITION BY symbol
    ORDER BY trade_date DESC, landed_at DESC, file_id DESC, record_no DESC) = 1"""
