"""Schemas of the standard tables and their shared column groups."""

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(24,4)"
TOTAL_TYPE = "decimal(38,4)"

# Reader option: by default Spark treats JSON strings over 20 million characters as malformed.
UNLIMITED_JSON_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

SYMBOL_DATE_KEY = ["symbol", "trade_date"]
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_COLUMNS = ("symbol", "trade_date", *PRICE_COLUMNS, "volume")
TRADE_COLUMNS = ("symbol", "trade_date", "broker", "price", "buy", "sell")

# On holidays the feed repeats the previous day's data under a new date, so bars are
# deduplicated on symbol and prices, ignoring date and volume.
BAR_KEY = ("symbol", *PRICE_COLUMNS)

# Uniquely identifies a landed snapshot, even across feeds that reuse IDs.
FILE_ARRIVAL_COLUMNS = ("file_id", "landed_at")

# Sort key for versions of the same page; the greatest value is the latest version.
PAGE_VERSION_COLUMNS = ("fetched_at", "page_id")

DAILY_BARS_SCHEMA = (
    f"symbol string, trade_date date, open_price {PRICE_TYPE}, high_price {PRICE_TYPE}, "
    f"low_price {PRICE_TYPE}, close_price {PRICE_TYPE}, volume bigint"
)
BROKER_TRADES_SCHEMA = f"symbol string, trade_date date, broker string, price {PRICE_TYPE}, buy bigint, sell bigint"
WATCHLIST_SCHEMA = "symbol string, name string"
RATIO_REQUESTS_SCHEMA = "request_id bigint, symbol string, report_year int, as_of date"
QUOTE_RESPONSES_SCHEMA = (
    "response_id bigint, board string, fetched_at timestamp, http_status int, "
    "last_modified string, body string"
)
QUOTE_FILES_SCHEMA = (
    "file_id bigint, board string, file_name string, landed_at timestamp, body string"
)
BROKER_REPORTS_SCHEMA = "report_id bigint, symbol string, report_date string, fetched_at timestamp, raw_bytes binary"
LISTING_PAGES_SCHEMA = (
    "page_id bigint, board string, fetched_at timestamp, raw_bytes binary"
)
MARKET_PAGES_SCHEMA = (
    "page_id bigint, board string, kind string, report_year int, period_no int, "
    "fetched_at timestamp, raw_bytes binary"
)
STATEMENT_PAGES_SCHEMA = (
    "page_id bigint, symbol string, kind string, report_year int, period_no int, "
    "fetched_at timestamp, html string"
)

TABLE_SCHEMAS = {
    "daily_bars": DAILY_BARS_SCHEMA,
    "broker_trades": BROKER_TRADES_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "ratio_requests": RATIO_REQUESTS_SCHEMA,
    "quote_responses": QUOTE_RESPONSES_SCHEMA,
    "quote_files": QUOTE_FILES_SCHEMA,
    "broker_reports": BROKER_REPORTS_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "market_pages": MARKET_PAGES_SCHEMA,
    "statement_pages": STATEMENT_PAGES_SCHEMA,
}
