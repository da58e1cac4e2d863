"""Security listings: the current common shares and their change history."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date
from tickerloom.operators.ordered import scan_in_order
from tickerloom.operators.picks import last_per_key, first_per_key
from tickerloom.schemas import SYMBOL_DATE_KEY, PAGE_VERSION_COLUMNS
from tickerloom.sources.pages import parse_listing_pages, with_rows
from tickerloom.workspace import materialize

# CFI classification code for common shares.
COMMON_SHARE_CFI_CODE = "ESVUFR"


def parse_listed_shares(pages: DataFrame) -> DataFrame:
    """Parse each listing page's common shares into `rows` of `symbol`, `name` and `industry`.

    The first cell of a table row holds a four-character symbol, a separator and the name.
    """
    shares_sql = f"""transform(
        filter(flatten(tables.rows), (r, i) -> i > 0 and get(r.cells, 5) = '{COMMON_SHARE_CFI_CODE}'),
        r -> struct(left(r.cells[0], 4) as symbol,
                    substr(r.cells[0], 6) as name,
                    r.cells[4] as industry))"""
    return with_rows(parse_listing_pages(pages, expand_spans=False), F.expr(shares_sql))


def current_symbols(parsed_pages: DataFrame) -> DataFrame:
    """Return the shares on each board's latest non-empty page from `parse_listed_shares`."""
    valid_pages = parsed_pages.filter("reason is null").select(
        "board", *PAGE_VERSION_COLUMNS, "rows"
    )
    return last_per_key(valid_pages, ["board"], PAGE_VERSION_COLUMNS).selectExpr(
        "board", "inline(rows)"
    )


def symbol_history(valid_pages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each board's symbols.

    A version spans consecutive pages that list the symbol with the same name and industry.
    `valid_pages` holds the valid pages from `parse_listed_shares` and is read more than once.
    """

    def add_next_fetched_at(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_fetched_at", F.lead("fetched_at").over(window))

    def flag_version_starts(df: DataFrame, window: WindowSpec) -> DataFrame:
        opened_by = """case when previous is null then 'listed'
                            when previous.page_no < page_no - 1 then 'relisted'
                            when previous.name <> name or previous.industry <> industry
                            then 'changed' end"""
        previous = F.lag(F.struct("page_no", "name", "industry")).over(window)
        return df.withColumn("previous", previous).withColumn(
            "opened_by", F.expr(opened_by)
        )

    page_metadata = valid_pages.select("board", *PAGE_VERSION_COLUMNS)
    numbered_pages = scan_in_order(
        page_metadata,
        ["board"],
        PAGE_VERSION_COLUMNS,
        number_as="page_no",
        frames=add_next_fetched_at,
        after=1,
    )
    shares = valid_pages.selectExpr("page_id", "posexplode(rows) as (position, share)")
    deduplicated = first_per_key(
        shares.select("*", "share.*"), ["page_id", "symbol"], ["position"]
    )
    observations = materialize(
        deduplicated.drop("share", "position").join(numbered_pages, "page_id")
    )
    return (
        scan_in_order(
            observations,
            ["board", "symbol"],
            ["page_no"],
            frames=flag_version_starts,
            before=1,
            totals={"version_no": F.expr("int(opened_by is not null)")},
        )
        .groupBy(
            "board",
            "symbol",
            F.expr("int(version_no) as version_no"),
            "name",
            "industry",
        )
        .agg(
            F.expr("min(fetched_at) as valid_from"),
            F.expr("max_by(next_fetched_at, page_no) as valid_to"),
            F.expr("max(opened_by) as opened_by"),
        )
    )


def build_history_from_pages(pages: DataFrame) -> DataFrame:
    """Parse raw listing pages and build the symbol history from the valid ones."""
    return symbol_history(
        materialize(parse_listed_shares(pages).filter("reason is null"))
    )


def join_listing_as_of(events: DataFrame, history: DataFrame) -> DataFrame:
    """Join `events` to the listing in effect at the end of their `trade_date` (UTC).

    Adds `board`, `name` and `industry`, and drops events whose symbol was not listed at that time.
    If a symbol was listed on several boards, the first in sort order is used.
    """
    events = materialize(events)
    symbol_dates = (
        events.select(*SYMBOL_DATE_KEY)
        .distinct()
        .withColumn("year", F.year("trade_date"))
    )
    max_trade_date = events.select(F.max("trade_date")).scalar()
    # Add the year to the join key so each date is compared with only the few versions near it.
    versions = (
        history.withColumn("first_day", utc_date("valid_from"))
        .withColumn(
            "last_day", F.coalesce(F.date_sub(utc_date("valid_to"), 1), max_trade_date)
        )
        .filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(year(first_day), year(last_day))) as year")
    )
    active_versions = symbol_dates.join(versions, ["symbol", "year"]).filter(
        "trade_date between first_day and last_day"
    )
    enriched = events.join(
        first_per_key(active_versions, SYMBOL_DATE_KEY, ["board"]), SYMBOL_DATE_KEY
    )
    return enriched.select(*events.columns, "board", "name", "industry")


def latest_industries(history: DataFrame) -> DataFrame:
    """Return the `industry` from each symbol's latest version, including delisted symbols."""
    order = [F.desc("valid_from"), F.desc("version_no"), "board"]
    return first_per_key(history, ["symbol"], order).select("symbol", "industry")
