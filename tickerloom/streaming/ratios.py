"""Update company financial ratios incrementally as statement pages arrive."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.ratios import ratio_columns
from tickerloom.operators import statements
from tickerloom.operators.joins import prefilter_by_keys
from tickerloom.operators.statements import ITEM_LABELS, SEASON_KEY
from tickerloom.schemas import STATEMENT_PAGES_SCHEMA
from tickerloom.sinks.quarantine import quarantine_invalid_rows
from tickerloom.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    for_each_feed_batch,
    stream_table,
)
from tickerloom.workspace import cached

_RATIO_NAMES = ("return_on_equity", "debt_ratio", "net_worth_per_share")


def track_statement_ratios(
    spark: SparkSession, pages: str, output: str, pace: TriggerConfig = CATCH_UP
) -> DataFrame:
    """Maintain three ratios per company and season, allowing out-of-order pages and restatements.

    Each stored row also holds the figures and versions of its current balance sheet and income
    statement pages. Merging a batch keeps the latest version of each, so it is idempotent.
    """

    def parse_pages(pages_df: DataFrame) -> DataFrame:
        return statements.read_statements(
            pages_df.filter(pages_df["kind"].isin(*ITEM_LABELS))
        )

    empty_pages_df = spark.createDataFrame([], STATEMENT_PAGES_SCHEMA)
    schema = _with_ratios(
        statements.extract_season_figures(parse_pages(empty_pages_df))
    ).schema
    table = stream_table(spark, output, schema, key=SEASON_KEY)

    def merge_batch(batch_df: DataFrame) -> None:
        with cached(parse_pages(batch_df)) as parsed_df:
            quarantine_invalid_rows(parsed_df, output, "page_id", "statement")
            figures_df = statements.extract_season_figures(
                parsed_df.filter("reason is null")
            )
            if table.exists():
                existing_df = prefilter_by_keys(figures_df, table.read(), SEASON_KEY)
                affected_df = existing_df.join(
                    figures_df, list(SEASON_KEY), "left_semi"
                )
                figures_df = figures_df.unionByName(affected_df.drop(*_RATIO_NAMES))
            table.upsert(
                _with_ratios(statements.get_latest_figures(figures_df, SEASON_KEY))
            )

    for_each_feed_batch(spark, pages, "statement_pages", merge_batch, output, pace)
    page_id_exprs = [
        "balance.page_id as balance_page_id",
        "income.page_id as income_page_id",
    ]
    return table.read().selectExpr(*SEASON_KEY, *page_id_exprs, *_RATIO_NAMES)


def _with_ratios(figures_df: DataFrame) -> DataFrame:
    line_items_df = figures_df.select("*", *statements.line_item_columns())
    return line_items_df.select(*figures_df.columns, *ratio_columns(*_RATIO_NAMES))
