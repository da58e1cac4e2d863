"""Parse HTML pages into nested arrays of tables, rows and cells.

Each page remains a single Spark row, so tables, headers and labels can be selected with array
functions and no shuffle, and refetched pages can be deduplicated before their rows are exploded.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once
from tickerloom.sources.documents import decode_and_parse
from tickerloom.sources.html_grid import PageTooLargeError, read_tables

_ROW = pa.struct(
    {"row_idx": pa.int32(), "is_header": pa.bool_(), "cells": pa.list_(pa.string())}
)
_TABLE = pa.struct(
    {"table_idx": pa.int32(), "n_cols": pa.int32(), "rows": pa.list_(_ROW)}
)
_TABLES = pa.list_(_TABLE)


def parse_listing_pages(pages: DataFrame, expand_spans: bool = True) -> DataFrame:
    """Parse the tables in listing pages, which are encoded in CP950 (Microsoft's Big5 variant)."""
    return with_tables(_with_listing_content(pages), expand_spans)


def parse_market_pages(pages: DataFrame) -> DataFrame:
    """Parse the tables in market summaries. Revenue and dividend pages are Big5, others UTF-8."""
    return with_tables(_with_market_content(pages))


def parse_statement_pages(pages: DataFrame) -> DataFrame:
    """Parse the tables in company statement pages."""
    return with_tables(_with_statement_content(pages))


def parse_archive(
    listing: DataFrame, market: DataFrame, statements: DataFrame
) -> DataFrame:
    """Union all three page types, tagged with a `source` column, and parse their tables."""
    columns = ["page_id", "content", "charset"]
    return with_tables(
        _with_listing_content(listing)
        .selectExpr("'listing' as source", *columns)
        .unionByName(
            _with_market_content(market).selectExpr("'market' as source", *columns)
        )
        .unionByName(
            _with_statement_content(statements).selectExpr(
                "'statement' as source", *columns
            )
        )
    )


def with_tables(pages: DataFrame, expand_spans: bool = True) -> DataFrame:
    """Add `tables`, parsed from the bytes in `content` using the encoding in `charset`.

    Each table has `table_idx`, `n_cols` and `rows`; each row has `row_idx`, `is_header` and `cells`.
    `tables` is null for a null or undecodable page, and contains a single null element for a page
    with too many cells to fit in a Spark row.
    """

    def parse_page(page: str) -> list[tuple | None]:
        try:
            return read_tables(page, expand_spans)
        except PageTooLargeError:
            return [None]

    tables = decode_and_parse(parse_page, _TABLES, F.col("content"), F.col("charset"))
    return pages.withColumn("tables", evaluate_once(tables)).drop("charset")


def with_rows(parsed_pages: DataFrame, rows: Column) -> DataFrame:
    """Replace each parsed page's `tables` with the array that the `rows` expression extracts.

    Pages that yield no rows get a rejection `reason`, and only those pages keep their `content`.
    """
    reason = """case when content is null then 'null_page'
                     when tables is null then 'undecodable'
                     when size(tables) = 0 then 'no_tables'
                     when tables[0] is null then 'too_large'
                     when rows is null or size(rows) = 0 then 'no_rows' end"""
    return (
        parsed_pages.withColumn("rows", evaluate_once(rows))
        .withColumn("reason", F.expr(reason))
        .withColumn("content", F.expr("if(reason is null, null, content)"))
        .drop("tables")
    )


def flatten_table_rows() -> Column:
    """Flatten the rows of all tables in a parsed page into one array, for use with `with_rows`."""
    return F.expr("""flatten(transform(tables, t -> transform(t.rows, r -> struct(
               t.table_idx, r.row_idx, t.n_cols, r.is_header, r.cells))))""")


def _with_listing_content(pages: DataFrame) -> DataFrame:
    return pages.withColumnRenamed("raw_bytes", "content").withColumn(
        "charset", F.lit("cp950")
    )


def _with_market_content(pages: DataFrame) -> DataFrame:
    charset = F.expr("if(kind in ('revenue', 'dividend'), 'big5', 'utf-8')")
    return pages.withColumnRenamed("raw_bytes", "content").withColumn(
        "charset", charset
    )


def _with_statement_content(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "* except (html)", "binary(html) as content", "'utf-8' as charset"
    )
