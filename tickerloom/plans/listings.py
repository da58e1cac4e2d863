"""Queries over the security listings."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import listings
from tickerloom.sources.tables import table_path
from tickerloom.workspace import new_scratch_dir


def build_symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the currently listed common shares to CSV and read the list back."""
    output_dir = new_scratch_dir(spark, "symbol-list")
    return listings.build_symbol_list(
        spark, table_path(data_dir, "listing_pages"), output_dir
    )


def symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of listings, name changes and delistings."""
    output_dir = new_scratch_dir(spark, "symbol-history")
    return listings.update_symbol_history(
        spark, table_path(data_dir, "listing_pages"), output_dir
    )
