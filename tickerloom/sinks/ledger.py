"""Track processed documents so that incremental runs do not parse them again."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tickerloom.operators.joins import skew_lookup_join, anti_join_stored
from tickerloom.settings import MAX_LIVE_BATCHES
from tickerloom.sinks.table import Table
from tickerloom.workspace import materialize


def process_new_documents(
    documents_df: DataFrame,
    key_columns: Sequence[str],
    ledger_path: str,
    handler: Callable[[DataFrame], object],
) -> None:
    """Call `handler` on documents whose keys are not in the ledger, then record those keys.

    Keys are recorded last, giving at-least-once processing, so `handler` must be idempotent.
    It is always called on the first run, and afterwards only when there are new documents.
    """
    spark = documents_df.sparkSession
    new_keys_df = documents_df.select(*key_columns)
    ledger_table = Table(
        spark, ledger_path, new_keys_df.schema, compact_after=MAX_LIVE_BATCHES.of(spark)
    )
    if ledger_table.exists():
        new_keys_df = materialize(
            anti_join_stored(new_keys_df, ledger_table.read(), key_columns)
        )
        if new_keys_df.isEmpty():
            return
        documents_df = skew_lookup_join(
            documents_df, new_keys_df, key_columns, "left_semi"
        )
    handler(documents_df)
    ledger_table.append(new_keys_df)
