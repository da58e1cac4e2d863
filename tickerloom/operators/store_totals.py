"""Control totals for validating a store migration or compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.skew import estimate_num_tasks, find_hot_keys
from tickerloom.schemas import PRICE_COLUMNS, TOTAL_TYPE

_SHARE_VOLUME_EXPRS = {
    "prices": "volume",
    "brokers": "cast(buy as decimal(20,0)) + sell",
}
_COUNT_TYPE = "decimal(38,0)"


def compute_control_totals(df: DataFrame, kind: str) -> DataFrame:
    """Compute the row count, date range and exact sums per symbol and broker ('' for prices).

    Broker records are stored by date, so a scan task sees most (symbol, broker) pairs only once
    or twice, and partial aggregates would be larger than the input. The records are therefore
    repartitioned by symbol first. Hot symbols do repeat their pairs, so they skip the repartition
    and use map-side aggregation.
    """
    if kind == "prices":
        return _aggregate_totals(df, kind)
    hot_keys = find_hot_keys(df, ["symbol"])
    regular_df, hot_df = hot_keys.separate(df) if hot_keys else (df, None)
    totals = _aggregate_totals(
        regular_df.repartition(estimate_num_tasks(df), "symbol"), kind
    )
    return totals.union(_aggregate_totals(hot_df, kind)) if hot_keys else totals


def _aggregate_totals(df: DataFrame, kind: str) -> DataFrame:
    broker_sql, price_sql, net_sql = {
        "prices": ("''", " + ".join(PRICE_COLUMNS), "null"),
        "brokers": ("broker", "price", "cast(buy as decimal(20,0)) - sell"),
    }[kind]
    return df.groupBy(
        F.lit(kind).alias("store"), "symbol", F.expr(f"{broker_sql} as broker")
    ).agg(
        F.expr("count(*) as n_rows"),
        F.expr("min(trade_date) as first_date"),
        F.expr("max(trade_date) as last_date"),
        F.expr(f"sum(cast({price_sql} as {TOTAL_TYPE})) as price_total"),
        F.expr(
            f"sum(cast({_SHARE_VOLUME_EXPRS[kind]} as {_COUNT_TYPE})) as share_total"
        ),
        F.expr(f"sum(cast({net_sql} as {_COUNT_TYPE})) as net_total"),
    )


def build_compaction_report(
    before_df: DataFrame, after_df: DataFrame, kind: str
) -> DataFrame:
    """Report each symbol's totals after compaction and its batch counts before and after.

    Both inputs must include the `batch_no` lineage column.
    """
    price_column = "close_price" if kind == "prices" else "price"
    batch_counts = before_df.groupBy("symbol").agg(
        F.expr("int(count(distinct batch_no)) as batches_before")
    )
    totals = after_df.groupBy("symbol").agg(
        F.expr("count(*) as n_rows"),
        F.expr("max(trade_date) as last_date"),
        F.expr(f"sum(cast({price_column} as {TOTAL_TYPE})) as price_total"),
        F.expr(
            f"sum(cast({_SHARE_VOLUME_EXPRS[kind]} as {_COUNT_TYPE})) as share_total"
        ),
        F.expr("int(count(distinct batch_no)) as batches_after"),
    )
    return totals.join(batch_counts, "symbol", "full").selectExpr(
        f"'{kind}' as store", "* except (batches_after)", "batches_after"
    )
