"""Measure how concentrated each symbol's net buying is among its top brokers.

Exploding every broker into every window would multiply the row count tenfold. Instead, each task
builds a day-by-broker matrix for a symbol and computes window totals from cumulative sums.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.schemas import SYMBOL_DATE_KEY

_SHARD_RESULT_SCHEMA = (
    "symbol string, trade_date date, window_days int, n_brokers bigint, volume bigint, "
    "bought array<bigint>, sold array<bigint>"
)

# Maximum matrix size (brokers times days). Above it, brokers are hash-partitioned into shards.
MAX_CELLS = 4_000_000


def broker_concentration(
    trades: DataFrame,
    windows: Sequence[int] = (1, 5, 20),
    n: int = 15,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Compute the top `n` net buyers' shares minus the top `n` net sellers', divided by volume.

    Returns one row per symbol, trading day and window for which the symbol has enough history.
    """
    n_cells = F.approx_count_distinct("broker") * F.approx_count_distinct("trade_date")
    n_shards = max(1, math.ceil(trades.select(n_cells).first()[0] / max_cells))
    daily = (
        trades.groupBy(*SYMBOL_DATE_KEY, "broker")
        .agg(F.expr("sum(buy - sell) as net"), F.expr("sum(buy) as buy"))
        .selectExpr("*", "1L as active", f"pmod(hash(broker), {n_shards}) as shard")
    )
    if n_shards > 1:
        # Pad with zero rows so each shard also sees days on which none of its brokers traded.
        padding = ["'' as broker", "0L as net", "0L as buy", "0L as active"]
        shards = f"explode(sequence(0, {n_shards - 1})) as shard"
        daily = daily.unionByName(
            trades.select(*SYMBOL_DATE_KEY).distinct().selectExpr("*", *padding, shards)
        )

    def summarize(table: pa.Table) -> pa.Table:
        return _summarize_shard(table, windows, n)

    summaries = daily.groupBy("symbol", "shard").applyInArrow(
        summarize, _SHARD_RESULT_SCHEMA
    )
    if n_shards > 1:
        summaries = summaries.groupBy(*SYMBOL_DATE_KEY, "window_days").agg(
            F.expr("sum(n_brokers) as n_brokers"),
            F.expr("sum(volume) as volume"),
            F.expr(
                f"slice(sort_array(flatten(collect_list(bought)), false), 1, {n}) as bought"
            ),
            F.expr(
                f"slice(sort_array(flatten(collect_list(sold)), false), 1, {n}) as sold"
            ),
        )
    return summaries.selectExpr(
        "* except (bought, sold)",
        "aggregate(bought, 0L, (total, shares) -> total + shares) as top_bought",
        "aggregate(sold, 0L, (total, shares) -> total + shares) as top_sold",
    ).selectExpr(
        "*", "if(volume > 0, (top_bought - top_sold) / volume, null) as concentration"
    )


def _summarize_shard(table: pa.Table, windows: Sequence[int], n: int) -> pa.Table:
    days, day_indices = np.unique(table["trade_date"].to_numpy(), return_inverse=True)
    brokers = table["broker"].combine_chunks().dictionary_encode()
    prefix_sums = np.zeros((3, len(days) + 1, len(brokers.dictionary)), np.int64)
    for matrix, name in zip(prefix_sums, ("active", "buy", "net")):
        np.add.at(
            matrix,
            (day_indices + 1, brokers.indices.to_numpy()),
            table[name].to_numpy(),
        )
    prefix_sums = prefix_sums.cumsum(axis=1)

    lengths = np.repeat(windows, len(days))
    ends = np.tile(np.arange(1, len(days) + 1), len(windows))
    lengths, ends = lengths[ends >= lengths], ends[ends >= lengths]
    active, buys, nets = prefix_sums[:, ends] - prefix_sums[:, ends - lengths]
    nets.sort(axis=1)
    return pa.table(
        {
            "symbol": pa.repeat(table["symbol"][0], len(ends)),
            "trade_date": days[ends - 1],
            "window_days": lengths.astype(np.int32),
            "n_brokers": np.count_nonzero(active, axis=1),
            "volume": buys.sum(axis=1),
            "bought": _to_list_array(np.maximum(nets[:, -n:], 0)),
            "sold": _to_list_array(np.maximum(-nets[:, :n], 0)),
        }
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
