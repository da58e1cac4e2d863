"""Resample sources to target mixture weights by entropy balancing (Hainmueller, 2012).

Document sampling rates r stay as close to 1 as possible in relative entropy, subject to each source
meeting its token target and no rate exceeding a cap:

    minimize sum(r log r - r)   subject to   sum(r * size) = target for each source, r <= cap

The solution is an exponential tilt, r = min(cap, exp(tilt * size)), where a source's tilt is the
Lagrange multiplier of its constraint. Tilts are found by Newton's method on the convex dual. Each
iteration is one aggregation over (source, size) cells, so the documents are not rescanned. Rates
are then rounded to integer copy counts. The result is deterministic across reruns.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.columns import evaluate_once
from tickerloom.llm.arrays import exclusive_scan
from tickerloom.llm.scratch import save

_TOLERANCE = 1e-6
_MAX_STEPS = 100

# Candidate offsets added to a document count before flooring it, in order of preference.
_ROUNDING_OFFSETS = [0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9]

# Salt the row-numbering window to avoid skew, since a cell may be a huge group of duplicates.
_NUM_SALT_BUCKETS = 1024


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.array(*(F.lit(float(value)) for value in cycle))[
        source_index % len(cycle)
    ]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_sampling(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    per_token: bool = False,
) -> DataFrame:
    """Return each `row` of `docs` with its `size`, `source_size`, `target`, `rate` and `copies`.

    The token budget, `share` of all tokens, is allocated to sources by `weights`, a table of
    `source` and `weight`. Each target is capped at `max_copies` times the source's size, and the
    excess is redistributed by weight. Null is treated as a regular source, and a source without a
    weight contributes no tokens. `copies` is the rate rounded down or up. Downsampling drops long
    documents first, and upsampling repeats them first. With `per_token`, entropy is measured over
    tokens rather than documents, which gives all documents of a source the same rate.

    A row with null or zero `size` uses no budget and keeps one copy. Duplicate rows are separate
    documents. `doc_id` only breaks ties among documents of the same source and size, and may be
    null. Documents are never truncated, so a source with a very long document may miss its target
    by a fraction of that document's size.
    """
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        _source_join_key(),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64("doc_id").alias("draw"),
    ).withColumn("lane", F.pmod("draw", F.lit(_NUM_SALT_BUCKETS)))
    cell_keys = ["source", "size"]
    salted_keys = ["source", "size", "lane"]
    salted_counts = save(
        sized_docs.groupBy(*salted_keys).agg(F.expr("count(*) as in_lane")), "lanes"
    )
    # The covariate that multiplies the tilt in a document's sampling rate.
    covariate = F.expr("sign(size)" if per_token else "double(size)").alias("lever")
    cells = save(
        salted_counts.groupBy(*cell_keys, covariate).agg(F.expr("sum(in_lane) as n")),
        "cells",
    )

    source_tilts = _solve_tilts(
        cells, _compute_source_targets(cells, weights, share, max_copies), max_copies
    )
    cell_rates = cells.join(source_tilts, "source").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    bucket_offset = F.sum("in_lane").over(
        Window.partitionBy(*cell_keys).orderBy("lane")
    ) - F.col("in_lane")
    quotas = (
        salted_counts.withColumn("earlier", bucket_offset)
        .join(cell_rates, cell_keys)
        .join(_round_cells(cell_rates), cell_keys)
    )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*salted_keys).orderBy("draw")
    )
    return (
        sized_docs.withColumn("place", rank_in_bucket)
        .join(quotas, salted_keys)
        .selectExpr(
            "row",
            "size",
            "source_size",
            "target",
            "rate",
            "int(floor(rate)) + int(earlier + place <= n_rounded_up) as copies",
        )
    )


def apply_sampling_plan(plan: DataFrame) -> DataFrame:
    """Return the resampled dataset, repeating each row of `plan` `copies` times."""
    return plan.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _source_join_key() -> Column:
    """Encode `source` as a non-null join key."""
    prefixed_source = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed_source, F.lit("")).alias("source")


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.expr("exp(tilt * lever)"), F.lit(float(max_copies)))


def _compute_source_targets(
    cells: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` by water-filling: min(cap, weight * common level).

    Sources are sorted by the level at which they reach their cap. Each yields a candidate level by
    capping all preceding sources and distributing the remaining tokens over itself and those that
    follow. The common level is the maximum of these candidates.
    """
    weights = weights.groupBy(_source_join_key()).agg(
        F.expr("double(sum(weight)) as weight")
    )
    sources = (
        cells.groupBy("source")
        .agg(
            F.expr("sum(n * size) as source_size"),
            F.expr("try_divide(sum(lever * n * size), sum(n * size)) as typical_lever"),
            F.expr("min(nullif(lever, 0)) as least_lever"),
        )
        .join(weights, "source", "left")
        .withColumn("weight", F.expr("greatest(weight, 0)"))
        .withColumn("cap", F.col("source_size") * max_copies)
    )
    saturation_order = Window.orderBy(
        F.expr("try_divide(cap, weight)").asc_nulls_last(), "source"
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_tokens = share * F.sum("source_size").over(all_rows) - F.zeroifnull(
        F.sum("cap").over(preceding_rows)
    )
    remaining_weight = F.sum("weight").over(all_rows) - F.zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    return sources.withColumn(
        "level", F.try_divide(remaining_tokens, remaining_weight)
    ).withColumn(
        "target",
        F.least("cap", F.col("weight") * F.zeroifnull(F.max("level").over(all_rows))),
    )


def _solve_tilts(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's `tilt` by Newton's method, bisecting if a step leaves the bracket.

    The dual's gradient is a source's expected token count minus its target. The Hessian is diagonal
    because each document has exactly one source. Steps are taken on the log of the token count,
    which has the same root and is closer to linear.
    """
    constant_cols = ["source", "source_size", "target"]
    state = targets.withColumn(
        "log_ratio", F.expr("if(target > 0, ln(target / source_size), -1000D)")
    ).selectExpr(
        *constant_cols,
        "zeroifnull((least(log_ratio, 0) - 1) / least_lever) as low",
        f"zeroifnull({math.log(max_copies) + 1}D / least_lever) as high",
        "case when target = 0 then low when target >= cap then high "
        "else log_ratio / typical_lever end as tilt",
    )
    for _ in range(_MAX_STEPS):
        source_totals = (
            cells.join(state, "source")
            .withColumn("rate", _sampling_rate(max_copies))
            .groupBy(*constant_cols, "low", "high", "tilt")
            .agg(
                F.expr("sum(rate * n * size) as tokens"),
                F.expr(
                    f"sum(if(rate < {max_copies}, rate * n * size * lever, 0)) as hessian"
                ),
            )
        )
        newton_step = source_totals.selectExpr(
            *constant_cols,
            "tilt",
            "if(tokens < target, tilt, low) as low",
            "if(tokens > target, tilt, high) as high",
            "tilt + try_divide(tokens * (ln(target) - ln(tokens)), hessian) as newton",
            f"abs(tokens - target) <= greatest({_TOLERANCE} * target, 0.01) as solved",
        )
        next_tilt = F.expr(
            "case when solved then tilt when newton > low and newton < high then newton "
            "else (low + high) / 2 end"
        )
        state = save(newton_step.withColumn("tilt", next_tilt).drop("newton"), "tilts")
        if state.filter("not solved").isEmpty():
            return state.select(*constant_cols, "tilt")
    raise ArithmeticError(f"the mix did not converge in {_MAX_STEPS} Newton steps")


def _round_cells(cell_rates: DataFrame) -> DataFrame:
    """Compute how many documents in each cell have their rate rounded up.

    A source's cells are rounded in descending size order, carrying the token deficit forward so
    that short documents compensate for the rounding error of long ones. Each source uses the
    rounding offset that ends closest to its target. The collected array is bounded: a source has at
    most one cell per size up to that of its longest document.
    """

    def score_offset(nudge: Column, index: Column) -> Column:
        final_deficit = F.aggregate(
            "cells", F.lit(0.0), partial(_remaining_token_deficit, nudge)
        )
        return F.struct(F.round(F.abs(final_deficit)), index, nudge.alias("nudge"))

    def round_cell(owed: Column, cell: Column) -> Column:
        n_rounded_up = _actual_round_up_count(F.col("nudge"), owed, cell)
        return F.struct(cell.size.alias("size"), n_rounded_up.alias("n_rounded_up"))

    deficits = exclusive_scan(
        F.col("cells"), F.lit(0.0), partial(_remaining_token_deficit, F.col("nudge"))
    )
    return (
        cell_rates.groupBy("source")
        .agg(F.expr("sort_array(collect_list(struct(size, n, rate)), false) as cells"))
        .withColumn(
            "nudge",
            evaluate_once(
                F.array_min(F.transform(F.lit(_ROUNDING_OFFSETS), score_offset)).nudge
            ),
        )
        .select("source", F.inline(F.zip_with(deficits, "cells", round_cell)))
    )


def _tokens_per_doc(cell: Column) -> Column:
    return F.greatest(cell.size, F.lit(1))


def _ideal_round_up_count(owed: Column, cell: Column) -> Column:
    """Return the fractional round-up count that meets a cell's rate plus token deficit `owed`."""
    return (cell.rate - F.floor(cell.rate)) * cell.n + owed / _tokens_per_doc(cell)


def _actual_round_up_count(nudge: Column, owed: Column, cell: Column) -> Column:
    max_count = F.when(cell.rate == F.floor(cell.rate), 0).otherwise(cell.n)
    return F.least(
        max_count,
        F.greatest(F.lit(0), F.floor(_ideal_round_up_count(owed, cell) + nudge)),
    )


def _remaining_token_deficit(nudge: Column, owed: Column, cell: Column) -> Column:
    return (
        _ideal_round_up_count(owed, cell) - _actual_round_up_count(nudge, owed, cell)
    ) * _tokens_per_doc(cell)
