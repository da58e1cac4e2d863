"""Incremental screening from a small per-symbol state, so a new day needs no full-history sort.

The moving averages and the dip check use only the latest bars, which the state buffers in order
in `recent`. The slope uses every bar, but a close evicted from `recent` has a weight of the form
b - (short + n_bars) * a, where a and b depend only on its bar number. Two exact running sums
summarize all evicted closes:

    level    the sum of ticks * a, where a is the number of short averages that include the close
    moment   the sum of ticks * b, where b is twice the sum of those averages' bar numbers

A late-arriving or corrected bar is sorted into the buffer like any other. Only a bar that precedes
the buffer renumbers the bars in the running sums, which forces a rebuild from the symbol's history.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import TICKS_PER_UNIT
from tickerloom.operators import screen
from tickerloom.operators.joins import skew_lookup_join
from tickerloom.operators.screen import BAR_ORDER, DIP_LOOKBACK, STANDARD_RULE, Rule
from tickerloom.schemas import PRICE_TYPE, PRICE_COLUMNS
from tickerloom.workspace import materialize

_BAR_STRUCT_SQL = f"struct({', '.join(BAR_ORDER)})"
_SUM_TYPE = "decimal(38,0)"
_PRICE_FIELDS = ", ".join(f"{name} {PRICE_TYPE}" for name in PRICE_COLUMNS)

STATE_SCHEMA = (
    f"symbol string, n_bars bigint, level {_SUM_TYPE}, moment {_SUM_TYPE}, "
    f"recent array<struct<trade_date date, {_PRICE_FIELDS}>>, outcome string"
)


def state_buffer_size(rule: Rule) -> int:
    """Return the maximum number of recent bars that a state buffers."""
    return max(rule.long, rule.short + DIP_LOOKBACK - 1)


def build_states(bars: DataFrame, rule: Rule = STANDARD_RULE) -> DataFrame:
    """Build the state of each symbol in `bars` from scratch, with `outcome` set to 'rebuilt'."""
    is_recent = f"n_rows - bar_no < {state_buffer_size(rule)}"
    running_sums = (
        F.expr(f"sum(if({is_recent}, 0, {term})) as {name}")
        for name, term in _running_sum_terms("ticks", "bigint(bar_no)", rule).items()
    )
    recent_bars = F.expr(
        f"sort_array(collect_list({_BAR_STRUCT_SQL}) filter (where {is_recent})) as recent"
    )
    return (
        screen.add_bar_numbers(bars, rule)
        .groupBy("symbol")
        .agg(
            F.expr("count(*) as n_bars"),
            *running_sums,
            recent_bars,
            F.expr("'rebuilt' as outcome"),
        )
    )


def update_states(
    states: DataFrame,
    changes: DataFrame,
    load_histories: Callable[[DataFrame], DataFrame],
    rule: Rule = STANDARD_RULE,
) -> DataFrame:
    """Update `states` with `changes`, which are new bars or revisions flagged by `is_revision`.

    `outcome` is 'kept', 'extended' or 'rebuilt'. A symbol is rebuilt using `load_histories` if it
    has a revision, more new bars than the buffer holds, or, once bars have been evicted, a new bar
    dated on or before the oldest buffered one.
    """
    buffer_size = state_buffer_size(rule)
    change_summary = changes.groupBy("symbol").agg(
        F.expr(f"any(is_revision) or count(*) > {buffer_size} as is_upheaval"),
        F.expr("min(trade_date) as earliest"),
    )
    precedes_buffer = f"n_bars > {buffer_size} and earliest <= recent[0].trade_date"
    stale_symbols = change_summary.join(states, "symbol", "left").filter(
        f"is_upheaval or {precedes_buffer}"
    )
    stale_symbols = materialize(stale_symbols.select("symbol"))
    if stale_symbols.isEmpty():
        return extend(states, changes, rule)
    incremental_inputs = (
        skew_lookup_join(df, stale_symbols, ["symbol"], "left_anti")
        for df in (states, changes)
    )
    return extend(*incremental_inputs, rule).unionByName(
        build_states(load_histories(stale_symbols), rule)
    )


def evaluate_states(states: DataFrame, rule: Rule = STANDARD_RULE) -> DataFrame:
    """Compute the result of `screen.evaluate_latest_bars` from `states`, keeping each `outcome`."""
    return _evaluate_labeled_states(states, "outcome", rule)


def extend(
    states: DataFrame, new_bars: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Merge a small batch of new bars into each buffer and add evicted bars to the running sums."""
    buffer_size = state_buffer_size(rule)
    evicted_bars = f"slice(bars, 1, greatest(size(bars) - {buffer_size}, 0))"
    running_sums = (
        f"aggregate(transform({evicted_bars}, (bar, i) -> {term}), {name}, "
        f"(total, term) -> total + term) as {name}"
        for name, term in _running_sum_terms(
            _close_ticks_sql("bar"), "(n_summed + i + 1)", rule
        ).items()
    )
    return _append_new_bars(states, new_bars, rule).selectExpr(
        "symbol",
        "n_summed + size(bars) as n_bars",
        *running_sums,
        f"slice(bars, -least(size(bars), {buffer_size}), {buffer_size}) as recent",
        "if(n_added = 0, 'kept', 'extended') as outcome",
    )


def latest_breakouts(
    states: DataFrame, new_bars: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Compute the result of `screen.breakout_history` from each state's last bar onward.

    A symbol's `new_bars` must be few and later than the bars in its state. Each bar is evaluated
    against the state as of that bar.
    """
    cutoffs_sql = (
        "explode(sequence(greatest(size(bars) - n_added, 1), size(bars))) as cut"
    )
    as_of_states = (
        _append_new_bars(states, new_bars, rule)
        .selectExpr("*", cutoffs_sql)
        .selectExpr("*", "n_summed + cut as n_bars", "slice(bars, 1, cut) as recent")
    )
    detail_cols = "trade_date", "close_price", f"ma{rule.short}", f"ma{rule.long}"
    breakouts = _evaluate_labeled_states(as_of_states, "cut", rule).filter("passes")
    return breakouts.selectExpr("symbol", "int(n_bars) as bar_no", *detail_cols)


def _evaluate_labeled_states(
    states: DataFrame, label_col: str, rule: Rule
) -> DataFrame:
    """Evaluate the screen on `states`, which has one row per symbol and value of `label_col`."""
    numbered_bars = states.selectExpr(
        "symbol",
        label_col,
        "n_bars as n_rows",
        f"moment - ({rule.short} + n_bars) * level as earlier_trend",
        "posexplode(reverse(recent)) as (age, bar)",
    ).selectExpr(
        "*", "bar.*", "n_rows - age as bar_no", f"{_close_ticks_sql('bar')} as ticks"
    )
    return screen.evaluate_histories(
        numbered_bars, ["symbol", label_col], rule, earlier_trend="max(earlier_trend)"
    )


def _append_new_bars(states: DataFrame, new_bars: DataFrame, rule: Rule) -> DataFrame:
    """Return each symbol's sums over its first `n_summed` bars, and all later `bars` in order."""
    new_bars_by_symbol = new_bars.groupBy("symbol").agg(
        F.expr(f"collect_list({_BAR_STRUCT_SQL}) as added")
    )
    return states.join(new_bars_by_symbol, "symbol", "full").selectExpr(
        "symbol",
        "zeroifnull(level) as level",
        "zeroifnull(moment) as moment",
        f"greatest(n_bars - {state_buffer_size(rule)}, 0) as n_summed",
        "sort_array(concat(coalesce(recent, array()), coalesce(added, array()))) as bars",
        "zeroifnull(array_size(added)) as n_added",
    )


def _running_sum_terms(ticks: str, bar_no: str, rule: Rule) -> dict[str, str]:
    """Return SQL expressions for the contribution of one bar's close to each running sum."""
    level = f"cast({ticks} * least({bar_no}, {rule.short}) as {_SUM_TYPE})"
    first_plus_last_bar_no = (
        f"greatest({bar_no}, {rule.short}) + {bar_no} + {rule.short - 1}"
    )
    return {"level": level, "moment": f"{level} * ({first_plus_last_bar_no})"}


def _close_ticks_sql(bar_col: str) -> str:
    return f"cast({bar_col}.close_price * {TICKS_PER_UNIT} as decimal(18,0))"
