"""Backtests: breakout screen returns, portfolio performance and returns by financial ratio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import price_return, safe_divide
from tickerloom.operators.closes import (
    symbol_date_window,
    daily_closes,
    with_previous_close,
)
from tickerloom.operators.ordered import scan_in_order, cumulative_frame
from tickerloom.operators.screen import STANDARD_RULE, Rule, compute_indicators
from tickerloom.schemas import SYMBOL_DATE_KEY
from tickerloom.workspace import materialize

SWEEP_RULES = tuple(
    Rule(short, long) for short in (3, 5, 10, 20) for long in (21, 42, 63, 126)
)


def forward_returns(
    bars: DataFrame, rule: Rule = STANDARD_RULE, horizons: Sequence[int] = (5, 20, 60)
) -> DataFrame:
    """Compute forward returns for breakouts and all other eligible bars, by month and horizon."""
    stack_args = ", ".join(f"{h}, close_after{h}" for h in horizons)
    return (
        compute_indicators(bars, rules=[rule], horizons=horizons)
        .filter(f"bar_no >= {rule.long} and close_price > 0")
        .withColumns(
            {
                "month_start": F.trunc("trade_date", "month"),
                "is_breakout": rule.passes(),
            }
        )
        .selectExpr("*", f"stack({len(horizons)}, {stack_args}) as (horizon, later)")
        .filter("later > 0")
        .groupBy("month_start", "horizon", "is_breakout")
        .agg(
            F.expr("count(*) as n_bars"),
            F.expr("count_if(later > close_price) as n_gains"),
            F.avg(price_return("later", "close_price")).alias("mean_return"),
        )
    )


def parameter_sweep(
    bars: DataFrame, rules: Sequence[Rule] = SWEEP_RULES, horizon: int = 20
) -> DataFrame:
    """Compute signal counts and forward returns for each rule in a single pass over the bars."""
    rule_keys = [
        F.expr(f"struct({r.short} as short_len, {r.long} as long_len)") for r in rules
    ]
    triggered = F.array(
        *[F.when(rule.passes(), key) for rule, key in zip(rules, rule_keys)]
    )
    per_symbol = (
        compute_indicators(bars, rules=rules, horizons=[horizon])
        .select("*", F.inline(triggered))
        .filter("short_len is not null")
        .withColumn("gain", price_return(f"close_after{horizon}", "close_price"))
        .groupBy("short_len", "long_len", "symbol")
        .agg(
            F.expr("count(*) as n_signals"),
            F.expr("count(gain) as n_scored"),
            F.expr("sum(gain) as gain"),
        )
    )
    all_rules = bars.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*rule_keys))
    )
    return (
        per_symbol.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("short_len", "long_len")
        .agg(
            F.expr("coalesce(sum(n_signals), 0) as n_signals"),
            F.expr("count(symbol) as n_symbols"),
            F.expr("coalesce(sum(n_scored), 0) as n_scored"),
            F.expr("try_divide(sum(gain), sum(n_scored)) as mean_return"),
        )
    )


def holding_periods(bars: DataFrame, rule: Rule = STANDARD_RULE) -> DataFrame:
    """Return holding periods from a breakout until the short moving average is below the long one.

    Exit signals split a symbol's history into segments. Each segment has at most one holding
    period, from its first breakout to its exit signal, so no state is carried between bars.
    """
    indicators = compute_indicators(
        bars, rules=[rule], totals={"n_below": rule.is_below().cast("int")}
    )
    bar_struct = "struct(bar_no, trade_date, close_price)"
    return (
        indicators.withColumns({"opens": rule.passes(), "closes": rule.is_below()})
        .filter("opens or closes")
        .groupBy("symbol", F.expr("n_below - int(closes) as stretch"))
        .agg(
            F.expr(f"min({bar_struct}) filter (where opens) as entry"),
            F.expr(f"min({bar_struct}) filter (where closes) as exit"),
        )
        .filter("entry is not null")
        .selectExpr(
            "symbol",
            "entry.bar_no as entry_bar",
            "entry.trade_date as entry_date",
            "entry.close_price as entry_close",
            "exit.bar_no as exit_bar",
            "exit.trade_date as exit_date",
            "exit.close_price as exit_close",
        )
        .withColumn("gain", price_return("exit_close", "entry_close"))
    )


def portfolio(bars: DataFrame, rule: Rule = STANDARD_RULE) -> DataFrame:
    """Compute the daily value of an equal-weighted portfolio of open signals and of the market.

    A symbol is held from the day after its entry through the day of its exit. Entries and exits are
    unioned with the closes and tracked with a running sum, which avoids a range join. Costs,
    dividends and splits are ignored.
    """
    position_changes = (
        holding_periods(bars, rule)
        .selectExpr(
            "*", "stack(2, entry_date + 1, 1, exit_date + 1, -1) as (trade_date, step)"
        )
        .filter("trade_date is not null")
        .groupBy(*SYMBOL_DATE_KEY)
        .agg(F.expr("sum(step) as step"))
    )
    growth = safe_divide("close_price", "previous_close")
    # The unpartitioned window is safe because there is only one row per date.
    cumulative_window = cumulative_frame(Window.orderBy("trade_date"))
    value_cols = {
        "portfolio_value": F.product("portfolio_growth").over(cumulative_window),
        "market_value": F.product("market_growth").over(cumulative_window),
    }
    peak = F.max("portfolio_value").over(cumulative_window)
    return (
        with_previous_close(daily_closes(bars))
        .unionByName(position_changes, allowMissingColumns=True)
        .withColumns(
            {"growth": growth, "is_held": F.sum("step").over(symbol_date_window()) > 0}
        )
        .filter("close_price is not null")
        .groupBy("trade_date")
        .agg(
            F.expr("count(growth) filter (where is_held) as n_held"),
            F.expr(
                "coalesce(avg(growth) filter (where is_held), 1) as portfolio_growth"
            ),
            F.expr("coalesce(avg(growth), 1) as market_growth"),
        )
        .withColumns(value_cols)
        .withColumn("share_of_peak", F.col("portfolio_value") / peak)
    )


def quintile_returns(ranks: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute returns per `rank_ratios` quintile over the twelve months from the next 1 April.

    The median is selected by row number, since Spark's built-in holds a whole group in one task.
    """
    returns = (
        daily_closes(bars)
        .groupBy(
            "symbol", F.expr("year(add_months(trade_date, -3)) - 1 as fiscal_year")
        )
        .agg(
            F.expr("min_by(close_price, trade_date) as bought"),
            F.expr("if(count(*) > 1, max_by(close_price, trade_date), null) as sold"),
        )
        .withColumn("gain", price_return("sold", "bought"))
    )
    keys = ["fiscal_year", "ratio", "quintile"]
    members = materialize(
        ranks.withColumn("quintile", F.expr("int(1 + 5 * n_below div n_companies)"))
        .join(returns, ["symbol", "fiscal_year"], "left")
        .select(*keys, "symbol", "gain")
    )
    medians = (
        scan_in_order(members.filter("gain is not null"), keys, ["gain", "symbol"])
        .filter("2L * row_no between n_rows and n_rows + 2")
        .groupBy(*keys)
        .agg(F.expr("avg(gain) as median_return"))
    )
    aggs = (
        "count(*) as n_members",
        "count(gain) as n_returns",
        "avg(gain) as mean_return",
    )
    return members.groupBy(*keys).agg(*map(F.expr, aggs)).join(medians, keys, "left")
