"""Moving averages and the breakout screen.

Windows count stored bars, not days, so zero-valued bars and duplicate dates are included.
Comparisons use exact tick sums instead of floating-point means, so a flat series compares equal.

For a moving average of length n, the screen conditions read three columns:

    sum<n>     rolling sum of the last n closes, in ticks; null until there are n bars
    lowest<n>  minimum of the last five rolling sums
    trend<n>   numerator of the least-squares slope: over all bars so far, the total of sum<n>
               weighted by twice the bar's offset from the midpoint
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numbers import TICKS_PER_UNIT
from tickerloom.operators.candles import direction
from tickerloom.operators.ordered import scan_in_order, cumulative_frame
from tickerloom.schemas import PRICE_COLUMNS

# A corrected date has two bars, so prices break the tie to keep the order deterministic.
BAR_ORDER = ("trade_date", *PRICE_COLUMNS)

# Number of recent short moving averages to check for a dip.
DIP_LOOKBACK = 5

_WIDE = "decimal(38,0)"

# Totals that could overflow 64 bits are split into a quotient and a remainder by this divisor.
# Summing the two parts is several times faster than a running sum of decimals.
_CARRY = 2**31


@dataclass(frozen=True)
class Rule:
    """The three screen conditions for a pair of moving average lengths."""

    short: int = 5
    long: int = 63

    def __post_init__(self) -> None:
        if not 0 < self.short < self.long:
            raise ValueError(f"need 0 < short < long, got {self.short} and {self.long}")

    def is_above(self) -> Column:
        """Check whether the short average is above the long average."""
        return _null_safe_condition(
            f"sum{self.short} * {self.long} > sum{self.long} * {self.short}"
        )

    def has_dip(self) -> Column:
        """Check whether a recent short average is below the long average.

        The comparison uses the current bar's long average, not the one on the day of the dip.
        """
        return _null_safe_condition(
            f"lowest{self.short} * {self.long} < sum{self.long} * {self.short}"
        )

    def is_rising(self) -> Column:
        """Check whether the short average has a positive slope over the full history so far."""
        return _null_safe_condition(f"trend{self.short} > 0")

    def is_below(self) -> Column:
        """Check whether the short average is below the long average, which ends a breakout."""
        return _null_safe_condition(
            f"sum{self.short} * {self.long} < sum{self.long} * {self.short}"
        )

    def passes(self) -> Column:
        """Check all three conditions. Insufficient history yields false, never null."""
        return self.is_above() & self.has_dip() & self.is_rising()

    def slope(self) -> Column:
        """Return the least-squares slope of all short averages so far against the bar number."""
        n = self.short
        n_points = f"double(bar_no - {self.short - 1})"
        denominator = (
            f"{n * TICKS_PER_UNIT} * {n_points} * ({n_points} * {n_points} - 1)"
        )
        return F.expr(f"if(bar_no > {n}, 6 * double(trend{n}) / ({denominator}), null)")

    def averages(self) -> list[Column]:
        """Return the short and long moving average columns."""
        return [average(self.short), average(self.long)]


STANDARD_RULE = Rule()


def _null_safe_condition(condition: str) -> Column:
    return F.expr(f"coalesce({condition}, false)")


def average(length: int) -> Column:
    """Return `ma<length>`, the mean of the last `length` closes, or null if there are fewer."""
    return F.expr(f"double(sum{length}) / {length * TICKS_PER_UNIT} as ma{length}")


def compute_indicators(
    bars: DataFrame,
    *,
    rules: Sequence[Rule] = (),
    lengths: Sequence[int] = (),
    horizons: Sequence[int] = (),
    trailing: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a per-symbol `bar_no` and indicator columns to every bar in a single pass.

    `rules` adds the columns their conditions need, `lengths` adds those `average` needs, and
    `horizons` adds `close_after<h>` and `date_after<h>` from the bar h rows ahead. Each entry in
    `trailing` gets a rolling sum per length, named `<name><length>`, and each entry in `totals`
    gets a cumulative sum. Unused columns are never computed.
    """
    short_lengths = sorted({rule.short for rule in rules})
    lengths = sorted({*lengths, *short_lengths, *(rule.long for rule in rules)})
    lookback = max(lengths, default=0) + DIP_LOOKBACK
    max_bar_count, ticks = _profile_bars(bars, lookback)
    sum_inputs = {"sum": ticks, **(trailing or {})}
    rolling_specs = [(name, n) for name in sum_inputs for n in lengths]

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        # Subtract cumulative sums: unlike a sliding sum, the cost is independent of window length.
        df = df.withColumns(
            {
                f"_{name}": F.sum(value).over(cumulative_frame(window))
                for name, value in sum_inputs.items()
            }
        )
        df = df.withColumns(
            {
                f"{name}{n}": F.lag(f"_{name}", n, 0).over(window)
                for name, n in rolling_specs
            }
            | {
                f"close_after{h}": F.lead("close_price", h).over(window)
                for h in horizons
            }
            | {f"date_after{h}": F.lead("trade_date", h).over(window) for h in horizons}
        )
        df = df.withColumns(
            {
                f"{name}{n}": F.expr(f"if(bar_no >= {n}, _{name} - {name}{n}, null)")
                for name, n in rolling_specs
            }
        )
        dip_window = window.rowsBetween(1 - DIP_LOOKBACK, 0)
        rolling_mins = {
            f"lowest{n}": F.min(f"sum{n}").over(dip_window) for n in short_lengths
        }
        return df.drop(*[f"_{name}" for name in sum_inputs]).withColumns(rolling_mins)

    running_totals = dict(totals or {})
    trend_columns = {}
    for n in short_lengths:
        running_totals[f"_level{n}"] = F.expr(f"sum{n}")
        running_totals[f"_carries{n}"] = F.expr(f"(bar_no * sum{n}) div {_CARRY}")
        running_totals[f"_rests{n}"] = F.expr(f"(bar_no * sum{n}) % {_CARRY}")
        weighted_sum = f"cast(_carries{n} as {_WIDE}) * {_CARRY} + _rests{n}"
        trend_columns[f"trend{n}"] = F.expr(
            f"2 * ({weighted_sum}) - cast(bar_no + {n}L as {_WIDE}) * _level{n}"
        )
    return scan_in_order(
        bars,
        ["symbol"],
        BAR_ORDER,
        number_as="bar_no",
        frames=add_window_columns,
        before=lookback,
        after=max(horizons, default=0),
        totals=running_totals,
        largest_group=max_bar_count,
    ).withColumns(trend_columns)


def _compute_last_bar_indicators(
    numbered_bars: DataFrame, keys: Sequence[str], rule: Rule, earlier_trend: str
) -> DataFrame:
    """Compute the `compute_indicators` values for each group's last bar in one aggregation."""
    short, long = rule.short, rule.long

    def trailing_sum_sql(length: int, offset: int = 0) -> str:
        in_window = f"n_rows - bar_no between {offset} and {offset + length - 1}"
        return f"sum(if({in_window} and n_rows >= {offset + length}, ticks, null))"

    # Each close contributes to the short sums from `first_bar` to `last_bar`, so its weight is
    # the sum of their weights.
    first_bar = f"greatest(bar_no, {short})"
    last_bar = f"least(bar_no + {short - 1}L, n_rows)"
    weight = f"({last_bar} - {first_bar} + 1) * ({last_bar} + {first_bar} - {short} - n_rows)"
    recent_sums = ", ".join(
        trailing_sum_sql(short, offset) for offset in range(DIP_LOOKBACK)
    )
    return numbered_bars.groupBy(*keys).agg(
        F.expr("max(n_rows) as bar_no"),
        F.expr("max(trade_date) as trade_date"),
        F.expr("max(if(bar_no = n_rows, close_price, null)) as close_price"),
        F.expr(f"{trailing_sum_sql(short)} as sum{short}"),
        F.expr(f"{trailing_sum_sql(long)} as sum{long}"),
        F.expr(f"least({recent_sums}) as lowest{short}"),
        F.expr(
            f"sum(cast(ticks * {weight} as {_WIDE})) + {earlier_trend} as trend{short}"
        ),
    )


def add_bar_numbers(bars: DataFrame, rule: Rule) -> DataFrame:
    """Add the per-symbol row number `bar_no` and row count `n_rows`, and the close in `ticks`."""
    max_bar_count, ticks = _profile_bars(bars, rule.long + DIP_LOOKBACK)
    return scan_in_order(
        bars, ["symbol"], BAR_ORDER, number_as="bar_no", largest_group=max_bar_count
    ).withColumn("ticks", ticks)


def _profile_bars(bars: DataFrame, lookback: int) -> tuple[int, Column]:
    """Return the maximum bar count per symbol and a column with the close in ticks.

    Ticks use the cheapest type that cannot overflow. 64-bit integers halve the cost of the
    window functions and are sufficient unless prices are extreme.
    """
    max_bar_count, sum_upper_bound = (
        bars.groupBy("symbol")
        .agg(F.expr("count(*) as n"), F.expr("max(abs(close_price)) as peak"))
        .selectExpr("coalesce(max(n), 0)", "coalesce(max(double(peak) * n), 0)")
        .first()
    )
    tick_type = (
        "bigint"
        if sum_upper_bound * TICKS_PER_UNIT * lookback < 2**61
        else "decimal(18,0)"
    )
    return max_bar_count, F.expr(f"cast(close_price * {TICKS_PER_UNIT} as {tick_type})")


def moving_averages(bars: DataFrame, lengths: Sequence[int] = (5, 63)) -> DataFrame:
    """Return every bar with the moving averages of its closing price."""
    return compute_indicators(bars, lengths=lengths).select(
        "symbol", "bar_no", "trade_date", "close_price", *map(average, lengths)
    )


def candle_series(bars: DataFrame, lengths: Sequence[int] = (5, 20, 60)) -> DataFrame:
    """Return candlestick chart data: each bar with its direction and moving averages."""
    return compute_indicators(bars, lengths=lengths).select(
        "symbol",
        "bar_no",
        "trade_date",
        *PRICE_COLUMNS,
        "volume",
        *map(average, lengths),
        direction(),
    )


def breakout_history(bars: DataFrame, rule: Rule = STANDARD_RULE) -> DataFrame:
    """Return every bar that passes the screen, using only the history up to that bar."""
    return (
        compute_indicators(bars, rules=[rule])
        .filter(rule.passes())
        .select("symbol", "bar_no", "trade_date", "close_price", *rule.averages())
    )


def first_breakout_per_run(breakouts: DataFrame) -> DataFrame:
    """Return the `breakout_history` rows whose previous bar is not a breakout."""
    value_columns = [
        name for name in breakouts.columns if name not in ("symbol", "bar_no")
    ]
    # Emit each breakout for its own bar and as an exclusion marker for the next bar. This avoids
    # a window partitioned by symbol.
    return (
        breakouts.selectExpr("*", "explode(array(0, 1)) as ahead")
        .groupBy("symbol", F.expr("bar_no + ahead as bar_no"))
        .agg(
            F.expr("max(ahead) as vetoed"),
            *[F.max(name).alias(name) for name in value_columns],
        )
        .filter("vetoed = 0")
        .drop("vetoed")
    )


def evaluate_latest_bars(bars: DataFrame, rule: Rule = STANDARD_RULE) -> DataFrame:
    """Return each symbol's latest bar, even if stale, with averages, slope and screen results."""
    return evaluate_histories(add_bar_numbers(bars, rule), ["symbol"], rule)


def evaluate_histories(
    numbered_bars: DataFrame, keys: Sequence[str], rule: Rule, earlier_trend: str = "0"
) -> DataFrame:
    """Evaluate the screen on the last bar of each history in the output of `add_bar_numbers`.

    Older bars can be omitted if the aggregate expression `earlier_trend` supplies their
    contribution to the trend.
    """
    return _compute_last_bar_indicators(
        numbered_bars, keys, rule, earlier_trend
    ).select(
        *keys,
        F.expr("bar_no as n_bars"),
        "trade_date",
        "close_price",
        *rule.averages(),
        rule.slope().alias("slope"),
        rule.is_above().alias("is_above"),
        rule.is_rising().alias("is_rising"),
        rule.has_dip().alias("has_dip"),
        rule.passes().alias("passes"),
    )


def hits(symbols: DataFrame) -> DataFrame:
    """Filter the output of `evaluate_latest_bars` to the symbols that pass the screen."""
    return symbols.filter("passes").drop(
        "n_bars", "is_above", "is_rising", "has_dip", "passes"
    )
