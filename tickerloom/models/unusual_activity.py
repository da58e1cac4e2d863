"""Detect anomalies in a broker's daily trading of a symbol: volume spikes and side reversals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.dates import date_sql
from tickerloom.models.broker_styles import BOARD_LOT
from tickerloom.operators.broker_flows import ACCOUNT_KEY, account_window
from tickerloom.operators.candles import deduplicate_daily_bars
from tickerloom.schemas import SYMBOL_DATE_KEY

# Shrink each account's variance towards a prior weighted as this many days, so that
# a few identical days do not make the next small change look like an outlier.
_PRIOR_DAYS = 5
_PRIOR_VARIANCE = 1.0


def detect_unusual_activity(
    trades: DataFrame, bars: DataFrame, threshold: float = 3.0, min_days: int = 5
) -> DataFrame:
    """Return the days a broker deviates from its baseline in a symbol, with the likely `cause`.

    The baseline uses all of the broker's earlier active days and requires at least `min_days`,
    so later data never changes a result. All scores are z-scores:

    - `size_score`: log of shares traded, with one lot added to dampen the effect of odd lots.
    - `participation_score`: log of those shares as a fraction of the day's volume.
    - `side_score`: net shares over total shares, which ranges from -1 (selling) to 1 (buying).

    A day is flagged if its size score reaches `threshold`. The cause is then 'bad_report' if the
    broker bought or sold more than the day's total volume, 'market' if its volume only rose in
    line with the market's, and 'broker' otherwise. A day of at least average size is also flagged,
    as a 'reversal', if its absolute side score reaches `threshold`.
    """
    min_date = date_sql(trades.selectExpr("min(trade_date)").first()[0])
    valid_bars = bars.filter(
        f"trade_date >= {min_date} and close_price > 0 and volume > 0"
    )
    volumes = deduplicate_daily_bars(valid_bars).select(*SYMBOL_DATE_KEY, "volume")
    history_window = account_window().rowsBetween(Window.unboundedPreceding, -1)

    def baseline(column: str) -> Column:
        aggs = {
            "n": F.count(column),
            "mean": F.avg(column),
            "variance": F.var_pop(column),
        }
        return F.struct(
            *[agg.over(history_window).alias(name) for name, agg in aggs.items()]
        )

    def z_score_sql(column: str, stats: str) -> str:
        sum_squares = f"{stats}.n * {stats}.variance + {_PRIOR_DAYS * _PRIOR_VARIANCE}"
        variance = (
            f"({sum_squares}) / ({stats}.n - 1 + {_PRIOR_DAYS}) * (1 + 1 / {stats}.n)"
        )
        return f"if({stats}.n >= {min_days}, ({column} - {stats}.mean) / sqrt({variance}), null)"

    cause_sql = f"""case when size_score < {threshold} then 'reversal'
                     when greatest(buy, sell) > volume then 'bad_report'
                     when participation_score < {threshold * 2 / 3} then 'market'
                     else 'broker' end"""
    return (
        trades.filter("buy >= 0 and sell >= 0 and buy + sell > 0")
        .groupBy(*SYMBOL_DATE_KEY, "broker")
        .agg(F.expr("sum(buy) as buy"), F.expr("sum(sell) as sell"))
        .join(volumes, SYMBOL_DATE_KEY, "left")
        .selectExpr("*", f"ln(buy + sell + {BOARD_LOT}) as size")
        .selectExpr(
            "*", "size - ln(volume) as part", "(buy - sell) / (buy + sell) as side"
        )
        .withColumns(
            {
                "sizes": baseline("size"),
                "parts": baseline("part"),
                "sides": baseline("side"),
            }
        )
        .selectExpr(
            *ACCOUNT_KEY,
            "trade_date",
            "buy",
            "sell",
            "volume",
            "sizes.n as n_earlier_days",
            f"exp(sizes.mean) - {BOARD_LOT} as usual_shares",
            f"{z_score_sql('size', 'sizes')} as size_score",
            f"{z_score_sql('part', 'parts')} as participation_score",
            f"{z_score_sql('side', 'sides')} as side_score",
        )
        .filter(
            f"size_score >= {threshold} or (size_score >= 0 and abs(side_score) >= {threshold})"
        )
        .withColumn("cause", F.expr(cause_sql))
    )
