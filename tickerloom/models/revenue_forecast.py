"""Monthly revenue forecasts from per-company trend, seasonality and level components.

All three are fitted to log revenue with grouped aggregations over the full history, using
exponentially decaying weights. A company's seasonal effect for a calendar month is shrunk towards
the market's, which is also the fallback when the company has no data for that month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.periods import calendar_month, month_index
from tickerloom.workspace import materialize

# Half-life of the observation weights, and the number of recent months used to estimate the level.
_HALF_LIFE_MONTHS = 36
_RECENT_MONTHS = 4

# Ridge penalty added to the slope's denominator; shrinks the trend of a short history towards zero.
_TREND_PENALTY = 50

# Weight of the market seasonality prior, measured in company observations.
_MARKET_WEIGHT = 0.25


def forecast_revenue(
    revenue: DataFrame, horizon: int = 3, held_out: int = 3
) -> DataFrame:
    """Forecast `horizon` months from the origin, which is `held_out` months before the latest.

    `revenue` has one row per symbol and month. Training uses only months up to and including the
    origin, and only companies with revenue at the origin (`last_revenue`) are forecast. If
    `held_out` is 0, the forecasts are for future months and `actual` is null.
    """
    month = month_index(F.col("fiscal_year"), F.col("month_no")).alias("month")
    monthly = materialize(revenue.select("symbol", month, "revenue"))
    origin = (monthly.selectExpr("max(month)").first()[0] or 0) - held_out
    monthly = monthly.selectExpr("symbol", f"month - ({origin}) as step", "revenue")

    residuals = _detrend(monthly.filter("step <= 0 and revenue > 0"))
    # Safe to collect: at most twelve rows, one per calendar month.
    mean_residual = F.expr(
        "zeroifnull(try_divide(sum(weight * residual), sum(weight)))"
    )
    market_effects = dict(residuals.groupBy("phase").agg(mean_residual).collect())
    market_sql = f"array({', '.join(f'{market_effects.get(phase, 0.0)!r}D' for phase in range(12))})"

    def seasonal_sql(phase: str) -> str:
        same_phase = f"filter(history, h -> h.phase = {phase})"
        weighted_sum = (
            f"aggregate({same_phase}, 0D, (total, h) -> total + h.weight * h.residual)"
        )
        total_weight = f"aggregate({same_phase}, {_MARKET_WEIGHT}D, (total, h) -> total + h.weight)"
        prior = f"{_MARKET_WEIGHT} * {market_sql}[{phase}]"
        return f"({weighted_sum} + {prior}) / {total_weight}"

    recent = f"filter(history, r -> r.step > -{_RECENT_MONTHS})"
    level_sql = f"""aggregate({recent}, 0D, (sum, r) -> sum + r.residual - {seasonal_sql("r.phase")})
                / greatest(size({recent}), 1)"""
    models = (
        residuals.groupBy("symbol", "intercept", "trend")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(step, phase, weight, residual))) as history"
            )
        )
        .withColumn("level", F.expr(level_sql))
    )
    forecast_sql = (
        f"exp(intercept + trend * step + level + {seasonal_sql('int(step % 12)')})"
    )
    return (
        monthly.filter("step = 0")
        .selectExpr("symbol", "revenue as last_revenue")
        .join(models, "symbol", "left")
        .selectExpr("*", f"explode(sequence(1L, {horizon})) as step")
        .join(
            monthly.filter("step > 0").toDF("symbol", "step", "actual"),
            ["symbol", "step"],
            "left",
        )
        .withColumns(calendar_month(F.col("step") + origin))
        .selectExpr(
            "symbol",
            "fiscal_year",
            "month_no",
            "last_revenue",
            "actual",
            f"coalesce({forecast_sql}, double(last_revenue)) as forecast",
        )
    )


def _detrend(history: DataFrame) -> DataFrame:
    """Fit a linear trend to each company's log revenue and add `weight`, `phase` and `residual`."""

    def weighted_sum(expr: str) -> Column:
        return F.expr(f"sum(weight * {expr})").over(Window.partitionBy("symbol"))

    def weighted_mean(expr: str) -> Column:
        return F.try_divide(weighted_sum(expr), weighted_sum("1"))

    sum_squares = weighted_sum("(step - mean_step) * (step - mean_step)")
    sum_cross_products = weighted_sum("(step - mean_step) * (log_revenue - mean_log)")
    return (
        history.selectExpr(
            "*", "ln(revenue) as log_revenue", "int(pmod(step, 12)) as phase"
        )
        .selectExpr("*", f"pow(2, step / {_HALF_LIFE_MONTHS}) as weight")
        .withColumns(
            {
                "mean_step": weighted_mean("step"),
                "mean_log": weighted_mean("log_revenue"),
            }
        )
        .withColumn("trend", sum_cross_products / (sum_squares + _TREND_PENALTY))
        .selectExpr("*", "mean_log - trend * mean_step as intercept")
        .selectExpr("*", "log_revenue - intercept - trend * step as residual")
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median relative error of the forecasts and a no-change baseline."""

    def median_error_sql(prediction_col: str) -> str:
        return f"percentile_approx(abs(double({prediction_col}) / double(actual) - 1), 0.5)"

    return (
        forecasts.filter("actual > 0")
        .selectExpr(
            "count(*) as n_forecasts",
            f"{median_error_sql('forecast')} as forecast_error",
            f"{median_error_sql('last_revenue')} as no_change_error",
        )
        .selectExpr("*", "try_divide(forecast_error, no_change_error) as error_ratio")
    )
