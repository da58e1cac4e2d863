"""Which breakouts hold: a logistic model of the close being higher some bars later.

The model is a small table of weights, so scoring is a plain column expression.
"""

import datetime

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.ordered import cumulative_frame
from tickerloom.operators.screen import STANDARD_RULE, compute_indicators

HORIZON = 20
INTERCEPT = "intercept"


def _clipped_ma_gap_sql(short: int, long: int) -> str:
    """How far one average is above another, limited so that a split or zero bar cannot dominate."""
    relative = (
        f"try_divide(double(sum{short}) * {long}, double(sum{long}) * {short}) - 1"
    )
    return f"least(greatest(coalesce({relative}, 0), -0.25), 0.25)"


# Every feature looks only at the breakout's bar and earlier ones.
FEATURES = {
    "day_volume": "log_volume - all_log_volume / bar_no",
    "week_volume": "recent_log_volume5 / 5 - all_log_volume / bar_no",
    "month_volume": "recent_log_volume20 / 20 - all_log_volume / bar_no",
    "week_against_quarter_volume": "recent_log_volume5 / 5 - recent_log_volume63 / 63",
    "week_against_month_price": _clipped_ma_gap_sql(5, 20),
    "week_against_quarter_price": _clipped_ma_gap_sql(5, 63),
}


def build_examples(bars: DataFrame) -> DataFrame:
    """Every breakout with its features. `gained` and `decided_on` are null until they are known."""
    log_volume = F.col("log_volume")
    measured = compute_indicators(
        bars.withColumn("log_volume", F.expr("log1p(greatest(volume, 0))")),
        rules=[STANDARD_RULE],
        lengths=[20],
        horizons=[HORIZON],
        trailing={"recent_log_volume": log_volume},
        totals={"all_log_volume": log_volume},
    )
    later = f"close_after{HORIZON}"
    return measured.filter(STANDARD_RULE.passes()).selectExpr(
        "symbol",
        "bar_no",
        "trade_date",
        f"if(close_price > 0 and {later} > 0, {later} > close_price, null) as gained",
        f"date_after{HORIZON} as decided_on",
        *[f"{formula} as {name}" for name, formula in FEATURES.items()],
    )


def fit(breakouts: DataFrame, cutoff: datetime.date) -> DataFrame:
    """A `weight` per `feature`, learned from the breakouts that were decided before `cutoff`.

    Without both outcomes to learn from, all weights are 0 and every probability is one half.
    """
    training = breakouts.filter(F.col("decided_on") < cutoff).filter(
        "gained is not null"
    )
    weights = [0.0] * (len(FEATURES) + 1)
    if training.selectExpr("any(gained) and not every(gained)").first()[0]:
        labelled = training.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.expr("double(gained) as label"),
        )
        model = LogisticRegression(regParam=0.05, maxIter=50, tol=1e-5).fit(labelled)
        weights = [*model.coefficients.toArray().tolist(), model.intercept]
    table = pa.table({"feature": [*FEATURES, INTERCEPT], "weight": weights})
    return breakouts.sparkSession.createDataFrame(table)


def score(breakouts: DataFrame, model: DataFrame) -> DataFrame:
    """The breakouts with the `probability` that the fitted or saved `model` gives them."""
    weights = dict(model.select("feature", "weight").collect())
    logit = F.lit(weights.pop(INTERCEPT))
    for feature, weight in sorted(weights.items()):
        logit += F.col(feature) * weight
    probability = (1 / (1 + F.exp(-logit))).alias("probability")
    return breakouts.select("symbol", "bar_no", "trade_date", "gained", probability)


def evaluate_predictions(scored: DataFrame, n_bins: int = 10_000) -> DataFrame:
    """One row: the share of gains, the Brier score and the area under the ROC curve.

    The curve is drawn through `n_bins` steps of probability, which bounds its window.
    """
    bins = scored.groupBy(F.expr(f"floor(probability * {n_bins}) as step")).agg(
        F.expr("count_if(gained) as gains"),
        F.expr("count_if(not gained) as losses"),
        F.expr("sum(pow(probability - int(gained), 2)) as squared_error"),
    )
    beaten = (
        F.sum("losses").over(cumulative_frame(Window.orderBy("step")))
        - F.col("losses") / 2
    )
    return bins.withColumn("beaten", beaten).selectExpr(
        "coalesce(sum(gains + losses), 0) as n_examples",
        "sum(gains) / sum(gains + losses) as gain_rate",
        "sum(squared_error) / sum(gains + losses) as brier_score",
        "try_divide(sum(gains * beaten), double(sum(gains)) * sum(losses)) as area_under_roc",
    )
