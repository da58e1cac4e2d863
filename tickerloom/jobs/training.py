"""Jobs that train, save and apply models."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.models import (
    breakout_success,
    broker_styles,
    return_factors,
    revenue_forecast,
)
from tickerloom.operators.closes import return_series
from tickerloom.operators.summaries import REVENUE
from tickerloom.sinks.stores import read_bars, read_trades
from tickerloom.sinks.table import Table, overwrite_table
from tickerloom.sources.feeds import read_feed
from tickerloom.workspace import materialize


def train_breakout_model(
    spark: SparkSession, store: str, cutoff: datetime.date, output: str
) -> DataFrame:
    """Train and evaluate the breakout success model using a time-based split.

    Trains on breakouts whose outcome was known before `cutoff` and tests on those that occurred
    on or after it. Writes `model` and `quality` under `output`, and returns the scored test set.
    """
    breakouts_df = breakout_success.build_examples(read_bars(spark, store))
    labelled_df = materialize(breakouts_df.filter("gained is not null"))
    model_df = overwrite_table(
        breakout_success.fit(labelled_df, cutoff), f"{output}/model"
    )
    predictions_df = breakout_success.score(
        labelled_df.filter(F.col("trade_date") >= cutoff), model_df
    )
    overwrite_table(
        breakout_success.evaluate_predictions(predictions_df), f"{output}/quality"
    )
    return predictions_df


def score_open_breakouts(
    spark: SparkSession, store: str, model: str, output: str
) -> DataFrame:
    """Use a saved model to score recent breakouts whose outcome is not yet known."""
    unlabelled_df = breakout_success.build_examples(read_bars(spark, store)).filter(
        "decided_on is null"
    )
    predictions_df = breakout_success.score(unlabelled_df, Table(spark, model).read())
    return overwrite_table(predictions_df.drop("gained"), output)


def cluster_brokers(spark: SparkSession, store: str, model: str) -> DataFrame:
    """Cluster brokers into four trading styles, saving the scaling parameters and centroids."""
    features_df = materialize(
        broker_styles.compute_broker_features(read_trades(spark, store))
    )
    return broker_styles.assign_clusters(
        features_df, overwrite_table(broker_styles.fit(features_df), model)
    )


def forecast_revenue(
    spark: SparkSession, pages: str, output: str, held_out: int = 3
) -> DataFrame:
    """Forecast three months of revenue per company, holding out the latest months as a test set.

    Writes `forecasts` and their `errors`, compared with a naive no-change baseline, under `output`.
    """
    revenue_df = REVENUE.per_company(read_feed(spark, pages, "market_pages"))
    predictions_df = revenue_forecast.forecast_revenue(revenue_df, held_out=held_out)
    forecasts_df = overwrite_table(predictions_df, f"{output}/forecasts")
    overwrite_table(
        revenue_forecast.compute_forecast_errors(forecasts_df), f"{output}/errors"
    )
    return forecasts_df


def learn_return_factors(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write the top three factors of daily returns by date, and return each symbol's loadings."""
    returns_df = materialize(return_series(read_bars(spark, store)))
    factors = return_factors.fit(returns_df)
    overwrite_table(return_factors.factor_series(spark, factors), output)
    return return_factors.compute_loadings(returns_df, factors)
