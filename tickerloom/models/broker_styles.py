"""Cluster brokers by trading style using k-means on three standardized features."""

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOARD_LOT = 1000

FEATURES = {
    "two_sided_share": "avg(int(buy > 0 and sell > 0))",
    "odd_lot_share": f"avg(int(buy % {BOARD_LOT} <> 0 or sell % {BOARD_LOT} <> 0))",
    "mean_log_size": "avg(ln(buy + sell))",
}

_MODEL_SCHEMA = pa.schema(
    {
        "cluster_no": pa.int32(),
        "trait": pa.string(),
        "mean": pa.float64(),
        "deviation": pa.float64(),
        "centre": pa.float64(),
    }
)

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def compute_broker_features(trades: DataFrame) -> DataFrame:
    """Compute each broker's features from its records with positive volume."""
    feature_cols = [F.expr(formula).alias(name) for name, formula in FEATURES.items()]
    return trades.filter("buy + sell > 0").groupBy("broker").agg(*feature_cols)


def fit(features: DataFrame, n_clusters: int = 4, n_init: int = 3) -> DataFrame:
    """Fit k-means and return the model as one row per cluster and feature.

    Each row has the feature's `mean` and standard `deviation`, and the standardized `centre`.
    K-means can converge to a poor local optimum, so the best of `n_init` runs is kept.
    """
    stat_exprs = [f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES]
    n_brokers, *feature_stats = features.selectExpr("count(*)", *stat_exprs).first()
    centroids = []
    if n_brokers:
        scaled = [
            _standardize(name, *stats) for name, stats in zip(FEATURES, feature_stats)
        ]
        vectors = features.select(array_to_vector(F.array(*scaled)).alias("features"))
        estimators = [
            KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0)
            for seed in range(n_init)
        ]
        best = min(
            (km.fit(vectors) for km in estimators), key=lambda m: m.summary.trainingCost
        )
        centroids = sorted(centroid.tolist() for centroid in best.clusterCenters())
    rows = [
        dict(zip(_MODEL_SCHEMA.names, (cluster_no, name, *stats, value)))
        for cluster_no, centroid in enumerate(centroids)
        for name, stats, value in zip(FEATURES, feature_stats, centroid)
    ]
    return features.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _MODEL_SCHEMA)
    )


def assign_clusters(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `cluster_no` of the nearest centroid in the fitted or saved `model`."""
    distances: dict[int, Column] = {}
    for row in model.collect():
        diff = _standardize(row.trait, row.mean, row.deviation) - row.centre
        distances[row.cluster_no] = diff * diff + distances.get(row.cluster_no, 0.0)
    if not distances:
        return features.withColumn("cluster_no", F.lit(None).cast("int"))
    candidates = [
        F.struct(d.alias("distance"), F.lit(k).alias("no"))
        for k, d in distances.items()
    ]
    return features.withColumn("cluster_no", F.array_min(F.array(*candidates))["no"])


def _standardize(feature: str, mean: float, stddev: float) -> Column:
    return (F.col(feature) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
