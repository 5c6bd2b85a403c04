"""Cluster news events by how their coverage is distributed over time."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylink.functions.times import HOUR
from storylink.operators.catalog import mention_lag
from storylink.scratch import materialize

SHARE_COLUMNS = ("share_1h", "share_6h", "share_24h", "share_later")
_KMEANS_RESTARTS = 3


def compute_coverage_shares(mentions: DataFrame) -> DataFrame:
    """Compute each event's share of mentions per lag bucket: <1, 1-5, 6-23 and 24+ hours."""
    hours = F.col("hours")
    lag_buckets = [hours < 1, hours.between(1, 5), hours.between(6, 23), hours >= 24]
    lags = mentions.select("event_id", mention_lag(HOUR).alias("hours")).dropna()
    shares = [
        (F.count_if(in_bucket) / F.count("*")).alias(name)
        for name, in_bucket in zip(SHARE_COLUMNS, lag_buckets)
    ]
    return lags.groupBy("event_id").agg(*shares)


def cluster_lifecycles(mentions: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Return each event's coverage profile and k-means ``cluster_no`` (lower is faster coverage).

    Most events have few mentions, so many profiles are identical. Fitting on distinct profiles
    weighted by event count optimizes the same objective with far fewer points.
    """
    event_profiles = materialize(compute_coverage_shares(mentions), "coverage-shapes")
    if event_profiles.isEmpty():
        return event_profiles.withColumn("cluster_no", F.lit(0))
    assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features")
    distinct_profiles = assembler.transform(
        materialize(event_profiles.groupBy(*SHARE_COLUMNS).count(), "distinct-shapes")
    )
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(k=n_clusters, weightCol="count", maxIter=50, tol=1e-3, solver="row")
    model = min(
        (
            kmeans.setSeed(seed).fit(distinct_profiles)
            for seed in range(_KMEANS_RESTARTS)
        ),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    mean_lag_buckets = np.array(model.clusterCenters()) @ np.arange(len(SHARE_COLUMNS))
    cluster_ranks = F.lit(mean_lag_buckets.argsort().argsort().tolist())
    clustered = model.transform(assembler.transform(event_profiles))
    return clustered.select(
        *event_profiles.columns, cluster_ranks[F.col("prediction")].alias("cluster_no")
    )
