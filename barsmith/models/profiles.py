"""Cluster tickers by their intraday trading profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, avg, col, lit, transform, zip_with

from barsmith.analytics.intraday import HALF_HOURS_PER_SESSION, sum_by_half_hour
from barsmith.operators.small import broadcast_if_small
from barsmith.storage.store import Store, Table
from barsmith.workspace import materialize

PROFILE_CENTROIDS = Table(
    "profile_centres",
    "cluster int, tickers bigint, centre array<double>",
    sort_by=("cluster",),
)


def build_trading_profiles(trades: DataFrame, min_trades: int = 50) -> DataFrame:
    """Return each ticker's `profile`: the fraction of its regular-hours trades per half hour."""
    counts = sum_by_half_hour(trades, lit(1)).withColumn(
        "trade_count", _array_sum(col("totals"))
    )
    profile = transform("totals", lambda count: count / col("trade_count"))
    return counts.filter(col("trade_count") >= min_trades).select(
        "ticker", col("trade_count").cast("bigint"), profile.alias("profile")
    )


def cluster_profiles(
    store: Store, profiles: DataFrame, num_clusters: int = 4, num_runs: int = 2
) -> DataFrame:
    """Cluster profiles with k-means, keep the lowest-cost run, and save the centroids.

    `distance` is the squared distance from a profile to its cluster's centroid.
    """
    points = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if points.select("profile").distinct().limit(2).count() < 2:
        assigned = points.withColumn("cluster", lit(0))
    else:
        kmeans = KMeans(k=num_clusters, predictionCol="cluster", maxIter=100, tol=1e-6)
        models = [kmeans.setSeed(seed).fit(points) for seed in range(num_runs)]
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    mean = array(*(avg(col("profile")[i]) for i in range(HALF_HOURS_PER_SESSION)))
    centroids = assigned.groupBy("cluster").agg(
        F.count("*").alias("tickers"), mean.alias("centre")
    )
    saved_centroids = broadcast_if_small(store.save(PROFILE_CENTROIDS, centroids))
    distance = _array_sum(zip_with("profile", "centre", lambda x, y: (x - y) ** 2))
    return assigned.join(saved_centroids, "cluster").select(
        "ticker", "trade_count", "cluster", distance.alias("distance")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
