"""Groups of stations whose days have the same shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.session import checkpoint_dir

#: Groups, and random starts of which the best result is kept.
GROUPS, STARTS = 4, 8


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """start_station_id, departures and profile: the share of the station's departures in
    each hour of the day. Id 0 is left out."""
    hour = [F.count_if(F.col("start_hour") == h).alias(f"h{h}") for h in range(24)]
    counts = trips.where(F.col("start_station_id") != 0).groupBy("start_station_id").agg(F.count(F.lit(1)).alias("departures"), *hour)
    return counts.select("start_station_id", "departures", F.array(*(F.col(f"h{h}") / F.col("departures") for h in range(24))).alias("profile"))


def station_usage_clusters(trips: DataFrame, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """start_station_id, departures and cluster, a number from 0 to ``groups`` - 1.

    k-means over the stations' hourly profiles; every station counts the same. A single
    run can end far from the best grouping, so the closest of several starts is kept.
    With no more different profiles than groups, each profile is a group of its own.
    """
    checkpoint_dir(trips.sparkSession)
    profiles = hourly_profiles(trips).checkpoint()
    if profiles.select("profile").distinct().limit(groups + 1).count() <= groups:
        different = profiles.select("profile").distinct()
        numbered = different.withColumn("cluster", F.row_number().over(Window.orderBy("profile")) - 1)
        return profiles.join(numbered, "profile").select("start_station_id", "departures", "cluster")
    points = profiles.select("start_station_id", "departures", array_to_vector("profile").alias("features")).cache()
    try:
        models = [KMeans(k=groups, seed=seed, maxIter=100, tol=1e-6, predictionCol="cluster").fit(points) for seed in range(starts)]
    finally:
        points.unpersist()
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(points).select("start_station_id", "departures", "cluster")
