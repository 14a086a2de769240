"""Cluster hashtags by their time-of-day usage profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.event_time import HOUR_MS, whole
from tagtide.operators.trends import filter_dated, uses
from tagtide.scratch import materialize

_HOURS = range(24)
_SEEDS = range(10)


def daily_profiles(records: DataFrame, min_uses: int) -> DataFrame:
    """Return (hashtag, n, peak_hour, profile), where `profile` is the fraction of uses in each of the 24 UTC hours."""
    hour = F.col("hour")
    hourly_counts = F.array(
        *(F.sum(F.when(hour == value, F.col("count")).otherwise(0)) for value in _HOURS)
    )
    return (
        uses(filter_dated(records))
        .groupBy(
            "hashtag",
            (whole(F.col("timestamp_ms"), HOUR_MS) % len(_HOURS)).alias("hour"),
        )
        .count()
        .groupBy("hashtag")
        .agg(F.sum("count").alias("n"), hourly_counts.alias("counts"))
        .where(F.col("n") >= min_uses)
        .select(
            "hashtag",
            "n",
            (F.array_position("counts", F.array_max("counts")) - 1).alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("n")).alias("profile"),
        )
    )


def rhythm_clusters(
    records: DataFrame, clusters: int = 5, min_uses: int = 10
) -> DataFrame:
    """Return each tag's k-means cluster and its squared distance to the cluster centroid.

    Clusters are numbered from 0 in order of peak hour. Fewer clusters than requested are returned
    only if there are too few distinct profiles.
    """
    profiles = materialize(daily_profiles(records, min_uses)).frame
    k = profiles.select("profile").distinct().limit(clusters).count()
    for seed in _SEEDS:
        labelled = _cluster_profiles(profiles, k, seed)
        mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
        centroids = dict(labelled.groupBy("label").agg(mean_profile).collect())
        if len(centroids) == k:
            break
    else:
        raise RuntimeError(f"k-means left one of {k} clusters empty with every seed")

    labels = sorted(
        centroids,
        key=lambda label: (
            centroids[label].index(max(centroids[label])),
            centroids[label],
        ),
    )
    cluster = F.array_position(F.lit(labels).cast("array<int>"), F.col("label")) - 1
    centroid = F.get(
        F.lit([centroids[label] for label in labels]).cast("array<array<double>>"),
        cluster.cast("int"),
    )
    squared_diffs = F.zip_with(
        "profile", centroid, lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return labelled.select(
        "hashtag",
        "n",
        "peak_hour",
        cluster.alias("cluster"),
        distance.alias("distance"),
    )


def _cluster_profiles(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    if k < 2:
        return profiles.withColumn("label", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    # Use k initialization steps to get k distinct initial centroids even with very few profiles.
    return (
        KMeans(k=k, seed=seed, initSteps=k, maxIter=200, predictionCol="label")
        .fit(points)
        .transform(points)
    )
