"""Cluster stores by their day-of-week sales distribution."""

from collections.abc import Mapping, Sequence
from math import dist

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    when,
    zip_with,
)

from tillhouse.functions.categories import UNKNOWN
from tillhouse.operators.running import with_preceding_aggregates
from tillhouse.plans.layers.silver import get_dated_records
from tillhouse.settings import REPORT_PERIOD, Period
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize_and_measure

WEEKDAY_SHARE_COLUMNS = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]

Centroids = Mapping[int, Sequence[float]]

_DISTANCE_EPSILON = 1e-12


def build_weekday_profiles(
    dated: DataFrame, period: Period, min_records: int = 50
) -> DataFrame:
    """Compute the share of records on each weekday for stores with at least ``min_records`` in the period."""
    weekday = F.weekday("transaction_date")
    record_count = count("*")
    return (
        dated.filter(period.holds("transaction_date") & (col("location") != UNKNOWN))
        .groupBy("location")
        .agg(
            record_count.alias("records"),
            (count_if(weekday >= 5) / record_count).alias("weekend_share"),
            *(
                (count_if(weekday == i) / record_count).alias(name)
                for i, name in enumerate(WEEKDAY_SHARE_COLUMNS)
            ),
        )
        .filter(col("records") >= min_records)
    )


def _euclidean_distance(centroid: Sequence[float]) -> Column:
    # An array literal keeps the centroid out of the generated code, so Spark compiles it once for all iterations.
    diffs = zip_with(
        array(*WEEKDAY_SHARE_COLUMNS),
        lit(list(centroid)),
        lambda share, mean: share - mean,
    )
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    candidates = [
        struct(
            _euclidean_distance(centroid).alias("distance"),
            lit(cluster_id).alias("segment"),
        )
        for cluster_id, centroid in centroids.items()
    ]
    return profiles.withColumn("nearest", array_min(array(*candidates))).select(
        *profiles.columns, "nearest.*"
    )


def _summarize_clusters(assigned: DataFrame) -> list[Row]:
    """Collect one row per cluster with its mean profile and the member furthest from its current centroid."""
    mean = array(*map(avg, WEEKDAY_SHARE_COLUMNS))
    furthest = F.max(struct("distance", array(*WEEKDAY_SHARE_COLUMNS).alias("profile")))
    return (
        assigned.groupBy("segment")
        .agg(mean.alias("mean"), furthest.alias("furthest"))
        .orderBy("segment")
        .collect()
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, tolerance: float = 1e-4
) -> DataFrame:
    """Cluster profiles with k-means and return each one's ``segment`` and ``distance`` from its centroid.

    Clusters are initialized with an even split by weekend share, so the result is deterministic and never worse than
    that split. An empty cluster is reseeded with the profile furthest from its assigned centroid.
    """
    profiles, metrics = materialize_and_measure(profiles, stores=count("*"))
    ranked = with_preceding_aggregates(
        profiles, [], [asc("weekend_share"), asc("location")], sums={"rank": lit(1)}
    )
    cluster_size, remainder = divmod(metrics["stores"], num_clusters)
    start_ranks = [i * cluster_size + min(i, remainder) for i in range(num_clusters)]
    initial_cluster = sum((col("rank") >= start).cast("int") for start in start_ranks)
    assigned = ranked.withColumns({"segment": initial_cluster, "distance": lit(0.0)})

    centroids: Centroids = {}
    while summaries := _summarize_clusters(assigned):
        means = {row.segment: row.mean for row in summaries}
        furthest = max(row.furthest for row in summaries)
        empty_clusters = [
            cluster_id
            for cluster_id in range(1, num_clusters + 1)
            if cluster_id not in means
        ]
        if empty_clusters and furthest.distance > _DISTANCE_EPSILON:
            means[empty_clusters[0]] = furthest.profile
        elif centroids and all(
            dist(mean, centroids[cluster_id]) <= tolerance
            for cluster_id, mean in means.items()
        ):
            distances = (
                when(col("segment") == cluster_id, _euclidean_distance(mean))
                for cluster_id, mean in means.items()
            )
            assigned = assigned.withColumn("distance", coalesce(*distances))
            break
        centroids = means
        assigned = _assign_clusters(profiles, centroids)
    return assigned.select(
        "location", "records", "weekend_share", "segment", "distance"
    )


def run_location_segments(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Cluster stores into four segments by their day-of-week sales distribution."""
    return cluster_profiles(
        build_weekday_profiles(get_dated_records(read_records(spark, data_dir)), period)
    )
