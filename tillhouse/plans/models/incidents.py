"""Detect store incidents: runs of days with a closure, unusually high or low sales, many refunds or invalid amounts.

Daily anomaly detection reports a week-long closure seven times and misses small deviations that persist for a week.
This module scores consecutive days together and reports each run once.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    datediff,
    desc,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
    unix_date,
    when,
)

from tillhouse.functions.categories import UNKNOWN
from tillhouse.operators.joins import LookupTable
from tillhouse.operators.running import with_preceding_aggregates
from tillhouse.plans.layers.silver import get_dated_records, standardize
from tillhouse.plans.models.daily_trade import (
    build_anomaly_candidates,
    score_store_days,
)
from tillhouse.plans.quality.profiling import get_parent_folder
from tillhouse.sources.datasets import read_hub_records

CLOSURE = "closure"


def detect_incidents(
    dated: DataFrame, min_score: float = 4.0, min_day_score: float = 2.0
) -> DataFrame:
    """Return one row per store and run of consecutive anomalous days with the same ``reason``, highest score first.

    A day is part of a run if its score reaches ``min_day_score`` or the store was closed. The run's ``score`` is the
    combined z-score of its days. ``per_day`` and ``expected_per_day`` count sales, refunds or repairs, depending on
    the reason. An ongoing closure extends to the end of the data.
    """
    is_closure = col("closed") & (col("reason") == "low_sales")
    anomalies = score_store_days(dated).select(
        "location",
        "date",
        "until",
        "closed",
        inline(array(*build_anomaly_candidates())),
    )
    anomalies = anomalies.filter(is_closure | (col("score") >= min_day_score))
    anomalies = anomalies.withColumn(
        "reason", when(is_closure, CLOSURE).otherwise(col("reason"))
    )

    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    run_id = unix_date("date") - row_number().over(
        Window.partitionBy("location", "reason").orderBy("date")
    )
    runs = (
        anomalies.withColumn("run", run_id)
        .groupBy("location", "reason", "run")
        .agg(
            F.min("date").alias("first_day"),
            F.max("until").alias("last_day"),
            (datediff(F.max("until"), F.min("date")) + 1).alias("days"),
            avg("count").alias("per_day"),
            avg("expected").alias("expected_per_day"),
            (F.sum("score") / sqrt(count("*"))).alias("score"),
        )
    )
    incidents = runs.filter(col("score") >= min_score).drop("run")
    order = [desc("score"), asc("location"), asc("first_day"), asc("reason")]
    ranked = with_preceding_aggregates(
        incidents, [], order, sums={"incident_rank": lit(1)}
    )
    return ranked.select(
        (col("incident_rank") + 1).alias("incident_rank"), *incidents.columns
    )


def detect_incidents_by_folder(raw: DataFrame) -> DataFrame:
    """Run ``detect_incidents`` for stores that each upload to their own ``folder``.

    The folder identifies the store even if a record's location is missing or misspelled, so all dated records count.
    ``location`` is the most frequent known location in the folder, with ties going to the last in sort order.
    """
    folder = get_parent_folder(col("file_name"))
    location_counts = (
        standardize(raw)
        .filter(col("location") != UNKNOWN)
        .groupBy(folder.alias("folder"), "location")
        .count()
    )
    locations = location_counts.groupBy("folder").agg(
        F.max(struct("count", "location"))["location"].alias("location")
    )
    incidents = detect_incidents(
        get_dated_records(raw).withColumn("location", folder)
    ).withColumnRenamed("location", "folder")
    return (
        LookupTable(locations, ["folder"])
        .attach(incidents)
        .select(*incidents.columns[:2], "location", *incidents.columns[2:])
    )


def run_hub_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the roadside hubs' closures, sales spikes and drops, refund spikes and invalid amounts by severity."""
    return detect_incidents_by_folder(read_hub_records(spark, data_dir))
