"""Measure the effect of storing monetary amounts as 32-bit floats instead of exact decimals.

Teams migrating from a float-based job can use this to explain differences between the old and new reports.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.dates import month_start
from tillhouse.plans.layers.silver import (
    FINANCIAL_INTEGRITY,
    CleaningConfig,
    item_prices,
    repair_records,
)
from tillhouse.plans.quality.cleaning_audit import with_original_record
from tillhouse.sources.datasets import read_records


def measure_float_drift(raw: DataFrame) -> DataFrame:
    """Compare float and decimal cleaning by ingest month, reporting mismatched records and the drift in totals.

    With floats, 3.3 / 1.1 is slightly less than 3, so a computed quantity can be one too low. ``NaN`` and ``Infinity``
    are accepted as amounts and propagate through any sum, so ``revenue_drift`` excludes them.
    """
    float_config = CleaningConfig(float_money=True)
    is_valid = FINANCIAL_INTEGRITY.passes
    result = when(
        is_valid, struct("quantity", col("total_spent").cast("double").alias("total"))
    )
    decimal_repaired = repair_records(with_original_record(raw)).select(
        "original.*", result.alias("exact")
    )
    # Carry each record's decimal result through the float cleaning pass to avoid a join.
    float_repaired = repair_records(
        decimal_repaired,
        item_prices(raw, conventions=float_config),
        conventions=float_config,
    )
    comparison = float_repaired.withColumn("float", result)

    def compute_drift(field: str) -> Column:
        return coalesce(f"float.{field}", lit(0)).cast("double") - coalesce(
            f"exact.{field}", lit(0)
        )

    is_non_finite = (F.abs("float.total") >= float("inf")).eqNullSafe(True)
    return comparison.groupBy(month_start("ingest_datetime").alias("ingest_month")).agg(
        count("*").alias("records"),
        count_if(col("exact").isNull() != col("float").isNull()).alias(
            "kept_differently"
        ),
        count_if(col("exact.quantity") != col("float.quantity")).alias(
            "other_quantity"
        ),
        count_if(is_non_finite).alias("spoiled_totals"),
        F.sum(compute_drift("quantity").cast("long")).alias("items_drift"),
        sum_or_zero(compute_drift("total"), ~is_non_finite).alias("revenue_drift"),
    )


def run_float_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how monthly units sold and revenue would differ if amounts were stored as 32-bit floats."""
    return measure_float_drift(read_records(spark, data_dir))
