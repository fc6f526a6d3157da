"""Audit the cleaning step: rule failures, applied repairs and the outcome of each record."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    row_number,
    sha2,
    struct,
    to_date,
    when,
)

from tillhouse.columns import RECORD_COLUMNS, with_double_amounts
from tillhouse.functions.amounts import safe_divide, sum_or_zero
from tillhouse.functions.categories import MISSING_MARKERS, is_present
from tillhouse.functions.dates import month_start
from tillhouse.operators.expectations import Rule, enforce_rules, count_rule_results
from tillhouse.plans.layers.silver import (
    CLEAN_SALES,
    FINANCIAL_INTEGRITY,
    get_valid_sales,
    repair_records,
    select_silver_columns,
    store_clean_sales,
)
from tillhouse.settings import REPORT_PERIOD, RUN_TIME, Period
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

RULE_METRICS = Table(
    "silver",
    "rule_metrics",
    "Records that passed and failed each quality rule, by ingest month",
)
REJECTED_RECORDS = Table(
    "silver",
    "rejected_records",
    "Records that cleaning could not save, as they arrived",
)

REPAIR_FLAGS = [
    "price_from_master",
    "total_computed",
    "quantity_computed",
    "price_computed",
]


def quality_rules(period: Period) -> list[Rule]:
    """Return the financial integrity rule, which drops failing records, and four warning-only rules."""
    return [
        FINANCIAL_INTEGRITY,
        Rule("id_present", f"transaction_id NOT IN {MISSING_MARKERS}", "warn"),
        Rule("positive_quantity", "quantity > 0", "warn"),
        Rule(
            "total_matches",
            "abs(total_spent - quantity * price_per_unit) <= 0.01",
            "warn",
        ),
        Rule(
            "date_in_calendar",
            f"transaction_date BETWEEN DATE'{period.start}' AND DATE'{period.end}'",
            "warn",
        ),
    ]


def with_original_record(raw: DataFrame) -> DataFrame:
    """Copy the raw values into an ``original`` struct so ``rejected_records`` can restore them after cleaning."""
    return raw.withColumn("original", struct(*RECORD_COLUMNS))


def rejected_records(repaired: DataFrame) -> DataFrame:
    """Return the raw values and rejection reason of records that fail the financial integrity rule after repair."""
    reason = (
        when(col("quantity").isNotNull(), "no_total")
        .when(col("total_spent").isNotNull(), "no_quantity")
        .otherwise("no_quantity_no_total")
    )
    return repaired.filter(~FINANCIAL_INTEGRITY.passes).select(
        "original.*", reason.alias("reason"), "master_price"
    )


def audit_repairs(repaired: DataFrame) -> DataFrame:
    """Count repairs by type and sum the revenue from computed totals for each location."""
    is_valid = FINANCIAL_INTEGRITY.passes
    return repaired.groupBy("location").agg(
        count("*").alias("records"),
        count_if(~is_valid).alias("dropped"),
        *(count_if(flag).alias(flag) for flag in (*REPAIR_FLAGS, "date_assumed")),
        sum_or_zero("total_spent", is_valid).alias("revenue"),
        sum_or_zero("total_spent", col("total_computed")).alias("computed_revenue"),
    )


def reconcile_layers(repaired: DataFrame, period: Period) -> DataFrame:
    """Count the records that are dropped, outside the calendar or reported for each ingest date."""
    status = when(~FINANCIAL_INTEGRITY.passes, "dropped").when(
        period.holds("transaction_date"), "reported"
    )
    is_outside_calendar = col("fate").isNull()
    is_reported = col("fate") == "reported"
    return (
        repaired.withColumn("fate", status)
        .groupBy(to_date("ingest_datetime").alias("ingest_date"))
        .agg(
            count("*").alias("raw_records"),
            count_if(col("fate") == "dropped").alias("dropped"),
            count_if(is_outside_calendar).alias("outside_calendar"),
            count_if(is_reported).alias("reported"),
            count_if(is_reported & col("transaction_id").isNull()).alias(
                "reported_without_id"
            ),
            sum_or_zero("total_spent", is_outside_calendar).alias("outside_revenue"),
            sum_or_zero("total_spent", is_reported).alias("reported_revenue"),
        )
    )


def draw_audit_sample(
    valid_sales: DataFrame, sample_size: int = 20, salt: str = "audit:"
) -> DataFrame:
    """Sample up to ``sample_size`` repaired transactions per location, taking the lowest salted id hashes.

    The sample is deterministic for the same ids and salt, so an auditor can reproduce it. Spark keeps only the top
    ``sample_size`` ids per location in each task before the final ranking.
    """
    population = (
        valid_sales.filter(greatest(*REPAIR_FLAGS) | col("price_per_unit").isNull())
        .filter(is_present(col("transaction_id")))
        .select("location", "transaction_id")
        .distinct()
    )
    sample = (
        population.withColumn(
            "draw_key", sha2(concat(lit(salt), "transaction_id"), 256)
        )
        .withColumn(
            "draw_rank",
            row_number().over(Window.partitionBy("location").orderBy("draw_key")),
        )
        .filter(col("draw_rank") <= sample_size)
    )
    sizes = population.groupBy("location").agg(count("*").alias("population"))
    return sample.join(sizes, "location").withColumn(
        "weight", safe_divide("population", least("population", lit(sample_size)))
    )


def run_expectation_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Write records that pass the financial integrity rule, and pass/fail counts per rule and ingest month."""
    warehouse = warehouse or Warehouse.create(spark)
    repaired = materialize(repair_records(read_records(spark, data_dir)))
    rules = quality_rules(period)
    warehouse.replace(
        CLEAN_SALES, select_silver_columns(enforce_rules(repaired, rules), RUN_TIME)
    )
    by_month = repaired.withColumn("ingest_month", month_start("ingest_datetime"))
    return warehouse.replace(
        RULE_METRICS, count_rule_results(by_month, rules, ["ingest_month"])
    )


def run_quarantine_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write clean sales, quarantine rejected records and verify that their counts add up to the input count."""
    warehouse = warehouse or Warehouse.create(spark)
    raw = read_records(spark, data_dir)
    repaired = repair_records(with_original_record(raw))
    valid_count = store_clean_sales(warehouse, repaired, RUN_TIME)["kept"]
    rejects = warehouse.replace(REJECTED_RECORDS, rejected_records(repaired))
    rejected_count = rejects.count()
    raw_count = raw.count()
    if valid_count + rejected_count != raw_count:
        raise RuntimeError(
            f"{valid_count} kept and {rejected_count} rejected records do not add up to the {raw_count} read"
        )
    log.info(
        "kept %d and rejected %d of %d records", valid_count, rejected_count, raw_count
    )
    return with_double_amounts(rejects)


def run_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repair counts and revenue from computed totals for each location."""
    return with_double_amounts(
        audit_repairs(repair_records(read_records(spark, data_dir)))
    )


def run_layer_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Reconcile raw record counts with the records dropped, outside the calendar or reported."""
    return with_double_amounts(
        reconcile_layers(repair_records(read_records(spark, data_dir)), period)
    )


def run_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of repaired transactions, stratified by location, to check against receipts."""
    return draw_audit_sample(get_valid_sales(read_records(spark, data_dir)))
