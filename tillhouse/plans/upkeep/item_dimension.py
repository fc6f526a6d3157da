"""An item dimension with exactly one row per key, maintained by upserts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillhouse.columns import with_double_amounts
from tillhouse.functions.dates import local_time
from tillhouse.functions.keys import surrogate_key
from tillhouse.plans.layers.silver import standardize
from tillhouse.sources.datasets import read_records
from tillhouse.sources.warehouse import Table, Warehouse

CURRENT_ITEMS = Table(
    "gold",
    "current_items",
    "One row per item, with its latest price; safe to join facts to",
)


def _aggregate_by_item(df: DataFrame) -> DataFrame:
    """Aggregate to one row per item. The aggregation is commutative and associative."""
    price = col("current_price")
    price_sort_key = when(
        price.isNotNull(), struct("priced_at", (-price).alias("negated"))
    )
    items_df = df.groupBy("item").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("records").alias("records"),
        F.max(price_sort_key).alias("latest"),
    )
    return items_df.select(
        surrogate_key("item").alias("item_key"),
        "item",
        "first_seen",
        "last_seen",
        "records",
        (-col("latest.negated")).alias("current_price"),
        col("latest.priced_at"),
    )


def merge_items(warehouse: Warehouse, batch_id: int, raw_df: DataFrame) -> bool:
    """Upsert a batch into the item dimension unless it has already been merged. Batch IDs must be increasing.

    The current price is the most recently ingested parseable price, with ties broken by the lowest price.
    """
    ingest_time = col("ingest_datetime")
    updates_df = (
        standardize(raw_df)
        .groupBy("item", col("price_per_unit").alias("current_price"))
        .agg(
            F.min(ingest_time).alias("first_seen"),
            F.max(ingest_time).alias("last_seen"),
            count("*").alias("records"),
        )
        .withColumn("priced_at", col("last_seen"))
    )
    return warehouse.merge(
        CURRENT_ITEMS,
        batch_id,
        lambda target_df: _aggregate_by_item(
            updates_df
            if target_df is None
            else updates_df.unionByName(target_df.drop("item_key"))
        ),
    )


def run_upsert_item_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the raw records into the item dimension, one batch per ingest year, and return the dimension."""
    warehouse = warehouse or Warehouse.create(spark)
    raw_df = read_records(spark, data_dir)
    ingest_time = col("ingest_datetime")
    years = sorted(
        row[0] for row in raw_df.select(F.year(ingest_time)).distinct().collect()
    )
    for year in years:
        bounds = datetime(year, 1, 1), datetime.max.replace(year=year)
        merge_items(
            warehouse,
            year,
            raw_df.filter(ingest_time.between(*map(local_time, bounds))),
        )
    if not years:
        merge_items(warehouse, 0, raw_df)
    return with_double_amounts(warehouse.read(CURRENT_ITEMS).drop("priced_at"))
