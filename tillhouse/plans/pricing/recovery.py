"""Impute missing prices and items from the same store's records around the time of sale."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, last, struct, when

from tillhouse.columns import with_double_amounts
from tillhouse.functions.categories import UNKNOWN
from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import WEIGHT, histogram, with_cumulative_counts
from tillhouse.plans.layers.silver import compute_master_prices, standardize
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize


def impute_price_as_of(raw: DataFrame) -> DataFrame:
    """Impute missing prices of known items from the store's last known price, falling back to the master price.

    Both prices come from one histogram, which retains store and date only for item-store pairs with a missing price.
    The last known price is forward-filled across those dates.
    """
    keys = ["item", "location"]
    price = col("price_per_unit")
    day_keys = [*keys, "transaction_date"]
    with_item = standardize(raw).filter(~col("item_assumed"))
    unpriced = materialize(
        with_item.filter(price.isNull()).select("transaction_id", *day_keys)
    )
    store_unpriced = unpriced.filter(col("location") != UNKNOWN)
    cutoff_dates = store_unpriced.groupBy(keys).agg(
        F.max("transaction_date").alias("last_gap")
    )
    is_fill_source = ~col("date_assumed") & (col("transaction_date") <= col("last_gap"))
    priced = lookup(with_item.filter(price.isNotNull()), cutoff_dates, keys)
    masked_keys = {name: when(is_fill_source, col(name)) for name in day_keys[1:]}
    counts = materialize(
        histogram(priced.withColumns(masked_keys), day_keys, "price_per_unit")
    )
    master_prices = compute_master_prices(
        counts.groupBy("item", price).agg(F.sum(WEIGHT).alias(WEIGHT))
    ).drop("records")

    timeline = counts.dropna(subset="location").unionByName(
        store_unpriced.select(day_keys).distinct(), allowMissingColumns=True
    )
    # Flag each day's median row in place so that both windows share one sort.
    cumulative = with_cumulative_counts(
        timeline.repartition(*keys), day_keys, "price_per_unit"
    )
    doubled_position = 2 * col("_position")
    size = col("_size")
    is_median = (doubled_position >= size) & (doubled_position - 2 * col(WEIGHT) < size)
    dated_price = struct(
        price.alias("store_price"), col("transaction_date").alias("price_date")
    )
    as_of_window = Window.partitionBy(keys).orderBy("transaction_date")
    forward_filled = cumulative.withColumn(
        "last", last(when(is_median, dated_price), True).over(as_of_window)
    )
    last_prices = forward_filled.filter(
        price.isNull() & col("last").isNotNull()
    ).select(*day_keys, "last.*")

    unpriced = lookup(unpriced, last_prices, day_keys)
    source = when(col("store_price").isNotNull(), "store").when(
        col("master_price").isNotNull(), "master"
    )
    return lookup(unpriced, master_prices, ["item"], costly=True).select(
        "transaction_id",
        *day_keys,
        coalesce("store_price", "master_price").alias("filled_price"),
        "price_date",
        source.otherwise("none").alias("price_source"),
    )


def infer_item_from_price(raw: DataFrame) -> DataFrame:
    """Count candidates for each missing item by store, price and month, and infer the item if the match is unique."""
    keys = ["location", "price_per_unit", "sale_month"]
    is_item_missing = col("item_assumed")
    sales = standardize(raw).filter(col("price_per_unit").isNotNull())
    sales = sales.withColumn("sale_month", month_start("transaction_date"))
    distinct_items = sales.select(
        *keys, when(~is_item_missing, col("item")).alias("name")
    ).distinct()
    candidates = distinct_items.groupBy(keys).agg(
        count("name").alias("candidates"),
        F.max("name").alias("name"),
        count("*").alias("entries"),
    )
    # Join only groups with a missing item: their null name counts as an entry but not as a candidate.
    item_lookup = candidates.filter(col("entries") > col("candidates")).drop("entries")
    missing_items = sales.filter(is_item_missing).select(
        "transaction_id", "transaction_date", *keys
    )
    return lookup(missing_items, item_lookup, keys, costly=True).select(
        "transaction_id",
        "location",
        "transaction_date",
        "price_per_unit",
        "candidates",
        when(col("candidates") == 1, col("name")).alias("recovered_item"),
    )


def run_price_as_of_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices with the store's last known price for the item, falling back to the master price."""
    return with_double_amounts(impute_price_as_of(read_records(spark, data_dir)))


def run_item_from_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a missing item when exactly one item was sold at that price in the same store and month."""
    return with_double_amounts(infer_item_from_price(read_records(spark, data_dir)))
