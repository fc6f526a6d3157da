"""Item revenue reports: top items, ABC classification and price-volume indices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    trunc,
    when,
)

from tillhouse.columns import with_double_amounts
from tillhouse.functions.amounts import safe_divide
from tillhouse.functions.categories import OTHER_ITEM
from tillhouse.functions.dates import period_labels
from tillhouse.operators.running import with_preceding_aggregates
from tillhouse.plans.layers.silver import read_period_sales
from tillhouse.settings import REPORT_PERIOD, Period
from tillhouse.sources.scratch import materialize

# An item gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked items, else C.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def get_top_items(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` named items by revenue per location and quarter, with their share of total revenue.

    Spark limits each group to ``top_n`` rows within each task before the final ranking.
    """
    group_keys = ["location", "quarter"]
    item_totals = materialize(
        sales.groupBy(
            "location", trunc("transaction_date", "quarter").alias("quarter"), "item"
        ).agg(
            F.sum("quantity").alias("items_sold"), F.sum("total_spent").alias("revenue")
        )
    )
    rank = row_number().over(
        Window.partitionBy(group_keys).orderBy(desc("revenue"), "item")
    )
    top_items = (
        item_totals.filter(col("item") != OTHER_ITEM)
        .withColumn("item_rank", rank)
        .filter(col("item_rank") <= top_n)
    )
    return top_items.join(
        item_totals.groupBy(group_keys).agg(F.sum("revenue").alias("all_revenue")),
        group_keys,
    ).select(
        "location",
        period_labels(col("quarter"))["quarter_year"].alias("quarter_year"),
        "item_rank",
        "item",
        "items_sold",
        "revenue",
        safe_divide("revenue", "all_revenue").alias("revenue_share"),
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank each year's named items with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = col("revenue")
    preceding_revenue = col("earlier_revenue")
    year_revenue = col("year_revenue")
    item_totals = (
        sales.filter(col("item") != OTHER_ITEM)
        .groupBy(F.year("transaction_date").alias("year"), "item")
        .agg(F.sum("total_spent").alias("revenue"))
        .filter(revenue > 0)
    )
    ranked = with_preceding_aggregates(
        item_totals,
        ["year"],
        [revenue.desc(), asc("item")],
        sums={"earlier_revenue": revenue, "earlier_items": lit(1)},
    )
    yearly_totals = ranked.groupBy("year").agg(F.sum(revenue).alias("year_revenue"))
    class_exprs = (
        when(preceding_revenue * 100 < year_revenue * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.join(broadcast(yearly_totals), "year").select(
        "year",
        "item",
        revenue,
        (col("earlier_items") + 1).alias("item_rank"),
        safe_divide(preceding_revenue + revenue, year_revenue).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def compute_price_volume_index(
    sales: DataFrame, base_year: int, current_year: int
) -> DataFrame:
    """Decompose each location's revenue change into a Paasche price index and a Laspeyres volume index.

    Only named items with positive quantity and revenue in both years are included.
    """
    agg_exprs = {
        f"{name}_{suffix}": F.sum(
            when(F.year("transaction_date") == year, col(source_column))
        )
        for name, source_column in (
            ("quantity", "quantity"),
            ("revenue", "total_spent"),
        )
        for suffix, year in (("before", base_year), ("now", current_year))
    }
    named_item_sales = sales.filter(col("item") != OTHER_ITEM)
    item_totals = named_item_sales.groupBy("location", "item").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    for name in agg_exprs:
        item_totals = item_totals.filter(col(name) > 0)
    base_revenue = F.sum("revenue_before")
    current_revenue = F.sum("revenue_now")
    revenue_at_base_prices = F.sum(
        col("quantity_now") * safe_divide("revenue_before", "quantity_before")
    )
    return item_totals.groupBy("location").agg(
        count("*").alias("comparable_items"),
        base_revenue.alias(f"revenue_{base_year}"),
        current_revenue.alias(f"revenue_{current_year}"),
        safe_divide(current_revenue, revenue_at_base_prices).alias("price_index"),
        safe_divide(revenue_at_base_prices, base_revenue).alias("volume_index"),
    )


def run_top_items_by_location(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Rank the top five items by revenue per location and quarter."""
    return with_double_amounts(
        get_top_items(read_period_sales(spark, data_dir, period))
    )


def run_item_abc_classes(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Classify items as A, B or C by their cumulative share of yearly revenue, to guide menu decisions."""
    return with_double_amounts(
        assign_abc_classes(read_period_sales(spark, data_dir, period))
    )


def run_price_volume_index(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Decompose each location's revenue change from the period's first year to its last into price and volume."""
    sales = read_period_sales(spark, data_dir, period)
    return with_double_amounts(
        compute_price_volume_index(sales, period.start.year, period.end.year)
    )
