"""Explode one row into many, distributing large expansions across tasks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    when,
)


def replicate_rows(
    df: DataFrame, num_copies: Column, index_col: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row ``num_copies`` times, with a 1-based index in ``index_col``. A count below 1 drops the row.

    The copies are split into chunks, which are repartitioned across the cluster before being exploded.
    """
    counted = df.withColumn("_copies", num_copies.cast("long")).filter(
        col("_copies") > 0
    )
    chunks = counted.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(chunk)))
    )
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = least(col("_first") + (chunk - 1), col("_copies"))
    return (
        chunks.repartition(partitions)
        .withColumn(index_col, explode(sequence("_first", last)))
        .drop("_first", "_copies")
    )


def fill_missing_days(
    daily: DataFrame,
    key: str,
    count_cols: Sequence[str],
    until: date | None = None,
    max_gap_days: int | None = None,
) -> DataFrame:
    """Fill the gaps in a series with one row per key and ``date``, setting ``count_cols`` to 0 on the added days.

    Days are filled from a key's first day to ``until``, or to its last day by default. Filling stops after
    ``max_gap_days`` consecutive missing days and resumes at the next row. All input rows are preserved.
    """
    next_date = lead("date").over(Window.partitionBy(key).orderBy("date"))
    fill_end = coalesce(least(date_sub(next_date, 1), lit(until).cast("date")), "date")
    if max_gap_days is not None:
        fill_end = least(fill_end, date_add("date", max_gap_days))
    spans = daily.withColumn("_until", greatest(fill_end, "date"))
    return spans.select(
        "*", posexplode(sequence("date", "_until")).alias("_offset", "_day")
    ).select(
        key,
        col("_day").alias("date"),
        *(
            when(col("_offset") == 0, col(name)).otherwise(0).alias(name)
            for name in count_cols
        ),
    )
