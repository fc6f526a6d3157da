"""Running aggregates for groups too large for a window function, which processes each group in a single task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    spark_partition_id,
    stack,
    when,
)

from tillhouse.sources.scratch import materialize


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    *,
    sums: Mapping[str, Column] | None = None,
    minimums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums and minimums over the preceding rows in each group. For a group's first row they are 0 and null.

    Rows are evenly range-partitioned by key and sort order, so a large group spans many tasks. Each partition is
    aggregated locally, then combined with the totals of the group's earlier partitions. ``order_by`` must have no ties.
    """
    sums, minimums = sums or {}, minimums or {}
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    aggs = {name: (F.sum, expr) for name, expr in sums.items()}
    aggs |= {name: (F.min, expr) for name, expr in minimums.items()}

    local_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = partitioned.withColumns(
        {name: agg_fn(expr).over(local_window) for name, (agg_fn, expr) in aggs.items()}
    )

    partition_aggs = (agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggs.items())
    partition_totals = partitioned.groupBy("_slice", *keys).agg(*partition_aggs)
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_totals = partition_totals.select(
        *(col(key).alias(f"_carry_{key}") for key in ("_slice", *keys)),
        *(
            agg_fn(name).over(carry_window).alias(f"_carry_{name}")
            for name, (agg_fn, _) in aggs.items()
        ),
        count("*").over(carry_window).alias("_earlier_slices"),
    ).filter(col("_earlier_slices") > 0)

    # Safe to broadcast: a partition continues at most one group, so there are fewer carry rows than shuffle partitions.
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(f"_carry_{key}")) for key in ("_slice", *keys)),
    )
    return local.join(broadcast(carry_totals), condition, "left").select(
        *df.columns,
        *(
            (coalesce(name, lit(0)) + coalesce(f"_carry_{name}", lit(0))).alias(name)
            for name in sums
        ),
        *(least(name, f"_carry_{name}").alias(name) for name in minimums),
    )


def count_in_ranges(ranges: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """For each range, count its key's events between ``low`` and ``high`` inclusive, and find the earliest.

    ``ranges`` must have distinct rows. ``events`` has one row per key and ``time``, with its count in ``copies``. The
    result has the other columns of ``ranges``, plus ``matches`` and ``first_match``. Both bounds are merged into the
    key's timeline and their running counts subtracted, which avoids a many-to-many join of ranges and events.
    """
    low, event, high = 0, 1, 2
    id_cols = [name for name in ranges.columns if name not in ("low", "high")]
    bounds = ranges.select(
        *id_cols,
        stack(lit(2), "low", lit(low), "high", lit(high)).alias("time", "_kind"),
    )
    points = events.select(key, "time", "copies", lit(event).alias("_kind"))
    kind = col("_kind")
    timeline = with_preceding_aggregates(
        bounds.unionByName(points, allowMissingColumns=True),
        [key],
        [desc("time"), kind.desc(), *(asc(name) for name in id_cols if name != key)],
        sums={"_later": col("copies")},
        minimums={"_next": when(kind == event, col("time"))},
    )
    matches = F.sum(when(kind == low, col("_later")).otherwise(-col("_later")))
    earliest = when(matches > 0, F.min(when(kind == low, col("_next"))))
    return (
        timeline.filter(kind != event)
        .groupBy(id_cols)
        .agg(matches.alias("matches"), earliest.alias("first_match"))
    )
