"""Check the large-data code paths of the generic operators against brute-force references."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, spark_partition_id, when

from tests.compare import assert_rows
from tillhouse.operators import joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.expansion import replicate_rows
from tillhouse.operators.expectations import Rule, enforce_rules, count_rule_results
from tillhouse.operators.quantiles import lower_median
from tillhouse.operators.running import count_in_ranges, with_preceding_aggregates

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with rows split equally among key 0, null keys and unique keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(ROWS, numPartitions=12).withColumn("key", key)


@pytest.fixture
def names(spark):
    return spark.range(0, ROWS, 2).select(
        col("id").alias("key"), format_string("n%d", "id").alias("name")
    )


def max_rows_per_task(df) -> int:
    partition_counts = df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count("name")
    )
    return max(partition.rows for partition in partition_counts.collect())


@pytest.mark.parametrize("threshold", ["10m", "100k"])
def test_lookup_matches_left_join_without_skew_from_hot_or_null_keys(
    configure, skewed, names, threshold
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    table = joins.LookupTable(names, ["key"])
    joined = table.attach(skewed)
    assert table.is_small == (threshold == "10m")
    assert_rows(joined, skewed.join(names, "key", "left").collect())
    assert max_rows_per_task(joined) < ROWS / 8


def test_lookup_salts_hot_keys_identified_by_weight(
    configure, as_if_large, skewed, names
):
    configure(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    joined = joins.lookup(
        skewed, names, ["key"], weight=when(col("key") == 0, ROWS / 3).otherwise(1)
    )
    assert_rows(joined, skewed.join(names, "key", "left").collect())
    assert max_rows_per_task(joined) < ROWS / 8


def test_semi_and_anti_joins_match_native_joins(as_if_large, skewed, names):
    keys = names.select("key")
    assert_rows(
        joins.semi_join(skewed, keys),
        skewed.join(keys, "key", "left_semi").select("id", "key").collect(),
    )
    assert_rows(
        joins.anti_join(skewed, keys),
        skewed.join(keys, "key", "left_anti").select("id", "key").collect(),
    )


def test_running_aggregates_span_partition_boundaries(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            order,
            rng.choice([None, *range(-5, 50)]),
        )
        for order in range(400)
    ]
    expected = []
    for key, order, value in rows:
        preceding = [v for k, o, v in rows if k == key and o > order and v is not None]
        expected.append(
            (key, order, value, sum(preceding), min(preceding, default=None))
        )
    df = spark.createDataFrame(rows, "key string, order int, value int")
    value = col("value")
    assert_rows(
        with_preceding_aggregates(
            df, ["key"], [desc("order")], sums={"sum": value}, minimums={"min": value}
        ),
        expected,
    )


def test_range_counts_use_inclusive_bounds(spark, as_if_large):
    rng = random.Random(0)
    events = Counter((rng.choice("aaab"), rng.randrange(60)) for _ in range(80))
    ranges = [
        (
            range_id,
            rng.choice("aaabc"),
            low := rng.randrange(60),
            low + rng.randrange(4),
        )
        for range_id in range(120)
    ]
    expected = []
    for range_id, key, low, high in ranges:
        times = [
            time for k, time in events.elements() if k == key and low <= time <= high
        ]
        expected.append((range_id, key, len(times), min(times, default=None)))
    counts_df = count_in_ranges(
        spark.createDataFrame(ranges, "number int, key string, low int, high int"),
        spark.createDataFrame(
            [(*event, count) for event, count in events.items()],
            "key string, time int, copies long",
        ),
        "key",
    )
    assert_rows(counts_df, expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((299, leaf) for leaf in range(200, 299)),
        (300, 301),
        (301, 302),
        (302, 300),
        (400, 400),
    ]
    expected = [
        (node, node // 100 * 100)
        for node in (*range(1, 100), *range(201, 300), 301, 302)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "one int, other int")),
        expected,
    )


def test_lower_median_returns_lower_middle_value_and_ignores_nulls(spark):
    groups = {
        "even": [4, 1, 3, 2],
        "odd": [5, 5, 1],
        "gaps": [None, None, 7, 9],
        "none": [None],
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value int",
    )
    assert_rows(
        lower_median(df, ["key"], "value", "median"),
        [("even", 2), ("odd", 5), ("gaps", 7), ("none", None)],
    )


def test_replicated_rows_are_numbered_and_distributed_across_partitions(spark):
    df = spark.createDataFrame(
        [("big", 1000), ("one", 1), ("none", 0), ("null", None)],
        "name string, count int",
    )
    replicated_df = replicate_rows(df, col("count"), "copy", chunk=30).drop("count")
    assert_rows(
        replicated_df,
        [("one", 1), *(("big", copy_number) for copy_number in range(1, 1001))],
    )
    assert max_rows_per_task(replicated_df) < 400


def test_rule_evaluating_to_null_counts_as_failure(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,), (20,)], "n int")
    rules = [Rule("positive", "n > 0"), Rule("small", "n < 10", "warn")]
    assert_rows(enforce_rules(df, rules), [(1,), (20,)])
    assert_rows(
        count_rule_results(df, rules),
        [("positive", "drop", 2, 2), ("small", "warn", 2, 2)],
    )
