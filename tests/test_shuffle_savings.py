"""Digests, Bloom filters and histogram compaction reduce work without changing results."""

import random
import threading
import time
from collections import Counter
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, when

from tests.compare import assert_rows
from tests.inputs import record
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.digests import Digests
from tillhouse.operators.joins import LookupTable
from tillhouse.operators.quantiles import WEIGHT, histogram_median, compact_histogram


def count_shuffled_rows(df) -> int:
    """Run the query and return the number of shuffle records written. Requires a plan built with AQE disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_unmatched_rows_are_filtered_before_shuffle(spark, configure, as_if_large):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 7 > 0, format_string("k%d", "id"))
    )
    lookup_df = spark.range(0, 60_000, 100).select(
        format_string("k%d", "id").alias("key"), col("id").alias("value")
    )
    table = LookupTable(lookup_df, ["key"])
    joins = {
        "semi": table.holding(df),
        "anti": table.lacking(df),
        "left": table.attach(df, sparse=True),
    }
    for join_type, joined_df in joins.items():
        assert count_shuffled_rows(joined_df) < 2_000
        assert_rows(
            joined_df,
            df.join(lookup_df, "key", join_type).select(joined_df.columns).collect(),
        )
    assert count_shuffled_rows(table.attach(df)) > 60_000


def test_lookup_matches_join_keys_of_different_types(spark, as_if_large):
    table = LookupTable(spark.range(5).select(col("id").cast("int")), ["id"])
    assert table.holding(spark.range(9)).count() == 5


@pytest.mark.parametrize(("max_words", "false_share"), [(10_000, 0.01), (500, 0.55)])
def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(
    spark, max_words, false_share
):
    bloom = BloomFilter(spark.range(20_000), ["id"], 20_000, max_words)
    candidates_df, unmatched_df = bloom.split(spark.range(120_000))
    assert (
        bloom.words.count() <= max_words
        and unmatched_df.agg(F.min("id")).first()[0] >= 20_000
    )
    assert (
        120_000 - unmatched_df.count()
        == candidates_df.count()
        < 20_000 + 100_000 * false_share
    )


def test_compaction_shrinks_high_cardinality_histogram_and_preserves_median(spark):
    # The multiplier is coprime with 1,000,000, so it only permutes the prices.
    price = (col("id") * 7919 % 1_000_000 / 100).cast("decimal(18,4)").alias("price")
    histogram_df = spark.range(1_000_000).select(
        lit("Tea").alias("item"), price, lit(1).cast("long").alias(WEIGHT)
    )
    compacted_df = compact_histogram(histogram_df, ["item"], "price")
    assert compacted_df.count() < 50_000
    [(_, median, total)] = histogram_median(
        compacted_df, ["item"], "price", "median", F.sum(WEIGHT)
    ).collect()
    assert (str(median), total) == ("4999.9900", 1_000_000)


def test_compaction_handles_multiple_groups_with_skewed_weights(spark, as_if_large):
    rng = random.Random(5)
    sizes = {None: 900, "a": 301, "b": 9}
    groups = {
        key: Counter(rng.choices(range(-999, 999), k=size))
        for key, size in sizes.items()
    }
    groups["heavy end"] = Counter(range(200)) + Counter({199: 500})
    groups["even"] = Counter(range(128))
    rows = [
        (key, *entry)
        for key, counts in groups.items()
        for entry in (*counts.items(), (None, 1000))
    ]
    compacted_df = compact_histogram(
        spark.createDataFrame(rows, f"key string, value int, {WEIGHT} long"),
        ["key"],
        "value",
        limit=64,
    )
    assert compacted_df.groupBy("key").count().agg(F.max("count")).first()[0] <= 64
    expected = [
        (key, median_low(counts.elements()), counts.total() + 1000)
        for key, counts in groups.items()
    ]
    assert_rows(
        histogram_median(compacted_df, ["key"], "value", "median", F.sum(WEIGHT)),
        expected,
    )
