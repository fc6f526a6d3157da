"""Cluster item names that differ only by case or are transitively connected by an edit distance of one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    overlay,
    pandas_udf,
    sequence,
    struct,
    trim,
)

from tillhouse.functions.categories import is_present
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize

# One edit can turn a short name into a different word, and long strings are free-text notes rather than names.
MIN_LENGTH, MAX_LENGTH = 5, 60


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFC. Uses a UDF because Spark has no built-in Unicode normalization."""

    def normalize(names):
        return names.str.normalize("NFC").str.lower()

    return pandas_udf(normalize, "string")(name)


def build_single_edit_edges(forms: DataFrame) -> DataFrame:
    """Build edges whose connected components are exactly the ``form`` values linked by chains of single edits.

    To avoid pairwise comparison, each form is indexed by its single-character deletions. Forms with the same deletion
    key (position and remaining string) differ by one substitution and are linked to the lexicographically smallest of
    them. A remaining string that is itself a form indicates an insertion.
    """
    form, position = col("form"), col("position")
    forms = forms.where(length(form).between(MIN_LENGTH, MAX_LENGTH)).distinct()
    deletions = forms.withColumn(
        "position", explode(sequence(lit(1), length(form)))
    ).withColumn("rest", overlay(form, lit(""), position, 1))
    # The number of forms per deletion key is bounded by the alphabet size, so neither join has a hot key.
    buckets = deletions.groupBy("position", "rest").agg(
        F.min(form).alias("other"), count("*").alias("forms")
    )
    substitutions = deletions.join(
        buckets.where(col("forms") > 1), ["position", "rest"]
    ).select(form, "other")
    insertions = buckets.join(
        forms.withColumnRenamed("form", "rest"), "rest", "left_semi"
    ).select(col("rest").alias("form"), "other")
    return substitutions.unionByName(insertions)


def group_spelling_variants(raw: DataFrame) -> DataFrame:
    """Map each item name to ``canonical_item``, the most frequent spelling in its group."""
    trimmed = raw.select(trim("item").alias("item")).where(
        is_present(col("item")) & (col("item") != "")
    )
    counts = trimmed.groupBy("item").agg(count("*").alias("records"))
    names = materialize(counts.withColumn("form", normalize_name(col("item"))))
    roots = connected_components(
        build_single_edit_edges(names.select("form"))
    ).withColumnRenamed("node", "form")
    grouped = lookup(names, roots, ["form"]).withColumn(
        "root", coalesce("root", "form")
    )
    canonical_names = grouped.groupBy("root").agg(
        F.min(struct(-col("records"), "item"))["item"].alias("canonical_item"),
        count("*").alias("group_size"),
    )
    return lookup(grouped, canonical_names, ["root"]).select(
        "item", "records", "canonical_item", "group_size"
    )


def run_item_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group case variants and transitively linked misspellings of each item name under its most frequent spelling."""
    return group_spelling_variants(read_records(spark, data_dir))
