"""Digests that identify which buckets differ between two table versions, so only those need to be compared.

Rows are bucketed by a hash of their key, or of all their values. A bucket's digest is its row count and the sums of two
64-bit row hashes. Sums are independent of row order and, unlike XOR, change with every duplicate row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.columns import column
from tillhouse.operators.changes import SIDE
from tillhouse.operators.joins import LookupTable

BUCKETS = 1 << 20

_BUCKET_COLUMN = "digest_bucket"
_DIGEST_COLUMNS = ("rows", "first_sum", "second_sum")


def _null_safe_hash(df: DataFrame, columns: Sequence[str], seed: int) -> Column:
    """Hash values with null flags. Spark's hashes skip nulls and would miss a value moving to an adjacent column."""
    nested_cols = {
        field.name
        for field in df.schema
        if field.dataType.typeName() in ("array", "map", "struct")
    }
    values = [
        to_json(column(name)) if name in nested_cols else column(name)
        for name in columns
    ]
    return xxhash64(
        lit(seed), *(part for value in values for part in (value.isNull(), value))
    )


@dataclass(frozen=True)
class Digests:
    """Digest configuration for a table's ``columns``. Only digests with the same configuration are comparable.

    Bucket pruning is effective as long as the number of changes does not greatly exceed ``buckets``.
    """

    columns: Sequence[str]
    keys: Sequence[str] = ()
    buckets: int = BUCKETS

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _BUCKET_COLUMN,
            pmod(_null_safe_hash(df, self.keys or self.columns, 0), lit(self.buckets)),
        )

    def of(self, df: DataFrame, *version_cols: str) -> DataFrame:
        """Compute one digest per ``version_cols`` group and bucket, with a flag for duplicate keys."""
        hashes = (
            _null_safe_hash(df, self.columns, seed).cast("decimal(28,0)")
            for seed in (1, 2)
        )
        hashed = self._with_bucket(df).select(
            *version_cols,
            _BUCKET_COLUMN,
            _null_safe_hash(df, self.keys, 3).alias("key"),
            *(
                expr.alias(name)
                for name, expr in zip(_DIGEST_COLUMNS, (lit(1), *hashes))
            ),
        )
        sums = [F.sum(name).alias(name) for name in _DIGEST_COLUMNS]
        if self.keys:
            hashed = hashed.groupBy(*version_cols, _BUCKET_COLUMN, "key").agg(*sums)
        return hashed.groupBy(*version_cols, _BUCKET_COLUMN).agg(
            *sums, (F.max("rows") > 1).alias("has_repeated_key")
        )

    def differing_rows(
        self, versions: DataFrame, digests: DataFrame, *comparison_cols: str
    ) -> DataFrame:
        """Filter two versions to the buckets whose digests differ or that contain a duplicate key.

        Both inputs need a ``side`` column, plus ``comparison_cols`` when comparing several pairs of versions. Rows are
        filtered as they are read. If less than a tenth would be pruned, ``versions`` is returned unfiltered.
        """
        keys = [*comparison_cols, _BUCKET_COLUMN]
        sides = (col(SIDE) < 0, col(SIDE) > 0)
        before, after = (
            struct(*(F.sum(when(side, col(name))) for name in _DIGEST_COLUMNS))
            for side in sides
        )
        differs = (before != after) | F.max("has_repeated_key")
        buckets = digests.groupBy(keys).agg(
            differs.alias("differs"), F.sum("rows").alias("rows")
        )
        pair_count = approx_count_distinct(xxhash64(lit(0), *comparison_cols))
        changed = LookupTable(
            buckets.filter("differs"),
            keys,
            col("rows"),
            buckets=count("*"),
            pairs=pair_count,
        )
        if changed.measured["buckets"] > 0.9 * self.buckets * changed.measured["pairs"]:
            return versions
        return changed.holding(self._with_bucket(versions)).drop(_BUCKET_COLUMN)
