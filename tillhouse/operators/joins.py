"""Many-to-one joins that handle an arbitrarily large right side and hot keys on the left side."""

import operator
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tillhouse.columns import column
from tillhouse.operators.bloom import MAX_KEYS, BloomFilter
from tillhouse.sources.scratch import materialize, materialize_and_measure

HOT_KEY_SAMPLE_FRACTION = 0.01
# Size limit for a shuffle hash join: one task can build the hash table even if every row lands in its partition.
HASHED_TABLE_BYTES = 64 * 1024 * 1024

_WEIGHT = "_lookup_weight"
_WAYS = "_lookup_ways"
_SALT = "_lookup_salt"


class LookupTable:
    """A materialized lookup table with at most one row per key, which picks a join strategy from its measured size.

    Within the session's broadcast threshold it is broadcast, and the left side is not shuffled. Above it, both sides
    are shuffled once, and hot keys are salted across several tasks. When few rows are expected to match, a Bloom
    filter keeps non-matching rows out of that shuffle. Up to ``HASHED_TABLE_BYTES`` a shuffle hash join is used, so
    the left side is streamed without buffering or sorting. Every strategy returns the same result.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        weight: Column | None = None,
        *,
        is_stored: bool = False,
        **aggregates: Column,
    ) -> None:
        """``weight`` estimates the number of left-side rows per key. If omitted, the left side is sampled instead.

        Set ``is_stored`` to skip materializing an already stored table. Results of ``aggregates`` go in ``measured``.
        """
        self.on = list(on)
        aggregates |= {"_bytes": F.sum(_estimate_row_bytes(table)), "_keys": count("*")}
        if weight is not None:
            table, aggregates = (
                table.withColumn(_WEIGHT, weight),
                aggregates | _weight_aggregates(),
            )
        if is_stored:
            materialized = table
            self.measured = (
                table.agg(*(expr.alias(name) for name, expr in aggregates.items()))
                .first()
                .asDict()
            )
        else:
            materialized, self.measured = materialize_and_measure(table, **aggregates)
        self.rows = materialized.drop(_WEIGHT)
        self._bytes = self.measured.pop("_bytes") or 0
        self.is_small = self._bytes <= _get_broadcast_threshold(table.sparkSession)
        self._keys = self.measured.pop("_keys")
        self._hot = None
        if weight is not None:
            self._hot = _find_hot_keys(
                materialized,
                self.on,
                self.measured.pop("_total"),
                self.measured.pop("_heaviest"),
            )

    def attach(
        self,
        rows: DataFrame,
        value_exprs: Mapping[str, Column] | None = None,
        *,
        costly: bool = False,
        sparse: bool = False,
        spread: Column | None = None,
    ) -> DataFrame:
        """Left-join ``rows`` to the table, adding its columns or only the ``value_exprs`` computed from them.

        Set ``costly`` if ``rows`` is more expensive to recompute than to store; it is then materialized if it has to
        be sampled. Set ``sparse`` if few rows match and the rest are cheaper to scan twice than to shuffle. ``spread``
        is the source of the salt: a number that varies among the rows of a key, by default the partition ID.
        """
        on = self.on
        table = (
            self.rows
            if value_exprs is None
            else self.rows.withColumns(dict(value_exprs)).select(*on, *value_exprs)
        )
        if self.is_small:
            return rows.join(broadcast(table), on, "left")
        if costly and self._hot is None:
            rows = materialize(rows)
        # The Bloom filter needs matching key types, because equal numbers of different types hash differently.
        if (
            not sparse
            or self._keys > MAX_KEYS
            or rows.select(on).dtypes != table.select(on).dtypes
        ):
            return self._join_salted(rows, table, spread)
        candidates, unmatched = self._bloom_filter.split(rows)
        return self._join_salted(candidates, table, spread).unionByName(
            unmatched, allowMissingColumns=True
        )

    @cached_property
    def _bloom_filter(self) -> BloomFilter:
        return BloomFilter(self.rows, self.on, self._keys)

    def _join_salted(
        self, rows: DataFrame, table: DataFrame, spread: Column | None
    ) -> DataFrame:
        on, hot_keys = self.on, self._hot
        if hot_keys is None:
            key_counts = (
                rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
                .groupBy(on)
                .agg(count("*").alias(_WEIGHT))
            )
            key_counts, metrics = materialize_and_measure(
                key_counts, **_weight_aggregates()
            )
            hot_keys = _find_hot_keys(
                key_counts, on, metrics["_total"], metrics["_heaviest"]
            )

        spread = spark_partition_id() if spread is None else spread
        salt_count = coalesce(_WAYS, lit(1))
        has_null_key = reduce(operator.or_, (col(key).isNull() for key in on))
        salt = (
            when(has_null_key, spread).otherwise(pmod(spread, salt_count)).cast("long")
        )
        salted = (
            _with_salt_counts(rows, hot_keys, on).withColumn(_SALT, salt).drop(_WAYS)
        )
        all_salts = explode(sequence(lit(0).cast("long"), salt_count - 1))
        replicated = (
            _with_salt_counts(table, hot_keys, on)
            .withColumn(_SALT, all_salts)
            .drop(_WAYS)
        )
        if self._bytes <= HASHED_TABLE_BYTES:
            replicated = replicated.hint("shuffle_hash")
        return salted.join(replicated, [*on, _SALT], "left").drop(_SALT)

    def holding(self, rows: DataFrame) -> DataFrame:
        """Semi join: return the rows whose key is in the table."""
        return self._by_membership(rows, found=True)

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Anti join: return the rows whose key is not in the table."""
        return self._by_membership(rows, found=False)

    def sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the anti join (``lacking``) in two parts: rows found without a shuffle, and rows that needed one."""
        if self.is_small:
            return self.lacking(rows), rows.limit(0)
        if (
            self._keys > MAX_KEYS
            or rows.select(self.on).dtypes != self.rows.select(self.on).dtypes
        ):
            return rows.limit(0), self.lacking(rows)
        candidates, unmatched = self._bloom_filter.split(rows)
        flagged = self.attach(candidates, {"_found": lit(True)})
        return unmatched, flagged.filter(col("_found").isNull()).select(
            *map(column, rows.columns)
        )

    def _by_membership(self, rows: DataFrame, found: bool) -> DataFrame:
        flagged = self.attach(rows, {"_found": lit(True)}, sparse=True)
        return flagged.filter(col("_found").isNotNull() == found).select(
            *map(column, rows.columns)
        )


def _weight_aggregates() -> dict[str, Column]:
    return {"_total": F.sum(_WEIGHT), "_heaviest": F.max(_WEIGHT)}


def _find_hot_keys(
    weights: DataFrame, on: Sequence[str], total: float | None, max_weight: float | None
) -> DataFrame:
    """Return the keys whose weight exceeds half an average partition, with the number of salts for each.

    There are always fewer hot keys than twice the number of shuffle partitions, regardless of data size.
    """
    threshold = max(
        (total or 0)
        / (2 * int(weights.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        1,
    )
    hot_keys = weights.filter(col(_WEIGHT) > threshold).select(
        *on, ceil(col(_WEIGHT) / threshold).alias(_WAYS)
    )
    return hot_keys if (max_weight or 0) > threshold else hot_keys.limit(0)


def _with_salt_counts(
    rows: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add each hot key's salt count. Keys are aliased so plans and metrics distinguish this join from the lookup."""
    aliases = {key: f"_hot_{key}" for key in on}
    condition = [col(key) == col(alias) for key, alias in aliases.items()]
    return rows.join(
        broadcast(hot_keys.withColumnsRenamed(aliases)), condition, "left"
    ).drop(*aliases.values())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    weight: Column | None = None,
    costly: bool = False,
) -> DataFrame:
    """Left-join ``rows`` to a table that has at most one row per key. The table is materialized eagerly."""
    return LookupTable(table, on, weight).attach(rows, costly=costly)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``, using a ``LookupTable``. ``keys`` must be distinct."""
    return LookupTable(keys, keys.columns).holding(rows)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys``, using a ``LookupTable``. ``keys`` must be distinct."""
    return LookupTable(keys, keys.columns).lacking(rows)


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in a hash table, in bytes. Nested columns are measured as strings."""
    size = lit(32 + 16 * len(table.columns)).cast("long")
    for field in table.schema:
        if field.dataType.typeName() in ("string", "binary", "array", "map", "struct"):
            size += coalesce(octet_length(column(field.name).cast("string")), lit(0))
    return size


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
