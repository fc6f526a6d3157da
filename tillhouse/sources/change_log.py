"""A merge-on-read keyed table. Updates are appended, so write cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.sources.warehouse import BATCH_COLUMN, Table, Warehouse

_COMPACTED_BATCH_ID = -1


@dataclass(frozen=True)
class ChangeLog:
    """A log of row versions. Each batch appends its changed rows, and ``latest`` resolves each key's current version.

    ``latest`` must be insensitive to row order and duplicates, so that a batch can be replayed at any time.
    """

    table: Table
    latest: Callable[[DataFrame], DataFrame]
    batches_between_folds: int = 100

    def versions(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.table).drop(BATCH_COLUMN)

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row for each key. Filters on the key are pushed down to the file scan."""
        return self.latest(self.versions(warehouse))

    def add(self, warehouse: Warehouse, batch_id: int, changes_df: DataFrame) -> None:
        """Append a batch. Periodically compact the log, but only if it has doubled, to limit write amplification."""
        warehouse.append(self.table, batch_id, changes_df)
        if (batch_id + 1) % self.batches_between_folds == 0:
            log_df = warehouse.read(self.table)
            if (
                log_df.count()
                >= 2 * log_df.filter(col(BATCH_COLUMN) == _COMPACTED_BATCH_ID).count()
            ):
                warehouse.replace(
                    self.table,
                    self.current(warehouse).withColumn(
                        BATCH_COLUMN, lit(_COMPACTED_BATCH_ID)
                    ),
                )
