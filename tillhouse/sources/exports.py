"""CSV exports that round-trip without data loss."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame

from tillhouse.sources.folders import OwnedFolder
from tillhouse.sources.warehouse import Table, Warehouse

# RFC 4180 quoting. A null is an empty field, and an empty string is a pair of quotes.
_DIALECT = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

ROWS_PER_FILE = 1_000_000


def export_csv(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a CSV table with ``df`` and return the data read back with the same schema.

    External tools can find the files at ``warehouse.location(table)``. Multiline CSV is not splittable, so the files
    are kept small.
    """
    if len(df.columns) - len(table.partition_by) < 2:
        raise ValueError(
            "an export needs two columns in its files, because a lone null would be a blank line"
        )

    def write(folder: OwnedFolder) -> None:
        writer = (
            df.hint("rebalance", *table.partition_by)
            .write.mode("append")
            .partitionBy(*table.partition_by)
        )
        writer.options(
            **_DIALECT,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=ROWS_PER_FILE,
        ).csv(folder.path)

    # Spark reads empty fields as null regardless of nullValue. An empty nullValue would also nullify empty strings.
    read_options = {
        **_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    csv_table = replace(table, file_format="csv", read_options=read_options)
    return warehouse.replace_files(csv_table, df.schema, write).select(df.columns)
