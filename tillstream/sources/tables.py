"""Open tables by path, detecting their format automatically."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import STORED_SCHEMA
from tillstream.sources.delta import DeltaTable, is_delta_table
from tillstream.sources.folders import create_empty_df
from tillstream.sources.keyed import KeyedTable, get_key_columns
from tillstream.sources.versioned import VersionedTable
from tillstream.storage import Storage

Table = VersionedTable | DeltaTable
TABLE_FORMATS = ("parquet", "delta")


@dataclass(frozen=True)
class PlainParquetTable:
    """A Parquet file or directory. Subdirectories are read only if they are partitions."""

    spark: SparkSession
    path: str

    kind = "plain"

    def read(self) -> DataFrame:
        """Read all files with schema merging, preserving the stored column types."""
        return self.spark.read.parquet(self.path, mergeSchema=True)


def open_table(
    spark: SparkSession, path: str, table_format: str | None = None
) -> Table:
    """Open the table at ``path``. ``table_format`` selects the format for a new table."""
    if table_format not in (None, *TABLE_FORMATS):
        raise ValueError(f"the table format must be one of {', '.join(TABLE_FORMATS)}")
    table = VersionedTable(spark, path)
    if table.exists():
        return KeyedTable(spark, path) if get_key_columns(table.snapshot()) else table
    if table_format == "delta" or is_delta_table(spark, path):
        return DeltaTable(spark, path)
    return table


def find_table(spark: SparkSession, path: str) -> Table | PlainParquetTable | None:
    """Return the table at ``path`` in any format, or None if nothing has been committed."""
    storage = Storage(spark, path)
    if storage.is_file(path):
        return PlainParquetTable(spark, path)
    if (table := open_table(spark, path)).exists():
        return table
    if not storage.exists(path):
        return None
    first_commit_pending = storage.matches(
        f"{path}/data/segment=*"
    ) and not storage.data_files(path)
    return None if first_commit_pending else PlainParquetTable(spark, path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot of an event table or plain Parquet. Return an empty DataFrame if missing."""
    table = find_table(spark, path)
    if isinstance(table, PlainParquetTable):
        return spark.read.schema(STORED_SCHEMA).parquet(path)
    return table.read() if table else create_empty_df(spark, STORED_SCHEMA)
