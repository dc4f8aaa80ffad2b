"""Export of the full event table in display order, with support for pagination.

``<export_dir>/rows`` holds the data files, whose rows are globally sorted in file name order.
``<export_dir>/index`` records each file's row number range, so rows can be numbered without
moving them all to a single partition.
"""

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators.panels import newest_first
from tillstream.operators.skew import broadcast_if_small
from tillstream.schema import DISPLAY_COLUMNS, STORED_SCHEMA
from tillstream.scratch import save

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
MAX_FILES = 100_000
FILE_ROWS = 4_000_000

_INDEX_SCHEMA = "file_name string, first_place bigint, last_place bigint"


def export_in_display_order(
    events: DataFrame, export_dir: str, file_rows: int = FILE_ROWS
) -> None:
    """Write the export to a new directory, in files of about ``file_rows`` rows."""
    num_files = min(math.ceil(events.count() / file_rows) or 1, MAX_FILES)
    sorted_events = (
        events.select(*DISPLAY_COLUMNS, _origin(events).alias("origin"))
        .repartitionByRange(num_files, *newest_first(), "origin")
        .drop("origin")
        .sortWithinPartitions(*newest_first())
    )
    exported_events = save(sorted_events, f"{export_dir}/rows")
    last_row_number = F.sum("count").over(Window.orderBy("file_name"))
    counts = exported_events.groupBy(
        F.col("_metadata.file_name").alias("file_name")
    ).count()
    counts.select(
        "file_name",
        (last_row_number - F.col("count") + 1).alias("first_place"),
        last_row_number.alias("last_place"),
    ).write.parquet(f"{export_dir}/index")


def _origin(events: DataFrame) -> Column:
    """Hash each row's source file and index, if known, so duplicate rows can span partitions."""
    try:
        file_metadata = events.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(0)
    return F.xxhash64(file_metadata["file_name"], file_metadata["row_index"])


def read_export(
    spark: SparkSession, export_dir: str, row_range: range | None = None
) -> DataFrame:
    """Read exported rows, numbered in ``place``, skipping files outside ``row_range`` if given."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{export_dir}/index")
    events = spark.read.schema(STORED_SCHEMA).parquet(f"{export_dir}/rows")
    file_name = F.col("_metadata.file_name")
    if row_range is not None:
        in_range = (F.col("last_place") >= row_range.start) & (
            F.col("first_place") < row_range.stop
        )
        events = events.filter(
            file_name.isin([row.file_name for row in index.filter(in_range).collect()])
        )
    numbered_events = (
        events.select(*DISPLAY_COLUMNS, file_name, "_metadata.row_index")
        .join(broadcast_if_small(index), "file_name")
        .select(
            (F.col("first_place") + F.col("row_index")).alias("place"), *DISPLAY_COLUMNS
        )
    )
    if row_range is None:
        return numbered_events
    return numbered_events.filter(
        F.col("place").between(row_range.start, row_range.stop - 1)
    )
