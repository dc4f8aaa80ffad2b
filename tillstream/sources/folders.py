"""Helpers for plain Parquet files, whose schemas and time zone handling may vary by writer."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.times import ntz_to_utc
from tillstream.schema import STORED_SCHEMA
from tillstream.storage import Storage


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*columns).limit(0)


def read_parquet_folder(
    spark: SparkSession, folder: str, schema: str = STORED_SCHEMA
) -> DataFrame:
    """Read only the top-level ``.parquet`` files, returning an empty DataFrame if there are none.

    Columns are matched by name and missing ones are null. Naive timestamps are read as UTC.
    """
    storage = Storage(spark, folder)
    pattern = f"{folder}/*.parquet"
    if not storage.matches(pattern):
        return create_empty_df(spark, schema)
    # The glob also matches directories. Filtering on the path prunes their files before reading.
    top_level_regex = rf"^[^/]*(//[^/]*)?(/[^/]+){{{storage.depth(folder) + 1}}}$"
    df = spark.read.schema(schema).parquet(pattern, recursiveFileLookup=True)
    return df.filter(F.col("_metadata.file_path").rlike(top_level_regex))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, discovering new files recursively."""
    if Storage(spark, path).is_file(path):
        # The streaming file source only accepts directories and globs.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def with_utc_times(rows: DataFrame) -> DataFrame:
    """Convert all ``timestamp_ntz`` columns to ``timestamp``, interpreting them as UTC."""
    ntz_columns = [name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"]
    return rows.withColumns({name: ntz_to_utc(F.col(name)) for name in ntz_columns})


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(with_utc_times, dfs),
    )
