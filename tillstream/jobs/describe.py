"""Column profiling for an existing table, given only its path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.tables import find_table


def describe_table(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per column with the table kind, data type, and row, null and distinct counts.

    Counts are exact and computed in a single scan. NaN equals NaN, and -0.0 equals 0.0.
    """
    table = find_table(spark, path)
    if table is None:
        raise FileNotFoundError(f"there is no table at {path}")
    df = table.read()
    profiles = []
    for name, dtype in df.dtypes:
        column = F.col("`{}`".format(name.replace("`", "``")))
        profiles.append(
            F.struct(
                F.lit(table.kind).alias("table_kind"),
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("column_type"),
                F.count("*").alias("total_rows"),
                F.count_if(column.isNull()).alias("null_rows"),
                F.count_distinct(column).alias("distinct_values"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
