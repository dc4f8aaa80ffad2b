"""Maintenance queries over a large table's commit history and directory listing.

``commits`` has one row per version, ``entries`` one per file that a version added or removed,
and ``listing`` one per file found in the table directory.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import floor_divide, instant
from tillstream.operators.ordered import with_preceding_sum
from tillstream.operators.skew import join_lookup
from tillstream.scratch import materialize

TARGET_FILE_BYTES = 128 * 2**20


def recent_operations(
    commits: DataFrame, entries: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the latest ``limit`` commits, ranked newest first, with added and removed totals."""

    def sum_if(name: str, condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).alias(name)

    recent_commits_df = commits.orderBy(F.desc("table_version")).limit(limit)
    is_add = F.col("is_add")
    size = F.col("size_bytes")
    rank = F.row_number().over(Window.orderBy(F.desc("table_version")))
    totals_df = (
        entries.join(F.broadcast(recent_commits_df), "table_version")
        .unionByName(recent_commits_df, allowMissingColumns=True)
        .groupBy("table_version", "committed_at", "op_name")
        .agg(
            sum_if("files_added", is_add, F.lit(1)),
            sum_if("bytes_added", is_add, size),
            sum_if("files_removed", ~is_add, F.lit(1)),
            sum_if("bytes_removed", ~is_add, size),
            sum_if("records_added", is_add, F.col("num_records")),
        )
    )
    return totals_df.select(
        "table_version", rank.alias("place"), *totals_df.columns[1:]
    )


def latest_file_entries(entries: DataFrame) -> DataFrame:
    """Return the highest-version entry for each path. The file is live if that entry is an add."""
    detail_cols = ("is_add", "size_bytes", "num_records")
    return entries.groupBy("file_path").agg(
        F.max("table_version").alias("table_version"),
        *(F.max_by(name, "table_version").alias(name) for name in detail_cols),
    )


def is_hidden(path: Column) -> Column:
    """Return whether any path component starts with a dot or an underscore."""
    return path.rlike("(^|/)[._]")


def find_vacuum_candidates(
    listing: DataFrame, entries: DataFrame, commits: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return listed, non-hidden files that have been unreferenced since before ``cutoff``.

    Age is measured from the removing commit for a ``replaced`` file, and from the modification
    time for an ``orphan`` (a file that the table never referenced).
    """
    latest_df = latest_file_entries(entries).select(
        "file_path", "table_version", "is_add"
    )
    timestamped_df = join_lookup(
        latest_df,
        commits.select("table_version", "committed_at"),
        ["table_version"],
        "left",
    )
    is_orphan = F.isnull("is_add")
    unused_since = F.when(is_orphan, F.col("modified_at")).when(
        ~F.col("is_add"), F.col("committed_at")
    )
    return (
        listing.filter(~is_hidden(F.col("file_path")))
        .join(timestamped_df, "file_path", "left")
        .select(
            "file_path",
            F.when(is_orphan, "orphan").otherwise("replaced").alias("reason"),
            unused_since.alias("unused_since"),
            "size_bytes",
        )
        .filter(F.col("unused_since") < instant(cutoff))
    )


def audit_folder(listing: DataFrame, entries: DataFrame) -> DataFrame:
    """Count files, bytes and known records by state: live, missing, replaced, hidden or orphan."""
    is_listed = F.isnotnull("listed_bytes")
    file_state = (
        F.when(F.col("is_add"), F.when(is_listed, "live").otherwise("missing"))
        .when(~F.col("is_add"), "replaced")
        .when(is_hidden(F.col("file_path")), "hidden")
        .otherwise("orphan")
    )
    return (
        listing.select("file_path", F.col("size_bytes").alias("listed_bytes"))
        .join(latest_file_entries(entries), "file_path", "full")
        .filter(is_listed | F.col("is_add"))
        .groupBy(file_state.alias("file_state"))
        .agg(
            F.count("*").alias("files"),
            F.sum(F.coalesce("listed_bytes", "size_bytes")).alias("total_bytes"),
            F.coalesce(F.sum("num_records"), F.lit(0)).alias("known_records"),
        )
    )


def group_small_files(
    entries: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Bin-pack live files smaller than ``target_bytes`` into groups no larger than that size.

    Files are sorted by descending size, and ``group_no`` is the total padded size of the
    preceding files floor-divided by the target, so only a prefix sum is needed. A file of size
    ``s`` is padded to ``s * target / (target - s)``. This reserves just enough space for the file
    that crosses a bin boundary, so small files fill their groups almost completely.
    """
    small_files_df = materialize(
        latest_file_entries(entries)
        .filter(F.col("is_add") & (F.col("size_bytes") < target_bytes))
        .select("file_path", "size_bytes")
    )
    size = F.greatest("size_bytes", F.lit(0))
    headroom = target_bytes - size
    padded_size = F.call_function(
        "div", size.cast("decimal(19,0)") * target_bytes + headroom - 1, headroom
    )
    weight = F.when(size < headroom, padded_size).otherwise(target_bytes)
    prefix_sums_df = with_preceding_sum(
        small_files_df, "start", weight, largest="size_bytes", tie="file_path"
    )
    return prefix_sums_df.select(
        "file_path",
        "size_bytes",
        floor_divide(F.col("start"), target_bytes).alias("group_no"),
    )
