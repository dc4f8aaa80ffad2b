"""A versioned Parquet table for clusters that have no table format installed.

Spark writes each change to a new directory, ``data/segment=<name>``, which becomes visible once
a snapshot is committed to ``versions``. Data files are immutable, so readers never see partial
writes or duplicate rows.
"""

import heapq
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstream.operators.upkeep import TARGET_FILE_BYTES, find_vacuum_candidates
from tillstream.scratch import materialize
from tillstream.session import run_concurrently
from tillstream.settings import DEFAULT_RETENTION_HOURS
from tillstream.sources.folders import create_empty_df
from tillstream.sources.snapshots import Batch, Segment, Snapshot, SnapshotFolder
from tillstream.storage import OwnedFolder, Storage, create_parquet_writer

ADDED_IN_COL = "added_in"
_SEGMENT_COL = "segment"

# Maximum number of directory or file names to broadcast, at under 200 bytes each.
_MAX_BROADCAST_NAMES = 100_000

# Directories written by this run, keyed by segment name, and their replacement times per table.
_OWN: dict[str, OwnedFolder] = {}
_REPLACED_AT: dict[str, dict[str, datetime]] = {}


class UnknownVersionError(LookupError):
    """Raised when the requested table version does not exist."""


class VersionedTable:
    """A directory-backed table supporting appends, time travel, history, compaction and vacuum.

    Write methods return the new snapshot, or None if nothing was committed.
    """

    kind = "versioned"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._data = f"{self.path}/data"
        self._storage = Storage(spark, self.path)
        self._snapshots = SnapshotFolder(spark, f"{self.path}/versions")
        self._replaced_at = _REPLACED_AT.setdefault(self.path, {})

    def exists(self) -> bool:
        return self.latest_version() >= 0

    def latest_version(self) -> int:
        return self._snapshots.latest_version()

    def snapshot(self) -> Snapshot:
        return self._snapshots.load(self._snapshots.latest_version())

    def read(
        self,
        version: int | None = None,
        *,
        after: int = -1,
        with_added_in: bool = False,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), isolated from later writes.

        ``after`` selects only rows added after that version, pruning older segments.
        ``with_added_in`` includes the version in which each row was added.
        """
        latest = self.snapshot()
        version = latest.version if version is None else version
        if not 0 <= version <= latest.version:
            raise UnknownVersionError(f"{self.path} has no version {version}")
        requested = (
            latest if version == latest.version else self._snapshots.load(version)
        )
        # Prefer the current files if they still contain the version's rows, as they survive vacuum.
        source_snapshot = latest if version >= latest.base_version else requested
        segments = [
            segment
            for segment in source_snapshot.segments
            if segment.first_version <= version and segment.last_version > after
        ]
        df = self._scan(requested, segments)
        if any(s.first_version <= after or s.last_version > version for s in segments):
            df = df.filter(
                F.isnull(ADDED_IN_COL) | F.col(ADDED_IN_COL).between(after + 1, version)
            )
        return (
            _with_added_in(df, segments)
            if with_added_in
            else df.drop(ADDED_IN_COL, _SEGMENT_COL)
        )

    def history(self, limit: int = 10) -> DataFrame:
        """Return the last ``limit`` commits with their operation metrics, newest first."""

        def sum_metric(segments: str, metric: str) -> Column:
            return F.aggregate(
                f"{segments}.{metric}", F.lit(0).cast("bigint"), lambda acc, x: acc + x
            )

        latest_version = self._snapshots.latest_version()
        changes_df = self._snapshots.changes(
            range(max(0, latest_version - limit + 1), latest_version + 1)
        )
        return changes_df.select(
            "table_version",
            "committed_at",
            "op_name",
            sum_metric("added", "files").alias("files_added"),
            sum_metric("added", "size_bytes").alias("bytes_added"),
            sum_metric("removed", "files").alias("files_removed"),
            sum_metric("removed", "size_bytes").alias("bytes_removed"),
            sum_metric("added", "rows").alias("records_added"),
        ).orderBy(F.desc("table_version"))

    def files_on_disk(self) -> DataFrame:
        """List all data files, active or not, with ``file_path``, size and modification time."""
        files_df = self.spark.read.format("binaryFile").load(
            self._data, recursiveFileLookup=True
        )
        relative_path_pattern = (
            rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{self._storage.depth(self.path)}}}/(.*)"
        )
        return files_df.select(
            F.regexp_extract("path", relative_path_pattern, 1).alias("file_path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )

    def append(
        self, rows: DataFrame, batch: Batch | None = None, *, skip_empty: bool = False
    ) -> Snapshot | None:
        """Append rows as one version. New columns extend the schema and are null in older rows.

        A replayed ``batch`` is still evaluated, as stateful streams require, and then discarded.
        """
        _merge_schema(self.snapshot().columns, rows.schema)
        new_segments = self._write(rows)
        if skip_empty and not new_segments:
            return None
        return self._commit("append", rows.schema, new_segments, batch=batch)

    def append_each(
        self, dfs: Sequence[DataFrame], rows_per_file: int | None = None
    ) -> None:
        """Write the DataFrames concurrently, then commit each as a separate version, in order."""
        reduce(_merge_schema, (df.schema for df in dfs), self.snapshot().columns)
        write_tasks = (partial(self._write, df, rows_per_file) for df in dfs)
        for df, new_segments in zip(dfs, run_concurrently(self.spark, *write_tasks)):
            self._commit("append", df.schema, new_segments)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> Snapshot | None:
        """Overwrite the table with ``rows`` in a single commit."""
        return self._commit("replace", rows.schema, self._write(rows), batch=batch)

    def keep_only(
        self, snapshot: Snapshot, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Snapshot | None:
        """Delete the rows in ``snapshot`` that ``filter_fn`` excludes, preserving later appends."""
        df = _with_added_in(self._scan(snapshot, snapshot.segments), snapshot.segments)
        return self._rewrite(snapshot.segments, [filter_fn(df)], "delete")

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> Snapshot | None:
        """Merge files until no two fit within ``target_bytes``. Replaced files remain until vacuum.

        Segments are rewritten in full, starting with those made up mostly of small files. Any
        other segment is rewritten only if it contains one of the two smallest remaining files, so
        cost scales with the data appended since the last compaction rather than with table size.
        """
        compacted = None
        while (current := self.snapshot()).files > 1:
            candidates = [
                s
                for s in current.segments
                if 2 * s.size_bytes <= target_bytes * s.files
            ]
            if sum(segment.files for segment in candidates) < 2:
                candidates = self._holding_a_fitting_pair(
                    current.segments, target_bytes
                )
            if not (
                merged := candidates and self._merge(current, candidates, target_bytes)
            ):
                break
            compacted = merged
            if merged.version > current.version + 1:
                # A concurrent writer has committed. Leave its files for the next compaction.
                break
        return compacted

    def vacuum(
        self,
        retention_hours: float = DEFAULT_RETENTION_HOURS,
        *,
        now: datetime | None = None,
        dry_run: bool = False,
    ) -> DataFrame:
        """List files unreferenced for longer than the retention period and delete eligible ones.

        Only files that this run both wrote and replaced are deleted; they are flagged as
        ``deleted``. Files left by other runs are listed for cleanup with external storage tools.
        """
        if retention_hours < 0:
            raise ValueError("retention_hours must not be negative")
        cutoff = (now or datetime.now(UTC)) - timedelta(hours=retention_hours)
        segment_name = F.regexp_extract(
            "file_path", f"^data/{_SEGMENT_COL}=([^/]+)/", 1
        )
        # List files first so that concurrent writes are excluded rather than mistaken for orphans.
        files_df = self.files_on_disk()
        changes_df = self._snapshots.changes()
        entries_df = changes_df.unpivot(
            "table_version", ["added", "removed"], "change", "segments"
        )
        file_entries_df = entries_df.select(
            "table_version",
            (F.col("change") == "added").alias("is_add"),
            F.explode("segments.name").alias(_SEGMENT_COL),
            F.lit(None).cast("bigint").alias("num_records"),
        ).join(files_df.withColumn(_SEGMENT_COL, segment_name), _SEGMENT_COL)
        candidates_df = materialize(
            find_vacuum_candidates(files_df, file_entries_df, changes_df, cutoff)
        )
        deleted = [] if dry_run else self.remove_replaced(cutoff)
        return candidates_df.withColumn("deleted", segment_name.isin(deleted))

    def remove_replaced(self, cutoff: datetime) -> list[str]:
        """Delete segments this run wrote and replaced before ``cutoff``, and return their names."""
        expired = [
            name
            for name, replaced_at in list(self._replaced_at.items())
            if replaced_at < cutoff
        ]
        deleted = [
            name for name in expired if (folder := _OWN.get(name)) and folder.remove()
        ]
        for name in deleted:
            self._replaced_at.pop(name, None)
            _OWN.pop(name, None)
        return deleted

    def _folder(self, segment: Segment) -> str:
        return f"{self._data}/{_SEGMENT_COL}={segment.name}"

    def _scan(self, snapshot: Snapshot, segments: Sequence[Segment]) -> DataFrame:
        """Read rows with their ``segment`` and ``added_in`` (set only in rewritten files)."""
        schema = StructType(
            [StructField.fromJson(column) for column in snapshot.columns]
        )
        schema.add(ADDED_IN_COL, "long").add(_SEGMENT_COL, "string")
        if not segments:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*map(self._folder, segments))

    def _holding_a_fitting_pair(
        self, segments: list[Segment], target_bytes: int
    ) -> list[Segment]:
        """Return the segments of the two smallest files if their combined size fits the target."""
        paths = list(map(self._folder, segments))
        files_df = self.spark.read.load(paths, format="binaryFile", basePath=self._data)
        names, sizes = zip(
            *files_df.select(_SEGMENT_COL, "length")
            .orderBy("length", _SEGMENT_COL)
            .take(2)
        )
        return [s for s in segments if s.name in names and sum(sizes) <= target_bytes]

    def _merge(
        self, current: Snapshot, old_segments: list[Segment], target_bytes: int
    ) -> Snapshot | None:
        """Bin-pack the files in ``old_segments`` and rewrite each bin as a single file."""
        file_sizes = {}
        for segment in old_segments:
            file_sizes |= self._storage.data_files(self._folder(segment))
        bins = bin_pack_files(file_sizes, target_bytes)
        df = self._scan(current, old_segments)
        if len(bins) == 1:
            return self._rewrite(
                old_segments, [_with_added_in(df, old_segments).coalesce(1)]
            )

        position_cols = {
            "_file": F.col("_metadata.file_name"),
            "_row": F.col("_metadata.row_index"),
        }
        bin_by_file = {
            name: bin_id
            for bin_id, file_names in enumerate(bins)
            for name in file_names
        }
        df = _with_added_in(df.withColumns(position_cols), old_segments)
        df = _with_path_number(df, "_file", "_group", bin_by_file)

        def repartition_by_bin(condition: Column, num_files: int) -> DataFrame:
            binned_df = df.filter(condition).repartitionById(
                num_files, F.col("_group").cast("int")
            )
            return binned_df.sortWithinPartitions(ADDED_IN_COL, *position_cols).drop(
                "_group", *position_cols
            )

        # Give the smallest file its own segment so it can be compacted again without the others.
        is_smallest = F.col("_group") == 0
        return self._rewrite(
            old_segments,
            [
                repartition_by_bin(~is_smallest, len(bins) - 1),
                repartition_by_bin(is_smallest, 1),
            ],
        )

    def _write(
        self, rows: DataFrame, rows_per_file: int | None = None
    ) -> list[Segment]:
        """Write rows to a new, uncommitted segment. Return an empty list if there are no rows."""
        folder = OwnedFolder(self.spark, self._data, f"{_SEGMENT_COL}=")
        observation = Observation()
        write_options = (
            {} if rows_per_file is None else {"maxRecordsPerFile": rows_per_file}
        )
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        create_parquet_writer(observed_df).options(**write_options).parquet(folder.path)
        if not (row_count := observation.get["rows"]):
            folder.remove()
            return []
        _OWN[folder.token] = folder
        return [Segment(folder.token, row_count, *self._storage.usage(folder.path))]

    def _rewrite(
        self,
        old_segments: Sequence[Segment],
        dfs: Sequence[DataFrame],
        op_name: str = "compact",
    ) -> Snapshot | None:
        """Replace ``old_segments`` with ``dfs``, writing one file per partition.

        The DataFrames must be read from those segments and include ``added_in``.
        """
        new_segments = [
            segment for df in dfs for segment in self._write(df, rows_per_file=0)
        ]
        return self._commit(
            op_name,
            dfs[0].drop(ADDED_IN_COL).schema,
            new_segments,
            rewritten=old_segments,
        )

    def _commit(
        self,
        op_name: str,
        schema: StructType,
        new_segments: Sequence[Segment],
        *,
        batch: Batch | None = None,
        rewritten: Sequence[Segment] = (),
    ) -> Snapshot | None:
        """Commit ``new_segments``, or discard them on a batch replay or a conflicting rewrite."""
        while True:
            current = self.snapshot()
            if (batch and current.has_applied(batch)) or set(rewritten) - set(
                current.segments
            ):
                for segment in new_segments:
                    _OWN.pop(segment.name).remove()
                return None
            next_snapshot = _build_next_snapshot(
                current, op_name, schema, new_segments, batch, rewritten
            )
            if self._snapshots.publish(next_snapshot):
                break
        for old_segment in next_snapshot.removed:
            if old_segment.name in _OWN:
                self._replaced_at[old_segment.name] = datetime.fromisoformat(
                    next_snapshot.committed_at
                )
        return next_snapshot


def bin_pack_files(file_sizes: dict[str, int], target_bytes: int) -> list[list[str]]:
    """Pack files into bins, returned smallest first, so no two fit ``target_bytes`` together.

    Each file is added to the smallest bin if it fits. That is usually the newest bin, which
    preserves time locality, so time filters can still skip most of a compacted file.
    """
    bins: list[tuple[int, list[str]]] = []
    for name, size in file_sizes.items():
        fits = bins and bins[0][0] + size <= target_bytes
        bin_size, file_names = heapq.heappop(bins) if fits else (0, [])
        file_names.append(name)
        heapq.heappush(bins, (bin_size + size, file_names))
    return [file_names for _, file_names in sorted(bins)]


def _with_added_in(rows: DataFrame, segments: Sequence[Segment]) -> DataFrame:
    """Populate ``added_in`` for appended rows, which are written before their version is known."""
    version_by_segment = {segment.name: segment.last_version for segment in segments}
    joined_df = _with_path_number(rows, _SEGMENT_COL, "_version", version_by_segment)
    return joined_df.withColumn(
        ADDED_IN_COL, F.coalesce(ADDED_IN_COL, "_version")
    ).drop(_SEGMENT_COL, "_version")


def _with_path_number(
    rows: DataFrame, key_col: str, value_col: str, mapping: dict[str, int]
) -> DataFrame:
    """Add ``value_col`` by joining ``mapping`` on the directory or file name in ``key_col``."""
    schema = pa.schema({key_col: pa.string(), value_col: pa.int64()})
    arrow_table = pa.table([list(mapping), list(mapping.values())], schema=schema)
    lookup_df = rows.sparkSession.createDataFrame(arrow_table)
    can_broadcast = len(mapping) <= _MAX_BROADCAST_NAMES
    return rows.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df, key_col, "left"
    )


def _build_next_snapshot(
    current: Snapshot,
    op_name: str,
    schema: StructType,
    new_segments: Sequence[Segment],
    batch: Batch | None,
    rewritten: Sequence[Segment],
) -> Snapshot:
    version = current.version + 1
    is_replace = op_name == "replace"
    removed = current.segments if is_replace else list(rewritten)
    first_version = min(
        (segment.first_version for segment in rewritten), default=version
    )
    last_version = max((segment.last_version for segment in rewritten), default=version)
    added = [
        replace(segment, first_version=first_version, last_version=last_version)
        for segment in new_segments
    ]
    deletes_rows = is_replace or sum(s.rows for s in removed) > sum(
        s.rows for s in added
    )
    removed_set = set(removed)
    return Snapshot(
        version=version,
        op_name=op_name,
        committed_at=datetime.now(UTC).isoformat(),
        base_version=version if deletes_rows else current.base_version,
        columns=_merge_schema([] if is_replace else current.columns, schema),
        batches=current.batches | dict([batch] if batch else []),
        segments=[segment for segment in current.segments if segment not in removed_set]
        + added,
        added=added,
        removed=removed,
    )


def _merge_schema(columns: list[dict], incoming: StructType) -> list[dict]:
    """Return the existing columns followed by any new ones. Type changes are rejected."""
    merged = {column["name"].lower(): column for column in columns}
    for field in incoming.toNullable():
        if field.name.lower() in (ADDED_IN_COL, _SEGMENT_COL):
            raise ValueError(f"the column name {field.name} is reserved")
        existing = StructField.fromJson(
            merged.setdefault(field.name.lower(), field.jsonValue())
        )
        if existing.dataType != field.dataType:
            raise TypeError(
                f"column {field.name} is {existing.dataType.simpleString()} in the table, "
                f"not {field.dataType.simpleString()}"
            )
    return list(merged.values())
