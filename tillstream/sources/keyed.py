"""A versioned table with one current row per key."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.upkeep import TARGET_FILE_BYTES
from tillstream.sources.snapshots import Batch, Snapshot
from tillstream.sources.versioned import ADDED_IN_COL, VersionedTable

IS_DELETED_COL = "is_deleted"
_KEY_METADATA_FLAG = "is_key"


def get_key_columns(snapshot: Snapshot) -> list[str]:
    """Return the upsert key columns, or an empty list for an append-only table."""
    return [
        column["name"]
        for column in snapshot.columns
        if column["metadata"].get(_KEY_METADATA_FLAG)
    ]


def to_keyed_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_deleted`` if missing and flag the key columns in the schema metadata."""
    if IS_DELETED_COL not in df.columns:
        df = df.withColumn(IS_DELETED_COL, F.lit(False))
    return df.select(
        [
            F.col(c).alias(c, metadata={_KEY_METADATA_FLAG: c in keys})
            for c in df.columns
        ]
    )


class KeyedTable(VersionedTable):
    """A merge-on-read table: upserts append changed rows and reads return the latest row per key.

    Write cost therefore scales with batch size rather than table size.
    """

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
    ) -> Snapshot | None:
        """Insert or update one row per key, or delete the key if ``is_deleted`` is true."""
        return self.append(to_keyed_rows(df, keys), batch)

    def read(
        self,
        version: int | None = None,
        *,
        after: int = -1,
        with_added_in: bool = False,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row for each key.

        ``narrow`` filters rows before the shuffle. If it keeps a row, it must also keep all
        later rows with the same key.
        """
        changelog_df = narrow(super().read(version, after=after, with_added_in=True))
        latest_df = self._newest(changelog_df).drop(IS_DELETED_COL)
        return latest_df if with_added_in else latest_df.drop(ADDED_IN_COL)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> Snapshot | None:
        """Compact small files, and drop superseded rows whenever the row count has doubled.

        The remaining rows are then sorted by key, timestamp columns first, so that queries for
        recent data can skip most of the table.
        """
        snapshot = self.snapshot()
        if snapshot.rows < 2 * max(
            (segment.rows for segment in snapshot.segments), default=1
        ):
            return super().compact(target_bytes)
        latest_df = self._newest(super().read(snapshot.version, with_added_in=True))
        dtypes = dict(latest_df.dtypes)
        sort_keys = sorted(
            get_key_columns(snapshot), key=lambda name: dtypes[name] != "timestamp"
        )
        num_files = math.ceil(
            sum(segment.size_bytes for segment in snapshot.segments) / target_bytes
        )
        sorted_df = latest_df.repartitionByRange(
            num_files, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return self._rewrite(snapshot.segments, [sorted_df])

    def _newest(self, changelog_df: DataFrame) -> DataFrame:
        # Each key has at most one row per version, so key skew is not a concern here.
        snapshot = self.snapshot()
        if snapshot.version == 0:
            return changelog_df.filter(~F.col(IS_DELETED_COL))
        window = Window.partitionBy(*get_key_columns(snapshot)).orderBy(
            F.desc(ADDED_IN_COL)
        )
        ranked_df = changelog_df.withColumn("_rank", F.row_number().over(window))
        return ranked_df.filter((F.col("_rank") == 1) & ~F.col(IS_DELETED_COL)).drop(
            "_rank"
        )
