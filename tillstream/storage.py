"""Parquet writer setup and Hadoop file system operations that the DataFrame API lacks.

This library only deletes paths it created in the same run: an ``OwnedFolder``, or the temporary
file from a write that lost a race to a concurrent writer.
"""

import threading
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillstream.schema import HIGH_CARDINALITY_COLUMNS

# Multiple row groups make a large file splittable across tasks and enable row group pruning.
ROW_GROUP_ROWS = 500_000

# A rename can overwrite its target on a local file system, so serialize renames within a process.
_RENAME_LOCK = threading.Lock()


def create_parquet_writer(
    df: DataFrame, row_group_rows: int = ROW_GROUP_ROWS
) -> DataFrameWriter:
    """Return ``df.write`` with Parquet options tuned for events and messages."""
    encoding_options = {
        f"parquet.enable.dictionary#{c}": False
        for c in df.columns
        if c in HIGH_CARDINALITY_COLUMNS
    }
    return df.write.options(**encoding_options).option(
        "parquet.block.row.count.limit", row_group_rows
    )


class Storage:
    """A wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether any file or directory matches the glob pattern."""
        return bool(self._files.globStatus(self._path(pattern)))

    def depth(self, path: str) -> int:
        """Return the number of components in ``path``, counted from the file system root."""
        return self._files.makeQualified(self._path(path)).depth()

    def usage(self, directory: str) -> tuple[int, int]:
        """Return the data file count and total size in bytes of a Spark output directory."""
        summary = self._files.getContentSummary(self._path(directory))
        marker_count = int(self.exists(f"{directory}/_SUCCESS"))
        return summary.getFileCount() - marker_count, summary.getLength()

    def data_files(self, directory: str) -> dict[str, int]:
        """Return the size of each data file directly under ``directory``, keyed by file name."""
        statuses = (
            status
            for status in self._files.listStatus(self._path(directory))
            if status.isFile()
        )
        file_sizes = sorted(
            (status.getPath().getName(), status.getLen()) for status in statuses
        )
        return {name: size for name, size in file_sizes if name[0] not in "._"}

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, path: str, text: str) -> bool:
        """Create a small file atomically. Return False if another writer created it first."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            ):
                return True
        self._files.delete(temp_path, False)
        if not self._files.exists(target_path):
            raise OSError(f"could not create {path}")
        return False

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))


class OwnedFolder:
    """A uniquely named directory whose contents only this object may move or delete.

    ``folder / "name"`` returns a child path. When used as a context manager, the directory is
    deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._storage = Storage(spark, parent)
        self.token = uuid.uuid4().hex
        self.path = f"{parent.rstrip('/')}/{prefix}{self.token}"

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __enter__(self) -> "OwnedFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory."""
        self.hand_over(name, self / new_name)

    def hand_over(self, name: str, target_path: str) -> None:
        """Move a file or subdirectory to ``target_path``, which must not already exist."""
        storage = self._storage
        if not storage._files.rename(
            storage._path(self / name), storage._path(target_path)
        ):
            raise OSError(f"could not move {self / name} to {target_path}")

    def remove(self) -> bool:
        """Delete the directory recursively. Return True if it no longer exists."""
        self._storage._files.delete(self._storage._path(self.path), True)
        return not self._storage.exists(self.path)
