"""Storage for intermediate results that must survive executor loss.

Results are written under ``spark.checkpoint.dir``, which is shared across the cluster.
"""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_local
from tillstream.storage import OwnedFolder, create_parquet_writer

_CLEANUP: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_folder()


@functools.cache
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillstream-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def create_workspace(spark: SparkSession, label: str) -> OwnedFolder:
    """Create a workspace for a single job run under the shared directory."""
    folder = OwnedFolder(spark, shared_folder(spark), f"{label}-")
    cleanup = _CLEANUP.get()
    return cleanup.enter_context(folder) if cleanup else folder


@contextmanager
def temporary_workspaces() -> Iterator[None]:
    """Delete workspaces created in this context on exit. Consume dependent DataFrames first.

    Workspaces are otherwise retained, since a lazily evaluated result may still need them.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_CLEANUP.reset, _CLEANUP.set(cleanup))
        yield


def materialize(rows: DataFrame, folder: OwnedFolder | None = None) -> DataFrame:
    """Write ``rows`` and read them back, computing them once and truncating their lineage."""
    folder = folder or create_workspace(rows.sparkSession, "stage")
    return save(rows, folder / uuid.uuid4().hex)


def make_materializer(
    folder: OwnedFolder, num_tasks: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` function for small steps that need at most ``num_tasks`` tasks.

    It coalesces to ``num_tasks`` or the core count, whichever is larger, to avoid one task and
    one small file per shuffle partition.
    """

    def coalesce_and_materialize(rows: DataFrame) -> DataFrame:
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return materialize(rows.coalesce(max(num_tasks, num_cores)), folder)

    return coalesce_and_materialize


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and read them back."""
    create_parquet_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
