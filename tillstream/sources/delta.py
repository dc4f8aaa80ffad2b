"""Delta Lake backend for the event table. Requires the Delta connector."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.upkeep import TARGET_FILE_BYTES
from tillstream.scratch import cached
from tillstream.session import has_delta_connector
from tillstream.settings import DEFAULT_RETENTION_HOURS
from tillstream.sources.snapshots import Batch
from tillstream.storage import Storage

_MAX_FILE_SIZE_CONFIG = "spark.databricks.delta.optimize.maxFileSize"


class MissingConnectorError(RuntimeError):
    """Raised when a table requires a connector that is not on Spark's classpath."""


def is_delta_table(spark: SparkSession, path: str) -> bool:
    return Storage(spark, path).exists(f"{path}/_delta_log")


class DeltaTable:
    """The core ``VersionedTable`` operations, delegated to the Delta connector."""

    kind = "delta"

    def __init__(self, spark: SparkSession, path: str):
        if not has_delta_connector(spark._jvm):
            raise MissingConnectorError(
                f"{path} is a Delta table, which only the Delta Lake connector can use: "
                "start Spark with --packages io.delta:delta-spark_2.13:<version>"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self._name = "delta.`{}`".format(self.path.replace("`", "``"))
        self._writers: set[str] = set()

    def exists(self) -> bool:
        return is_delta_table(self.spark, self.path)

    def latest_version(self) -> int:
        return self.history(1).first()["version"]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later writes are not visible."""
        pinned_version = self.latest_version() if version is None else version
        return self.spark.read.load(
            self.path, format="delta", versionAsOf=pinned_version
        )

    def history(self, limit: int = 10) -> DataFrame:
        return self.spark.sql(f"DESCRIBE HISTORY {self._name} LIMIT {int(limit)}")

    def append(
        self, rows: DataFrame, batch: Batch | None = None, *, skip_empty: bool = False
    ) -> None:
        if skip_empty and rows.isEmpty():
            return
        options = (
            {"txnAppId": batch.writer, "txnVersion": batch.number} if batch else {}
        )
        with ExitStack() as cleanup:
            if batch and batch.writer not in self._writers:
                # A writer's first batch may be a retry, which Delta skips without evaluating it.
                # Force evaluation, because stateful streams must process every batch.
                cleanup.enter_context(cached(rows)).count()
                self._writers.add(batch.writer)
            rows.write.save(
                self.path, format="delta", mode="append", mergeSchema=True, **options
            )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        self.spark.conf.set(_MAX_FILE_SIZE_CONFIG, str(target_bytes))
        self.spark.sql(f"OPTIMIZE {self._name}")

    def vacuum(self, retention_hours: float = DEFAULT_RETENTION_HOURS) -> DataFrame:
        """List expired files (dry run). None are deleted, since this run did not create them."""
        return self.spark.sql(
            f"VACUUM {self._name} RETAIN {float(retention_hours)} HOURS DRY RUN"
        )
