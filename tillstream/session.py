"""Spark session setup and performance tuning.

Results do not depend on these settings, including the time zone, so jobs can use any session.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.java_gateway import JVMView
from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

TUNING_CONFIG = {
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cached data is short-lived, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Keep streaming state off-heap and checkpoint only the changes from each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static configs that cannot change once Spark is running.
_LAUNCH_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TUNING_LOCK = threading.Lock()

_DELTA_EXTENSION = "io.delta.sql.DeltaSparkSessionExtension"
_DELTA_CATALOG = "org.apache.spark.sql.delta.catalog.DeltaCatalog"


def build_session(
    app_name: str = "tillstream",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Configs passed to ``spark-submit`` override the tuning defaults."""
    builder = SparkSession.builder.appName(app_name).config(map=_LAUNCH_CONFIG)
    builder = builder.master(master) if master else builder
    spark = builder.config(map=dict(overrides or {})).getOrCreate()
    _set_missing_configs(
        spark, _get_tuning_configs(spark) | {"spark.sql.session.timeZone": "UTC"}
    )
    return spark


def has_delta_connector(jvm: JVMView) -> bool:
    return jvm.org.apache.spark.util.Utils.classIsLoadable(_DELTA_EXTENSION)


def get_delta_configs() -> dict[str, str]:
    """Return the configs that enable Delta Lake, if its connector is on the classpath.

    They must be set at session creation, before any table can be inspected. Calling this starts
    the JVM, after which driver memory can no longer be configured.
    """
    SparkContext._ensure_initialized()
    if not has_delta_connector(SparkContext._jvm):
        return {}
    conf = SparkConf()
    catalog_key = "spark.sql.catalog.spark_catalog"
    extensions = [*conf.get("spark.sql.extensions", "").split(","), _DELTA_EXTENSION]
    return {
        "spark.sql.extensions": ",".join(dict.fromkeys(filter(None, extensions))),
        catalog_key: conf.get(catalog_key, _DELTA_CATALOG),
    }


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Temporarily set missing tuning configs. Streams started in this context keep their copy."""
    with _TUNING_LOCK:
        applied_keys = _set_missing_configs(spark, _get_tuning_configs(spark))
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run Spark actions concurrently and return their results. Wait for all before raising."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_tuning_configs(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return TUNING_CONFIG
    # Spark's default would create 200 state stores per stream on a single machine.
    return TUNING_CONFIG | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }


def _set_missing_configs(spark: SparkSession, configs: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in configs if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, configs[key])
    return missing_keys
