import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_parquet_file
from tillstream.session import build_session
from tillstream.sources.datasets import SCHEMAS, table_path

# Limit the number of examples: each is a full batch of rows and triggers a Spark job.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour offset and daylight saving time expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """Return data directories by name: two sample sizes, edge-case rows and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for table, schema in SCHEMAS.items():
        write_parquet_file(
            table_path(edge_case_dir, table), EDGE_CASE_TABLES[table](), schema
        )
        write_parquet_file(table_path(empty_dir, table), [], schema)
    dirs = {
        "sample": root / "sf0.01",
        "large": root / "sf0.1",
        "odd": edge_case_dir,
        "empty": empty_dir,
    }
    return {name: str(path) for name, path in dirs.items()}


@pytest.fixture
def session_setting(spark):
    """Yield a function that overrides a Spark session setting for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(session_setting):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def hot_keys(no_broadcasts, monkeypatch):
    """Disable automatic broadcasts and lower the hot-key threshold so small inputs are salted."""
    monkeypatch.setattr("tillstream.operators.skew.PIECE_ROWS", 3)
