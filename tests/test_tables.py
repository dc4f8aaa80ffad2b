"""Versioned and keyed tables: appends, time travel, compaction, vacuum and concurrent writers."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from itertools import accumulate
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    make_event,
    make_df,
    collect_dicts,
    run_sql,
    values,
    write_parquet_file,
)
from tillstream.jobs.describe import describe_table
from tillstream.plans import tables
from tillstream.plans.dashboard_sql import KPIS
from tillstream.plans.tables_sql import EVENTS_WITH_VERSION
from tillstream.schema import STORED_COLUMNS
from tillstream.sources import versioned
from tillstream.sources.keyed import KeyedTable
from tillstream.sources.tables import find_table, open_table, read_events
from tillstream.sources.versioned import UnknownVersionError, VersionedTable
from tillstream.storage import OwnedFolder


def hours_from_now(hours):
    return datetime.now(UTC) + timedelta(hours=hours)


def data_files(table):
    return set(Path(table.path).glob("data/*/*.parquet"))


def ids(df):
    return sorted(values(df, "id"))


@pytest.fixture
def table(spark, tmp_path):
    """Create a table whose versions 0, 1 and 2 each add ten ids in two files."""
    table = VersionedTable(spark, str(tmp_path / "shop events"))
    for start in (0, 10, 20):
        table.append(spark.range(start, start + 10, numPartitions=2))
    return table


def test_each_version_includes_all_appends_up_to_it(spark, table):
    assert table.append(spark.range(0)).version == 3
    assert [table.read(version).count() for version in (0, 1, 2, 3, None)] == [
        10,
        20,
        30,
        30,
        30,
    ]
    assert ids(table.read(after=1)) == list(range(20, 30))


@pytest.mark.parametrize("version", [-1, 3])
def test_reading_unknown_version_raises(table, version):
    with pytest.raises(UnknownVersionError):
        table.read(version)


def test_failed_write_commits_no_rows(spark, table):
    failing_expr = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error(F.lit("lost"))
    )
    with pytest.raises(PySparkException):
        table.append(spark.range(100, numPartitions=4).select(failing_expr.alias("id")))
    assert (table.snapshot().version, table.read().count()) == (2, 30)


def test_new_column_evolves_schema_without_rewriting_files(spark, table):
    files_before = data_files(table)
    table.append(make_df(spark, [("web", 30)], "channel string, id bigint"))
    assert files_before < data_files(table)
    assert values(table.read().orderBy("id"), "channel") == [None] * 30 + ["web"]
    assert table.read(2).columns == ["id"]


def test_append_rejects_column_type_change(spark, table):
    with pytest.raises(TypeError, match="bigint"):
        table.append(make_df(spark, [("one",)], "id string"))


def test_compaction_preserves_versions_and_replaced_files(table):
    files_before = data_files(table)
    pre_compaction_df = table.read()
    assert table.compact().files == 1
    assert table.compact() is None

    assert files_before < data_files(table)
    assert ids(pre_compaction_df) == ids(table.read()) == list(range(30))
    assert ids(table.read(1, after=0)) == list(range(10, 20))
    assert all(
        r["added_in"] == r["id"] // 10
        for r in collect_dicts(table.read(with_added_in=True))
    )
    history_df = table.history(2).select(
        "table_version", "op_name", "files_added", "files_removed"
    )
    assert list(map(tuple, history_df.collect())) == [
        (3, "compact", 1, 6),
        (2, "append", 2, 0),
    ]


def test_compaction_packs_files_up_to_target_size(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    target_bytes = 400_000
    table.append(
        spark.range(120_000, numPartitions=24).select(F.xxhash64("id").alias("id"))
    )
    table.compact(target_bytes)
    sizes = values(table.read().select("_metadata.file_size").distinct(), "file_size")
    assert len(sizes) <= 4 and max(sizes) <= target_bytes
    assert table.compact(target_bytes) is None


def append_files(table, *sizes_kb):
    """Append a version with files of approximately the given sizes in kilobytes."""
    boundaries = [0, *accumulate(125 * size for size in sizes_kb)]
    partition_id = sum(
        (F.col("id") >= boundary).cast("int") for boundary in boundaries[1:]
    )
    df = table.spark.range(boundaries[-1]).repartitionById(len(sizes_kb), partition_id)
    table.append(df.select(F.xxhash64("id", F.lit(table.latest_version())).alias("id")))


@pytest.mark.parametrize(
    "versions",
    [[[160, 160, 160]], [[160], [160], [160]], [[385, 385, 385, 1, 1]], [[250], [99]]],
)
def test_compaction_leaves_no_mergeable_files(spark, tmp_path, versions):
    table = VersionedTable(spark, str(tmp_path))
    target_bytes = 400_000
    for sizes in versions:
        append_files(table, *sizes)
    ids_before = [ids(table.read(version)) for version in range(len(versions))]

    assert table.compact(target_bytes).files < sum(map(len, versions))
    sizes = sorted(
        Path.from_uri(file).stat().st_size for file in table.read().inputFiles()
    )
    assert sizes[-1] <= target_bytes and (
        len(sizes) == 1 or sizes[0] + sizes[1] > target_bytes
    )
    assert table.compact(target_bytes) is None and table.latest_version() == len(
        versions
    )
    assert [ids(table.read(version)) for version in range(len(versions))] == ids_before


def test_subsequent_compactions_skip_full_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    append_files(table, *[190] * 6, 20)
    table.compact(400_000)
    append_files(table, 20)
    assert sum(segment.files for segment in table.compact(400_000).removed) == 2


def test_vacuum_removes_only_replaced_files_past_retention(table):
    replaced_files = data_files(table)
    table.compact()
    all_files = data_files(table)
    assert table.vacuum(now=hours_from_now(167)).isEmpty()
    assert (
        values(table.vacuum(now=hours_from_now(169), dry_run=True), "deleted")
        == [False] * 6
    )
    assert data_files(table) == all_files

    assert values(table.vacuum(now=hours_from_now(169)), "deleted") == [True] * 6
    assert data_files(table) == all_files - replaced_files
    assert table.vacuum(now=hours_from_now(10_000)).isEmpty()
    assert [table.read(version).count() for version in (0, None)] == [10, 30]


def test_table_reopened_in_same_run_can_be_vacuumed(spark, table):
    VersionedTable(spark, table.path).compact()
    assert (
        values(open_table(spark, table.path).vacuum(now=hours_from_now(169)), "deleted")
        == [True] * 6
    )
    assert len(data_files(table)) == 1


def test_vacuum_reports_and_retries_failed_deletes(table):
    table.compact()
    with patch.object(OwnedFolder, "remove", return_value=False):
        assert values(table.vacuum(now=hours_from_now(169)), "deleted") == [False] * 6
    assert values(table.vacuum(now=hours_from_now(169)), "deleted") == [True] * 6


def test_vacuum_lists_but_does_not_delete_files_from_another_run(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "_OWN", {})
    write_parquet_file(
        f"{table.path}/data/segment=abandoned/part-0.parquet", [(99,)], "id bigint"
    )
    reopened_table = VersionedTable(spark, table.path)
    reopened_table.compact()
    all_files = data_files(table)
    expired_files = collect_dicts(reopened_table.vacuum(now=hours_from_now(169)))
    assert (
        sorted(row["reason"] for row in expired_files) == ["orphan"] + ["replaced"] * 6
    )
    assert not any(row["deleted"] for row in expired_files)
    assert (
        data_files(table)
        == all_files
        >= {Path(table.path, row["file_path"]) for row in expired_files}
    )


def test_concurrent_appends_and_compactions_do_not_lose_or_duplicate_rows(spark, table):
    def append_and_compact(writer_id):
        writer = VersionedTable(spark, table.path)
        writer.append(spark.range(30 + writer_id, 31 + writer_id))
        writer.compact()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_and_compact, range(4)))
    assert ids(table.read()) == list(range(34))


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    schema = "key string, total int, is_deleted boolean"
    first_batch = [("a", 1, False), ("b", 1, False), (None, 1, False)]
    second_batch = [("a", 2, False), ("b", 2, True), (None, 2, False)]
    for rows in (first_batch, second_batch):
        table.upsert(make_df(spark, rows, schema), ["key"])

    def read_totals(version=None):
        df = open_table(spark, table.path).read(version)
        return {row["key"]: row["total"] for row in collect_dicts(df)}

    assert read_totals() == {"a": 2, None: 2}
    assert table.compact().rows == 2
    assert read_totals() == {"a": 2, None: 2}
    assert read_totals(0) == {"a": 1, "b": 1, None: 1}


def test_keyed_table_matches_reference_dict_under_random_upserts_and_maintenance(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path))
    schema = "key int, total int, is_deleted boolean"
    rng, expected = Random(0), {}
    for total in range(12):
        keys = rng.sample(range(20), rng.choice([0, 3, 15]))
        changes = [(key, total, rng.random() < 0.3) for key in keys]
        table.upsert(make_df(spark, changes, schema), ["key"])
        expected |= {key: None if deleted else total for key, _, deleted in changes}
        if rng.random() < 0.6:
            table.compact()
            table.remove_replaced(hours_from_now(1))
        expected_rows = sorted(
            (key, value) for key, value in expected.items() if value is not None
        )
        assert sorted(map(tuple, table.read().collect())) == expected_rows


def test_keyed_table_compaction_clusters_files_by_time(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    df = spark.range(20_000).withColumn("start", F.timestamp_seconds(F.hash("id")))
    for _ in range(2):
        table.upsert(df, ["id", "start"])
    [segment] = table.compact(target_bytes=200_000).segments
    files = sorted(tmp_path.glob(f"data/segment={segment.name}/*.parquet"))
    starts = [
        start
        for file in files
        for start in values(spark.read.parquet(str(file)), "start")
    ]
    assert len(files) > 1 and len(starts) == 20_000 and starts == sorted(starts)


def test_read_events_handles_plain_versioned_empty_and_missing_tables(spark, tmp_path):
    parquet_path = write_parquet_file(
        tmp_path / "plain" / "events.parquet", [make_event()]
    )
    VersionedTable(spark, str(tmp_path / "versioned")).append(
        make_df(spark, [make_event()])
    )
    (tmp_path / "empty").mkdir()
    for name, expected_count in {
        parquet_path: 1,
        "plain": 1,
        "versioned": 1,
        "empty": 0,
        "absent": 0,
    }.items():
        events_df = read_events(spark, str(tmp_path / name))
        assert (tuple(events_df.columns), events_df.count()) == (
            STORED_COLUMNS,
            expected_count,
        )


def test_table_detection_ignores_data_subfolder_without_commits(spark, tmp_path):
    for file in (
        "plain/a.parquet",
        "plain/data/b.parquet",
        "new/data/segment=0/c.parquet",
    ):
        write_parquet_file(tmp_path / file, [make_event()])
    assert read_events(spark, str(tmp_path / "plain")).count() == 1
    assert find_table(spark, str(tmp_path / "new")) is None


def test_describe_table_profiles_versioned_and_plain_tables(spark, table, tmp_path):
    table.compact()
    assert describe_table(spark, table.path).collect() == [
        ("versioned", "id", "bigint", 30, 0, 30)
    ]
    amounts = [(amount,) for amount in (0.0, -0.0, NAN, NAN, None)]
    parquet_path = write_parquet_file(
        tmp_path / "plain.parquet", amounts, "`a.b` double"
    )
    assert describe_table(spark, parquet_path).collect() == [
        ("plain", "a.b", "double", 5, 1, 2)
    ]


def test_event_table_compaction_reduces_file_count(spark, data_dirs):
    counts_df = tables.table_compact(spark, data_dirs["odd"]).select(
        "files_before", "files_after"
    )
    [(files_before, files_after)] = counts_df.distinct().collect()
    assert files_before > 3 and files_after == 1


def test_event_table_history_matches_row_and_file_counts(spark, data_dirs):
    compaction, *appends = collect_dicts(
        tables.event_table_history(spark, data_dirs["odd"])
    )
    versions = run_sql(data_dirs["odd"], EVENTS_WITH_VERSION)["added_in"].to_pylist()
    assert {row["table_version"]: row["records_added"] for row in appends} == Counter(
        versions
    )
    assert (compaction["op_name"], compaction["records_added"]) == (
        "compact",
        len(versions),
    )
    assert compaction["files_removed"] == sum(row["files_added"] for row in appends)


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_event_table_vacuum_preserves_kpis(spark, data_dirs, data):
    stages = {
        row.pop("stage"): row
        for row in collect_dicts(tables.table_vacuum(spark, data_dirs[data]))
    }
    [expected_kpis] = (
        run_sql(data_dirs[data], KPIS).drop_columns("last_ingested").to_pylist()
    )
    replaced_count = stages["due"]["files_deleted"]
    active_count = int(data == "odd")
    assert bool(replaced_count) == bool(active_count)
    file_counts = {
        name: (r.pop("files_deleted"), r.pop("files_on_disk"))
        for name, r in stages.items()
    }
    assert file_counts == {
        "early": (0, replaced_count + active_count),
        "dry_run": (0, replaced_count + active_count),
        "due": (replaced_count, active_count),
        "again": (0, active_count),
    }
    assert all(row == pytest.approx(expected_kpis) for row in stages.values())
