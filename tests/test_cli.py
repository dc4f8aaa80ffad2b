"""End-to-end CLI tests, from publishing messages to refreshing the dashboard."""

from itertools import count

import pytest

from tests.support import payload, collect_dicts, values, write_parquet_file
from tillstream.cli import main
from tillstream.jobs.export import read_export
from tillstream.sources.datasets import SCHEMAS
from tillstream.streaming.views import read_view


@pytest.fixture
def result_of(spark, tmp_path):
    counter = count()

    def run_cli(*args):
        output_path = str(tmp_path / f"result-{next(counter)}")
        main([*map(str, args), "--output", output_path], spark)
        return spark.read.parquet(output_path)

    return run_cli


def test_pipeline_end_to_end(spark, tmp_path, monkeypatch, result_of):
    monkeypatch.setenv("KAFKA_BOOTSTRAP_SERVERS", str(tmp_path / "topic"))
    monkeypatch.setenv("DELTA_OUTPUT_PATH", str(tmp_path / "events"))
    monkeypatch.setenv("SPARK_TRIGGER_INTERVAL", "available-now")
    runs = [[payload(), payload(user_id=0)], [payload(event_type="purchase")]]
    for run_id, payloads in enumerate(runs):
        rows = [
            (10 * run_id + index, run_id, text) for index, text in enumerate(payloads)
        ]
        outbox = write_parquet_file(
            tmp_path / f"outbox-{run_id}.parquet", rows, SCHEMAS["outbox_payloads"]
        )
        assert result_of("publish", "payloads", outbox).count() == 1 - run_id
        path_args = [
            f"--{name}={tmp_path / name}"
            for name in ("checkpoint", "progress", "quarantine")
        ]
        main(["ingest", *path_args, "--start", "earliest"], spark)

    assert values(result_of("inspect"), "status") == ["json", "json"]
    assert (
        result_of(
            "consume", tmp_path / "new", "--positions", tmp_path / "groups"
        ).count()
        == 2
    )
    assert values(result_of("progress", tmp_path / "progress"), "backlog_rows") == [
        0,
        0,
    ]
    assert set(values(result_of("describe"), "total_rows")) == {2}
    assert values(result_of("repair", tmp_path / "quarantine"), "table_version") == [1]
    assert values(result_of("compact"), "files_removed") == [2]
    assert values(result_of("recover"), "op_name") == ["compact"]
    assert result_of("history").count() == 3
    assert result_of("read", "--version", 0).count() == 1
    assert (
        values(result_of("vacuum", "--retention-hours", 0), "reason")
        == ["replaced"] * 2
    )

    panels = collect_dicts(result_of("dashboard", tmp_path / "board", "--times", 1))
    assert {
        "panel": "kpi",
        "label": "purchase_revenue",
        "moment": None,
        "figure": 2.5,
    } in panels
    main(["live", "kpis", str(tmp_path / "view"), "--start", "earliest"], spark)
    assert values(read_view(spark, str(tmp_path / "view")), "total_events") == [2]
    main(["export", str(tmp_path / "export")], spark)
    assert sorted(values(read_export(spark, str(tmp_path / "export")), "place")) == [
        1,
        2,
    ]
    assert result_of("publish", "events", tmp_path / "events").isEmpty()
    assert sorted(values(result_of("inspect"), "msg_offset")) == [0, 10, 11, 12]


def test_builtin_query_prints_results(spark, data_dirs, capsys):
    main(["query", "dashboard.events_by_type", data_dirs["odd"]], spark)
    assert "add_to_cart" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["history"], "DELTA_OUTPUT_PATH"),
        (["history", "--table", "/no/such/table"], "no versioned table"),
        (["query", "dashboard.nothing", "/data"], "no query dashboard.nothing"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, monkeypatch, capsys, arguments, complaint
):
    monkeypatch.delenv("DELTA_OUTPUT_PATH", raising=False)
    with pytest.raises(SystemExit):
        main(arguments, spark)
    assert complaint in capsys.readouterr().err
