"""Command-line interface for the jobs. Omitted options fall back to the environment (see Settings)."""

import argparse
import importlib
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import consume, publish
from tillstream.jobs.dashboard import REFRESH_SECONDS, Dashboard, iter_at_interval
from tillstream.jobs.describe import describe_table
from tillstream.jobs.export import export_in_display_order
from tillstream.jobs.recover import merge_replay, recover_quarantined
from tillstream.operators import publishing
from tillstream.operators.cleaning import clean_events
from tillstream.operators.upkeep import TARGET_FILE_BYTES
from tillstream.scratch import temporary_workspaces
from tillstream.session import build_session, get_delta_configs
from tillstream.settings import DEFAULT_TRIGGER, MissingSettingError, Settings
from tillstream.sources.datasets import SCHEMAS
from tillstream.sources.delta import MissingConnectorError
from tillstream.sources.tables import TABLE_FORMATS, Table, open_table, read_events
from tillstream.sources.topics import OffsetConflictError, Topic, open_topic
from tillstream.sources.versioned import UnknownVersionError, VersionedTable
from tillstream.streaming import journeys, live
from tillstream.streaming.batches import AVAILABLE_NOW
from tillstream.streaming.ingest import MAINTENANCE_INTERVAL_BATCHES, ingest
from tillstream.streaming.progress import ProgressLog

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Settings, Namespace], DataFrame | None]

LIVE_VIEWS = {
    "kpis": live.live_kpis,
    "types": live.live_type_counts,
    "minutes": live.live_minute_counts,
    "histogram": live.live_histogram,
    "latest": live.live_latest,
    "on-time-minutes": live.live_on_time_counts,
    "sliding-revenue": live.live_sliding_revenue,
    "user-totals": live.live_user_totals,
    "hourly-users": live.live_hourly_users,
    "sessions": journeys.live_sessions,
    "cart-matches": journeys.live_cart_matches,
}

# User-facing errors, which are clearer as a short message than as a traceback.
USER_ERRORS = (
    FileNotFoundError,
    MissingConnectorError,
    MissingSettingError,
    OffsetConflictError,
    UnknownVersionError,
)

ON_INVALID = {
    "stop-run": publish.publish_until_invalid,
    "refuse-run": publish.publish_whole_runs,
    "set-aside": publish.publish_valid,
}


def run_ingest(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Stream cleaned events from the topic into the event table."""
    ingest(
        spark,
        settings.source,
        settings.topic,
        settings.table_path,
        settings.checkpoint_path,
        trigger=settings.trigger,
        table_format=settings.table_format,
        start=options.start,
        batch_limit=options.batch_limit,
        quarantine_path=options.quarantine,
        progress_path=options.progress,
        drop_redeliveries=options.drop_redeliveries,
        upkeep_every=options.upkeep_every,
    ).awaitTermination()


def run_progress(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """List the micro-batches that ingest recorded in a folder, newest first."""
    report_df = ProgressLog(_topic(spark, settings), options.folder).report(
        options.interval
    )
    return report_df.orderBy("started_at", ascending=False)


def run_live(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Maintain a live view of the topic's cleaned events in a folder."""
    topic = open_topic(
        spark, settings.source, settings.topic, batch_limit=options.batch_limit
    )
    events_df = clean_events(
        topic.stream(f"{options.folder}/checkpoint", options.start)
    )
    LIVE_VIEWS[options.view](events_df, options.folder, settings.trigger).wait()


def run_publish(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Validate and publish drafts, JSON payloads or stored events, and report validation errors."""
    topic = _topic(spark, settings)
    if options.kind == "drafts":
        drafts_df = spark.read.schema(SCHEMAS["event_drafts"]).parquet(options.path)
        messages_df = publishing.prepare_draft_messages(drafts_df)
    elif options.kind == "payloads":
        payloads_df = spark.read.schema(SCHEMAS["outbox_payloads"]).parquet(
            options.path
        )
        messages_df = publishing.prepare_payload_messages(payloads_df)
    else:
        max_end_offset = max(topic.end_offsets().values(), default=0)
        messages_df = publishing.prepare_stored_event_messages(
            read_events(spark, options.path), first_no=max_end_offset
        )
    return ON_INVALID[options.on_invalid](messages_df, topic)


def run_inspect(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """List the topic's messages from the earliest offset, unvalidated."""
    return consume.inspect(spark, settings.source, settings.topic)


def run_consume(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Write a consumer group's unread messages to a new folder and commit its offsets."""
    return consume.consume(
        spark,
        options.folder,
        options.positions,
        settings.source,
        settings.topic,
        settings.group_id,
    )


def run_dashboard(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Periodically refresh the data for every dashboard panel in a folder."""
    dashboard = Dashboard(spark, settings.require("table_path"), options.folder)
    for refresh_count in iter_at_interval(options.every):
        log.info(
            "refresh %d shows %d events",
            refresh_count,
            dashboard.refresh().total_events,
        )
        if refresh_count == options.times:
            break
    return dashboard.panels()


def run_read(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Read a table at the latest version or at a given version."""
    return _table(spark, settings).read(options.version)


def run_describe(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Report a table's type, schema and column statistics."""
    return describe_table(spark, settings.require("table_path"))


def run_history(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """List the last operations on a table, newest first."""
    return _table(spark, settings).history(options.limit)


def run_compact(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Compact a table's small files, and show its last operation."""
    table = _table(spark, settings)
    table.compact(options.target_mb * 2**20)
    return table.history(1)


def run_vacuum(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """List a table's files that have been unreferenced for longer than the retention period."""
    return _table(spark, settings).vacuum(settings.retention_hours)


def run_recover(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Backfill missing events from the topic into the table, and show its last operation."""
    table = _table(spark, settings)
    merge_replay(_topic(spark, settings), table, options.before)
    return table.history(1)


def run_repair(
    spark: SparkSession, settings: Settings, options: Namespace
) -> DataFrame:
    """Move repairable messages from quarantine into the table, and show its last operation."""
    table = _table(spark, settings)
    if not isinstance(table, VersionedTable):
        raise UnknownVersionError(
            f"there is no versioned Parquet table at {table.path}"
        )
    recover_quarantined(VersionedTable(spark, options.quarantine), table)
    return table.history(1)


def run_export(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Write the whole event table to a new folder, newest first."""
    export_in_display_order(
        read_events(spark, settings.require("table_path")), options.folder
    )


def run_query(spark: SparkSession, settings: Settings, options: Namespace) -> DataFrame:
    """Run a predefined query, such as dashboard.kpi_summary, over a data folder."""
    return options.query(spark, options.data_dir)


def _topic(spark: SparkSession, settings: Settings) -> Topic:
    return open_topic(spark, settings.source, settings.topic, settings.partitions)


def _table(spark: SparkSession, settings: Settings) -> Table:
    table = open_table(spark, settings.require("table_path"), settings.table_format)
    if not table.exists():
        raise UnknownVersionError(f"there is no versioned table at {table.path}")
    return table


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"tillstream.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"tillstream.plans has no query {name}"
        ) from None


def build_parser() -> argparse.ArgumentParser:
    topic_args, table_args, stream_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    topic_args.add_argument(
        "--source", help="brokers as host:port, or the path of recorded messages"
    )
    topic_args.add_argument("--topic")
    table_args.add_argument("--table", dest="table_path")
    table_args.add_argument("--format", dest="table_format", choices=TABLE_FORMATS)
    stream_args.add_argument(
        "--trigger", help=f"an interval, or {AVAILABLE_NOW} to catch up and stop"
    )
    stream_args.add_argument(
        "--start", choices=("latest", "earliest"), default="latest"
    )
    stream_args.add_argument(
        "--batch-limit", type=int, help="most messages (or files) per micro-batch"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="otherwise, how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_argument = add_command(
        "ingest", run_ingest, topic_args, table_args, stream_args
    )
    add_argument("--checkpoint", dest="checkpoint_path")
    add_argument("--quarantine", help="keep dropped messages in a table at this path")
    add_argument(
        "--progress",
        help="record each micro-batch's rows, time and backlog in this folder",
    )
    add_argument(
        "--drop-redeliveries",
        nargs="?",
        const=True,
        default=False,
        metavar="WITHIN",
        help="store each event only once, ever or within an interval such as '7 days'",
    )
    add_argument(
        "--upkeep-every",
        type=int,
        default=MAINTENANCE_INTERVAL_BATCHES,
        metavar="N",
        help="compact and vacuum every N micro-batches (default %(default)s; 0 for never)",
    )

    add_argument = add_command("progress", run_progress, output_args)
    add_argument("folder")
    add_argument(
        "--interval",
        default=DEFAULT_TRIGGER,
        help="the time that a micro-batch may take",
    )

    add_argument = add_command("live", run_live, topic_args, stream_args)
    add_argument("view", choices=LIVE_VIEWS)
    add_argument("folder")

    add_argument = add_command("publish", run_publish, topic_args, output_args)
    add_argument("kind", choices=("drafts", "payloads", "events"))
    add_argument("path")
    add_argument("--on-invalid", choices=ON_INVALID, default="stop-run")

    add_command("inspect", run_inspect, topic_args, output_args)

    add_argument = add_command("consume", run_consume, topic_args, output_args)
    add_argument("folder")
    add_argument("--group", dest="group_id")
    add_argument(
        "--positions", required=True, help="the table that keeps the groups' positions"
    )

    add_argument = add_command("dashboard", run_dashboard, table_args, output_args)
    add_argument("folder")
    add_argument("--every", type=float, default=REFRESH_SECONDS, metavar="SECONDS")
    add_argument("--times", type=int, help="stop after this many refreshes")

    add_command("read", run_read, table_args, output_args)("--version", type=int)
    add_command("describe", run_describe, table_args, output_args)
    add_command("history", run_history, table_args, output_args)(
        "--limit", type=int, default=10
    )

    add_argument = add_command("compact", run_compact, table_args, output_args)
    add_argument("--target-mb", type=int, default=TARGET_FILE_BYTES // 2**20)

    add_command("vacuum", run_vacuum, table_args, output_args)(
        "--retention-hours", type=float
    )
    add_command("export", run_export, table_args)("folder")

    add_argument = add_command(
        "recover", run_recover, topic_args, table_args, output_args
    )
    add_argument(
        "--before",
        type=_parse_timestamp,
        help="replay only messages sent before this ISO 8601 time",
    )

    add_command("repair", run_repair, table_args, output_args)("quarantine")

    add_argument = add_command("query", run_query, output_args)
    add_argument("query", type=_resolve_query)
    add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a SparkSession if ``spark`` is not provided."""
    parser = build_parser()
    options = parser.parse_args(argv)
    overrides = {
        field.name: getattr(options, field.name, None) for field in fields(Settings)
    }
    settings = Settings.resolve(**overrides)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("tillstream").setLevel(logging.INFO)
        spark = build_session(settings.app_name, settings.master, get_delta_configs())
    with temporary_workspaces():
        try:
            result_df = options.run(spark, settings, options)
        except USER_ERRORS as exc:
            parser.error(str(exc))
        if result_df is not None and options.output:
            result_df.write.parquet(options.output)
        elif result_df is not None:
            result_df.show(options.rows, truncate=False)
