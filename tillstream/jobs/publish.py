"""Producer jobs, which differ in how an invalid event affects the rest of its run."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.publishing import (
    prepare_draft_messages,
    summarize_validation_by_run,
)
from tillstream.operators.skew import join_lookup
from tillstream.operators.validation import require_valid
from tillstream.scratch import materialize
from tillstream.settings import Settings
from tillstream.sources.topics import Topic, open_topic

log = logging.getLogger(__name__)

_CANDIDATE_COLUMNS = (
    "run_id",
    "sequence_no",
    "msg_key",
    "msg_value",
    "is_valid",
    "violations",
)


def publish_drafts(
    drafts: DataFrame, destination: str | None = None, topic: str | None = None
) -> DataFrame:
    """Convert raw values to messages and publish each run up to its first invalid draft.

    Defaults for ``destination`` and ``topic`` come from the environment. Returns the stopped runs.
    """
    settings = Settings.resolve(source=destination, topic=topic)
    target = open_topic(
        drafts.sparkSession, settings.source, settings.topic, settings.partitions
    )
    return publish_until_invalid(prepare_draft_messages(drafts), target)


def publish_until_invalid(offers: DataFrame, topic: Topic) -> DataFrame:
    """Publish each run up to, but not including, its first invalid message.

    Returns each stopped run with the invalid message and its violations.
    """
    cutoff = F.col("first_bad_id")
    run_results = _validate_and_publish(
        offers, topic, cutoff.isNull() | (F.col("sequence_no") < cutoff)
    )
    return run_results.filter(cutoff.isNotNull())


def publish_whole_runs(offers: DataFrame, topic: Topic) -> DataFrame:
    """Publish only runs whose messages are all valid. Returns every run's validation result."""
    return _validate_and_publish(offers, topic, F.isnull("first_bad_id"))


def publish_valid(offers: DataFrame, topic: Topic) -> DataFrame:
    """Publish all valid messages. Returns the invalid rows and their violations for quarantine."""
    topic.write(offers.filter("is_valid"))
    return offers.filter(~F.col("is_valid")).drop("is_valid", "msg_key", "msg_value")


def _validate_and_publish(
    offers: DataFrame, topic: Topic, predicate: Column
) -> DataFrame:
    """Validate all runs up front, then publish the messages that match ``predicate``.

    Runs are validated by aggregation, so even one very long run is processed in parallel. Messages
    are revalidated on write, in case their source changed between the two passes.
    """
    run_results = materialize(summarize_validation_by_run(offers))
    if num_invalid_runs := run_results.filter(F.col("bad") > 0).count():
        log.warning(
            "%d runs hold an invalid event and are not published in full",
            num_invalid_runs,
        )
    cutoffs = run_results.select("run_id", "offered", "first_bad_id")
    joined = join_lookup(
        offers.select(*_CANDIDATE_COLUMNS), cutoffs, ["run_id"], load="offered"
    )
    topic.write(
        joined.filter(predicate).withColumn(
            "msg_value", require_valid(F.col("msg_value"))
        )
    )
    return run_results
