"""Live views in which late events can update earlier results.

Spark's session windows and stream-stream joins require either a watermark, which drops late
events, or unbounded state. These views store their history in tables instead, in files sorted by
time, and each micro-batch reads only the affected time ranges and users.
"""

from pyspark.sql import DataFrame

from tillstream.operators.carts import (
    MATCH_WINDOW,
    USER_PRODUCT_KEY,
    changed_matches,
    checkout_events,
)
from tillstream.operators.periods import Periods
from tillstream.operators.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    session_changes,
    partial_sessions,
)
from tillstream.operators.skew import prefilter_by_keys
from tillstream.scratch import cached
from tillstream.settings import DEFAULT_TRIGGER
from tillstream.sources.keyed import IS_DELETED_COL, KeyedTable
from tillstream.sources.snapshots import Batch
from tillstream.sources.versioned import VersionedTable
from tillstream.streaming.views import LiveView, start_view


def live_sessions(
    events: DataFrame, folder: str, trigger: str = DEFAULT_TRIGGER
) -> LiveView:
    """Maintain user sessions, extending and merging them as events fill the gaps between them."""
    table = KeyedTable(events.sparkSession, f"{folder}/result")

    def read_candidate_sessions(partial_df: DataFrame) -> DataFrame:
        periods = Periods.covering(partial_df, "session_start", margin=2 * SESSION_GAP)
        in_range = periods.overlap("session_start", "session_end")
        return table.read(
            narrow=lambda df: prefilter_by_keys(
                df.filter(in_range), partial_df.select("user_id")
            )
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(partial_sessions(batch_df)) as partial_df:
            existing_df = (
                read_candidate_sessions(partial_df)
                if table.exists()
                else partial_df.limit(0)
            )
            changes_df = session_changes(existing_df, partial_df).withColumnRenamed(
                "superseded", IS_DELETED_COL
            )
            table.upsert(
                changes_df.sortWithinPartitions("session_start"), SESSION_KEY, batch
            )

    input_df = events.select("user_id", "event_type", "amount", "event_ts")
    return start_view(input_df, [table], write_batch, folder, trigger)


def live_cart_matches(
    events: DataFrame, folder: str, trigger: str = DEFAULT_TRIGGER
) -> LiveView:
    """Match each purchase to its latest preceding cart addition, regardless of arrival order."""
    matches_table = KeyedTable(events.sparkSession, f"{folder}/result")
    history_table = VersionedTable(events.sparkSession, f"{folder}/steps")

    def read_candidate_events(checkout_df: DataFrame) -> DataFrame:
        if not history_table.exists():
            return checkout_df.limit(0)
        in_range = Periods.covering(
            checkout_df, "event_ts", margin=MATCH_WINDOW
        ).overlap("event_ts")
        return prefilter_by_keys(
            history_table.read().filter(in_range), checkout_df.select(*USER_PRODUCT_KEY)
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(checkout_events(batch_df)) as checkout_df, cached(
            read_candidate_events(checkout_df)
        ) as existing_df:
            matches_table.upsert(
                changed_matches(existing_df, checkout_df),
                [*USER_PRODUCT_KEY, "purchase_ts"],
                batch,
            )
            history_table.append(checkout_df.sortWithinPartitions("event_ts"), batch)

    input_df = events.select(*USER_PRODUCT_KEY, "event_type", "event_ts")
    return start_view(
        input_df, [matches_table, history_table], write_batch, folder, trigger
    )
