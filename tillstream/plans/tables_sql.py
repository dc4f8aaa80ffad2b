"""DuckDB cross-checks for ``plans.tables``, excluding file counts and processing times."""

from tillstream.plans.common_sql import (
    DELIVERY_COLUMNS,
    INGESTED_EVENTS,
    REVENUE,
    utc_floor,
)

EVENTS_WITH_VERSION = """
SELECT *, CASE WHEN ingested_at < TIMESTAMPTZ '2025-03-12 00:00:00+00' THEN 0
               WHEN ingested_at < TIMESTAMPTZ '2025-03-21 00:00:00+00' THEN 1
               ELSE 2 END::BIGINT AS added_in
FROM stored_events
"""

TABLE_TIME_TRAVEL = f"""
SELECT read_as, events.* EXCLUDE (added_in)
FROM ({EVENTS_WITH_VERSION}) AS events
JOIN (VALUES ('0', 0), ('1', 1), ('current', 2)) AS reads(read_as, up_to) ON added_in <= up_to
"""

IMPORTED_IN_UTC = """
SELECT * REPLACE (event_ts AT TIME ZONE 'UTC' AS event_ts,
                  ingested_at AT TIME ZONE 'UTC' AS ingested_at)
FROM imported_events
"""

STORED_AND_IMPORTED = f"SELECT * FROM stored_events UNION ALL BY NAME {IMPORTED_IN_UTC}"

REPLAY_MERGE = f"""
SELECT {DELIVERY_COLUMNS}, false AS inserted FROM stored_events
UNION ALL
SELECT *, true FROM ({INGESTED_EVENTS} EXCEPT ALL SELECT {DELIVERY_COLUMNS} FROM stored_events)
"""

MINUTE_ROLLUP_UPSERT = f"""
SELECT {utc_floor("minute", "event_ts")} AS minute_start, event_type, count(*) AS events,
       {REVENUE} AS purchase_revenue,
       CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (SELECT *, false AS late FROM stored_events
      UNION ALL BY NAME SELECT *, true AS late FROM ({IMPORTED_IN_UTC}))
WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

TABLE_HISTORY = """
SELECT table_version, (row_number() OVER (ORDER BY table_version DESC))::INTEGER AS place,
       committed_at, op_name,
       count(*) FILTER (is_add) AS files_added,
       coalesce(sum(size_bytes) FILTER (is_add), 0)::BIGINT AS bytes_added,
       count(*) FILTER (NOT is_add) AS files_removed,
       coalesce(sum(size_bytes) FILTER (NOT is_add), 0)::BIGINT AS bytes_removed,
       coalesce(sum(num_records) FILTER (is_add), 0)::BIGINT AS records_added
FROM table_commits LEFT JOIN commit_files USING (table_version)
GROUP BY table_version, committed_at, op_name
QUALIFY place <= 10
"""

_LATEST_FILE_ENTRIES = """(
    SELECT * FROM commit_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY table_version DESC) = 1
)"""

VACUUM_DRY_RUN = f"""
SELECT file_path, if(is_add IS NULL, 'orphan', 'replaced') AS reason,
       if(is_add IS NULL, modified_at, committed_at) AS unused_since, folder_files.size_bytes
FROM folder_files
LEFT JOIN {_LATEST_FILE_ENTRIES} USING (file_path)
LEFT JOIN table_commits USING (table_version)
WHERE is_add IS NOT TRUE AND NOT regexp_matches(file_path, '(^|/)[._]')
  AND unused_since < TIMESTAMPTZ '2025-03-24 00:00:00+00'
"""

SMALL_LIVE_FILES = f"""
SELECT file_path, size_bytes FROM {_LATEST_FILE_ENTRIES} WHERE is_add AND size_bytes < 134217728
"""

FOLDER_AUDIT = f"""
SELECT CASE WHEN is_add AND modified_at IS NOT NULL THEN 'live' WHEN is_add THEN 'missing'
            WHEN NOT is_add THEN 'replaced'
            WHEN regexp_matches(file_path, '(^|/)[._]') THEN 'hidden'
            ELSE 'orphan' END AS file_state,
       count(*) AS files,
       sum(coalesce(folder_files.size_bytes, entry.size_bytes))::BIGINT AS total_bytes,
       coalesce(sum(num_records), 0)::BIGINT AS known_records
FROM folder_files FULL JOIN {_LATEST_FILE_ENTRIES} AS entry USING (file_path)
WHERE is_add OR modified_at IS NOT NULL
GROUP BY 1
"""
