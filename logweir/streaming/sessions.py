"""Sessionize the log stream.

Each batch upserts into a keyed table, because a record that is days late can still extend or merge
sessions. Spark's session windows would emit a session only after the watermark had passed it; here
open sessions are visible immediately.
"""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.calendar import (
    ARRIVAL_SECONDS,
    DAY,
    WEEK,
    epoch_day_range,
    period_index,
)
from logweir.operators.sessions import (
    SESSION_GAP_SECONDS,
    SESSION_SCHEMA,
    SPAN_KEYS,
    build_spans_with_counts,
    merge_spans,
    prepare_session_records,
)
from logweir.sinks.divided_table import DividedTable
from logweir.sinks.keyed_table import KeyedTable
from logweir.sources.tables import RECORD_ID
from logweir.streaming.time_ranges import TimeRange, foreach_time_range
from logweir.workspace import Workspace

_SEEN_SCHEMA = "record_partition int, record_offset bigint, second bigint"


def get_session_table(workspace: Workspace, name: str = "sessions") -> KeyedTable:
    """Return the :func:`start_sessions` output table, partitioned by week (the maximum lateness)."""
    folder = workspace.table_folder(name)
    return KeyedTable(
        folder, SESSION_SCHEMA, SPAN_KEYS, part=period_index("session_end", WEEK)
    )


def start_sessions(
    workspace: Workspace,
    logs: DataFrame,
    gap: int = SESSION_GAP_SECONDS,
    name: str = "sessions",
) -> StreamingQuery:
    """Start a query that maintains a table of user sessions, including open ones.

    Records are deduplicated no matter how late they are redelivered: a duplicate keeps its original
    arrival time, and all record IDs are stored, partitioned by arrival day.
    """
    table = get_session_table(workspace, name)
    folder = workspace.job_folder(name)
    seen_table = DividedTable(
        folder / "seen", _SEEN_SCHEMA, period_index("second", DAY)
    )

    def process_range(range_df: DataFrame, time_range: TimeRange) -> None:
        batch_id, start, end, _ = time_range
        seen_df = seen_table.read(batch_id, epoch_day_range(start, end))
        seen_df = seen_df.filter(col("second").between(start, end))
        _upsert_sessions(
            table, range_df.join(seen_df, list(RECORD_ID), "left_anti"), gap, batch_id
        )
        seen_table.accumulate(
            range_df.withColumn("second", expr(ARRIVAL_SECONDS)), batch_id
        )

    return workspace.start(
        name,
        foreach_time_range(prepare_session_records(logs), folder, process_range),
        gap,
    )


def _upsert_sessions(
    table: KeyedTable, records_df: DataFrame, gap: int, batch_id: int
) -> None:
    """Sessionize new records and merge them with stored sessions within the session gap."""
    spans_df = build_spans_with_counts(records_df, gap)
    if not table.exists(before=batch_id):
        table.upsert(merge_spans(spans_df, gap), batch_id)
        return
    min_session_end = records_df.agg(F.min("activity_time") - gap).first()[0]
    if min_session_end is not None:
        weeks = range(min_session_end // WEEK, sys.maxsize)
        existing_df = table.read(batch_id, records_df.select("user_key"), weeks)
        existing_df = existing_df.filter(f"session_end >= {min_session_end}")
        table.upsert(
            table.changes(
                existing_df, merge_spans(existing_df.unionByName(spans_df), gap)
            ),
            batch_id,
        )
