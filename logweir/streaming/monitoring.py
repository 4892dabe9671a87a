"""Monitor the log stream, quarantine invalid records and deduplicate input for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.execution import cached
from logweir.functions.calendar import DAY, HOUR, epoch_day_range, period_index
from logweir.operators.audience import (
    USER_COUNTS_SCHEMA,
    frequent_users,
    to_user_counts,
)
from logweir.operators.delivery import (
    FINGERPRINT_SCHEMA,
    drop_resent,
    fingerprint_records,
)
from logweir.operators.quality import HEALTH_SCHEMA, hourly_health, with_fault
from logweir.operators.records import with_user
from logweir.sinks.batch_table import BatchTable
from logweir.sinks.divided_table import DividedTable
from logweir.sinks.keyed_table import KeyedTable
from logweir.sinks.loader import get_reject_table, get_rejected_rows
from logweir.streaming.state import on_updates
from logweir.streaming.time_ranges import TimeRange, foreach_time_range
from logweir.workspace import Workspace


def get_quarantine_table(
    workspace: Workspace, output: str = "clean_logs"
) -> BatchTable:
    """Return the table of rows :func:`start_quarantine` excluded from ``output``, with reasons."""
    return get_reject_table(workspace.table_folder(f"{output}_quarantine"))


def start_quarantine(
    workspace: Workspace, logs: DataFrame, output: str = "clean_logs"
) -> StreamingQuery:
    """Publish valid rows unchanged to ``output`` and quarantine invalid rows."""
    quarantine_table = get_quarantine_table(workspace, output)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            workspace.topics.publish(
                batch_df.filter("reason IS NULL").drop("reason"), output, batch_id
            )
            quarantine_table.append(get_rejected_rows(batch_df), batch_id)

    return workspace.start(
        output, with_fault(logs).writeStream.foreachBatch(route_batch)
    )


def start_drop_resent(
    workspace: Workspace,
    records: DataFrame,
    within_seconds: int = HOUR,
    output: str = "distinct_logs",
) -> StreamingQuery:
    """Publish records deduplicated by key and value over a ``within_seconds`` lookback window.

    The state holds one fingerprint per record, partitioned by day, so a redelivered record is
    detected however late it arrives. Apart from redeliveries, batches must be in arrival order,
    because published records cannot be retracted.
    """
    folder = workspace.job_folder(output)
    fingerprint_table = DividedTable(
        folder / "seen", FINGERPRINT_SCHEMA, period_index("micros", DAY * 10**6)
    )

    def publish_deduplicated(batch_df: DataFrame, time_range: TimeRange) -> None:
        batch_id = time_range.number
        start = time_range.first - within_seconds
        end = time_range.last
        window_filter = f"micros >= {start * 10**6} AND micros < {(end + 1) * 10**6}"
        seen_df = fingerprint_table.read(batch_id, epoch_day_range(start, end)).filter(
            window_filter
        )
        workspace.topics.publish(
            drop_resent(batch_df, within_seconds, seen_df), output, batch_id
        )
        fingerprint_table.accumulate(fingerprint_records(batch_df), batch_id)

    return workspace.start(
        output,
        foreach_time_range(records, folder, publish_deduplicated),
        within_seconds,
    )


def get_health_table(workspace: Workspace, name: str = "hourly_health") -> KeyedTable:
    """Return the output table of :func:`start_hourly_health`."""
    return KeyedTable(workspace.table_folder(name), HEALTH_SCHEMA, ["hour_start"])


def start_hourly_health(
    workspace: Workspace, logs: DataFrame, name: str = "hourly_health"
) -> StreamingQuery:
    """Maintain hourly row and data quality counts. State is one row per hour, so needs no expiry."""
    table = get_health_table(workspace, name)
    return workspace.start(name, on_updates(hourly_health(logs), table.upsert))


def get_frequent_user_table(
    workspace: Workspace, name: str = "frequent_users"
) -> BatchTable:
    """Return the output table of :func:`start_frequent_users`; query it with ``heavy_hitters``."""
    return BatchTable(workspace.table_folder(name), USER_COUNTS_SCHEMA)


def start_frequent_users(
    workspace: Workspace, logs: DataFrame, capacity: int, name: str = "frequent_users"
) -> StreamingQuery:
    """Maintain a heavy-hitters summary bounded to ``capacity`` rows, regardless of user count."""
    summary_table = get_frequent_user_table(workspace, name)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = to_user_counts(batch_df).unionByName(
            summary_table.read(before=batch_id)
        )
        summary_table.replace(frequent_users(counts, capacity), batch_id)

    users = with_user(logs).select("user_key")
    return workspace.start(name, users.writeStream.foreachBatch(merge_batch), capacity)
