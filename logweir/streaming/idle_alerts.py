"""Alert once per idle period, including for users who send no further events.

The state is each user's *activity spans*: sessions that use the idle threshold as their gap. Idle
periods are the gaps between spans, so a late record can shorten, split or cancel one. Spans are
bucketed by user, and those that may still time out are also stored partitioned by end day.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.execution import cached
from logweir.folders import BatchJournal
from logweir.functions.calendar import DAY, epoch_day_range, period_index
from logweir.operators.records import timely_activity
from logweir.operators.sessions import (
    SPAN_KEYS,
    SPAN_SCHEMA,
    IDLE_PERIOD_SCHEMA,
    build_activity_spans,
    find_idle_periods,
    merge_spans,
)
from logweir.sinks.divided_table import DividedTable, user_bucket, user_buckets
from logweir.sinks.keyed_table import DELETED, KeyedTable
from logweir.streaming.state import Clock, wall_clock
from logweir.streaming.time_ranges import TimeRange, foreach_time_range
from logweir.workspace import Workspace


def get_idle_period_table(
    workspace: Workspace, name: str = "idle_spells"
) -> KeyedTable:
    """Return the table with one row per idle period, including the user's return time, if any."""
    return KeyedTable(
        workspace.table_folder(name), IDLE_PERIOD_SCHEMA, ("user_key", "idle_since")
    )


def start_idle_alerts(
    workspace: Workspace,
    logs: DataFrame,
    idle_seconds: int,
    clock: Clock = wall_clock,
    name: str = "idle_spells",
) -> StreamingQuery:
    """Maintain :func:`get_idle_period_table` and publish each change to ``<name>_alerts``.

    An alert's ``status`` is ``idle``, ``returned`` or ``withdrawn``. Each batch processes users with
    new activity or an expired idle timeout, and writes nothing if there are none. A heartbeat
    triggers batches even without input. While processing a backlog, record timestamps serve as the
    current time, so records that have not been read yet do not cause false alerts.
    """
    job = _IdleAlertJob(workspace, name, idle_seconds)

    def on_records(batch_df: DataFrame, time_range: TimeRange) -> None:
        clock_time = (
            clock() if time_range.ends_backlog else min(clock(), time_range.last)
        )
        job.revise(batch_df, time_range.number, clock_time)

    def on_heartbeat(empty_df: DataFrame, batch_id: int) -> None:
        job.revise(empty_df, batch_id, clock())

    # The rate source only forces a micro-batch on every trigger; all its rows are filtered out.
    rate_reader = workspace.spark.readStream.format("rate-micro-batch")
    heartbeat = (
        rate_reader.load(rowsPerBatch=1, numPartitions=1).filter("value < 0").select()
    )
    activity = timely_activity(logs).select("record_time", "user_key", "activity_time")
    with_heartbeat = activity.unionByName(heartbeat, allowMissingColumns=True)
    writer = foreach_time_range(
        with_heartbeat, workspace.job_folder(name), on_records, on_heartbeat
    )
    return workspace.start(name, writer, idle_seconds)


class _IdleAlertJob:
    """Manages the state and outputs of one idle alert job."""

    def __init__(self, workspace: Workspace, name: str, idle_seconds: int):
        folder = workspace.job_folder(name)
        self._topics = workspace.topics
        self._output = f"{name}_alerts"
        self._idle = idle_seconds
        self._spells = get_idle_period_table(workspace, name)
        self._stretches = KeyedTable(
            folder / "stretches", SPAN_SCHEMA, SPAN_KEYS, part=user_bucket()
        )
        self._pending = DividedTable(
            folder / "pending", SPAN_SCHEMA, period_index("session_end", DAY)
        )
        self._readings = BatchJournal(folder / "clock")

    def revise(self, activity: DataFrame, batch_id: int, clock_time: int) -> None:
        previous_time, now = self._clock(batch_id, clock_time)
        min_end = previous_time - self._idle
        max_end = now - self._idle - 1
        pending_spans = self._pending.read(batch_id, epoch_day_range(min_end, max_end))
        expired_spans = pending_spans.filter(
            f"session_end BETWEEN {min_end} AND {max_end}"
        )
        users = activity.select("user_key").union(expired_spans.select("user_key"))
        if not (buckets := user_buckets(users)):
            return
        self._readings.record(batch_id, now)
        batch_spans = build_activity_spans(activity, self._idle)
        with (
            cached(self._stretches.read(batch_id, users, buckets)) as old_spans,
            cached(
                merge_spans(old_spans.unionByName(batch_spans), self._idle)
            ) as new_spans,
        ):
            span_changes = self._stretches.changes(old_spans, new_spans)
            self._stretches.upsert(span_changes, batch_id)
            open_spans = span_changes.filter(
                f"NOT {DELETED} AND session_end > {max_end}"
            )
            self._pending.accumulate(open_spans, batch_id)
            old_periods = find_idle_periods(old_spans, self._idle, previous_time)
            new_periods = find_idle_periods(new_spans, self._idle, now)
            self._announce(
                self._spells.changes(old_periods, new_periods), batch_id, now
            )

    def _announce(self, changes: DataFrame, batch_id: int, now: int) -> None:
        with cached(changes):
            if changes.count():
                self._spells.upsert(changes, batch_id)
                self._topics.publish(
                    _to_alert_records(changes, now), self._output, batch_id
                )

    def _clock(self, batch_id: int, clock_time: int) -> tuple[int, int]:
        """Return the previous and current update times, which are monotonic and stable on retry."""
        previous_batch_id = self._readings.latest(before=batch_id)
        now = (
            self._readings.read(batch_id)
            if self._readings.latest() == batch_id
            else clock_time
        )
        previous_time = (
            now if previous_batch_id is None else self._readings.read(previous_batch_id)
        )
        return previous_time, max(previous_time, now)


def _to_alert_records(changes: DataFrame, now: int) -> DataFrame:
    status_expr = f"IF({DELETED}, 'withdrawn', IF(returned_at IS NULL, 'idle', 'returned')) AS status"
    return changes.selectExpr(
        f"timestamp_seconds({now}) AS record_time",
        "user_key AS record_key",
        f"to_json(struct(user_key AS `user`, {status_expr}, idle_since, returned_at)) AS record_value",
    )
