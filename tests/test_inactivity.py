"""Step-by-step tests for inactivity reports, idle alerts and sessionization."""

import json
import time
from logweir.operators.sessions import sessionize
from logweir.streaming.idle_alerts import get_idle_period_table, start_idle_alerts
from logweir.streaming.sessions import get_session_table, start_sessions
from logweir.workspace import Workspace, await_queries
from tests.support import (
    FileStreamSource,
    assert_df_rows_equal,
    frame,
    record,
    wait_until,
)


def make_activity_json(user, timestamp):
    return json.dumps({"user": user, "timestamp": timestamp})


def test_alerts_update_on_clock_advance_and_late_records(spark, workspace, tmp_path):
    source = FileStreamSource(spark, tmp_path / "logs")

    def run_alerts_at(now, value=None):
        if value:
            source.send([record(now, value)])
        await_queries(
            start_idle_alerts(workspace, source.stream(), 100, clock=lambda: now)
        )
        alerts_df = workspace.topics.read("idle_spells_alerts")
        new_alerts_df = alerts_df.filter(f"unix_seconds(record_time) = {now}")
        return sorted(
            tuple(json.loads(row.record_value).values())
            for row in new_alerts_df.collect()
        )

    assert run_alerts_at(1000, make_activity_json("a", 1000)) == []
    assert run_alerts_at(1100, "{}") == []
    assert run_alerts_at(1101) == [("a", "idle", 1000)]
    assert run_alerts_at(1150, make_activity_json("a", 1150)) == [
        ("a", "returned", 1000, 1150)
    ]
    assert run_alerts_at(1300, make_activity_json("a", 1060)) == [
        ("a", "idle", 1150),
        ("a", "withdrawn", 1000),
    ]
    assert_df_rows_equal(get_idle_period_table(workspace).read(), [("a", 1150, None)])


def test_idle_alert_fires_without_new_input(spark, tmp_path):
    workspace = Workspace(
        spark, str(tmp_path / "workspace"), interval="200 milliseconds"
    )
    source = FileStreamSource(spark, tmp_path / "logs")
    clock = [1000]
    source.send([record(1000, make_activity_json("a", 1000))])
    idle_period_table = get_idle_period_table(workspace)
    query = start_idle_alerts(workspace, source.stream(), 100, clock=lambda: clock[0])
    try:
        wait_until(lambda: query.lastProgress)
        assert idle_period_table.read().isEmpty()
        clock[0] = 1101
        wait_until(lambda: not idle_period_table.read().isEmpty())
    finally:
        query.stop()
    assert_df_rows_equal(idle_period_table.read(), [("a", 1000, None)])


def test_late_record_merges_sessions_and_duplicate_counts_once(
    spark, workspace, tmp_path
):
    first = record(10_000, make_activity_json("a", 10_000))
    second = record(13_600, make_activity_json("a", 13_600))
    late_record = record(14_000, make_activity_json("a", 11_800))
    source = FileStreamSource(spark, tmp_path / "logs")
    expected = [("a", 10_000, 13_600, 3, 0)]

    source.send([first, second])
    await_queries(start_sessions(workspace, source.stream()))
    assert get_session_table(workspace).read().count() == 2

    source.send([second, late_record])
    await_queries(start_sessions(workspace, source.stream()))
    assert_df_rows_equal(get_session_table(workspace).read(), expected)
    assert_df_rows_equal(
        sessionize(frame(spark, [first, second, second, late_record])), expected
    )
