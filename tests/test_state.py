"""Check that streaming state never expires and that per-batch cost scales with batch size."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from logweir.plans.catalog import all_plans
from logweir.streaming import time_ranges
from logweir.streaming.idle_alerts import start_idle_alerts
from logweir.streaming.monitoring import start_drop_resent
from logweir.streaming.sessions import get_session_table, start_sessions
from logweir.workspace import await_queries
from tests.model.checks import assert_matches_model
from tests.model.tables import DAY, load
from tests.support import FileStreamSource, assert_df_rows_equal, record, collect_rows


def make_activity_record(user, timestamp):
    return record(timestamp, json.dumps({"user": user, "timestamp": timestamp}))


def test_deduplicates_record_redelivered_days_later(spark, workspace, tmp_path):
    source = FileStreamSource(spark, tmp_path / "logs")
    older = make_activity_record("a", DAY)
    newer = make_activity_record("a", 20 * DAY)
    for batch in ([older, newer], [older]):
        source.send(batch)
        await_queries(
            *(
                start_query(workspace, source.stream())
                for start_query in (start_sessions, start_drop_resent)
            )
        )
    assert_df_rows_equal(
        get_session_table(workspace).read().select("record_count"), [(1,), (1,)]
    )
    assert workspace.topics.read("distinct_logs").count() == 2


def test_empty_trigger_with_no_alerts_due_writes_nothing(spark, workspace, tmp_path):
    source = FileStreamSource(spark, tmp_path / "logs")
    paths_per_run = []
    source.send([make_activity_record("a", 1000)])
    for now in (1000, 1050, 1101):
        await_queries(start_idle_alerts(workspace, source.stream(), 100, lambda: now))
        paths = Path(workspace.root.path).rglob("*")
        paths_per_run.append({path for path in paths if "checkpoint" not in path.parts})
    assert paths_per_run[0] == paths_per_run[1] != paths_per_run[2]


def test_backlog_commits_per_time_range_and_resumes_after_failure(
    spark, workspace, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(
        time_ranges, "ROWS_PER_CORE", 10 / spark.sparkContext.defaultParallelism
    )
    source = FileStreamSource(spark, tmp_path / "logs")
    processed_hours = []
    ranges_to_fail = [2]

    def process_range(df, time_range):
        if ranges_to_fail and time_range.number == ranges_to_fail[0]:
            raise RuntimeError(f"planned crash in range {ranges_to_fail.pop()}")
        processed_hours.append(
            sorted(row.record_offset // 3600 for row in df.collect())
        )

    def run_job():
        writer = time_ranges.foreach_time_range(
            source.stream(), workspace.job_folder("job"), process_range
        )
        await_queries(workspace.start("job", writer))

    for file_index in range(3):
        source.send(
            [record(hour * 3600, "{}") for hour in reversed(range(file_index, 35, 3))]
        )
    with pytest.raises(StreamingQueryException, match="planned crash"):
        run_job()
    run_job()
    assert processed_hours == [
        list(range(start, min(start + 10, 35))) for start in (0, 10, 20, 30)
    ]
    assert workspace.job_folder("job").partitions("backlog") == []

    source.send([record(33 * 3600, "{}")])
    run_job()
    assert processed_hours[-1] == [33] and "starts 3600 seconds before" in caplog.text


@pytest.mark.parametrize(
    "name",
    [
        "activity_sessions",
        "drop_resent_records",
        "idle_spell_alerts",
        "last_activity_changelog",
    ],
)
def test_time_range_splitting_preserves_order_dependent_job_results(
    spark, workspace, data_dirs, monkeypatch, name
):
    rows_per_range = len(load(data_dirs["awkward"]).logs) / 3
    monkeypatch.setattr(
        time_ranges,
        "ROWS_PER_CORE",
        rows_per_range / spark.sparkContext.defaultParallelism,
    )
    result_df = all_plans()[name](spark, data_dirs["awkward"], workspace.root.path)
    assert_matches_model(name, data_dirs["awkward"], collect_rows(result_df))
    (ranges_file,) = Path(workspace.root.path).glob("jobs/*/ranges/batch=0")
    assert len(json.loads(ranges_file.read_text())) > 1
