"""Check that streaming plans match the reference model across batches, restarts and failures.

The edge-case ("awkward") topics arrive in three batches, and the plan is rerun in the same
workspace after each one. In the second batch the job fails twice: after its first write, and after
its last write but before Spark commits the batch. In the third batch its state tables are compacted.
"""

import shutil
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from logweir.folders import Folder
from logweir.plans.catalog import all_plans
from logweir.sinks.batch_table import BatchTable
from logweir.streaming.export import get_export_reject_table
from logweir.workspace import Workspace
from tests.awkward_tables import START
from tests.model.exports import is_loadable
from tests.model.quality import get_quarantine_reason
from tests.model.tables import DAY, load
from tests.support import FileStreamSource, assert_df_rows_equal, collect_rows

# Boundaries fall between records seconds apart, splitting sessions and duplicates across batches.
BATCH_BOUNDARIES = (0, START + 20 * DAY + 1, START + 41 * DAY + 630, START + 99 * DAY)


class FailureInjector:
    """Injects failures into the first two attempts of each streaming query's second batch."""

    def __init__(self, monkeypatch):
        self._attempts = Counter()
        self._thread = threading.local()
        original_foreach_batch = DataStreamWriter.foreachBatch
        original_move_to = Folder.move_to

        def failing_move_to(folder, target):
            original_move_to(folder, target)
            self._crash_in_attempt(1)

        monkeypatch.setattr(Folder, "move_to", failing_move_to)
        monkeypatch.setattr(
            DataStreamWriter,
            "foreachBatch",
            lambda writer, handler: original_foreach_batch(
                writer, self._crashing(handler)
            ),
        )

    def _crashing(self, handler):
        def failing_handler(batch_df, batch_id):
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self._attempts[query_id, batch_id] += 1
            self._thread.attempt = (
                self._attempts[query_id, batch_id] if batch_id == 1 else None
            )
            handler(batch_df, batch_id)
            self._crash_in_attempt(2)

        return failing_handler

    def _crash_in_attempt(self, attempt):
        if getattr(self._thread, "attempt", None) == attempt:
            raise RuntimeError("planned crash")


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, data_dirs, tmp_path_factory):
    tables = load(data_dirs["awkward"])
    records_by_topic = {
        "activity_logs": tables.logs,
        "profile_updates": tables.profiles,
        "service_records": tables.services,
        "sink_envelopes": tables.envelopes,
    }

    def run_with_retries(name, run_dir):
        while True:
            try:
                return all_plans()[name](
                    spark, str(run_dir), root=str(run_dir / "workspace")
                )
            except StreamingQueryException as error:
                if "planned crash" not in str(error):
                    raise

    def run_in_batches(name, run_dir):
        requests_dir = "job_requests.parquet"
        shutil.copytree(
            f"{data_dirs['awkward']}/{requests_dir}", run_dir / requests_dir
        )
        sources = {
            topic: FileStreamSource(spark, run_dir / f"{topic}.parquet")
            for topic in records_by_topic
        }
        for start, end in pairwise(BATCH_BOUNDARIES):
            for topic, records in records_by_topic.items():
                sources[topic].send(
                    [r for r in reversed(records) if start <= r.second < end]
                )
            result_df = run_with_retries(name, run_dir)
        return collect_rows(result_df), Workspace(spark, str(run_dir / "workspace"))

    selected_plans = [
        item.callspec.params["name"]
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch:
        FailureInjector(patch)
        patch.setattr(BatchTable, "max_batches", 2)
        pool = ThreadPoolExecutor(4)
        run_dirs = {name: tmp_path_factory.mktemp(name) for name in selected_plans}
        yield {
            name: pool.submit(run_in_batches, name, run_dirs[name]) for name in run_dirs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["quarantine_bad_records"])
def test_clean_output_contains_all_non_quarantined_rows(
    interrupted_runs, data_dirs, name
):
    _, workspace = interrupted_runs[name].result()
    valid_rows = [
        r.message
        for r in load(data_dirs["awkward"]).logs
        if not get_quarantine_reason(r)
    ]
    assert_df_rows_equal(
        workspace.topics.read("clean_logs").drop("record_time"), valid_rows
    )


@pytest.mark.parametrize("name", ["export_table_job"])
def test_export_writes_rejected_rows_exactly_once(interrupted_runs, data_dirs, name):
    _, workspace = interrupted_runs[name].result()
    rejected_rows = [
        r.message for r in load(data_dirs["awkward"]).logs if not is_loadable(r)
    ]
    assert_df_rows_equal(
        get_export_reject_table(workspace, "logs").read().drop("record_time", "reason"),
        rejected_rows,
    )
