"""Process a stream in arrival order, committing one time range at a time.

Source files are unordered, so a job that needs ordering must read all unprocessed files as one
batch. That batch is staged to shared storage once, sorted within each file to avoid a shuffle, and
then read back range by range. Each step holds only its own range, and a restart resumes from the
first uncommitted range.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from logweir.folders import RETIRED_MARKER, Folder, BatchJournal
from logweir.functions.calendar import ARRIVAL_SECONDS, period_index

ROWS_PER_CORE = 2_000_000

_MIN_RANGE_SECONDS = 600
_RANGES_PER_BATCH = 2**24

_log = logging.getLogger(__name__)


class TimeRange(NamedTuple):
    """Arrival times processed together, from ``first`` to ``last`` inclusive, in epoch seconds.

    ``number`` increases monotonically and serves as the batch ID for the range's writes.
    """

    number: int
    first: int
    last: int
    ends_backlog: bool


def foreach_time_range(
    records_df: DataFrame,
    folder: Folder,
    process_range: Callable[[DataFrame, TimeRange], object],
    on_idle: Callable[[DataFrame, int], object] = lambda empty_df, range_id: None,
) -> DataStreamWriter:
    """Return a writer that calls ``process_range`` per range and ``on_idle`` per empty micro-batch.

    After a failure, the in-progress range is reprocessed with the same ``TimeRange.number``.
    """
    plan_log = BatchJournal(folder / "ranges")
    commit_log = BatchJournal(folder / "ranges_done")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_range_id = batch_id * _RANGES_PER_BATCH
        if batch_df.isEmpty():
            on_idle(batch_df.limit(0), first_range_id)
            return
        backlog_folder = folder / f"backlog={batch_id}"
        staged_df = _stage_batch(batch_df, folder, backlog_folder)
        if plan_log.latest() != batch_id:
            _plan_time_ranges(staged_df, plan_log, batch_id)
        bounds = plan_log.read(batch_id)
        last_committed_id = commit_log.latest()
        for range_id, (start, end) in enumerate(bounds, start=first_range_id):
            if last_committed_id is None or range_id > last_committed_id:
                range_df = staged_df.filter(col("_second").between(start, end)).drop(
                    "_second"
                )
                process_range(
                    range_df, TimeRange(range_id, start, end, end == bounds[-1][1])
                )
                commit_log.record(range_id, end)
        backlog_folder.retire(folder / RETIRED_MARKER)

    return records_df.writeStream.foreachBatch(process_batch)


def _stage_batch(
    batch_df: DataFrame, folder: Folder, backlog_folder: Folder
) -> DataFrame:
    # Parquet keeps min/max statistics for integers, but not for Spark's default INT96 timestamps.
    with_seconds_df = batch_df.withColumn("_second", expr(ARRIVAL_SECONDS))
    if not backlog_folder.exists():
        with folder.staging() as staging_folder:
            with_seconds_df.sortWithinPartitions("_second").write.parquet(
                (staging_folder / "rows").path
            )
            staging_folder.move_to(backlog_folder)
    return folder.spark.read.schema(with_seconds_df.schema).parquet(
        (backlog_folder / "rows").path
    )


def _plan_time_ranges(
    staged_df: DataFrame, plan_log: BatchJournal, batch_id: int
) -> None:
    """Plan and record the batch's ranges from a histogram whose size is bounded by the time span."""
    capacity = ROWS_PER_CORE * staged_df.sparkSession.sparkContext.defaultParallelism
    histogram_df = staged_df.groupBy(period_index("_second", _MIN_RANGE_SECONDS)).agg(
        F.min("_second"), F.max("_second"), F.count("*")
    )
    bounds, remaining_capacity = [], 0
    for _, start, end, count in sorted(histogram_df.collect()):
        if count > remaining_capacity:
            bounds.append([start, end])
            remaining_capacity = capacity
        bounds[-1][1], remaining_capacity = end, remaining_capacity - count
    previous_id = plan_log.latest()
    if (
        previous_id is not None
        and (overlap := plan_log.read(previous_id)[-1][1] - bounds[0][0]) > 0
    ):
        _log.warning(
            "batch %d starts %d seconds before the one before it ended",
            batch_id,
            overlap,
        )
    plan_log.record(batch_id, bounds)
