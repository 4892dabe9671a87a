"""Test helpers for building small inputs and comparing results."""

import json
import time
import uuid
from collections import Counter
from contextlib import contextmanager
from dataclasses import asdict
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logweir.sources.tables import RECORD_SCHEMA, stream_files
from tests.model.tables import EPOCH, Record

RECORD_ARROW_SCHEMA = pa.schema(
    {
        "record_partition": pa.int32(),
        "record_offset": pa.int64(),
        "record_time": pa.timestamp("us", "UTC"),
        "record_key": pa.string(),
        "record_value": pa.string(),
    }
)
TOPIC_RECORD_ARROW_SCHEMA = RECORD_ARROW_SCHEMA.append(pa.field("topic", pa.string()))


def record(arrival_time, value, key=None, offset=None, partition=0, topic=None):
    """Build a test record. The arrival time, in epoch seconds, is also the default offset."""
    offset = int(arrival_time) if offset is None else offset
    return Record(
        partition, offset, EPOCH + timedelta(seconds=arrival_time), key, value, topic
    )


def to_arrow_table(records):
    has_topic = any(r.topic is not None for r in records)
    return pa.Table.from_pylist(
        [asdict(r) for r in records],
        TOPIC_RECORD_ARROW_SCHEMA if has_topic else RECORD_ARROW_SCHEMA,
    )


def frame(spark, records):
    return spark.createDataFrame(to_arrow_table(records))


def create_records_df(spark, values):
    """Create a DataFrame of records, using each value's index as its offset."""
    return frame(spark, [record(index, value) for index, value in enumerate(values)])


def collect_rows(df):
    return arrow_to_rows(df.toArrow())


def arrow_to_rows(table):
    """Convert an Arrow table to row tuples, normalizing timezone-aware timestamps to UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_in_offset_order(df, column="record_value"):
    return [value for _, value in sorted(df.select("record_offset", column).collect())]


def assert_df_rows_equal(df, expected):
    assert_rows_equal(collect_rows(df), expected)


def assert_rows_equal(actual, expected):
    """Assert that rows match as multisets, comparing floats to 11 significant digits."""

    def to_multiset(rows):
        return Counter(
            tuple(f"{cell:.10e}" if isinstance(cell, float) else cell for cell in row)
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra: {extra[:3]}\nmissing: {missing[:3]}"


class FileStreamSource:
    """A streaming source directory that tests populate one Parquet file at a time."""

    def __init__(self, spark, folder, schema=RECORD_SCHEMA):
        self._spark = spark
        self._folder = Path(folder)
        self._schema = schema
        self._folder.mkdir(parents=True)

    def send(self, records):
        staging_path = self._folder / ".writing"
        pq.write_table(to_arrow_table(records), staging_path)
        staging_path.rename(self._folder / f"{uuid.uuid4().hex}.parquet")

    def stream(self, **options):
        return stream_files(self._spark, str(self._folder), self._schema, **options)


@contextmanager
def task_metrics(spark, folder):
    """Yield a list that is populated on exit with the block's task metrics from Spark's event log."""
    folder.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", sc.applicationAttemptId(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "tasks").open() as event_log:
        metrics.extend(
            filter(None, (json.loads(line).get("Task Metrics") for line in event_log))
        )


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)
