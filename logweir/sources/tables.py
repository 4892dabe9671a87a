"""Batch and streaming readers for topics stored as Parquet, using explicit schemas.

A *record DataFrame* has the columns of :data:`RECORD_SCHEMA`. Records are identified by partition
and offset; a redelivered record appears as identical rows, referred to as *duplicates*.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.folders import Folder

RECORD_SCHEMA = (
    "record_partition int, record_offset bigint, record_time timestamp, "
    "record_key string, record_value string"
)
RECORD_ID = ("record_partition", "record_offset")
RECORD_COLUMNS = (*RECORD_ID, "record_time", "record_key", "record_value")
ARRIVAL_ORDER = ("record_time", *RECORD_ID)
MAX_TOPICS = 10_000

_BATCH_BYTES_PER_CORE = 256 * 2**20

SCHEMAS = {
    "activity_logs": RECORD_SCHEMA,
    "profile_updates": RECORD_SCHEMA,
    "sink_envelopes": RECORD_SCHEMA,
    "service_records": f"{RECORD_SCHEMA}, topic string",
    "job_requests": (
        "request_id bigint, requested_at timestamp, route string, field_name string, "
        "comparison string, operand string, idle_seconds int, sink_name string, topic string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", SCHEMAS.get(name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, any_order: bool = False
) -> DataFrame:
    """Stream the stored topic ``<data_dir>/<name>.parquet`` from the beginning.

    With ``any_order``, a backlog is split into micro-batches sized for the cluster. Otherwise all
    unread files arrive in one batch, and the job splits them by time range itself.
    """
    path = f"{data_dir}/{name}.parquet"
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    rate_limit = {"maxBytesPerTrigger": str(batch_bytes)} if any_order else {}
    return stream_files(spark, path, SCHEMAS.get(name, RECORD_SCHEMA), **rate_limit)


def stream_topic(
    spark: SparkSession, data_dir: str, topic: str, any_order: bool
) -> DataFrame:
    """Stream a stored topic from its own table, falling back to filtering ``service_records``."""
    if Folder(spark, f"{data_dir}/{topic}.parquet").exists():
        return stream_table(spark, data_dir, topic, any_order)
    records = stream_table(spark, data_dir, "service_records", any_order)
    return records.filter(col("topic") == topic)


def list_topic_names(records: DataFrame) -> list[str]:
    """Return the sorted distinct ``topic`` values, for jobs that write one output per topic."""
    topic_rows = (
        records.select("topic").distinct().orderBy("topic").take(MAX_TOPICS + 1)
    )
    if len(topic_rows) > MAX_TOPICS:
        raise ValueError(f"over {MAX_TOPICS} topics; divide them among several jobs")
    return [row.topic for row in topic_rows]


def stream_files(
    spark: SparkSession, path: str, schema: str = RECORD_SCHEMA, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or all existing and future files in a folder.

    Each micro-batch reads all unread files, so file order does not matter. Set a rate limit such as
    ``maxFilesPerTrigger`` only if older files contain older records or the job does not depend on
    arrival order.
    """
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so build a glob matching only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**options).parquet(path)
