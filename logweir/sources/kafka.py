"""Read Kafka topics as record DataFrames. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from pyspark.sql import DataFrame, SparkSession

_BATCH_RECORDS_PER_CORE = 2_000_000


def build_source_options(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> dict[str, str]:
    """Build options to read a topic from the earliest offsets; ``options`` extend or override them."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Split partitions by offset range so one skewed by a hot key is read by multiple tasks.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **options,
    }


def from_kafka_messages(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to a record DataFrame with a ``topic`` column."""
    return messages.selectExpr(
        "partition AS record_partition",
        "offset AS record_offset",
        "timestamp AS record_time",
        "string(key) AS record_key",
        "string(value) AS record_value",
        "topic",
    )


def stream_kafka(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a topic from the earliest offsets, in micro-batches sized for the cluster.

    Each batch advances partitions proportionally, not to the same timestamp. Jobs that need strict
    arrival order across a backlog should set ``maxOffsetsPerTrigger`` above the backlog size.
    """
    max_offsets = str(spark.sparkContext.defaultParallelism * _BATCH_RECORDS_PER_CORE)
    source_options = {"maxOffsetsPerTrigger": max_offsets} | build_source_options(
        spark, servers, topic, **options
    )
    return from_kafka_messages(spark.readStream.format("kafka").load(**source_options))


def read_kafka(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Read all records currently retained in the topic."""
    source_options = build_source_options(spark, servers, topic, **options)
    return from_kafka_messages(spark.read.format("kafka").load(**source_options))
