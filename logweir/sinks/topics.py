"""Named output streams backed by Parquet folders or Kafka topics."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit
from pyspark.sql.streaming import DataStreamWriter

from logweir.execution import setting
from logweir.folders import Folder, sanitize_name
from logweir.sinks.batch_table import BatchTable
from logweir.sources.kafka import read_kafka, stream_kafka
from logweir.sources.tables import RECORD_SCHEMA, stream_files

ROUTE_COLUMN = "route_index"

# Each task keeps one file open per topic. Above this limit it falls back to a sort-based write.
_MAX_OPEN_FILES = 64
# Memory budget for row groups, shared across a task's open files.
_ROW_GROUP_BYTES = 128 * 2**20


class Topics(Protocol):
    """Interface for publishing records to named topics and consuming them from other jobs."""

    def writer(self, records: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends a stream to the topic."""

    def publish(self, records: DataFrame, name: str, batch_id: int) -> None:
        """Append one micro-batch to the topic."""

    def route(self, records: DataFrame, names: Sequence[str], batch_id: int) -> None:
        """Append each micro-batch row to ``names[i]``, where ``i`` is its :data:`ROUTE_COLUMN`."""

    def read(self, name: str) -> DataFrame:
        """Read the topic's current contents as a batch DataFrame."""

    def stream(self, name: str) -> DataFrame:
        """Stream the topic from the beginning."""


class FolderTopics:
    """Topics stored as Parquet folders, with one writer job per topic and exactly-once delivery.

    All columns are preserved, so output rows can be traced back to their source records.
    """

    def __init__(self, root: Folder):
        self._root = root

    def writer(self, records: DataFrame, name: str) -> DataStreamWriter:
        return records.writeStream.format("parquet").option(
            "path", self._folder(name).path
        )

    def publish(self, records: DataFrame, name: str, batch_id: int) -> None:
        BatchTable(self._folder(name)).append(records, batch_id)

    def route(self, records: DataFrame, names: Sequence[str], batch_id: int) -> None:
        # Write all topics in a single pass, then rename each partition into its topic's folder.
        with self._root.staging() as staging_dir:
            _write_by_route(records, staging_dir, len(names))
            for index in staging_dir.partitions(ROUTE_COLUMN):
                topic_table = BatchTable(self._folder(names[index]))
                topic_table.adopt(staging_dir / f"{ROUTE_COLUMN}={index}", batch_id)

    def read(self, name: str, schema: str = RECORD_SCHEMA) -> DataFrame:
        folder = self._folder(name)
        if not folder.exists():
            return BatchTable(folder, schema).read()
        return folder.spark.read.schema(schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    def stream(self, name: str, schema: str = RECORD_SCHEMA) -> DataFrame:
        folder = self._folder(name)
        folder.create()
        return stream_files(
            folder.spark, folder.path, schema, recursiveFileLookup="true"
        )

    def _folder(self, name: str) -> Folder:
        return self._root / sanitize_name(name)


class KafkaTopics:
    """Kafka-backed topics with at-least-once delivery. Only keys and values are sent."""

    def __init__(self, spark: SparkSession, servers: str, **options: str):
        self._spark = spark
        self._servers = servers
        self._options = {"kafka.bootstrap.servers": servers, **options}

    def writer(self, records: DataFrame, name: str) -> DataStreamWriter:
        messages = to_kafka_messages(records, lit(sanitize_name(name)))
        return messages.writeStream.format("kafka").options(**self._options)

    def publish(self, records: DataFrame, name: str, batch_id: int) -> None:
        self.route(records.withColumn(ROUTE_COLUMN, lit(0)), [name], batch_id)

    def route(self, records: DataFrame, names: Sequence[str], batch_id: int) -> None:
        messages = to_kafka_messages(
            records, get(lit([sanitize_name(name) for name in names]), ROUTE_COLUMN)
        )
        messages.write.format("kafka").options(**self._options).save()

    def read(self, name: str) -> DataFrame:
        return read_kafka(
            self._spark, self._servers, sanitize_name(name), **self._options
        )

    def stream(self, name: str) -> DataFrame:
        return stream_kafka(
            self._spark, self._servers, sanitize_name(name), **self._options
        )


def to_kafka_messages(records: DataFrame, topic: Column) -> DataFrame:
    """Convert a record DataFrame to the schema expected by Spark's Kafka sink."""
    return records.select(
        topic.alias("topic"),
        col("record_key").alias("key"),
        col("record_value").alias("value"),
    )


def _write_by_route(records: DataFrame, folder: Folder, num_routes: int) -> None:
    """Write records partitioned by :data:`ROUTE_COLUMN`, using concurrent output writers.

    The output can be several times the size of the full log, so it is compressed with zstd. A
    default partitioned write would first sort all rows and spill them to disk.
    """
    open_files = min(max(num_routes, 1), _MAX_OPEN_FILES)
    writer = records.write.option("parquet.block.size", _ROW_GROUP_BYTES // open_files)
    # Spark falls back to sorting as soon as it reaches the limit, so allow one extra writer.
    with setting(
        records.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", open_files + 1
    ):
        writer.parquet(folder.path, partitionBy=ROUTE_COLUMN, compression="zstd")
