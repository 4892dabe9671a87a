"""Build a SparkSession tuned for these jobs. The configuration does not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Records are rewritten after the join, so even moderately sized partitions cause stragglers.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-user state never expires, so it must be kept off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Parsing costs far more than I/O, so even small input splits justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Cached batches are mostly unique strings, which columnar encodings cannot compress.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Reuse the codegen cache across streaming queries and micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Capturing Python call sites triples the time to build each micro-batch's query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "logweir", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``overrides`` on top of :data:`DEFAULT_SPARK_CONF`."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
