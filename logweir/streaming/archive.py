"""Archive a raw topic beyond its retention period, as Parquet partitioned by arrival day."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.calendar import ARRIVAL_SECONDS, utc_day
from logweir.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA
from logweir.workspace import Workspace

ARCHIVE_SCHEMA = f"{RECORD_SCHEMA}, arrival_day date"


def start_archive(
    workspace: Workspace, records: DataFrame, name: str
) -> StreamingQuery:
    """Append every record in a stream, unchanged, to the archive ``name``."""
    archive_df = records.select(
        *RECORD_COLUMNS, utc_day(ARRIVAL_SECONDS).alias("arrival_day")
    )
    # Rebalance to avoid writing one file per task per day. Skewed days are split across tasks.
    rebalanced_df = archive_df.hint("rebalance", "arrival_day")
    writer = rebalanced_df.writeStream.format("parquet").partitionBy("arrival_day")
    return workspace.start(
        name, writer.option("path", workspace.table_folder(name).path)
    )


def read_archive(workspace: Workspace, name: str) -> DataFrame:
    """Read the archive as a record DataFrame. Filter on ``arrival_day`` for partition pruning."""
    return workspace.spark.read.schema(ARCHIVE_SCHEMA).parquet(
        workspace.table_folder(name).path
    )


def replay_archive(workspace: Workspace, name: str) -> DataFrame:
    """Stream the archive from the beginning, as a drop-in replacement for the source topic."""
    reader = workspace.spark.readStream.schema(ARCHIVE_SCHEMA)
    return reader.parquet(workspace.table_folder(name).path).select(*RECORD_COLUMNS)
