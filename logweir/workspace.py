"""Shared storage for job outputs, tables, state and checkpoints."""

import copy
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.folders import (
    RETIRED_MARKER,
    Folder,
    digest,
    new_shared_folder,
    sanitize_name,
)
from logweir.sinks.topics import FolderTopics, Topics


class Workspace:
    """Storage and trigger settings for jobs. A restarted job resumes from its checkpoint.

    ``root`` must be on storage shared by all executors; it defaults to a new folder under
    ``spark.checkpoint.dir``. Output streams go to ``topics``, by default Parquet folders under
    ``<root>/topics``. With a trigger ``interval`` such as ``"30 seconds"``, queries run until
    stopped; without one, they process all available input and terminate.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        topics: Topics | None = None,
        interval: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root) if root else new_shared_folder(spark)
        self.topics = topics or FolderTopics(self.root / "topics")
        self.interval = interval

    def table_folder(self, name: str) -> Folder:
        return self.root / "tables" / sanitize_name(name)

    def job_folder(self, job_name: str) -> Folder:
        """Return the folder for a streaming job's checkpoint and private state."""
        return self.root / "jobs" / sanitize_name(job_name)

    def job_id(self, job_name: str) -> str:
        """Return a job ID that is unique across workspaces."""
        return f"{job_name}-{digest(self.root.path)}"

    def save(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a plain Parquet table with ``df`` and return a DataFrame that reads it back.

        ``df`` may be derived from the same table: the old data is retired only after the write.
        """
        table_folder = self.table_folder(name)
        with self.root.staging() as staging_folder:
            df.write.parquet(
                staging_folder.path, partitionBy=list(partition_by) or None
            )
            self._swap_in(staging_folder, table_folder, levels=0)
        return (
            self.spark.read.schema(df.schema)
            .parquet(table_folder.path)
            .select(*df.columns)
        )

    def save_partitions(
        self, df: DataFrame, name: str, partition_by: Sequence[str]
    ) -> None:
        """Like :meth:`save`, but overwrite only the partitions present in ``df``."""
        with self.root.staging() as staging_folder:
            df.write.parquet(staging_folder.path, partitionBy=list(partition_by))
            self._swap_in(staging_folder, self.table_folder(name), len(partition_by))

    @contextmanager
    def spooled(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``df`` as Parquet for the duration of a ``with`` block and read it back.

        Unlike a cache, the files use no memory and are split into new partitions on read, and a
        query that references them more than once can reuse its shuffles.
        """
        with self.root.staging() as staging_folder:
            data_folder = staging_folder / "rows"
            df.write.parquet(data_folder.path)
            yield df.sparkSession.read.schema(df.schema).parquet(data_folder.path)

    def active(self, job_name: str) -> StreamingQuery | None:
        """Return the job's streaming query, or None if it is not active in this application."""
        return next(
            (q for q in self.spark.streams.active if q.name == self.job_id(job_name)),
            None,
        )

    def catching_up(self) -> "Workspace":
        """Return a copy of this workspace that uses the ``availableNow`` trigger."""
        workspace = copy.copy(self)
        workspace.interval = None
        return workspace

    def start(
        self, job_name: str, writer: DataStreamWriter, *parameters: object
    ) -> StreamingQuery:
        """Start or resume the named streaming job.

        A checkpoint is only compatible with the job that wrote it, so ``parameters`` must match
        those of the first run.
        """
        folder = self.job_folder(job_name)
        stored_parameters = folder.write_once("parameters", repr(parameters))
        if stored_parameters != repr(parameters):
            raise ValueError(
                f"{job_name} was started with {stored_parameters}; give {parameters} another name"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.queryName(self.job_id(job_name))
            .option("checkpointLocation", (folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def _swap_in(self, source: Folder, target: Folder, levels: int) -> None:
        if levels:
            for partition in (name for name in source.names() if "=" in name):
                self._swap_in(source / partition, target / partition, levels - 1)
            return
        if target.exists():
            target.retire(self.root / RETIRED_MARKER)
        source.move_to(target)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
