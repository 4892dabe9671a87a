"""Versioned Parquet tables with idempotent writes keyed by batch ID.

``foreachBatch`` retries a micro-batch after a failure. Each batch is written to a hidden staging
folder and committed by rename, so readers never see a partial batch and duplicates are skipped::

    <table>/_version=0/_batch=0/part-...     initial batch
    <table>/_version=0/_batch=1/part-...     appended batch
    <table>/_version=2/_batch=2/part-...     replaces all earlier batches

The latest version holds the current table as plain Parquet. The previous version is retained for
retries and in-flight queries; older versions are retired. Each table supports a single writer.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from logweir.execution import empty_frame
from logweir.folders import RETIRED_MARKER, Folder

BATCH_COLUMN = "_batch"
VERSION_COLUMN = "_version"


class BatchTable:
    """A table supporting append and overwrite. ``schema`` defaults to that of the first write."""

    max_batches = 50

    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` unless the batch is already committed. Defaults to the next batch ID."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        if not self.has_batch(batch_id):
            with self.folder.staging() as staging_dir:
                self._write(df, staging_dir)
                self.adopt(staging_dir, batch_id)

    def adopt(self, source_dir: Folder, batch_id: int) -> None:
        """Move ``source_dir`` into the table as a batch, unless that batch is already committed."""
        if not self.has_batch(batch_id):
            version_dir = self.version() or self.folder / f"{VERSION_COLUMN}={batch_id}"
            source_dir.move_to(version_dir / f"{BATCH_COLUMN}={batch_id}")

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Like :meth:`append`, but overwrite the table. ``df`` may read from this same table."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        if not self.has_batch(batch_id):
            self._start_version(df, batch_id)

    def accumulate(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda stored: stored,
    ) -> None:
        """Like :meth:`append`, but compact first at ``max_batches`` so reads scan few folders."""
        if self.is_full() and (batch_id is None or not self.has_batch(batch_id)):
            self.compact(compact_fn)
        self.append(df, batch_id)

    def is_full(self) -> bool:
        return len(self.batches()) >= self.max_batches

    def compact(self, compact_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite all batches as one, applying ``compact_fn`` to :meth:`read_numbered` output."""
        self._start_version(
            compact_fn(self.read_numbered()).drop(BATCH_COLUMN), self.batches()[-1]
        )

    def batches(self) -> list[int]:
        """Return the batch IDs in the current version."""
        version_dir = self.version()
        return version_dir.partitions(BATCH_COLUMN) if version_dir else []

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch was committed or superseded by a later overwrite."""
        latest = max(self.folder.partitions(VERSION_COLUMN), default=-1)
        batch_dir = (
            self.folder / f"{VERSION_COLUMN}={latest}" / f"{BATCH_COLUMN}={batch_id}"
        )
        return batch_id <= latest or batch_dir.exists()

    def exists(self, before: int | None = None) -> bool:
        """Return whether any batch was committed, optionally with an ID below ``before``."""
        return self.version(before) is not None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ID ``before``."""
        return self.read_numbered(before).drop(BATCH_COLUMN)

    def read_numbered(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include each row's batch ID in :data:`BATCH_COLUMN`."""
        spark = self.folder.spark
        version_dir = self.version(before)
        read_schema = self.schema and StructType(list(self.schema)).add(
            BATCH_COLUMN, "long"
        )
        if version_dir:
            df = spark.read.load(version_dir.path, "parquet", read_schema)
            return df if before is None else df.filter(f"{BATCH_COLUMN} < {before}")
        if read_schema:
            return empty_frame(spark, read_schema)
        raise FileNotFoundError(f"no table at {self.folder.path}")

    def version(self, before: int | None = None) -> Folder | None:
        """Return the latest version folder, optionally prior to batch ID ``before``."""
        versions = [
            v
            for v in self.folder.partitions(VERSION_COLUMN)
            if before is None or v < before
        ]
        return self.folder / f"{VERSION_COLUMN}={versions[-1]}" if versions else None

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def _start_version(self, df: DataFrame, batch_id: int) -> None:
        with self.folder.staging() as staging_dir:
            self._write(df, staging_dir / f"{BATCH_COLUMN}={batch_id}")
            staging_dir.move_to(self.folder / f"{VERSION_COLUMN}={batch_id}")
        for old_version in self.folder.partitions(VERSION_COLUMN)[:-2]:
            (self.folder / f"{VERSION_COLUMN}={old_version}").retire(
                self.folder / RETIRED_MARKER
            )

    def _write(self, df: DataFrame, output_dir: Folder) -> None:
        self.schema = self.schema or df.schema
        df.write.parquet(output_dir.path)
