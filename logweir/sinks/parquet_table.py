"""Parquet-backed export table. Adding a column is a metadata-only operation."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from logweir.execution import empty_frame
from logweir.folders import RETIRED_MARKER, Folder, sanitize_name
from logweir.functions.sql_text import identifier
from logweir.sinks.batch_table import VERSION_COLUMN
from logweir.sinks.export_table import ExportTable, expand_cells_to_columns

_LOAD_COLUMN = "_load"
# Manifest file listing the earlier loads that were merged into a version.
_MERGED_LOADS = "_merged_loads"


class ParquetTable(ExportTable):
    """Stores each load as a subfolder of the latest version, committed by a rename.

    The schema is tracked in ``_columns``; Spark reads columns missing from older files as null.
    Multiple exports may write to one table, but not concurrently.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._column_lists = folder / "_columns"

    def columns(self) -> list[str]:
        column_counts = self._column_lists.partitions("width")
        if not column_counts:
            return []
        return json.loads(
            (self._column_lists / f"width={column_counts[-1]}").read_text()
        )

    def add_columns(self, names: Sequence[str]) -> None:
        if names:
            columns = list(dict.fromkeys([*self.columns(), *names]))
            self._column_lists.write_once(f"width={len(columns)}", json.dumps(columns))

    def insert(self, df: DataFrame, load_id: str) -> None:
        self._commit(df, load_id, replace=False)

    def read(self) -> DataFrame:
        spark = self._folder.spark
        location = self.location()
        if location is None:
            return empty_frame(spark, self.schema())
        return spark.read.schema(self.schema()).parquet(
            location.path, recursiveFileLookup=True
        )

    def schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns()])

    def location(self) -> Folder | None:
        """Return the current version's folder, or ``None`` before the first load."""
        return next(reversed(self._versions()), None)

    def copy_from(self, df: DataFrame, load_id: str = "initial") -> None:
        """Append the rows of another all-string table unchanged, adding any missing columns."""
        self.add_columns(df.columns)
        self.insert(df, load_id)

    def upsert(self, cells: DataFrame, key: str, load_id: str) -> None:
        """Upsert ``cells``, which must contain at most one map per ``key`` value.

        Each map fully replaces the existing rows with the same key. Unmatched existing rows are
        retained, with exact duplicates removed.
        """
        if not (columns := self.evolve(cells)):
            return
        updates_df = expand_cells_to_columns(cells, columns)
        existing_df = self.read().distinct()
        if key in columns:
            join_condition = col(f"kept.{identifier(key)}") == col(
                f"new.{identifier(key)}"
            )
            existing_df = existing_df.alias("kept").join(
                updates_df.alias("new"), join_condition, "left_anti"
            )
        elif not updates_df.isEmpty():
            raise ValueError(f"the table has no column for the key {key!r}")
        self._commit(existing_df.union(updates_df), load_id, replace=True)

    def _commit(self, df: DataFrame, load_id: str, replace: bool) -> None:
        load_dir = f"{_LOAD_COLUMN}={sanitize_name(load_id)}"
        current_version = self.location()
        merged_loads = (
            json.loads((current_version / _MERGED_LOADS).read_text())
            if current_version
            else []
        )
        if (
            load_dir in merged_loads
            or current_version
            and (current_version / load_dir).exists()
        ):
            return
        with self._folder.staging() as staging_dir:
            df.write.parquet((staging_dir / load_dir).path)
            if current_version and not replace:
                (staging_dir / load_dir).move_to(current_version / load_dir)
                return
            if current_version:
                merged_loads += [
                    name
                    for name in current_version.names()
                    if name.startswith(_LOAD_COLUMN)
                ]
            staging_dir.write_once(_MERGED_LOADS, json.dumps(merged_loads))
            next_version = max(self._folder.partitions(VERSION_COLUMN), default=-1) + 1
            staging_dir.move_to(self._folder / f"{VERSION_COLUMN}={next_version}")
        for old_version in self._versions()[:-1]:
            old_version.retire(self._folder / RETIRED_MARKER)

    def _versions(self) -> list[Folder]:
        return [
            self._folder / f"{VERSION_COLUMN}={n}"
            for n in self._folder.partitions(VERSION_COLUMN)
        ]
