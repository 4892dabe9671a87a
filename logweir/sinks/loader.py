"""Load valid rows into an export table and write rejected records to a reject table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct, try_element_at

from logweir.folders import Folder
from logweir.sinks.batch_table import BatchTable
from logweir.sinks.export_table import ExportTable
from logweir.sources.tables import ARRIVAL_ORDER, RECORD_COLUMNS, RECORD_SCHEMA

REJECT_SCHEMA = f"{RECORD_SCHEMA}, reason string"


def get_reject_table(folder: Folder) -> BatchTable:
    """Return the table of rejected records, with their original message and rejection reason."""
    return BatchTable(folder, REJECT_SCHEMA)


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection reason."""
    return df.filter("reason IS NOT NULL").select(*RECORD_COLUMNS, "reason")


@dataclass(frozen=True)
class ExportLoader:
    """Loads one export into ``target``. ``name`` prefixes load IDs to keep them unique per export.

    Loads are idempotent per batch. Each load scans its input several times, so callers spool it to
    files. Caching takes far more space because every row repeats its field names.
    """

    name: str
    target: ExportTable
    rejects: BatchTable

    def insert(self, df: DataFrame, batch_id: int) -> None:
        """Append valid rows to the target, evolving its schema as needed, and store the rejects."""
        cells = df.filter("reason IS NULL").select("cells")
        self.target.load(cells, f"{self.name}-{batch_id}")
        self.rejects.append(get_rejected_rows(df), batch_id)

    def merge(self, df: DataFrame, key: str, batch_id: int) -> None:
        """Upsert the latest row for each ``key`` value, by arrival order.

        ``df`` must hold a full topic parsed with ``key``. Its rejects replace earlier merges' rejects.
        """
        latest_df = (
            df.filter("reason IS NULL")
            .groupBy(try_element_at("cells", lit(key)))
            .agg(max_by("cells", struct(*ARRIVAL_ORDER)).alias("cells"))
        )
        self.target.upsert(latest_df.select("cells"), key, f"{self.name}-{batch_id}")
        self.rejects.replace(get_rejected_rows(df), batch_id)
