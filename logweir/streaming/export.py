"""Stream topics into append-only tables, evolving the schema as new fields appear."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logweir.execution import run_concurrently
from logweir.folders import digest, sanitize_name
from logweir.operators.envelopes import processed_name, unwrap_envelopes
from logweir.operators.records import repeat_rows
from logweir.operators.table_rows import table_rows
from logweir.sinks.batch_table import BATCH_COLUMN, BatchTable
from logweir.sinks.catalog_table import CatalogTable
from logweir.sinks.export_table import ExportTable
from logweir.sinks.loader import ExportLoader, get_reject_table
from logweir.sinks.parquet_table import ParquetTable
from logweir.sources.tables import RECORD_ID, list_topic_names
from logweir.workspace import Workspace

_OFFSETS_SCHEMA = "record_partition int, record_offset bigint, copies bigint"


def parquet_target(workspace: Workspace, name: str) -> ParquetTable:
    """Return a Parquet export table in the workspace."""
    return ParquetTable(workspace.table_folder(name))


def sql_target(workspace: Workspace, name: str) -> CatalogTable:
    """Like :func:`parquet_target`, but registered in the catalog as ``<name>_<workspace digest>``."""
    return CatalogTable(
        workspace.table_folder(name), f"{name}_{digest(workspace.root.path)}"
    )


def get_export_reject_table(workspace: Workspace, sink_name: str) -> BatchTable:
    """Return an export's table of rejected records, with their message and rejection reason."""
    return get_reject_table(workspace.root / "rejects" / sanitize_name(sink_name))


def create_export_loader(
    workspace: Workspace, sink_name: str, target: ExportTable
) -> ExportLoader:
    """Create the loader for a named export, for jobs that build their own table rows."""
    return ExportLoader(
        workspace.job_id(sink_name),
        target,
        get_export_reject_table(workspace, sink_name),
    )


def start_export(
    workspace: Workspace, sink_name: str, topic_df: DataFrame, target: ExportTable
) -> StreamingQuery:
    """Insert each JSON object in the stream ``topic_df`` into ``target`` as a row of strings."""
    return _start_load_stream(workspace, sink_name, table_rows(topic_df), target)


def export_incremental(
    workspace: Workspace, sink_name: str, topic_df: DataFrame, target: ExportTable
) -> None:
    """Batch version of :func:`start_export` that loads only the new rows of a stored topic.

    The workspace tracks loaded offsets and their row counts, so rows may arrive in any order.
    Offsets are logged before each batch is loaded, so the next call can recover an interrupted one.
    """
    loader = create_export_loader(workspace, sink_name, target)
    folder = workspace.job_folder(f"export_{sink_name}")
    offset_log = BatchTable(folder / "loaded", _OFFSETS_SCHEMA)

    def load_batch(records: DataFrame, batch_id: int) -> None:
        with workspace.spooled(table_rows(records)) as spooled_df:
            loader.insert(spooled_df, batch_id)

    def get_batch_records(batch_id: int) -> DataFrame:
        offsets = (
            offset_log.read_numbered()
            .filter(col(BATCH_COLUMN) == batch_id)
            .drop(BATCH_COLUMN)
        )
        return repeat_rows(topic_df.join(offsets, list(RECORD_ID)).distinct(), "copies")

    batch_id = offset_log.next_batch()
    if batch_id and not loader.rejects.has_batch(batch_id - 1):
        load_batch(get_batch_records(batch_id - 1), batch_id - 1)
    count_deltas = topic_df.selectExpr(*RECORD_ID, "1L AS copies").union(
        offset_log.read().selectExpr(*RECORD_ID, "-copies")
    )
    new_offsets = (
        count_deltas.groupBy(*RECORD_ID)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    if not (new_offsets if batch_id else topic_df).isEmpty():
        offset_log.accumulate(new_offsets, batch_id)
        load_batch(get_batch_records(batch_id) if batch_id else topic_df, batch_id)


def start_envelope_load(
    workspace: Workspace, sink_name: str, envelopes: DataFrame, target: ExportTable
) -> StreamingQuery:
    """Insert the payload of each valid envelope into ``target``."""
    return _start_load_stream(workspace, sink_name, unwrap_envelopes(envelopes), target)


def start_export_all(
    workspace: Workspace,
    records: DataFrame,
    target_factory: Callable[[str], ExportTable],
    job_name: str = "all_topics_export",
) -> StreamingQuery:
    """Export every topic of a stream with a ``topic`` column into ``<topic>_processed``.

    A table is created when its topic first appears and has only that topic's columns. Rejected
    records are stored under the table's name.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sort by topic so each topic's load can skip the Parquet pages of other topics.
        with workspace.spooled(batch_df.sortWithinPartitions("topic")) as spooled_df:

            def load_topic(topic: str) -> None:
                table_name = processed_name(topic)
                loader = create_export_loader(
                    workspace, table_name, target_factory(table_name)
                )
                loader.insert(spooled_df.filter(col("topic") == topic), batch_id)

            run_concurrently(
                spooled_df.sparkSession, load_topic, list_topic_names(spooled_df)
            )

    return workspace.start(
        job_name, table_rows(records).writeStream.foreachBatch(load_batch)
    )


def _start_load_stream(
    workspace: Workspace, sink_name: str, parsed_df: DataFrame, target: ExportTable
) -> StreamingQuery:
    loader = create_export_loader(workspace, sink_name, target)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace.spooled(batch_df) as spooled_df:
            loader.insert(spooled_df, batch_id)

    return workspace.start(
        f"export_{sink_name}", parsed_df.writeStream.foreachBatch(load_batch)
    )
