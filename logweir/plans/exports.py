"""Export topics to tables of string columns. Rows are returned as JSON in ``row_json``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logweir.execution import union_all
from logweir.operators.churn import win_back_contacts
from logweir.operators.envelopes import (
    processed_name,
    stringify_fields,
    unwrap_envelopes,
)
from logweir.operators.filters import filter_field
from logweir.operators.projection import drop_fields
from logweir.operators.table_rows import table_rows
from logweir.plans.settings import IDLE_SECONDS, MESSAGE_COLUMNS, NOW
from logweir.sinks.export_table import to_row_json
from logweir.sinks.loader import get_rejected_rows
from logweir.sinks.parquet_table import ParquetTable
from logweir.sources.requests import sink_requests
from logweir.sources.tables import (
    RECORD_ID,
    RECORD_SCHEMA,
    read_table,
    stream_table,
    list_topic_names,
)
from logweir.streaming.enrich import start_enriching
from logweir.streaming.export import (
    create_export_loader,
    export_incremental,
    parquet_target,
    sql_target,
    start_envelope_load,
    start_export,
    start_export_all,
)
from logweir.streaming.named_sinks import replay_sink_requests
from logweir.streaming.transforms import start_wrap_envelopes
from logweir.workspace import Workspace, await_queries


def export_table_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream logs to a new SQL table, inferring its columns from the record fields."""
    workspace = Workspace(spark, root)
    target = sql_target(workspace, processed_name("activity_logs"))
    logs = stream_table(spark, data_dir, "activity_logs", any_order=True)
    await_queries(start_export(workspace, "logs", logs, target))
    return to_row_json(target.read())


def export_all_topics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream each service topic to a separate table."""
    workspace = Workspace(spark, root)
    get_target = partial(parquet_target, workspace)
    records = stream_table(spark, data_dir, "service_records", any_order=True)
    await_queries(start_export_all(workspace, records, get_target))
    names = map(processed_name, _list_service_topics(spark, data_dir))
    tables = [
        to_row_json(get_target(name).read()).select(lit(name), "*") for name in names
    ]
    return union_all(spark, tables, "table_name string, row_json string")


def export_sink_lifecycle(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay sink start and stop requests against the service topics, then list the sinks."""
    requests = sink_requests(read_table(spark, data_dir, "job_requests"))
    records = read_table(spark, data_dir, "service_records")
    return replay_sink_requests(Workspace(spark, root), requests, records)


def export_evolve_existing_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the payments topic to its existing table, evolving the schema to add new fields."""
    workspace = Workspace(spark, root)
    target = _copy_stored_payments(workspace, data_dir)
    export_incremental(workspace, "payments", _read_payments(spark, data_dir), target)
    return to_row_json(target.read())


def export_upsert_by_key(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the payments topic into its existing table by ``payment_id``."""
    workspace = Workspace(spark, root)
    target = _copy_stored_payments(workspace, data_dir)
    loader = create_export_loader(workspace, "payments", target)
    with workspace.spooled(
        table_rows(_read_payments(spark, data_dir), key="payment_id")
    ) as rows:
        loader.merge(rows, "payment_id", loader.rejects.next_batch())
    return to_row_json(target.read())


def wrap_envelopes_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream each service topic to ``<topic>_processed``, wrapping records in schema envelopes."""
    workspace = Workspace(spark, root)
    topics = _list_service_topics(spark, data_dir)
    records = stream_table(spark, data_dir, "service_records", any_order=True)
    await_queries(start_wrap_envelopes(workspace, records, topics))
    names = map(processed_name, topics)
    outputs = [workspace.topics.read(name).select(lit(name), "*") for name in names]
    envelopes = union_all(spark, outputs, f"output_topic string, {RECORD_SCHEMA}")
    return envelopes.select("output_topic", *MESSAGE_COLUMNS)


def load_envelopes_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the payloads of valid mail envelopes to a new SQL table."""
    workspace = Workspace(spark, root)
    target = sql_target(workspace, "mail_deliveries")
    envelopes = stream_table(spark, data_dir, "sink_envelopes", any_order=True)
    await_queries(start_envelope_load(workspace, "mail", envelopes, target))
    return to_row_json(target.read())


def export_through_envelopes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export payments in two steps: publish envelopes to a topic, then load that topic.

    Use this pattern when the loader runs separately. The resulting table matches a direct export.
    """
    workspace = Workspace(spark, root)
    name = processed_name("payments")
    records = stream_table(spark, data_dir, "service_records", any_order=True)
    await_queries(start_wrap_envelopes(workspace, records, ["payments"]))
    target = parquet_target(workspace, name)
    await_queries(
        start_envelope_load(
            workspace, "payments", workspace.topics.stream(name), target
        )
    )
    return to_row_json(target.read())


def stringify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all service record fields to strings for consumers that need stable types."""
    records = read_table(spark, data_dir, "service_records")
    return stringify_fields(records).select("topic", *MESSAGE_COLUMNS)


def envelope_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save envelopes rejected by the loader, with the reason, to help debug producers."""
    rejects = get_rejected_rows(
        unwrap_envelopes(read_table(spark, data_dir, "sink_envelopes"))
    )
    stored = Workspace(spark, root).save(rejects, "envelope_rejects")
    return stored.select(*RECORD_ID, "record_value", "reason")


def enrich_filter_drop_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream gold-tier records with ``amount >= 50`` to a table, dropping the client IP.

    All four steps run in one streaming query. The amount filter does not depend on the profile,
    so it is applied before enrichment to reduce the shuffle size.
    """
    workspace = Workspace(spark, root)
    name = "gold_spending"
    target = parquet_target(workspace, name)

    def export_batch(enriched: DataFrame, batch_id: int) -> None:
        gold_records = drop_fields(filter_field(enriched, "tier", "=", "gold"), "ip")
        with workspace.spooled(table_rows(gold_records)) as rows:
            create_export_loader(workspace, name, target).insert(rows, batch_id)

    logs = stream_table(spark, data_dir, "activity_logs", any_order=True)
    profiles = stream_table(spark, data_dir, "profile_updates", any_order=True)
    high_value = filter_field(logs, "amount", ">=", "50")
    await_queries(
        start_enriching(workspace, name, high_value, profiles, ["tier"], export_batch)
    )
    return to_row_json(target.read())


def inactive_users_enrich_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save a win-back table of opted-in users inactive for over a week, with email and tier."""
    logs = read_table(spark, data_dir, "activity_logs")
    profiles = read_table(spark, data_dir, "profile_updates")
    contacts = win_back_contacts(logs, profiles, IDLE_SECONDS, NOW)
    return Workspace(spark, root).save(contacts, "win_back")


def _copy_stored_payments(workspace: Workspace, data_dir: str) -> ParquetTable:
    target = parquet_target(workspace, processed_name("payments"))
    target.copy_from(read_table(workspace.spark, data_dir, "stored_payments"))
    return target


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_records").filter("topic = 'payments'")


def _list_service_topics(spark: SparkSession, data_dir: str) -> list[str]:
    return list_topic_names(read_table(spark, data_dir, "service_records"))
