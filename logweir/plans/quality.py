"""Data quality plans for validating, cleaning and profiling topics."""

from pyspark.sql import DataFrame, SparkSession

from logweir.execution import union_all
from logweir.operators import schemas
from logweir.operators.audience import heavy_hitters
from logweir.operators.delivery import audit_delivery
from logweir.operators.request_review import review_requests
from logweir.operators.salvage import salvage
from logweir.plans.settings import MESSAGE_COLUMNS
from logweir.sources.tables import ARRIVAL_ORDER, read_table, stream_table
from logweir.streaming import monitoring
from logweir.workspace import Workspace, await_queries


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split the log stream into valid and quarantined rows, and return the quarantined rows."""
    workspace = Workspace(spark, root)
    logs = stream_table(spark, data_dir, "activity_logs", any_order=True)
    await_queries(monitoring.start_quarantine(workspace, logs))
    return (
        monitoring.get_quarantine_table(workspace)
        .read()
        .select(*MESSAGE_COLUMNS, "reason")
    )


def salvage_rejected_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save logs with malformed values repaired, and return all valid or recovered JSON objects.

    The table is partitioned by ``recovery``, so unrecoverable rows are stored separately.
    """
    salvaged = salvage(read_table(spark, data_dir, "activity_logs"))
    stored = Workspace(spark, root).save(
        salvaged, "salvaged_logs", partition_by=["recovery"]
    )
    return stored.filter("recovery != 'unrecoverable'").select(
        *MESSAGE_COLUMNS, "piece", "recovery"
    )


def drop_resent_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the log stream, dropping redeliveries and copies resent within an hour."""
    workspace = Workspace(spark, root)
    logs = stream_table(spark, data_dir, "activity_logs")
    await_queries(monitoring.start_drop_resent(workspace, logs))
    return workspace.topics.read("distinct_logs").select(*MESSAGE_COLUMNS)


def hourly_stream_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count total, malformed, anonymous, late and future-dated log stream rows per hour."""
    workspace = Workspace(spark, root)
    logs = stream_table(spark, data_dir, "activity_logs", any_order=True)
    await_queries(monitoring.start_hourly_health(workspace, logs))
    return monitoring.get_health_table(workspace).read()


def hot_users_approx(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find users with at least 1% of log stream rows, with count error up to 0.1% of all rows."""
    workspace, capacity = Workspace(spark, root), 1000
    logs = stream_table(spark, data_dir, "activity_logs", any_order=True)
    await_queries(monitoring.start_frequent_users(workspace, logs, capacity))
    return heavy_hitters(
        monitoring.get_frequent_user_table(workspace).read(), 0.01, capacity
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing, redelivered and out-of-order records."""
    arrivals = [
        read_table(spark, data_dir, table).selectExpr(
            f"'{table}'",
            "topic" if table == "service_records" else f"'{table}'",
            *ARRIVAL_ORDER,
        )
        for table in (
            "activity_logs",
            "profile_updates",
            "service_records",
            "sink_envelopes",
        )
    ]
    schema = (
        "source string, topic string, record_time timestamp, record_partition int, "
        "record_offset bigint"
    )
    return audit_delivery(union_all(spark, arrivals, schema), by=("source", "topic"))


def review_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each streaming job request to catch silent no-ops before they run."""
    return review_requests(
        read_table(spark, data_dir, "job_requests"),
        read_table(spark, data_dir, "activity_logs"),
        read_table(spark, data_dir, "profile_updates"),
    )


def discover_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the export columns for each service topic and flag invalid column names."""
    return schemas.infer_export_columns(read_table(spark, data_dir, "service_records"))


def record_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's schema versions (distinct field lists) and their usage over time."""
    return schemas.get_schema_versions(read_table(spark, data_dir, "activity_logs"))


def field_type_drift(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect added fields, removed fields and JSON type changes per service topic and week."""
    weekly_types = schemas.get_weekly_dominant_types(
        read_table(spark, data_dir, "service_records")
    )
    return schemas.detect_type_drift(
        Workspace(spark, root).save(weekly_types, "weekly_main_types")
    )


def field_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each log field to help choose equality filters."""
    return schemas.estimate_field_cardinality(
        read_table(spark, data_dir, "activity_logs")
    )


def filter_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric log field's range and approximate quantiles for filter tuning."""
    return schemas.numeric_bounds(read_table(spark, data_dir, "activity_logs"))
