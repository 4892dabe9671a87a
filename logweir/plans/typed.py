"""Core jobs for the typed ``events`` and ``customer`` tables."""

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.calendar import HOUR
from logweir.operators import typed
from logweir.sinks.batch_table import BatchTable
from logweir.sources.tables import read_table
from logweir.workspace import Workspace


def typed_inactive_users_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users inactive for over 12 hours as of the latest event, with their market segment."""
    events = read_table(spark, data_dir, "events")
    idle_users = typed.find_inactive_event_users(events, "user_id", "ts", 12 * HOUR)
    return typed.enrich_columns(idle_users, _segments(spark, data_dir), "user_id").drop(
        "user_id"
    )


def typed_enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each non-signup event to the user's latest signup as of the event time."""
    events = read_table(spark, data_dir, "events")
    logs = events.filter("NOT event_type <=> 'signup'").select(
        "event_id", "user_id", "ts"
    )
    signups = events.filter("event_type = 'signup'").withColumnRenamed(
        "event_id", "signup_id"
    )
    return typed.enrich_column_asof(logs, signups, "user_id", "ts", "signup_id").drop(
        "ts"
    )


def typed_filter_drop_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append events with ``value > 50`` to a typed table, with ``segment`` but no ``props``."""
    filtered = typed.filter_column(
        read_table(spark, data_dir, "events"), "value", ">", 50
    )
    table = BatchTable(Workspace(spark, root).table_folder("large_events"))
    table.append(
        typed.enrich_columns(
            filtered.drop("props"), _segments(spark, data_dir), "user_id"
        )
    )
    return table.read()


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_table(spark, data_dir, "customer")
    return customers.selectExpr("c_custkey AS user_id", "c_mktsegment AS segment")
