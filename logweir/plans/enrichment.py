"""Maintain user profiles and enrich logs with profile fields."""

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.calendar import ARRIVAL_SECONDS, utc_day
from logweir.operators import enrich, profiles
from logweir.plans.settings import MESSAGE_COLUMNS
from logweir.sources.requests import requested_values
from logweir.sources.tables import read_table, stream_table
from logweir.streaming.enrich import start_enrich, start_enrich_from_snapshot
from logweir.streaming.profiles import read_current_profiles, start_profile_table
from logweir.workspace import Workspace, await_queries


def enrich_logs_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream logs to ``add_stream_tier``, enriched with each user's point-in-time tier."""
    workspace = Workspace(spark, root)
    logs = stream_table(spark, data_dir, "activity_logs", any_order=True)
    updates = stream_table(spark, data_dir, "profile_updates", any_order=True)
    await_queries(start_enrich(workspace, logs, updates, "tier"))
    return workspace.topics.read("add_stream_tier").select(*MESSAGE_COLUMNS)


def enrich_stream_static_profiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream logs to ``add_stream_prefs``, enriched with preferences from a profile snapshot."""
    workspace = Workspace(spark, root)
    logs = stream_table(spark, data_dir, "activity_logs", any_order=True)
    updates = read_table(spark, data_dir, "profile_updates")
    await_queries(start_enrich_from_snapshot(workspace, logs, updates, "prefs"))
    return workspace.topics.read("add_stream_prefs").select(*MESSAGE_COLUMNS)


def enrich_snapshot(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save logs enriched with the region from each user's latest profile."""
    logs = read_table(spark, data_dir, "activity_logs")
    updates = read_table(spark, data_dir, "profile_updates")
    enriched = enrich.enrich_snapshot(logs, updates, "region")
    return (
        Workspace(spark, root).save(enriched, "enriched_logs").select(*MESSAGE_COLUMNS)
    )


def enrich_asof_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save logs enriched with all requested profile fields as of each record's arrival time."""
    fields = requested_values(read_table(spark, data_dir, "job_requests"), "add_column")
    enriched = enrich.enrich_asof(*_read_logs_and_profiles(spark, data_dir), *fields)
    return (
        Workspace(spark, root).save(enriched, "enriched_logs").select(*MESSAGE_COLUMNS)
    )


def late_profile_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save logs with tiers, then backfill records whose first profile was up to an hour late.

    The table is partitioned by a missing-tier flag and arrival day, and only partitions with
    corrections are overwritten. Returns the corrections.
    """
    workspace = Workspace(spark, root)
    partition_by = ("unfilled", "arrival_day")
    logs, updates = _read_logs_and_profiles(spark, data_dir)
    enriched = enrich.enrich_asof(logs, updates, "tier").withColumns(
        {
            "unfilled": enrich.may_be_unfilled("tier"),
            "arrival_day": utc_day(ARRIVAL_SECONDS),
        }
    )
    stored = workspace.save(
        enriched.hint("rebalance", *partition_by), "enriched_logs", partition_by
    )
    unfilled = stored.filter("unfilled")
    corrections = enrich.late_profile_corrections(unfilled, updates, "tier")
    corrections = workspace.save(corrections, "corrections")
    days = [
        day
        for (day,) in corrections.select(utc_day(ARRIVAL_SECONDS)).distinct().collect()
    ]
    repaired = enrich.apply_corrections(
        unfilled.filter(stored.arrival_day.isin(days)), corrections
    )
    workspace.save_partitions(
        repaired.hint("rebalance", *partition_by), "enriched_logs", partition_by
    )
    return corrections.select(*MESSAGE_COLUMNS)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily tier coverage for streaming enrichment, with reasons for missing tiers."""
    return enrich.enrichment_coverage(*_read_logs_and_profiles(spark, data_dir), "tier")


def purchases_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly purchases, buyers and revenue by the buyer's tier at purchase time."""
    totals = enrich.weekly_purchases(*_read_logs_and_profiles(spark, data_dir), "tier")
    return totals.withColumnRenamed("segment", "tier")


def unmatched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with activity but no profile, or a profile but no activity."""
    return profiles.unmatched_users(*_read_logs_and_profiles(spark, data_dir))


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full profile for each user."""
    return profiles.latest_profiles(read_table(spark, data_dir, "profile_updates"))


def profile_table_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the profile stream into a table of each user's tier, region and email."""
    workspace = Workspace(spark, root)
    fields = ("tier", "region", "email")
    updates = stream_table(spark, data_dir, "profile_updates", any_order=True)
    await_queries(start_profile_table(workspace, updates, fields))
    return read_current_profiles(workspace, fields)


def profile_field_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save each user's tier history as validity intervals (SCD Type 2)."""
    history = profiles.field_history(
        read_table(spark, data_dir, "profile_updates"), "tier"
    )
    tier_history = history.withColumnRenamed("field_json", "tier_json")
    return Workspace(spark, root).save(tier_history, "tier_history")


def profile_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of added, removed and updated profile fields."""
    return profiles.field_changes(read_table(spark, data_dir, "profile_updates"))


def _read_logs_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "activity_logs"),
        read_table(spark, data_dir, "profile_updates"),
    )
