"""Track last activity and report on inactive users."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from logweir.functions.calendar import DAY, HOUR, WEEK
from logweir.operators import churn, inactivity
from logweir.operators.linked_accounts import linked_inactivity
from logweir.plans.settings import FIRST_DAY, IDLE_SECONDS, LAST_DAY, NOW, period_end
from logweir.sources.requests import output_name, requested_values
from logweir.sources.tables import read_table, stream_table
from logweir.streaming.idle_alerts import get_idle_period_table, start_idle_alerts
from logweir.streaming.inactivity import (
    changelog_table,
    last_activity_table,
    standing_reports,
    start_activity_changelog,
    start_inactive_users,
    start_last_activity,
)
from logweir.workspace import Workspace, await_queries


def inactive_users_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream reports of users inactive for over a week and return those still valid at the end."""
    workspace = Workspace(spark, root)
    logs = stream_table(spark, data_dir, "activity_logs", any_order=True)
    await_queries(start_inactive_users(workspace, logs, IDLE_SECONDS, period_end))
    return standing_reports(workspace, output_name("inactivity", IDLE_SECONDS))


def last_activity_by_user(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a table of each user's last activity from the log stream."""
    workspace = Workspace(spark, root)
    logs = stream_table(spark, data_dir, "activity_logs", any_order=True)
    await_queries(start_last_activity(workspace, logs))
    return last_activity_table(workspace).read()


def last_activity_changelog(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream a changelog of each user's last activity that can be replayed to rebuild state."""
    workspace = Workspace(spark, root)
    logs = stream_table(spark, data_dir, "activity_logs")
    await_queries(start_activity_changelog(workspace, logs))
    return changelog_table(workspace).read()


def last_activity_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Snapshot last activity as of two weeks ago, upsert newer activity and compare the two."""
    logs = read_table(spark, data_dir, "activity_logs")
    is_old = col("record_time") < timestamp_seconds(lit(NOW - 2 * WEEK))
    workspace = Workspace(spark, root)
    baseline = workspace.save(
        inactivity.last_activity(logs.filter(is_old)), "earlier_activity"
    )
    # The upsert keeps each user's latest timestamp, so it is idempotent.
    table = last_activity_table(workspace)
    table.upsert(baseline)
    table.upsert(inactivity.last_activity(logs.filter(~is_old)))
    return inactivity.compare_last_activity(baseline, table.read())


def idle_spell_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream one alert per idle period longer than three days, with the user's return time."""
    workspace = Workspace(spark, root)
    logs = stream_table(spark, data_dir, "activity_logs")
    await_queries(start_idle_alerts(workspace, logs, 3 * DAY, period_end))
    return get_idle_period_table(workspace).read()


def inactive_users_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive users for each requested threshold in a single pass over the logs."""
    thresholds = requested_values(
        read_table(spark, data_dir, "job_requests"), "inactivity"
    )
    users = inactivity.last_activity(read_table(spark, data_dir, "activity_logs"))
    return inactivity.exceeded_thresholds(users, thresholds, NOW)


def stale_arrival_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving data: log rows whose user was inactive for over an hour on arrival."""
    return inactivity.stale_arrivals(read_table(spark, data_dir, "activity_logs"), HOUR)


def inactivity_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user inactivity rate separately by tier, region and opt-in status."""
    logs = read_table(spark, data_dir, "activity_logs")
    profiles = read_table(spark, data_dir, "profile_updates")
    fields = ("tier", "region", "opt_in")
    return churn.inactivity_by_segment(logs, profiles, fields, IDLE_SECONDS, NOW)


def lapsed_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who were active in the last week but have not purchased in two weeks."""
    logs = read_table(spark, data_dir, "activity_logs")
    return churn.lapsed_buyers(logs, 2 * WEEK, IDLE_SECONDS, NOW)


def daily_inactivity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the inactivity check as of the end of each day."""
    logs = read_table(spark, data_dir, "activity_logs")
    one_day = timedelta(days=1)
    return churn.nightly_backtest(
        logs, IDLE_SECONDS, FIRST_DAY + one_day, LAST_DAY + one_day
    )


def last_actions_before_leaving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last actions of inactive users and the pages where they occurred."""
    return churn.last_actions(
        read_table(spark, data_dir, "activity_logs"), IDLE_SECONDS, NOW
    )


def users_misjudged_by_bad_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose inactivity status differs between event time and arrival time."""
    return churn.inactivity_mismatches(
        read_table(spark, data_dir, "activity_logs"), IDLE_SECONDS, NOW
    )


def linked_accounts_inactivity(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute inactivity per device-linked account group, so account switches are not churn."""
    logs = read_table(spark, data_dir, "activity_logs")
    return linked_inactivity(logs, IDLE_SECONDS, NOW, Workspace(spark, root).save)
