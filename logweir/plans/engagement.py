"""User engagement plans: sessions, retention, churn prediction and clustering."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import audience, churn_risk, sessions, user_clusters
from logweir.plans.settings import LAST_DAY, NOW
from logweir.sources.tables import read_table, stream_table
from logweir.streaming.sessions import get_session_table, start_sessions
from logweir.workspace import Workspace, await_queries


def activity_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group the log stream into sessions with a 30-minute inactivity gap."""
    workspace = Workspace(spark, root)
    logs = stream_table(spark, data_dir, "activity_logs")
    await_queries(start_sessions(workspace, logs))
    return get_session_table(workspace).read()


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day."""
    return audience.active_users(read_table(spark, data_dir, "activity_logs"))


def idle_gap_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the gaps between sessions by tier, to help set an idle threshold."""
    logs = read_table(spark, data_dir, "activity_logs")
    profiles = read_table(spark, data_dir, "profile_updates")
    return sessions.compute_gap_quantiles(logs, profiles, "tier").withColumnRenamed(
        "segment", "tier"
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention rate for every subsequent week."""
    return audience.retention_cohorts(read_table(spark, data_dir, "activity_logs"))


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a user has not yet returned, by days of inactivity."""
    return audience.return_curve(read_table(spark, data_dir, "activity_logs"), LAST_DAY)


def churn_risk_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each user's predicted churn risk and actual outcome for the last two weeks."""
    logs = read_table(spark, data_dir, "activity_logs")
    profiles = read_table(spark, data_dir, "profile_updates")
    cutoff = NOW - churn_risk.HORIZON
    snapshots = churn_risk.user_snapshots(logs, profiles, cutoff)
    return churn_risk.score_users(
        Workspace(spark, root).save(snapshots, "snapshots"), cutoff
    )


def user_activity_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group users into four k-means clusters by activity volume, frequency and recency."""
    users = user_clusters.compute_activity_features(
        read_table(spark, data_dir, "activity_logs"), NOW
    )
    return user_clusters.cluster_users(
        Workspace(spark, root).save(users, "activity_measures")
    )
