"""Audience metrics: active users, retention and heavy hitters."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, desc, expr, product, unix_date

from logweir.functions.calendar import to_epoch_day, utc_day, utc_week
from logweir.functions.sketches import distinct_sketch
from logweir.operators.records import timely_activity

USER_COUNTS_SCHEMA = "user_key string, estimated_rows bigint"


def active_users(logs: DataFrame, windows: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Estimate distinct users over trailing ``windows`` (in days) ending on each day with activity.

    The log is aggregated to one HLL sketch per day, and longer windows union those sketches.
    """
    daily_sketches = (
        timely_activity(logs)
        .groupBy(utc_day("activity_time").alias("day"))
        .agg(distinct_sketch("user_key").alias("users"))
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {max(windows) - 1})) AS age"
    )
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {n}, users, NULL))) AS users_{n}d"
        )
        for n in windows
    )
    return (
        exploded.groupBy(date_add("day", "age").alias("activity_day"))
        .agg(F.min("age").alias("age"), *estimates)
        .filter("age = 0")
        .drop("age")
    )


def retention_cohorts(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    user_weeks = timely_activity(logs).select(
        "user_key", utc_week("activity_time").alias("week")
    )
    cohort_week = F.min("week").over(Window.partitionBy("user_key"))
    active_counts = (
        user_weeks.distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later")
        )
        .agg(count("*").alias("active_users"))
    )
    # Every member is active in the cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohorts = active_counts.withColumn("cohort_size", cohort_size)
    return cohorts.selectExpr("*", "active_users / cohort_size AS retained_share")


def return_curve(logs: DataFrame, last_day: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for the number of days until a user returns.

    Each active day up to ``last_day`` starts an absence. Absences still open on that day are
    right-censored: they are at risk for their observed duration but do not count as returns.
    """
    end_day = to_epoch_day(last_day)
    day = unix_date(utc_day("activity_time")).alias("day")
    days = (
        timely_activity(logs)
        .select("user_key", day)
        .filter(f"day <= {end_day}")
        .distinct()
    )
    durations = (
        days.selectExpr(
            "day", "lead(day) OVER (PARTITION BY user_key ORDER BY day) AS next_day"
        )
        .groupBy(expr(f"coalesce(next_day, {end_day}) - day AS days_away"))
        .agg(count("*").alias("absences"), count("next_day").alias("returned"))
    )
    # Unpartitioned windows are safe: one row per duration, bounded by the days in the log.
    returns = durations.selectExpr(
        "days_away",
        "sum(absences) OVER (ORDER BY days_away DESC) AS at_risk",
        "returned",
    ).filter("returned > 0")
    survival = product(expr("1 - returned / at_risk")).over(Window.orderBy("days_away"))
    return returns.withColumn("still_away", survival)


def frequent_users(counts: DataFrame, capacity: int) -> DataFrame:
    """Reduce rows of :data:`USER_COUNTS_SCHEMA` to a Misra-Gries summary of ``capacity`` users.

    To merge summaries, summarise their union. After any number of merges, a user's count is
    underestimated by at most ``n / (capacity + 1)``, where ``n`` is the sum of all input counts
    (Agarwal et al., "Mergeable Summaries", 2012). The row with a null user holds ``n`` exactly.
    """
    totals = counts.groupBy("user_key").agg(F.sum("estimated_rows").alias("n"))
    top_counts = totals.orderBy(desc("n"), "user_key").limit(capacity + 2)
    decrement = f"""nth_value(n, {capacity + 2}) OVER (
        ORDER BY n DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    return top_counts.selectExpr(
        "user_key",
        f"IF(user_key IS NULL, n, n - ifnull({decrement}, 0)) AS estimated_rows",
    ).filter("estimated_rows > 0")


def to_user_counts(users: DataFrame) -> DataFrame:
    """Build :func:`frequent_users` input, counting each row for its ``user_key`` and the total."""
    return users.selectExpr(
        "explode(array(user_key, NULL)) AS user_key", "1L AS estimated_rows"
    )


def heavy_hitters(summary: DataFrame, share: float, capacity: int) -> DataFrame:
    """Return all users with at least ``share`` of rows, and none below ``share - 1 / capacity``."""
    total = summary.filter("user_key IS NULL").select("estimated_rows").scalar()
    users = summary.filter("user_key IS NOT NULL")
    return users.filter(col("estimated_rows") >= total * (share - 1 / capacity))
