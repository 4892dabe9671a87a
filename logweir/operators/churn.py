"""Churn reports: inactive users, their last actions, and validation of the inactivity rule."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    lit,
    map_from_arrays,
    struct,
    when,
)

from logweir.functions.calendar import ARRIVAL_SECONDS, DAY, to_epoch_day, period_index
from logweir.functions.fields import text
from logweir.operators.inactivity import (
    inactive_users,
    is_idle,
    last_activity,
    last_activity_of,
)
from logweir.operators.ordering import preceding_rows_frame
from logweir.operators.profiles import with_profile_texts
from logweir.operators.records import with_activity
from logweir.sources.tables import ARRIVAL_ORDER


def inactivity_by_segment(
    logs: DataFrame,
    profiles: DataFrame,
    fields: Sequence[str],
    idle_seconds: int,
    now: int,
) -> DataFrame:
    """Compute the share of inactive users per value of each field in their latest profile."""
    columns = {f"segment{index}": field for index, field in enumerate(fields)}
    users = with_profile_texts(last_activity(logs), profiles, **columns)
    segments = explode(map_from_arrays(lit(list(fields)), array(*columns)))
    return (
        users.select(segments.alias("field_name", "segment"), "last_activity")
        .groupBy("field_name", "segment")
        .agg(
            count("*").alias("user_count"),
            count_if(is_idle(idle_seconds, now)).alias("inactive_count"),
        )
        .selectExpr("*", "inactive_count / user_count AS inactive_share")
    )


def win_back_contacts(
    logs: DataFrame, profiles: DataFrame, idle_seconds: int, now: int
) -> DataFrame:
    """Return inactive users whose latest profile opts in, with email and tier, all as strings."""
    inactive = inactive_users(logs, idle_seconds, now)
    contacts = with_profile_texts(
        inactive, profiles, opt_in="opt_in", email="email", tier="tier"
    )
    return contacts.filter("opt_in = 'true'").selectExpr(
        "user_key", "string(last_activity) AS last_activity", "email", "tier"
    )


def lapsed_buyers(
    logs: DataFrame, lapse_seconds: int, idle_seconds: int, now: int
) -> DataFrame:
    """Return active users whose last purchase was more than ``lapse_seconds`` ago."""
    last_purchase = "max(greatest(activity_time, 0)) FILTER (WHERE action = 'purchase')"
    return (
        with_activity(logs, action=text("action"))
        .groupBy("user_key")
        .agg(expr(last_purchase).alias("last_purchase"), last_activity_of())
        .filter(
            is_idle(lapse_seconds, now, "last_purchase") & ~is_idle(idle_seconds, now)
        )
    )


def last_actions(logs: DataFrame, idle_seconds: int, now: int) -> DataFrame:
    """Compute the count and share of inactive users by their last action and page.

    A user's latest record has the greatest activity time, with ties broken by latest arrival.
    Users with no positive activity time are excluded.
    """
    latest = F.max(struct("activity_time", *ARRIVAL_ORDER, "action", "page")).alias(
        "final"
    )
    churned = (
        with_activity(logs, action=text("action"), page=text("page"))
        .filter("activity_time > 0")
        .groupBy("user_key")
        .agg(latest)
        .select("final.*")
        .filter(is_idle(idle_seconds, now, "activity_time"))
    )
    counts = (
        churned.fillna("null")
        .groupBy("action", "page")
        .agg(count("*").alias("user_count"))
    )
    total = counts.agg(F.sum("user_count")).scalar()
    return counts.withColumn("user_share", col("user_count") / total)


def inactivity_mismatches(logs: DataFrame, idle_seconds: int, now: int) -> DataFrame:
    """Return users who are inactive by event time or by arrival time, but not both."""
    by_activity = is_idle(idle_seconds, now)
    by_arrival = is_idle(idle_seconds, now, "last_arrival")
    return (
        with_activity(logs)
        .groupBy("user_key")
        .agg(last_activity_of(), expr(f"max({ARRIVAL_SECONDS}) AS last_arrival"))
        .filter(by_activity != by_arrival)
        .withColumn(
            "verdict", when(by_arrival, "hidden").otherwise("reported_but_seen")
        )
    )


def nightly_backtest(
    logs: DataFrame, idle_seconds: int, first_day: date, last_day: date
) -> DataFrame:
    """Backtest a daily 00:00 UTC inactivity check using only the rows that had arrived by then.

    Instead of evaluating every user on every day, this emits each user's few status transitions
    and computes the daily totals as running sums of those transitions.
    """
    # The check before ``first_day`` is the baseline for that day's churn and reactivation counts.
    baseline_day = to_epoch_day(first_day) - 1
    end_day = to_epoch_day(last_day)
    transitions = _status_transitions(logs, idle_seconds, baseline_day, end_day)
    date_spine = logs.sparkSession.range(
        baseline_day, end_day + 1, numPartitions=1
    ).toDF("day")
    daily_counts = (
        transitions.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            *(
                count_if(col("flip") == kind).alias(kind)
                for kind in ("new", "lost", "back")
            )
        )
    )
    # Only one row per check remains, so these windows need no partitioning.
    running_totals = daily_counts.selectExpr(
        "date_from_unix_date(int(day)) AS check_day",
        "sum(new) OVER (ORDER BY day) AS known_users",
        "sum(lost - back) OVER (ORDER BY day) AS inactive_users",
        "lost AS newly_inactive",
        "back AS regained",
    )
    return running_totals.filter(f"unix_date(check_day) > {baseline_day}")


def _status_transitions(
    logs: DataFrame, idle_seconds: int, start: int, end: int
) -> DataFrame:
    """Return the check ``day`` of each user status transition: ``new``, ``lost`` or ``back``."""
    seen_on = greatest(period_index(ARRIVAL_SECONDS, DAY) + 1, lit(start)).alias(
        "seen_on"
    )
    events = with_activity(logs.filter(f"record_time < timestamp_seconds({end * DAY})"))
    daily_activity = events.groupBy("user_key", seen_on).agg(last_activity_of())

    # A user has at most one row per check, so each partition is bounded by the number of days.
    user_window = Window.partitionBy("user_key").orderBy("seen_on")
    states = daily_activity.select(
        "user_key",
        "seen_on",
        lead("seen_on", 1, end + 1).over(user_window).alias("next_seen_on"),
        F.max("last_activity").over(user_window).alias("state"),
        F.max("last_activity").over(preceding_rows_frame(user_window)).alias("before"),
    )
    idle_day = (
        period_index(f"least(state, {end * DAY - idle_seconds}) + {idle_seconds}", DAY)
        + 1
    )
    statuses = states.withColumns(
        {
            "idle_from": greatest(idle_day, "seen_on"),
            "was_idle": expr(
                f"ifnull(before < (seen_on - 1) * {DAY} - {idle_seconds}, false)"
            ),
        }
    )
    transitions = statuses.selectExpr("""stack(3,
               'new', seen_on, before IS NULL,
               'back', seen_on, was_idle AND idle_from > seen_on,
               'lost', idle_from, idle_from < next_seen_on AND (idle_from > seen_on OR NOT was_idle)
           ) AS (flip, day, happens)""")
    return transitions.filter("happens").select("day", "flip")
