"""Sessionization and idle periods between sessions.

A *session* is a sequence of one user's activity times with no gap above ``gap_seconds``. No such
gap fits inside a time bucket of that length, so records are first aggregated to one *span* per user
and bucket. This happens before the shuffle, and it bounds even the busiest user's window partition
by the number of time buckets instead of the number of records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, percentile_approx

from logweir.functions.calendar import period_index
from logweir.functions.fields import text
from logweir.operators.ordering import preceding_rows_frame
from logweir.operators.profiles import with_profile_texts
from logweir.operators.records import timely_activity, deduplicate_records
from logweir.sources.tables import ARRIVAL_ORDER

SESSION_GAP_SECONDS = 1800
SPAN_SCHEMA = "user_key string, session_start bigint, session_end bigint"
SESSION_SCHEMA = f"{SPAN_SCHEMA}, record_count bigint, purchases bigint"
IDLE_PERIOD_SCHEMA = "user_key string, idle_since bigint, returned_at bigint"

# Either bound identifies a session. In a keyed table, a filter on a key applies before the merge.
SPAN_KEYS = ("user_key", "session_end")

_SPAN_COLUMNS = ("user_key", "session_start", "session_end")


def build_activity_spans(
    activity: DataFrame, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Group rows with ``user_key`` and ``activity_time`` into spans, with additive ``aggregates``."""
    if gap_seconds < 1:
        raise ValueError("the gap must be at least one second")
    grouped = activity.groupBy(
        "user_key", period_index("activity_time", gap_seconds).alias("period")
    )
    return grouped.agg(
        F.min("activity_time").alias("session_start"),
        F.max("activity_time").alias("session_end"),
        *aggregates,
    ).drop("period")


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans or sessions that overlap or are within ``gap_seconds``, summing their metrics."""
    metric_columns = [column for column in spans.columns if column not in _SPAN_COLUMNS]
    user_window = Window.partitionBy("user_key").orderBy("session_start")
    max_previous_end = F.max("session_end").over(preceding_rows_frame(user_window))
    return (
        spans.withColumn("opens", col("session_start") - max_previous_end > gap_seconds)
        .withColumn("session", count_if("opens").over(user_window))
        .groupBy("user_key", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(column).alias(column) for column in metric_columns),
        )
        .drop("session")
    )


def prepare_session_records(logs: DataFrame) -> DataFrame:
    """Select the sessionization columns from the timely records of a table or stream."""
    return timely_activity(logs, action=text("action")).selectExpr(
        *ARRIVAL_ORDER,
        "user_key",
        "activity_time",
        "action <=> 'purchase' AS is_purchase",
    )


def build_spans_with_counts(records: DataFrame, gap_seconds: int) -> DataFrame:
    """Build spans with deduplicated record and purchase counts from :func:`prepare_session_records`."""
    deduplicated = deduplicate_records(
        records, "user_key", "activity_time", "is_purchase"
    )
    aggregates = count("*").alias("record_count"), count_if("is_purchase").alias(
        "purchases"
    )
    return build_activity_spans(deduplicated, gap_seconds, *aggregates)


def sessionize(logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group stored logs into sessions with record and purchase counts."""
    return merge_spans(
        build_spans_with_counts(prepare_session_records(logs), gap_seconds), gap_seconds
    )


def get_activity_gaps(spans: DataFrame) -> DataFrame:
    """Return the end of each disjoint span and the start of the user's next span, or null."""
    user_window = Window.partitionBy("user_key").orderBy("session_start")
    return spans.select(
        "user_key",
        col("session_end").alias("idle_since"),
        lead("session_start").over(user_window).alias("returned_at"),
    )


def find_idle_periods(spans: DataFrame, idle_seconds: int, now: int) -> DataFrame:
    """Return idle periods longer than ``idle_seconds``, measuring ongoing ones up to ``now``."""
    return get_activity_gaps(spans).filter(
        f"coalesce(returned_at, {now}) - idle_since > {idle_seconds}"
    )


def compute_gap_quantiles(
    logs: DataFrame,
    profiles: DataFrame,
    field: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute quantiles of the time between sessions, by ``field``'s text in the latest profile.

    The count is exact. The relative rank error of each quantile is at most ``1 / accuracy``.
    """
    activity_gaps = get_activity_gaps(
        build_activity_spans(timely_activity(logs), gap_seconds)
    )
    session_gaps = activity_gaps.selectExpr(
        "user_key", "returned_at - idle_since AS gap"
    ).filter(f"gap > {gap_seconds}")
    return (
        with_profile_texts(session_gaps, profiles, segment=field)
        .groupBy("segment")
        .agg(
            count("*").alias("gap_count"),
            percentile_approx("gap", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "segment", "gap_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )
