"""Record preparation shared by most jobs: user and activity time extraction, and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from logweir.execution import evaluate_once
from logweir.functions.calendar import ARRIVAL_SECONDS, WEEK
from logweir.functions.fields import (
    ACTIVITY_TIME,
    UNKNOWN_USER,
    USER,
    Field,
    with_fields,
)
from logweir.sources.tables import ARRIVAL_ORDER, RECORD_ID

MAX_DELAY = WEEK
MAX_CLOCK_SKEW = 300

_MAX_REPEAT_ARRAY_SIZE = 100_000


def with_user(records: DataFrame, **columns: Field) -> DataFrame:
    """Drop records with null values and add ``user_key``, ``is_object`` and the given fields.

    The user key is the ``user`` field as text, so ``7`` and ``"7"`` are the same user. Records
    without that field, including malformed ones, are assigned to the user ``unknown``.
    """
    return with_fields(
        records.filter("record_value IS NOT NULL"), user_key=USER, **columns
    )


def with_activity(logs: DataFrame, **columns: Field) -> DataFrame:
    """Apply :func:`with_user` and add ``activity_time`` from the ``timestamp`` field."""
    return with_user(logs, activity_time=ACTIVITY_TIME, **columns)


def timely_activity(logs: DataFrame, **columns: Field) -> DataFrame:
    """Filter :func:`with_activity` to known users and times within the delay and clock skew limits."""
    return with_activity(logs, **columns).filter(
        f"""user_key != '{UNKNOWN_USER}' AND activity_time
            BETWEEN {ARRIVAL_SECONDS} - {MAX_DELAY} AND {ARRIVAL_SECONDS} + {MAX_CLOCK_SKEW}"""
    )


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select the partition, offset and ``columns``, and drop duplicate records.

    Duplicates are identical, so grouping by every column finds them. That allows a hash aggregate,
    which also merges them before the shuffle. Double columns are excluded from the grouping key
    because grouping would normalize ``-0.0`` to ``0.0``.
    """
    projected = records.select(*RECORD_ID, *columns)
    return projected.dropDuplicates(
        [name for name, dtype in projected.dtypes if dtype != "double"]
    )


def deduplicate_with_counts(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like :func:`deduplicate_records`, adding each record's row count as ``copies``.

    The count is protected from column pruning so that all consumers of the result reuse one shuffle.
    """
    counts = records.groupBy(*RECORD_ID, *columns).count()
    return evaluate_once(counts, copies=col("count")).drop("count")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, exploding in chunks to limit array size."""
    chunks = df.selectExpr(
        "*", f"explode(sequence({count_column}, 1, -{_MAX_REPEAT_ARRAY_SIZE})) AS _left"
    )
    exploded = chunks.selectExpr(
        "*", f"explode(sequence(1, least(_left, {_MAX_REPEAT_ARRAY_SIZE}))) AS _copy"
    )
    return exploded.drop(count_column, "_left", "_copy")


def get_latest_per_user(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``user_key`` and the ``columns`` of each user's last record in arrival order."""
    latest = max_by(struct(*columns), struct(*ARRIVAL_ORDER))
    return (
        records.groupBy("user_key").agg(latest.alias("row")).select("user_key", "row.*")
    )


def get_earliest_per_user(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``user_key`` and the ``columns`` of each user's first record in arrival order."""
    earliest = min_by(struct(*columns), struct(*ARRIVAL_ORDER))
    return (
        records.groupBy("user_key")
        .agg(earliest.alias("row"))
        .select("user_key", "row.*")
    )
