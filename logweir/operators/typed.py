"""Job variants for typed tables, which benefit from predicate pushdown and column pruning.

To remove a field, use ``DataFrame.drop``.
"""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, isnull, lit
from pyspark.sql.types import TimestampNTZType

from logweir.functions.calendar import DAY, HOUR
from logweir.functions.fields import UNKNOWN_USER
from logweir.operators.asof import join_asof
from logweir.operators.inactivity import last_activity_of
from logweir.operators.lookup import skew_aware_join

_COMPARISONS = {
    ">": operator.gt,
    "<": operator.lt,
    ">=": operator.ge,
    "<=": operator.le,
}


def filter_column(
    df: DataFrame, column: str, comparison: str, operand: object
) -> DataFrame:
    """Filter rows with ``=``, ``>``, ``<``, ``>=`` or ``<=``. Range filters exclude null and NaN."""
    value = col(column)
    if comparison == "=":
        return df.filter(value == operand)
    if comparison not in _COMPARISONS:
        raise ValueError(f"unsupported comparison {comparison!r}")
    return df.filter(_COMPARISONS[comparison](value, operand) & ~isnan(value))


def enrich_columns(df: DataFrame, profiles: DataFrame, user_column: str) -> DataFrame:
    """Left join the other columns of ``profiles``, which must have one row per ``user_column``."""
    profile_columns = [column for column in profiles.columns if column != user_column]
    joined = skew_aware_join(df.drop(*profile_columns), profiles, user_column)
    return joined.select(*dict.fromkeys(df.columns + profile_columns))


def enrich_column_asof(
    df: DataFrame, updates: DataFrame, user_column: str, time_column: str, column: str
) -> DataFrame:
    """Add ``column`` from the user's last update at or before each row's ``time_column``.

    Timestamp ties are broken by the greatest value. Null users match each other. Rows with a null
    timestamp get null, and updates with a null timestamp are ignored.
    """
    enriched = join_asof(
        df.dropna(subset=time_column),
        updates.dropna(subset=time_column),
        column,
        key=user_column,
        order=(column,),
        micros=f"{_epoch_seconds_sql(df, time_column)} * 1000000 + {_subsecond_micros_sql(time_column)}",
    )
    return enriched.unionByName(
        df.filter(isnull(time_column)), allowMissingColumns=True
    )


def find_inactive_event_users(
    events: DataFrame,
    user_column: str,
    time_column: str,
    idle_seconds: int,
    now: int | None = None,
) -> DataFrame:
    """Find users idle for over ``idle_seconds`` at ``now``, which defaults to the latest event time.

    Returns ``user_column``, its string value as ``user_key`` (``unknown`` for null) and
    ``last_activity``.
    """
    seconds_sql = _epoch_seconds_sql(events, time_column)
    users = events.groupBy(user_column).agg(last_activity_of(seconds_sql))
    latest_event_time = events.agg(F.max(time_column).alias(time_column)).selectExpr(
        seconds_sql
    )
    reference_time = latest_event_time.scalar() if now is None else lit(now)
    user_key = coalesce(col(user_column).cast("string"), lit(UNKNOWN_USER)).alias(
        "user_key"
    )
    inactive_users = users.filter(reference_time - col("last_activity") > idle_seconds)
    return inactive_users.select(user_column, user_key, "last_activity")


def _epoch_seconds_sql(df: DataFrame, time_column: str) -> str:
    """Build SQL for a timestamp column in whole epoch seconds, treating ``TIMESTAMP_NTZ`` as UTC."""
    if isinstance(df.schema[time_column].dataType, TimestampNTZType):
        return f"""(unix_date(date({time_column})) * {DAY}L
                    + hour({time_column}) * {HOUR} + minute({time_column}) * 60 + second({time_column}))"""
    return f"unix_seconds({time_column})"


def _subsecond_micros_sql(time_column: str) -> str:
    return f"bigint(extract(SECOND FROM {time_column}) % 1 * 1000000)"
