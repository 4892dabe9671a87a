"""Data quality checks for records that jobs would silently drop or give the wrong user or time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from logweir.functions import documents
from logweir.functions.calendar import ARRIVAL_SECONDS, HOUR, utc_hour
from logweir.functions.fields import ACTIVITY_TIME, has_value, text, with_fields
from logweir.operators.records import MAX_CLOCK_SKEW

HEALTH_SCHEMA = (
    "hour_start timestamp, row_count bigint, unreadable bigint, anonymous bigint, late bigint, "
    "future bigint"
)


def with_fault(logs: DataFrame) -> DataFrame:
    """Add ``reason``: the row's first validation failure, or null. Late arrival is not a failure."""
    parsed = with_fields(
        logs,
        user_text=text("user"),
        user_has_value=has_value("user"),
        time_text=text("timestamp"),
        activity_time=ACTIVITY_TIME,
    )
    field_error = expr(f"""CASE WHEN user_text IS NULL THEN 'no_user'
                 WHEN user_text = '' OR NOT user_has_value THEN 'bad_user'
                 WHEN time_text IS NULL THEN 'no_timestamp'
                 WHEN activity_time <= 0 OR time_text = 'true' THEN 'bad_timestamp'
                 WHEN activity_time > {ARRIVAL_SECONDS} + {MAX_CLOCK_SKEW} THEN 'future_timestamp'
            END""")
    value_category = documents.classify_value("record_value", "is_object")
    reason = when(col("is_object"), field_error).otherwise(value_category)
    return parsed.select(*logs.columns, reason.alias("reason"))


def hourly_health(logs: DataFrame, late_seconds: int = HOUR) -> DataFrame:
    """Count total, unreadable, anonymous, late and future-dated rows per UTC arrival hour."""
    quality_checks = {
        "unreadable": "NOT is_object",
        "anonymous": "is_object AND user_text IS NULL",
        "late": f"activity_time > 0 AND activity_time < {ARRIVAL_SECONDS} - {late_seconds}",
        "future": f"activity_time > {ARRIVAL_SECONDS} + {MAX_CLOCK_SKEW}",
    }
    return (
        with_fields(logs, user_text=text("user"), activity_time=ACTIVITY_TIME)
        .groupBy(utc_hour(ARRIVAL_SECONDS).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in quality_checks.items()
            ),
        )
    )
