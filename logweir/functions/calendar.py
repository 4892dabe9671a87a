"""UTC hour, day and week buckets, using epoch arithmetic to ignore the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, weekday

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

ARRIVAL_SECONDS = "unix_seconds(record_time)"
ARRIVAL_MICROS = "unix_micros(record_time)"


def period_index(seconds_expr: str, period_seconds: int) -> Column:
    """Return the number of whole periods from the epoch to the SQL expression ``seconds_expr``."""
    return expr(_period_index_sql(seconds_expr, period_seconds))


def utc_hour(seconds_expr: str) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return expr(f"timestamp_seconds({_period_index_sql(seconds_expr, HOUR)} * {HOUR})")


def utc_day(seconds_expr: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return expr(f"date_from_unix_date(int({_period_index_sql(seconds_expr, DAY)}))")


def utc_week(seconds_expr: str) -> Column:
    """Convert epoch seconds to the start date (Monday) of the UTC week."""
    day = utc_day(seconds_expr)
    return date_sub(day, weekday(day))


def to_epoch_day(day: date) -> int:
    """Convert a date to days since the epoch."""
    return (day - date(1970, 1, 1)).days


def epoch_day_range(start_seconds: int, end_seconds: int) -> range:
    """Return the epoch days spanned by an inclusive range of epoch seconds."""
    return range(start_seconds // DAY, end_seconds // DAY + 1)


def _period_index_sql(seconds_expr: str, period_seconds: int) -> str:
    return f"((({seconds_expr}) - pmod({seconds_expr}, {period_seconds})) DIV {period_seconds})"
