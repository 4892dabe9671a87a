"""Reshape records: drop fields, explode them into rows, or extract them as typed columns."""

from pyspark.sql import DataFrame

from logweir.functions import documents, rewrites
from logweir.functions.calendar import ARRIVAL_SECONDS, utc_day
from logweir.functions.fields import Field
from logweir.operators.records import with_activity, deduplicate_records


def drop_fields(records: DataFrame, *fields: str) -> DataFrame:
    """Remove top-level fields from every value and serialize it as compact JSON, keeping all rows.

    Other fields keep their order and JSON types. Null and malformed values are unchanged.
    """
    return records.withColumn(
        "record_value", rewrites.without_fields("record_value", fields)[0]
    )


def flatten_fields(records: DataFrame) -> DataFrame:
    """Deduplicate records and explode each object into one row per field. Requires ``topic``."""
    deduplicated = deduplicate_records(records, "topic", "record_value").select(
        "topic", "record_partition", "record_offset", "record_value"
    )
    return documents.explode_fields(
        deduplicated, "record_value", "name", "type", "text"
    )


def typed_activity(logs: DataFrame, **columns: Field) -> DataFrame:
    """Return the arrival day, user, activity time and given fields of deduplicated log objects."""
    objects = with_activity(logs, **columns).filter("is_object")
    with_day = objects.withColumn("arrival_day", utc_day(ARRIVAL_SECONDS))
    return deduplicate_records(
        with_day, "arrival_day", "user_key", "activity_time", *columns
    )
