"""Views of the profile topic, in which each record is a full snapshot of a user's profile.

"Latest" always means last in arrival order; the JSON field ``timestamp`` is not used. Null values
are ignored, not treated as tombstones, and missing fields are never filled from older profiles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from logweir.functions import documents
from logweir.functions.fields import text
from logweir.operators.ordering import with_row_number, with_previous
from logweir.operators.records import (
    get_latest_per_user,
    with_user,
    deduplicate_records,
)
from logweir.sources.tables import RECORD_ID


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each user's latest profile record, unchanged."""
    return get_latest_per_user(with_user(profiles), *RECORD_ID, "record_value")


def with_profile_texts(
    users: DataFrame, profiles: DataFrame, **fields: str
) -> DataFrame:
    """Add each ``column=field`` as text from ``user_key``'s latest profile, or ``"null"`` if missing."""
    parsed = with_user(
        profiles, **{column: text(field) for column, field in fields.items()}
    )
    latest = get_latest_per_user(parsed, *fields)
    return users.join(latest, "user_key", "left").fillna("null", subset=list(fields))


def field_history(profiles: DataFrame, field: str) -> DataFrame:
    """Build the SCD Type 2 history of ``field`` for each user, with versions numbered from 1.

    ``field_json`` is the value as compact JSON, or ``null`` if the profile lacks it. Each version
    is valid until the next one starts, and the current version has a null ``valid_to``.
    """
    field_values = with_user(profiles).withColumn(
        "field_json", documents.field_json("record_value", field)
    )
    records = deduplicate_records(field_values, "record_time", "user_key", "field_json")
    changes = with_previous(records, "field_json", "before").filter(
        "NOT field_json <=> before"
    )
    # Each change starts a version and ends the previous one; grouping pairs up the two boundaries.
    boundaries = with_row_number(changes, "number").selectExpr(
        "user_key",
        """stack(2, number, field_json, record_time, NULL, number - 1, NULL, NULL, record_time)
           AS (version, field_json, valid_from, valid_to)""",
    )
    return (
        boundaries.filter("version > 0")
        .groupBy("user_key", "version")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("field_json", "valid_from", "valid_to")
            )
        )
    )


def field_changes(
    profiles: DataFrame, ignored: Sequence[str] = ("user", "timestamp")
) -> DataFrame:
    """Return one row per field added, removed or changed since the user's previous profile.

    Values are compared as compact JSON, so ``30`` differs from ``"30"`` but ``1.50`` equals
    ``1.5``. Records that are not JSON objects are skipped.
    """
    parsed = (
        with_user(profiles)
        .filter("is_object")
        .withColumn("new", documents.list_fields("record_value", "name", "json"))
    )
    records = deduplicate_records(parsed, "record_time", "user_key", "new")
    value_pairs = with_previous(records, "new", "old").selectExpr(
        *RECORD_ID,
        "user_key",
        """explode(map_zip_with(
               coalesce(map_from_entries(old), map()), map_from_entries(new),
               (name, old_json, new_json) -> named_struct('old', old_json, 'new', new_json)
           )) AS (field_name, json)""",
    )
    changes = value_pairs.filter("NOT json.old <=> json.new")
    return changes.filter(~col("field_name").isin(list(ignored))).selectExpr(
        *RECORD_ID,
        "field_name",
        "user_key",
        """CASE WHEN json.old IS NULL THEN 'added' WHEN json.new IS NULL THEN 'removed'
                ELSE 'changed' END AS change""",
        "json.old AS old_json",
        "json.new AS new_json",
    )


def unmatched_users(logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return users found in only one of the two topics, with the absent side in ``missing``."""
    combined = logs.withColumn("in_logs", lit(True)).unionByName(
        profiles, allowMissingColumns=True
    )
    records = deduplicate_records(
        with_user(combined), "in_logs", "user_key", "record_time"
    )
    user_stats = records.groupBy("user_key").agg(
        count_if("in_logs").alias("log_count"),
        count("*").alias("record_count"),
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
    )
    return user_stats.filter("log_count IN (0, record_count)").selectExpr(
        "user_key",
        "IF(log_count = 0, 'activity', 'profile') AS missing",
        "record_count",
        "first_seen",
        "last_seen",
    )
