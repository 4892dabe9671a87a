"""Schema inference and data profiling for schemaless topics: fields, types, widths and values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_estimate,
    inline_outer,
    percentile_approx,
    to_json,
)

from logweir.execution import evaluate_once
from logweir.functions import documents, numbers
from logweir.functions.calendar import ARRIVAL_SECONDS, utc_week
from logweir.functions.column_names import normalize_column_name, is_valid_name
from logweir.functions.sketches import distinct_sketch
from logweir.operators.records import deduplicate_records


def infer_export_columns(records: DataFrame) -> DataFrame:
    """Infer the export columns for each ``topic``, with their widths and name collisions."""
    parsed = deduplicate_records(
        records, "topic", "record_time", "record_value"
    ).select(
        "topic",
        "record_time",
        documents.list_fields("record_value", "name", "text").alias("fields"),
    )
    # Sorting makes a record's fields with the same normalized name adjacent, avoiding a regroup.
    cells = parsed.selectExpr(
        "topic",
        "record_time",
        f"""sort_array(transform(fields, f -> named_struct(
                'column_name', {normalize_column_name('f.name')}, 'name', f.name, 'width', length(f.text)
            ))) AS cells""",
    ).selectExpr("*", "posexplode(cells) AS (at, cell)")
    flagged_cells = cells.selectExpr(
        "topic",
        "record_time",
        "cell.*",
        "NOT get(cells, at - 1).column_name <=> cell.column_name AS is_first",
        "get(cells, at + 1).column_name <=> cell.column_name AS has_more",
    )
    column_stats = flagged_cells.groupBy("topic", "column_name").agg(
        count_distinct("name").alias("spellings"),
        count_if("is_first").alias("record_count"),
        expr("count_if(is_first AND has_more) AS clash_count"),
        expr("bigint(max(width)) AS max_length"),
        F.min("record_time").alias("first_seen"),
    )
    return column_stats.withColumn("usable", expr(is_valid_name("column_name")))


def get_schema_versions(records: DataFrame) -> DataFrame:
    """Return each distinct ordered field list as a JSON array, with its record count and time range."""
    parsed = evaluate_once(
        records, field_list=to_json(documents.field_names("record_value"))
    )
    objects = deduplicate_records(
        parsed.dropna(subset="field_list"), "record_time", "field_list"
    )
    return objects.groupBy("field_list").agg(
        count("*").alias("record_count"),
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
    )


def get_weekly_dominant_types(records: DataFrame) -> DataFrame:
    """Return the most frequent JSON ``type`` per ``topic``, arrival ``week`` and field ``name``.

    Ties are broken alphabetically by type. Empty objects produce a row with a null name, so their
    week still counts as containing objects.
    """
    with_week = records.withColumn("week", utc_week(ARRIVAL_SECONDS))
    parsed = evaluate_once(
        deduplicate_records(with_week, "topic", "week", "record_value"),
        fields=documents.list_fields("record_value", "name", "type"),
    )
    fields = parsed.dropna(subset="fields").select(
        "topic", "week", inline_outer("fields")
    )
    return (
        fields.groupBy("topic", "week", "name", "type")
        .count()
        .groupBy("topic", "week", "name")
        .agg(expr("min_by(type, struct(-count, type)) AS type"))
    )


def detect_type_drift(dominant_types: DataFrame) -> DataFrame:
    """Return fields whose dominant type changed since the topic's previous week with objects.

    ``dominant_types`` comes from :func:`get_weekly_dominant_types`. It is read several times, so
    materialize it first.
    """
    weeks = dominant_types.select("topic", "week").distinct()
    week_pairs = weeks.selectExpr(
        "*", "lead(week) OVER (PARTITION BY topic ORDER BY week) AS next"
    )
    stacked_types = dominant_types.join(week_pairs, ["topic", "week"]).selectExpr(
        "topic",
        "name AS field_name",
        "stack(2, week, NULL, type, next, type, NULL) AS (arrival_week, old_type, new_type)",
    )
    type_changes = (
        stacked_types.groupBy("topic", "arrival_week", "field_name")
        .agg(F.max("old_type").alias("old_type"), F.max("new_type").alias("new_type"))
        .filter("NOT old_type <=> new_type")
    )
    subsequent_weeks = week_pairs.selectExpr("topic", "next AS arrival_week")
    return type_changes.join(
        subsequent_weeks, subsequent_weeks.columns, "left_semi"
    ).selectExpr(
        "topic",
        "arrival_week",
        "field_name",
        """CASE WHEN old_type IS NULL THEN 'appeared' WHEN new_type IS NULL THEN 'vanished'
                ELSE 'retyped' END AS change""",
        "old_type",
        "new_type",
    )


def estimate_field_cardinality(records: DataFrame) -> DataFrame:
    """Return each field's exact row count and approximate count of distinct text values."""
    return (
        _explode_field_values(records)
        .groupBy("field_name")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(distinct_sketch("field_text")).alias("distinct_texts"),
        )
    )


def numeric_bounds(records: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return the count, range and approximate quantiles of each field's finite numeric values.

    The relative rank error of each quantile is at most ``1 / accuracy``.
    """
    numeric_value = expr(numbers.number("field_text"))
    values = evaluate_once(_explode_field_values(records), value=numeric_value)
    return (
        values.filter(F.abs("value") < float("inf"))
        .groupBy("field_name")
        .agg(
            count("*").alias("number_count"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
            percentile_approx("value", [0.05, 0.5, 0.95], accuracy).alias("at"),
        )
        .selectExpr("* EXCEPT (at)", "at[0] AS p05", "at[1] AS p50", "at[2] AS p95")
    )


def _explode_field_values(records: DataFrame) -> DataFrame:
    return documents.explode_fields(
        records.select("record_value"), "record_value", "name", "text"
    )
