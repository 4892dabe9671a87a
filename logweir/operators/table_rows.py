"""Validate records and convert them to rows for an all-string table.

A DataFrame of *table rows* has the record columns plus two more. An accepted record has ``cells``,
a map from column name to text. A rejected record has a ``reason`` and keeps its original value.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from logweir.execution import evaluate_once
from logweir.functions import documents
from logweir.functions.column_names import are_valid_names, column_names
from logweir.functions.sql_text import literal


def table_rows(records: DataFrame, key: str | None = None) -> DataFrame:
    """Convert each JSON object to a map from lowercased field names to string values.

    Rejection reasons: ``null_value``, ``not_object``, and ``bad_name`` for a field name that is
    empty, too long, or a duplicate after lowercasing. If a merge ``key`` column is given, objects
    without it are rejected as ``no_key``.
    """
    extracted = records.withColumn(
        "_fields", documents.list_fields("record_value", "name", "text")
    )
    parsed = extracted.withColumn("_names", expr(column_names("_fields.name")))
    has_key_sql = "true" if key is None else f"array_contains(_names, {literal(key)})"
    reason_sql = f"""CASE WHEN record_value IS NULL THEN 'null_value'
                      WHEN _names IS NULL THEN 'not_object'
                      WHEN NOT {are_valid_names('_names')} THEN 'bad_name'
                      WHEN NOT {has_key_sql} THEN 'no_key' END"""
    return build_validated_rows(
        parsed, reason_sql, "_names", "_fields.text", records.columns
    )


def build_validated_rows(
    parsed: DataFrame,
    reason_sql: str,
    names_sql: str,
    values_sql: str,
    record_columns: list[str],
) -> DataFrame:
    """Build table rows from SQL expressions for the rejection reason and the name and value arrays."""
    cells = expr(
        f"IF(_reason IS NULL, map_from_arrays({names_sql}, {values_sql}), NULL)"
    )
    validated = parsed.withColumn("_reason", expr(reason_sql))
    rows = evaluate_once(validated, cells=cells, reason=col("_reason"))
    rejected_value = expr("IF(reason IS NULL, NULL, record_value)")
    return rows.select(*record_columns, "cells", "reason").withColumn(
        "record_value", rejected_value
    )
