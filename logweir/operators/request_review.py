"""Validate job requests against the data, since a request with a typo would silently match nothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from logweir.functions import documents, numbers
from logweir.operators.filters import NUMERIC_COMPARISONS
from logweir.sources.requests import PARAMETERS


def review_requests(
    requests: DataFrame, logs: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Validate each enrich, drop, filter and inactivity request.

    ``verdict`` is the first match among ``incomplete``, ``repeated``, ``unknown_comparison``,
    ``bound_is_no_number`` and ``field_never_sent``, or else ``ok``. ``rows_with_field`` counts the
    rows that have the request's field: profiles for an enrichment, logs otherwise.
    """
    route_cases_sql = " ".join(
        f"WHEN '{route}' THEN array({', '.join(f'string({name})' for name in names)})"
        for route, names in PARAMETERS.items()
    )
    jobs = requests.selectExpr(
        "*",
        f"CASE route {route_cases_sql} END AS parameters",
        "route = 'add_column' AS of_profiles",
    ).filter("parameters IS NOT NULL")
    first_request_ids = jobs.groupBy("route", "parameters").agg(
        F.min("request_id").alias("first_id")
    )
    field_counts = _count_fields(logs, False).unionByName(_count_fields(profiles, True))

    is_range_filter_sql = "route = 'filter' AND comparison != '='"
    verdict_sql = f"""CASE
        WHEN exists(parameters, parameter -> parameter IS NULL) THEN 'incomplete'
        WHEN request_id > first_id THEN 'repeated'
        WHEN {is_range_filter_sql} AND comparison NOT IN {NUMERIC_COMPARISONS} THEN 'unknown_comparison'
        WHEN {is_range_filter_sql} AND {numbers.number('operand')} IS NULL THEN 'bound_is_no_number'
        WHEN route != 'inactivity' AND count IS NULL THEN 'field_never_sent'
        ELSE 'ok' END AS verdict"""
    row_count_sql = (
        "IF(route = 'inactivity', NULL, ifnull(count, 0)) AS rows_with_field"
    )
    return (
        jobs.join(first_request_ids, ["route", "parameters"])
        .join(field_counts, ["of_profiles", "field_name"], "left")
        .selectExpr("request_id", "route", verdict_sql, row_count_sql)
    )


def _count_fields(records: DataFrame, is_profile_topic: bool) -> DataFrame:
    names = records.select(
        explode(documents.field_names("record_value")).alias("field_name")
    )
    return (
        names.groupBy("field_name")
        .count()
        .withColumn("of_profiles", lit(is_profile_topic))
    )
