"""Skew-resistant running aggregates per user, in arrival order.

A window partitioned only by user would send a shared account's entire history to one task. Instead,
each user's rows are split into short time slices. Each slice is aggregated to one row before the
shuffle, a window over those rows aggregates the preceding slices, and the result is prepended to
each slice as a seed row. The window over the data rows is then partitioned by user *and* slice.

A slice covers ten minutes and is subdivided when it would hold too many rows for one task, as in a
traffic spike or a streaming micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    isnotnull,
    lag,
    lit,
    struct,
)

from logweir.functions.calendar import ARRIVAL_MICROS, ARRIVAL_SECONDS, period_index
from logweir.operators.records import with_user
from logweir.sources.tables import ARRIVAL_ORDER, RECORD_ID

ROWS_PER_SLICE = 1_000_000

_MAX_SLICE_SECONDS = 600

# An aggregate function that can also merge its own partial results, such as ``sum`` or ``max``.
Combine = Callable[[str], Column]


def with_preceding_aggregate(
    records: DataFrame,
    name: str,
    agg_func: Combine,
    value: Column,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add the column ``name``: ``agg_func`` over ``value`` of the user's earlier records, or null.

    ``records`` should be deduplicated, since duplicates cannot be split across slices. ``initial``
    provides the starting value of ``name`` for each ``user_key``.
    """
    partition_keys = ["user_key", "_slice"]
    sliced = _with_time_slice(records, traffic=records).withColumn(name, value)
    totals = sliced.groupBy(*partition_keys).agg(agg_func(name).alias(name))
    if initial is not None:
        totals = totals.unionByName(
            initial.select("user_key", name), allowMissingColumns=True
        )
    seeds = preceding_slice_totals(totals, "user_key", name, agg_func)

    seeded = sliced.withColumn("_real", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    preceding_window = preceding_rows_frame(
        Window.partitionBy(*partition_keys).orderBy("_real", *ARRIVAL_ORDER)
    )
    running_totals = seeded.withColumn(name, agg_func(name).over(preceding_window))
    return running_totals.filter("_real").drop("_real", "_slice")


def preceding_slice_totals(
    totals: DataFrame, key: str, name: str, agg_func: Combine
) -> DataFrame:
    """Replace each ``_slice``'s total ``name`` with that of all earlier slices, dropping nulls."""
    preceding_window = preceding_rows_frame(Window.partitionBy(key).orderBy("_slice"))
    return totals.withColumn(name, agg_func(name).over(preceding_window)).filter(
        isnotnull(name)
    )


def with_previous(records: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: ``column`` of the user's previous record in arrival order, or null."""
    sortable_value = struct(*ARRIVAL_ORDER, col(column).alias("value"))
    return with_preceding_aggregate(records, name, F.max, sortable_value).withColumn(
        name, col(f"{name}.value")
    )


def with_row_number(records: DataFrame, name: str) -> DataFrame:
    """Add ``name``, which numbers each user's records from 1 in arrival order."""
    preceding_counts = with_preceding_aggregate(records, name, F.sum, expr("1L"))
    return preceding_counts.withColumn(name, expr(f"coalesce({name}, 0) + 1"))


def rekey_by_user(logs: DataFrame) -> DataFrame:
    """Deduplicate records with non-null values, and sort and number them by the value's user.

    Values are shuffled once, by range. Duplicates are adjacent after sorting and are dropped there.
    """
    partition_keys = ["user_key", "_slice"]
    records = with_user(logs).select(*ARRIVAL_ORDER, "user_key", "record_value")
    sliced = _with_time_slice(records, traffic=logs)
    totals = sliced.groupBy(*partition_keys).agg(
        count_distinct(*RECORD_ID).alias("_before")
    )
    seeds = preceding_slice_totals(totals, "user_key", "_before", F.sum)
    seeded = sliced.unionByName(seeds, allowMissingColumns=True).repartitionByRange(
        *partition_keys
    )

    # A seed row has a null time, so it sorts first, and a null ID, so it is not marked as new.
    arrival_window = Window.partitionBy(*partition_keys).orderBy(*ARRIVAL_ORDER)
    same_partition, same_offset = (
        col(column).eqNullSafe(lag(column).over(arrival_window)) for column in RECORD_ID
    )
    cumulative_window = arrival_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        seeded.withColumn("_is_new", ~(same_partition & same_offset))
        .withColumn(
            "user_position",
            expr("sum(coalesce(_before, int(_is_new)))").over(cumulative_window),
        )
        .filter("_is_new")
        .select(*RECORD_ID, "user_key", "user_position", "record_value")
    )


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_time_slice(records: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add ``_slice``, the start of the row's time slice, sized by the row counts in ``traffic``."""
    time_bucket = period_index(ARRIVAL_SECONDS, _MAX_SLICE_SECONDS).alias("_stretch")
    duration_sql = f"max({ARRIVAL_MICROS}) - min({ARRIVAL_MICROS})"
    slice_specs = traffic.groupBy(time_bucket).agg(
        expr(f"min({ARRIVAL_MICROS}) AS _from"),
        expr(f"({duration_sql}) DIV ceil(count(*) / {ROWS_PER_SLICE}) + 1 AS _width"),
    )
    # Safe to broadcast: there is one row per time bucket, or 52,560 for a full year.
    joined = records.select("*", time_bucket).join(
        broadcast(slice_specs), "_stretch", "left"
    )
    slice_start = expr(
        f"{ARRIVAL_MICROS} - ({ARRIVAL_MICROS} - _from) % _width AS _slice"
    )
    return joined.select(*records.columns, slice_start)
