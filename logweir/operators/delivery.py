"""Handle the effects of at-least-once delivery: duplicates, gaps and out-of-order records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct

from logweir.functions.calendar import ARRIVAL_MICROS, HOUR, period_index
from logweir.sources.tables import RECORD_COLUMNS, RECORD_ID

FINGERPRINT_SCHEMA = "content binary, micros bigint"

# Log2 of the offset block size, which caps how many of a partition's offsets are sorted together.
_OFFSET_BLOCK_BITS = 18


def fingerprint_records(records: DataFrame) -> DataFrame:
    """Return each record's id, arrival time (``micros``) and key/value SHA-256 (``content``).

    Nulls and empty strings hash differently.
    """
    hash_input = """concat_ws(':', string(ifnull(octet_length(record_key), -1)),
        string(record_value IS NULL), record_key, record_value)"""
    return records.selectExpr(
        *RECORD_ID,
        f"unhex(sha2({hash_input}, 256)) AS content",
        f"{ARRIVAL_MICROS} AS micros",
    )


def drop_resent(
    records: DataFrame, within_seconds: int = HOUR, earlier: DataFrame | None = None
) -> DataFrame:
    """Drop duplicate rows and records whose key and value arrived in the last ``within_seconds``.

    A dropped record still counts as an arrival when deduplicating later ones. ``earlier`` holds
    the fingerprints (:data:`FINGERPRINT_SCHEMA`) of previously processed records.

    Deduplication uses only ids and digests, so values are shuffled once. Only the first duplicate
    in each ``within_seconds`` bucket can be kept, so each bucket is reduced to its first occurrence
    and last timestamp before the shuffle, regardless of the number of duplicates.
    """
    within_micros = within_seconds * 10**6
    arrivals = fingerprint_records(records)
    if earlier is not None:
        arrivals = arrivals.unionByName(earlier, allowMissingColumns=True)
    # An earlier fingerprint has a null id, so it sorts before a redelivery of the same record.
    buckets = arrivals.groupBy(
        "content", period_index("micros", within_micros).alias("period")
    ).agg(
        F.min(struct("micros", *RECORD_ID)).alias("first"),
        F.max("micros").alias("last"),
    )
    previous_arrival = lag("last").over(Window.partitionBy("content").orderBy("period"))
    gaps = buckets.withColumn("silence", col("first.micros") - previous_arrival)
    first_arrivals = gaps.filter(f"ifnull(silence > {within_micros}, true)").select(
        "first.*"
    )
    # The join's shuffle co-locates duplicate rows, so distinct() needs no extra shuffle.
    matched = records.join(first_arrivals.hint("merge"), list(RECORD_ID), "left_semi")
    return matched.select(*RECORD_COLUMNS).distinct()


def audit_delivery(records: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Count rows, distinct records, offset gaps and out-of-order timestamps per topic partition.

    Each partition is audited within blocks of offsets first, then across block boundaries.
    """
    partition_keys = [*by, "record_partition"]
    delivery_counts = records.groupBy(
        *partition_keys, "record_offset", "record_time"
    ).count()
    offset_ranges = delivery_counts.selectExpr(
        *partition_keys,
        f"shiftright(record_offset, {_OFFSET_BLOCK_BITS}) AS block",
        "count AS row_count",
        "1L AS record_count",
        "record_offset AS first_offset",
        "record_offset AS last_offset",
        "record_time AS first_time",
        "record_time AS last_time",
        "0L AS gap_count",
        "0L AS time_reversals",
    )
    blocks = _merge_offset_ranges(offset_ranges, [*partition_keys, "block"])
    return _merge_offset_ranges(blocks, partition_keys).drop("first_time", "last_time")


def _merge_offset_ranges(offset_ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge audited offset ranges, counting gaps and time reversals at their boundaries."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    flagged_ranges = offset_ranges.withColumns(
        {
            "skips": col("first_offset") > lag("last_offset").over(offset_window) + 1,
            "reverses": col("first_time") < lag("last_time").over(offset_window),
        }
    )
    metrics = (
        "sum(row_count) AS row_count",
        "sum(record_count) AS record_count",
        "min(first_offset) AS first_offset",
        "max(last_offset) AS last_offset",
        "min_by(first_time, first_offset) AS first_time",
        "max_by(last_time, last_offset) AS last_time",
        "sum(gap_count) + count_if(skips) AS gap_count",
        "sum(time_reversals) + count_if(reverses) AS time_reversals",
    )
    return flagged_ranges.groupBy(*keys).agg(*map(expr, metrics))
