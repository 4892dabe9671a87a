"""Execution helpers for caching, config overrides, concurrent actions and DataFrame unions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

_MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block so they are read and parsed only once.

    Lineage is preserved, so partitions lost to an executor failure are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a way that stops downstream filters from recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse each record once per reference. Predicates on generator output are not pushed down.
    """
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.withColumn("_once", computed).selectExpr(
        "* EXCEPT (_once)", "inline(array(_once))"
    )


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run independent Spark actions concurrently so that small jobs share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        # Each call gets its own copy of the caller's job group, so stopping a stream cancels it.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions involving it."""
    null_struct = lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(0).select(null_struct.alias("row")).select("row.*").limit(0)


def union_all(spark: SparkSession, dfs: Sequence[DataFrame], schema: str) -> DataFrame:
    """Union any number of DataFrames by position, using the names and types in ``schema``."""
    level = [empty_frame(spark, schema), *dfs]
    # Union pairwise, because each union re-analyses its entire plan.
    while len(level) > 1:
        level = [
            reduce(DataFrame.union, level[i : i + 2]) for i in range(0, len(level), 2)
        ]
    return level[0]
