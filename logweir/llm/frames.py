"""Durable intermediate tables, bounded samples and size-checked broadcasts."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, shiftrightunsigned, xxhash64

from logweir.folders import Folder, new_shared_folder, get_shared_folder
from logweir.operators.components import Save

# Tens of megabytes, given that the tables broadcast here have one to three numeric columns.
MAX_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    path = (folder or new_shared_folder(df.sparkSession)).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that materializes named temporary tables, which are deleted on exit."""
    table_ids = count()
    with get_shared_folder(spark).staging() as folder:
        yield lambda df, name: materialize(df, folder / f"{next(table_ids)}-{name}")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row limit."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def uniform_hash(seed: str, *keys: Column | str) -> Column:
    """Hash ``seed`` and ``keys`` to a value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / 2.0**53


def sample_approx(df: DataFrame, size: int, key: str) -> DataFrame:
    """Sample about ``size`` rows (all, if there are fewer) by ``key`` hash, without a shuffle."""
    return df.filter(uniform_hash("sample", key) < size / max(df.count(), 1))


def sample_at_most(df: DataFrame, size: int, key: str) -> DataFrame:
    """Sample at most ``size`` rows in a deterministic order. ``key`` must be unique."""
    return sample_approx(df, size, key).orderBy(uniform_hash("sample", key)).limit(size)
