"""Join a DataFrame with potentially skewed keys to a lookup table with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Build an equi-join that lets adaptive query execution (AQE) split skewed partitions.

    Spark broadcasts ``lookup`` while it is under the broadcast threshold. Above that, it can split a
    skewed join only if both sides come directly from a shuffle. A table just aggregated by
    ``join_key`` would not be shuffled again, so one task would get all rows of a hot key. Passing the
    key through a generator hides that partitioning, at the cost of shuffling the smaller side.
    """
    return df.join(lookup.withColumn(join_key, explode(array(join_key))), join_key, how)
