"""Fixed-size, mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a string column into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(xxhash64(column), _REGISTER_BITS)
