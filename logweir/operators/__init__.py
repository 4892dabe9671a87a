"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Row-wise and single-aggregation operators support both streaming and batch DataFrames.
"""
