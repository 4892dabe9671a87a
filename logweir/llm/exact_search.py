"""Exact top-k inner-product search, using branch and bound over one ball tree per shard.

For a query q, no vector in a ball scores more than <q, centre> + |q| radius (Ram and Gray,
"Maximum inner-product search using cone trees", 2012). Balls are expanded in order of that upper
bound, and pruned for queries whose kth score already exceeds it. Each query starts in one shard,
then covers eight times as many in each later round, reusing its kth score as the pruning threshold.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from logweir.llm.frames import materialize, scratch
from logweir.llm.vector_search import (
    MAX_COMPONENT_MAGNITUDE,
    TopKCollector,
    TileSize,
    search_in_rounds,
    select_valid_vectors,
)

_LEAF_ROWS = 128
_ROUND_GROWTH_FACTOR = 8
# Hash partitioning is slightly uneven; leave headroom so each shard fits in one tile.
_SHARD_FILL_FACTOR = 0.95


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to the integer floor(scale * x), or null if it is not finite."""

    def quantize_component(x: Column) -> Column:
        x = x.cast("double")
        return when(F.abs(x) < MAX_COMPONENT_MAGNITUDE, floor(x * scale))

    return transform(vector, quantize_component)


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tile: TileSize = TileSize(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, excluding the query's own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
    A query with fewer than ``k`` candidates gets all of them, or no rows if there are none. Integer
    vectors get exact integer scores, limited to 64 bits. Other columns are ignored. See
    :mod:`logweir.llm.vector_search` for how malformed rows are handled.
    """
    spark = vectors.sparkSession
    min_shards = math.ceil(vectors.count() / (_SHARD_FILL_FACTOR * tile.vectors))
    num_shards = max(min_shards, spark.sparkContext.defaultParallelism)
    shard_id = pmod(xxhash64("id"), lit(num_shards))
    round_offsets = [0, 1]
    while round_offsets[-1] < num_shards:
        round_offsets.append(min(round_offsets[-1] * _ROUND_GROWTH_FACTOR, num_shards))

    def make_probe(offset: Column) -> Column:
        return struct(((shard_id + offset) % num_shards).alias("cell"))

    rounds = [
        transform(sequence(lit(a), lit(b - 1)), make_probe)
        for a, b in pairwise(round_offsets)
    ]
    with scratch(spark) as save:
        valid_vectors_df = save(
            select_valid_vectors(vectors, id_column, vector_column), "vectors"
        )
        valid_queries_df = save(
            select_valid_vectors(queries, id_column, vector_column), "queries"
        )
        sharded_df = valid_vectors_df.withColumn("cell", shard_id)
        return materialize(
            search_in_rounds(
                sharded_df, valid_queries_df, rounds, branch_and_bound, k, tile, save
            )
        )


@dataclass(frozen=True)
class Ball:
    """A tree node whose tile ``rows`` lie within ``radius`` of ``centre``.

    Leaf nodes have no children.
    """

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]

    @classmethod
    def around(cls, points: np.ndarray, row_indices: np.ndarray) -> "Ball":
        """Build the tree, splitting each ball in half along the axis between two distant points."""
        members = points[row_indices]
        centre = members.mean(axis=0)
        distances = np.linalg.norm(members - centre, axis=1)
        children = ()
        if len(row_indices) > _LEAF_ROWS:
            pivot_a = members[distances.argmax()]
            pivot_b = members[np.linalg.norm(members - pivot_a, axis=1).argmax()]
            halves = np.array_split(
                row_indices[np.argsort(members @ (pivot_a - pivot_b))], 2
            )
            children = tuple(cls.around(points, half) for half in halves)
        return cls(row_indices, centre, distances.max(), children)


def branch_and_bound(board: TopKCollector) -> None:
    """Search one tile, batching its queries so that each leaf scan is one matrix product."""
    frontier, tie_breaker = [], count()

    def enqueue(ball: Ball, queries: np.ndarray) -> None:
        bounds = (
            board.queries[queries] @ ball.centre
            + board.query_norms[queries] * ball.radius
        )
        heapq.heappush(
            frontier, (-bounds.max(), next(tie_breaker), ball, queries, bounds)
        )

    root = Ball.around(board.points, np.arange(len(board.points)))
    num_queries = len(board.queries)
    first_leaves = _scan_best_leaves(
        board, root, np.arange(num_queries), np.empty(num_queries, np.intp)
    )
    enqueue(root, np.arange(num_queries))
    while frontier:
        *_, ball, queries, bounds = heapq.heappop(frontier)
        queries = queries[board.could_enter(queries, bounds)]
        if not len(queries):
            continue
        for child in ball.children:
            enqueue(child, queries)
        if not ball.children:
            board.scan(queries[first_leaves[queries] != ball.rows[0]], ball.rows)


def _scan_best_leaves(
    board: TopKCollector, ball: Ball, queries: np.ndarray, leaf_ids: np.ndarray
) -> np.ndarray:
    """Scan each query's most promising leaf to initialise its pruning threshold.

    ``leaf_ids`` records the leaf scanned for each query, identified by its first row index.
    """
    if not ball.children:
        board.scan(queries, ball.rows)
        leaf_ids[queries] = ball.rows[0]
    elif len(queries):
        left, right = ball.children
        goes_left = board.queries[queries] @ (left.centre - right.centre) >= 0
        _scan_best_leaves(board, left, queries[goes_left], leaf_ids)
        _scan_best_leaves(board, right, queries[~goes_left], leaf_ids)
    return leaf_ids
