"""Shared utilities for exact and approximate inner-product search.

An index partitions the vectors into *cells*. Each task searches one *tile*: a bounded part of a
cell paired with a bounded block of the queries that probe it. Queries probe their cells in rounds.
After each round the top matches are merged, and each query's kth score becomes the threshold
(``floor``) below which later tiles prune candidates.

All searches validate vectors the same way. A row is dropped if its id or vector is null, or if a
component is null, non-finite or large enough to overflow products. Rows are deduplicated by id,
keeping the minimum vector. Vectors of different lengths are compared as if zero-padded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from logweir.execution import empty_frame
from logweir.llm.frames import broadcast_if_small
from logweir.operators.components import Save

MAX_COMPONENT_MAGNITUDE = 1e150

_MAX_PENDING_PAIRS = 2**20
_COMPONENTS_PER_BATCH = 2**20
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class TileSize:
    """Approximate number of vectors and queries that one task holds in memory at a time."""

    vectors: int = 32_768
    queries: int = 4_096


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return the ``id`` and ``vector`` of valid rows, deduplicated by id."""
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    in_range = forall(
        "vector", lambda x: F.abs(x.cast("double")) < MAX_COMPONENT_MAGNITUDE
    )
    valid_vectors = vectors.filter(col("id").isNotNull() & in_range)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to a 64-bit matrix, padded or truncated to ``width`` (default: longest)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    max_dim = max(lengths.max(initial=1), width or 1)
    matrix = np.zeros(
        (len(lengths), max_dim), np.int64 if values.dtype.kind == "i" else np.float64
    )
    matrix[np.arange(max_dim) < lengths[:, None]] = values
    return matrix[:, :width]


class TopKCollector:
    """Collects each query's top ``k`` matches among the rows of a tile scanned so far.

    Matrix products select candidates, with a tolerance for rounding error. Candidates are then
    rescored exactly: integers without rounding, and floats by summing products from left to right,
    so that equal vectors get equal scores wherever they are stored.
    """

    def __init__(self, rows: pa.Table, queries: pa.Table, k: int):
        self.row_table = rows
        self.query_table = queries
        self._k = k
        self._ids = rows["id"].to_numpy()
        self._query_ids = queries["id"].to_numpy()
        self._exact_points = as_matrix(rows["vector"])
        self._exact_queries = as_matrix(queries["vector"], self._exact_points.shape[1])
        self.points = self._exact_points.astype(np.float64, copy=False)
        self.queries = self._exact_queries.astype(np.float64, copy=False)
        self.query_norms = np.linalg.norm(self.queries, axis=1)
        self._ceilings = self.query_norms * np.linalg.norm(self.points, axis=1).max(
            initial=0
        )
        self._errors = (
            4 * (self.points.shape[1] + 2) * np.finfo(float).eps * self._ceilings
        )
        self._floors = np.full(len(queries), -np.inf)
        if "floor" in queries.column_names:
            self._floors[:] = queries["floor"].fill_null(-np.inf).to_numpy()
        self._top = np.full((len(queries), k), -np.inf)
        self._pending = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        self._unsettled = 0

    def could_enter(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return whether each approximate score or upper bound could be in its query's top k."""
        return scores >= self._floors[queries] - self._errors[queries]

    def scan(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Score a subset of queries against a subset of rows, both given as index arrays."""
        scores = self.queries[queries] @ self.points[rows].T
        is_self_match = self._query_ids[queries, None] == self._ids[rows]
        scores[is_self_match] = -np.inf
        top_k = np.partition(np.hstack((self._top[queries], scores)), -self._k)[
            :, -self._k :
        ]
        self._top[queries] = top_k
        self._floors[queries] = np.maximum(self._floors[queries], top_k[:, 0])
        query_idx, row_idx = np.nonzero(
            self.could_enter(queries[:, None], scores) & ~is_self_match
        )
        self._pending.append(
            (queries[query_idx], rows[row_idx], scores[query_idx, row_idx])
        )
        self._unsettled += len(query_idx)
        if self._unsettled > _MAX_PENDING_PAIRS:
            self._settle()

    def matches(self) -> pa.Table:
        queries, rows, scores = self._settle()
        return pa.table(
            {
                "query_id": self._query_ids[queries],
                "vec_id": self._ids[rows],
                "score": scores,
            }
        )

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune pending pairs to each query's top k and return them with their exact scores."""
        queries, rows, approx_scores = map(np.concatenate, zip(*self._pending))
        mask = self.could_enter(queries, approx_scores)
        queries = queries[mask]
        rows = rows[mask]
        approx_scores = approx_scores[mask]
        n_splits = len(rows) * self.points.shape[1] // _COMPONENTS_PER_BATCH + 1
        scores = map(
            self._exact,
            np.array_split(queries, n_splits),
            np.array_split(rows, n_splits),
        )
        scores = np.concatenate(list(scores))
        order = np.lexsort((self._ids[rows], -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        top_k = order[ranks < self._k]
        self._pending, self._unsettled = [
            (queries[top_k], rows[top_k], approx_scores[top_k])
        ], 0
        return queries[top_k], rows[top_k], scores[top_k]

    def _exact(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        left = self._exact_queries[queries]
        right = self._exact_points[rows]
        if (
            left.dtype == right.dtype == np.int64
            and (self._ceilings[queries] > 2**62).any()
        ):
            exact_scores = (left.astype(object) * right.astype(object)).sum(axis=1)
            return exact_scores.clip(-_LONG.max, _LONG.max).astype(np.int64)
        return np.cumsum(left * right, axis=1)[:, -1]


def search_in_rounds(
    rows: DataFrame,
    queries: DataFrame,
    rounds: Sequence[Column],
    search_fn: Callable[[TopKCollector], None],
    k: int,
    tile_size: TileSize,
    save: Save,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Self-matches are excluded. ``rows`` has the columns ``cell``, ``id`` and ``vector``. Each round
    is an array of the probes for a row of ``queries``: structs of a ``cell`` and any fields needed
    by ``search_fn``, which scans the relevant rows of one tile.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (df.schema["vector"].dataType.elementType for df in (rows, queries))
    score_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    schema = f"query_id bigint, vec_id bigint, score {score_type}"

    def search_tile(tile_rows: pa.Table, tile_queries: pa.Table) -> pa.Table:
        collector = TopKCollector(tile_rows, tile_queries, k)
        if len(tile_rows) and len(tile_queries):
            search_fn(collector)
        return collector.matches()

    top_k = top_matches(empty_frame(rows.sparkSession, schema), k)
    for round_probes in rounds:
        cutoffs = top_k.filter(f"rank = {k}").selectExpr(
            "query_id AS id", "double(score) AS floor"
        )
        probe = inline(round_probes)
        probes = queries.join(cutoffs, "id", "left").select(
            "id", "vector", "floor", probe
        )
        layout = broadcast_if_small(
            save(_plan_tiles(rows, queries.select(probe), tile_size), "layout")
        )
        row_tiles = _group_by_tile(
            rows.join(layout, "cell"), split="part", repeat="block"
        )
        query_tiles = _group_by_tile(
            probes.join(layout, "cell"), split="block", repeat="part"
        )
        matches = row_tiles.cogroup(query_tiles).applyInArrow(search_tile, schema)
        top_k = save(
            top_matches(matches.union(top_k.select(*matches.columns)), k), "best"
        )
    return top_k


def top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` by score, then id. Each task emits only its local top ``k``."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _plan_tiles(rows: DataFrame, probes: DataFrame, tile_size: TileSize) -> DataFrame:
    """Compute the number of row ``parts`` and query ``blocks`` for each probed cell."""
    combined = rows.selectExpr("cell", "true AS is_row").union(
        probes.selectExpr("cell", "false")
    )
    layout = combined.groupBy("cell").agg(
        ceil(count_if("is_row") / tile_size.vectors).alias("parts"),
        ceil(count_if(~col("is_row")) / tile_size.queries).alias("blocks"),
    )
    return layout.filter("parts > 0 AND blocks > 0")


def _group_by_tile(df: DataFrame, split: str, repeat: str):
    """Group rows by tile, hash-partitioning along ``split`` and replicating along ``repeat``."""
    bucket = pmod(xxhash64(lit(split), "id"), col(f"{split}s"))
    replicas = explode(sequence(lit(0).cast("bigint"), col(f"{repeat}s") - 1))
    tiled = (
        df.withColumn(split, bucket)
        .withColumn(repeat, replicas)
        .drop("parts", "blocks")
    )
    return tiled.groupBy("cell", "part", "block")
