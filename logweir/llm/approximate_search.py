"""Approximate inner-product search over a k-means tree, calibrated to a target recall.

The tree is fitted on a sample and every vector is assigned to one leaf. A query probes only the
first leaves of its best-bin-first traversal, and is scored exactly within them. Small adjacent
leaves are packed into one cell, so a query is shuffled once per cell rather than once per leaf.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exists,
    from_json,
    get,
    lit,
)

from logweir.llm.batches import counts_to_offsets, sliced_udf
from logweir.llm.frames import materialize, sample_at_most, scratch
from logweir.llm.kmeans_tree import KMeansTree
from logweir.llm.vector_search import (
    TopKCollector,
    TileSize,
    as_matrix,
    search_in_rounds,
    top_matches,
    select_valid_vectors,
)

_PROBE_GROWTH_FACTOR = 1.1
_MIN_SAMPLE_ROWS_PER_LEAF = 8
_FIRST_ROUND_FRACTION = 1 / 16
_SCAN_BATCH_ROWS = 512

_PROBES_TYPE = pa.list_(pa.struct({"cell": pa.int64(), "leaves": pa.list_(pa.int32())}))


class Calibration(NamedTuple):
    """The number of leaves to probe and the resulting recall, measured against brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class Router:
    """Routes queries to tree leaves. ``sizes`` holds the number of indexed vectors per leaf."""

    tree: KMeansTree
    sizes: dict[int, int]

    def routes(self, vectors: pa.Array, num_probes: int, k: int) -> list[list[int]]:
        """Return the first ``num_probes`` non-empty leaves for each query.

        Further leaves are added until they hold more than ``k`` vectors, allowing for a self-match.
        """
        queries = as_matrix(vectors, self.tree.width)
        return [list(self._route(query, num_probes, k)) for query in queries]

    def cells(self, capacity: int) -> list[int]:
        """Pack leaves in order into cells of about ``capacity`` rows; return each node's cell."""
        sizes = [self.sizes.get(node, 0) for node in range(len(self.tree.children))]
        return (counts_to_offsets(sizes)[:-1] // capacity).tolist()

    def _route(self, query: np.ndarray, num_probes: int, k: int) -> Iterator[int]:
        num_candidates = 0
        nonempty_leaves = (
            leaf for leaf in self.tree.best_bins_first(query) if leaf in self.sizes
        )
        for num_visited, leaf in enumerate(nonempty_leaves, start=1):
            yield leaf
            num_candidates += self.sizes[leaf]
            if num_visited >= num_probes and num_candidates > k:
                return


@dataclass(frozen=True)
class TreeIndex:
    """An index whose ``rows`` hold the ``id``, ``vector`` and ``leaf`` of each valid vector."""

    rows: DataFrame
    router: Router
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_sample_rows: int = 65_536,
        branching: int = 32,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "TreeIndex":
        """Fit a tree of about sqrt(n) leaves on up to ``max_sample_rows``; index every row."""
        with scratch(vectors.sparkSession) as save:
            valid_df = save(
                _nonzero_vectors(vectors, id_column, vector_column), "vectors"
            )
            sample = sample_at_most(valid_df, max_sample_rows, "id").toArrow()
            num_leaves = min(
                math.isqrt(valid_df.count()), len(sample) // _MIN_SAMPLE_ROWS_PER_LEAF
            )
            tree = KMeansTree.fit(
                as_matrix(sample["vector"]), max(num_leaves, 1), branching
            )
            assign_leaf_udf = sliced_udf(
                lambda batch: pa.array(tree.leaves_of(as_matrix(batch, tree.width))),
                "bigint",
            )
            indexed_df = materialize(
                valid_df.withColumn("leaf", assign_leaf_udf("vector"))
            )
        leaf_sizes = dict(indexed_df.groupBy("leaf").count().collect())
        return cls(indexed_df, Router(tree, leaf_sizes), id_column, vector_column)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        max_sample_queries: int = 256,
    ) -> Calibration:
        """Increase the probe count until sampled ``queries`` reach ``recall`` against brute force.

        The sample must exceed the target by two standard errors, so that the full query set is
        likely to meet it too.
        """
        valid_queries_df = _nonzero_vectors(queries, self.id_column, self.vector_column)
        sample = sample_at_most(valid_queries_df, max_sample_queries, "id").toArrow()
        num_leaves = len(self.router.sizes)
        routes = self.router.routes(sample["vector"], num_leaves, k)
        routes_by_query = dict(zip(sample["id"].to_pylist(), routes))
        probe_depths = [
            np.array(
                [routes_by_query[query_id].index(leaf) + 1 for leaf in neighbour_leaves]
            )
            for query_id, neighbour_leaves in self._leaves_of_true_neighbours(
                sample, k
            ).collect()
        ]
        num_probes = 1
        while True:
            recalls = np.array(
                [(depths <= num_probes).mean() for depths in probe_depths] or [1.0]
            )
            recall_lower_bound = recalls.mean() - 2 * recalls.std() / math.sqrt(
                len(recalls)
            )
            if recall_lower_bound >= recall or num_probes >= num_leaves:
                return Calibration(num_probes, float(recalls.mean()))
            num_probes = min(math.ceil(num_probes * _PROBE_GROWTH_FACTOR), num_leaves)

    def search(
        self, queries: DataFrame, k: int, num_probes: int, tile: TileSize = TileSize()
    ) -> DataFrame:
        """Return each query's top ``k`` in its first ``num_probes`` leaves, excluding itself."""
        spark, router = queries.sparkSession, self.router
        rows_per_core = (
            sum(router.sizes.values()) // spark.sparkContext.defaultParallelism
        )
        # A cell's last leaf may overflow its capacity; half a tile leaves headroom for that.
        cells = router.cells(capacity=min(tile.vectors // 2, rows_per_core) + 1)
        first_round_probes = math.ceil(num_probes * _FIRST_ROUND_FRACTION)

        def plan_rounds(vectors: pa.Array) -> pa.Array:
            routes = router.routes(vectors, num_probes, k)
            rounds = [
                [
                    _group_leaves_by_cell(r[:first_round_probes], cells),
                    _group_leaves_by_cell(r[first_round_probes:], cells),
                ]
                for r in routes
            ]
            return pa.array(rounds, pa.list_(_PROBES_TYPE))

        plan_udf = sliced_udf(
            plan_rounds, "array<array<struct<cell: bigint, leaves: array<int>>>>"
        )
        cell = get(from_json(lit(json.dumps(cells)), "array<bigint>"), "leaf")
        indexed_df = self.rows.withColumn("cell", cell)
        rounds = [col("waves")[n] for n in (0, 1)]
        with scratch(spark) as save:
            valid_queries_df = _nonzero_vectors(
                queries, self.id_column, self.vector_column
            )
            routed_df = save(
                valid_queries_df.withColumn("waves", plan_udf("vector")), "routes"
            )
            return materialize(
                search_in_rounds(
                    indexed_df, routed_df, rounds, _scan_leaves, k, tile, save
                )
            )

    def _leaves_of_true_neighbours(self, sample: pa.Table, k: int) -> DataFrame:
        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                collector = TopKCollector(pa.table(batch), sample, k)
                _scan_in_batches(
                    collector, np.arange(len(sample)), np.arange(len(batch))
                )
                yield from collector.matches().to_batches()

        candidates_df = self.rows.mapInArrow(
            brute_force_search, "query_id bigint, vec_id bigint, score double"
        )
        ground_truth_df = top_matches(candidates_df, k).selectExpr(
            "query_id", "vec_id AS id"
        )
        neighbours_df = self.rows.join(broadcast(ground_truth_df), "id")
        return neighbours_df.groupBy("query_id").agg(collect_list("leaf"))


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index ``vectors``, calibrate the index to ``recall`` and search it for every query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id``, the exact ``score`` in double precision,
    and the ``sample_recall`` measured during calibration. Ties go to the smaller id. A query gets
    ``k`` rows, or one per candidate if there are fewer. Zero vectors are excluded and other columns
    are ignored. See :mod:`logweir.llm.vector_search` for how malformed rows are handled.
    """
    index = TreeIndex.build(vectors, id_column=id_column, vector_column=vector_column)
    calibration = index.calibrate(queries, k, recall)
    matches_df = index.search(queries, k, calibration.visits)
    return matches_df.withColumn("sample_recall", lit(calibration.recall))


def _nonzero_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select valid, non-zero vectors. Float32 vectors are only upcast later, when scored."""
    if df.select(vector_column).dtypes[0][1] != "array<float>":
        df = df.withColumn(vector_column, col(vector_column).cast("array<double>"))
    nonzero_df = df.filter(exists(vector_column, lambda x: x != 0))
    return select_valid_vectors(nonzero_df, id_column, vector_column)


def _group_leaves_by_cell(
    leaves: list[int], cells: list[int]
) -> list[tuple[int, list[int]]]:
    return [
        (cell, list(group))
        for cell, group in groupby(sorted(leaves), cells.__getitem__)
    ]


def _scan_leaves(board: TopKCollector) -> None:
    """Score the rows of each leaf in a tile against the queries that probe that leaf."""
    probes = board.query_table["leaves"].combine_chunks()
    leaves = probes.flatten().to_numpy()
    query_indices = pc.list_parent_indices(probes).to_numpy()
    row_leaves = board.row_table["leaf"].to_numpy()
    for leaf in np.unique(leaves):
        _scan_in_batches(
            board, query_indices[leaves == leaf], np.flatnonzero(row_leaves == leaf)
        )


def _scan_in_batches(
    board: TopKCollector, queries: np.ndarray, row_indices: np.ndarray
) -> None:
    for start in range(0, len(row_indices), _SCAN_BATCH_ROWS):
        board.scan(queries, row_indices[start : start + _SCAN_BATCH_ROWS])
