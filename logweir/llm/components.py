"""Find connected components of integer ids by contracting the graph within each partition.

Duplicate clusters are stars and near-cliques. Running union-find over a partition's edges collapses
them in one pass, whereas contraction by joins alone would need an iteration for each halving.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.shingles import mix64
from logweir.operators.components import Save

LINKS_PER_TASK = 1_000_000


def label_components(links: DataFrame, save: Save, least_tasks: int = 1) -> DataFrame:
    """Label each ``node`` of the materialized edges ``(a, b)`` with the root of its ``component``.

    Each task processes a bounded partition of the edges and assigns its nodes a local root. A node
    with several local roots creates edges between them, and that strictly smaller graph is labelled
    recursively.
    """
    num_partitions = max(math.ceil(links.count() / LINKS_PER_TASK), least_tasks)
    edges_df = links.selectExpr("bigint(a) AS a", "bigint(b) AS b").repartition(
        num_partitions
    )
    local_roots_df = save(
        edges_df.mapInArrow(_find_local_roots, "node bigint, component bigint"), "roots"
    )
    if num_partitions == 1:
        return local_roots_df
    min_roots_df = save(
        local_roots_df.groupBy("node").agg(F.min("component").alias("root")), "moves"
    )
    root_edges_df = (
        local_roots_df.join(min_roots_df, "node")
        .selectExpr("component AS a", "root AS b")
        .filter("a != b")
    )
    root_labels_df = label_components(
        save(root_edges_df.distinct(), "links"), save
    ).toDF("root", "component")
    return min_roots_df.join(root_labels_df, "root", "left").selectExpr(
        "node", "coalesce(component, root) AS component"
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the smallest hash in its partition-local component.

    Choosing roots by hash keeps long chains from persisting across iterations.
    """
    edge_batches = [np.column_stack((batch["a"], batch["b"])) for batch in batches]
    if not edge_batches:
        return
    endpoints = np.concatenate(edge_batches).ravel()
    hashes = mix64(endpoints.view(np.uint64))
    _, first_indices, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = endpoints[first_indices]
    parents = np.arange(len(first_indices))
    while ((a := parents[ranks[::2]]) != (b := parents[ranks[1::2]])).any():
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})
