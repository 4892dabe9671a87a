"""Cluster near-duplicate documents with MinHash and an LSH forest.

1. Documents with identical shingle sets are linked to the one with the smallest id. Only that
   representative takes part in the later steps.
2. Each document is compared with its longest-common-prefix neighbours in the forest and, in dense
   regions, with the hubs of its buckets. This yields a few candidate pairs per document.
3. Documents that share a root and are still not connected are compared as well; in dense regions,
   exact prefix filtering selects the pairs. Limiting neighbours in step 2 thus costs no recall.

Every edge is verified on the two full shingle sets. A similar pair is missed only if it shares no
root in any tree, which happens with probability at most ``ForestConfig.miss_rate``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    first,
    lit,
    max_by,
    size,
    struct,
    xxhash64,
)

from logweir.llm.components import label_components
from logweir.llm.frames import broadcast_if_small, materialize, scratch
from logweir.llm.lsh_forest import ForestConfig, find_colliding_entries
from logweir.llm.postings import (
    hub_pairs,
    rare_shingle_postings,
    root_postings,
    unconnected_pairs,
)
from logweir.llm.shingles import Similarity
from logweir.operators.components import Save
from logweir.operators.lookup import skew_aware_join


def near_duplicate_components(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    forest: ForestConfig = ForestConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A component is identified by its smallest integer id, and that document is kept. A text that is
    null or has no words matches nothing. Rows that share an id are treated as one document, which
    matches if any of their texts does. A row with a null id is kept and has no component. Other
    columns are ignored.
    """
    texts = documents.select(
        col(id_column).alias("doc_id"), col(text_column).alias("text")
    )
    with scratch(documents.sparkSession) as save:
        sketched = texts.select(
            "doc_id", forest.sketch("text", similarity).alias("sketch")
        )
        sketches = save(sketched.select("doc_id", "sketch.*"), "sketches")
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND size > 0")
        members = save(
            _find_components(texts, valid_sketches, similarity, forest, save), "members"
        )
        min_ids = members.groupBy("component").agg(F.min("node").alias("least"))
        labelled = skew_aware_join(members, min_ids, "component").selectExpr(
            "node AS doc_id", "least"
        )
        return materialize(
            sketches.join(labelled, "doc_id", "left").selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(least, doc_id) AS component_id",
                "coalesce(least = doc_id, true) AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    forest: ForestConfig = ForestConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_components` marks as kept, unchanged.

    Rows that share a kept id are deduplicated to one with the lexicographically greatest text.
    """
    components = near_duplicate_components(
        documents, similarity, forest, id_column, text_column
    )
    id_counts = (
        components.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    )
    affected_ids = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(ids), documents[id_column] == ids.doc_id, how
        )

    unaffected = filter_by_ids(affected_ids, "anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected
    row = max_by(struct(documents["*"]), coalesce(text_column, lit(""))).alias("row")
    return unaffected.union(
        filter_by_ids(duplicate_ids, "semi").groupBy(id_column).agg(row).select("row.*")
    )


def _find_components(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
    forest: ForestConfig,
    save: Save,
) -> DataFrame:
    """Return a ``component`` label for each ``node`` (document id) with at least one edge."""
    canonical = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        *(first(name).alias(name) for name in ("size", "labels")),
    )
    exact_matches = skew_aware_join(
        sketches, canonical.selectExpr("fingerprint", "doc_id AS b"), "fingerprint"
    )
    exact_matches = exact_matches.selectExpr("doc_id AS a", "b").filter("a != b")

    entries = save(find_colliding_entries(canonical, save), "entries")
    sets = save(
        _candidate_shingle_sets(texts, entries, similarity, forest, save), "sets"
    )
    dense_postings = save(
        rare_shingle_postings(sets.filter("crowded"), similarity), "crowds"
    )
    candidates = _distinct_pairs(
        forest.nearest_neighbours(entries, save).union(hub_pairs(dense_postings))
    )
    candidates = save(candidates, "proposed")
    edges = save(_confirm(candidates, sets, similarity).union(exact_matches), "links")
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    components = save(
        label_components(edges, save, least_tasks=parallelism), "components"
    )

    postings = root_postings(entries.filter(~forest.is_crowded()), similarity).union(
        dense_postings
    )
    remaining_pairs = _distinct_pairs(
        unconnected_pairs(postings, components, sets, similarity, save)
    )
    new_edges = save(
        _confirm(save(remaining_pairs, "rest"), sets, similarity), "bridges"
    )
    return _merge(components, new_edges, save)


def _candidate_shingle_sets(
    texts: DataFrame,
    entries: DataFrame,
    similarity: Similarity,
    forest: ForestConfig,
    save: Save,
) -> DataFrame:
    """Return the full shingle sets of the documents that have an LSH collision.

    ``crowded`` flags documents with an entry in a dense region. ``version`` distinguishes the sets
    of rows that share an id.
    """
    candidate_ids = entries.groupBy("doc_id").agg(
        bool_or(forest.is_crowded()).alias("crowded")
    )
    candidate_texts = texts.join(
        broadcast_if_small(save(candidate_ids, "wanted")), "doc_id"
    ).distinct()
    sets = candidate_texts.select(
        "doc_id", "crowded", similarity.whole_set("text").alias("whole")
    )
    return sets.select("doc_id", "crowded", "whole.*").withColumns(
        {"size": size("shingles").cast("bigint"), "version": xxhash64("shingles")}
    )


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _confirm(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    pairs = broadcast_if_small(pairs)
    for side in "ab":
        pairs = pairs.join(
            sets.selectExpr(f"doc_id AS {side}", f"shingles AS of_{side}"), side
        )
    overlap = size(array_intersect("of_a", "of_b"))
    is_similar = size("of_b") <= similarity.largest_partner(size("of_a"), overlap)
    return pairs.filter(is_similar).select("a", "b")


def _merge(components: DataFrame, new_edges: DataFrame, save: Save) -> DataFrame:
    """Return the connected components after adding ``new_edges``."""
    endpoints = new_edges.selectExpr("explode(array(a, b)) AS node").distinct()
    members = components.union(
        endpoints.join(components, "node", "anti").select("node", "node")
    )
    for side in "ab":
        new_edges = new_edges.join(components.toDF(side, f"of_{side}"), side, "left")
    component_edges = new_edges.selectExpr(
        "coalesce(of_a, a) AS a", "coalesce(of_b, b) AS b"
    )
    merged = label_components(save(component_edges, "between"), save).toDF(
        "component", "merged"
    )
    return members.join(merged, "component", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
