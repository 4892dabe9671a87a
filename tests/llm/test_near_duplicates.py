"""Tests for near-duplicate detection against an all-pairs baseline on synthetic texts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logweir.llm import components, frames, near_duplicates, plans
from logweir.llm.frames import scratch
from logweir.llm.lsh_forest import ForestConfig, find_colliding_entries
from logweir.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from logweir.llm.shingles import Similarity, shingle_sets
from tests.llm.support import (
    assert_matches_sql,
    brute_force_components,
    shingle_set,
    generate_words,
)

SCHEMA = "doc_id bigint, text string"


def apply_random_edits(original, seed, num_edits):
    edited = list(original)
    for index, word in zip(
        random.Random(seed).sample(range(len(edited)), num_edits),
        generate_words(seed, num_edits),
    ):
        edited[index] = word
    return edited


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of candidate pairs in each round of exact comparisons."""
    counts = []
    original_confirm = near_duplicates._confirm

    def counting_confirm(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", counting_confirm)
    return counts


@given(
    st.lists(st.none() | st.text("aAbéÉ \n\x0b\x1c\xa0", max_size=20)),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(pa.array([None, *texts], pa.string())[1:], width)
    hashed = [set(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    unhashed = [shingle_set(text, width) for text in texts]
    overlaps, expected = (
        [len(x & y) for x in sets for y in sets] for sets in (hashed, unhashed)
    )
    assert overlaps == expected
    assert offsets[-1] == sum(map(len, unhashed))


@pytest.mark.parametrize(
    "forest", [ForestConfig(), ForestConfig(region_size=3, neighbours=0)]
)
def test_components_match_brute_force_near_threshold(spark, monkeypatch, forest):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", forest.neighbours * 1000)
    variants = [
        apply_random_edits(generate_words(n % 12, 100), f"family {n}", 1 + n % 5)
        for n in range(240)
    ]
    dense_cluster = [
        apply_random_edits(generate_words("crowd", 100), f"crowd {n}", 1 + n % 3)
        for n in range(150)
    ]
    chain = [
        generate_words("chain", 500)[start : start + 100] for start in range(0, 400, 7)
    ]
    boilerplate = [
        generate_words("passage", 80) + generate_words(f"own {n}", 3 + n % 20)
        for n in range(80)
    ]
    corpus = [*variants, *dense_cluster, *chain, *boilerplate, *variants[:30]]
    random.Random(0).shuffle(corpus)
    texts = {n - 100: " ".join(text) for n, text in enumerate(corpus)}

    documents_df = frame(spark, texts.items())
    rows = near_duplicate_components(
        documents_df, Similarity(3, 0.85), forest
    ).collect()
    expected = brute_force_components(texts, 3, 85)
    assert sorted(rows) == [
        (n, len(shingle_set(texts[n], 3)), expected[n], expected[n] == n)
        for n in sorted(texts)
    ]
    assert 100 < len(set(expected.values())) < 400


def test_dense_cluster_with_duplicates_needs_few_comparisons_per_document(
    spark, comparisons
):
    original = generate_words("original", 200)
    corpus = [
        original,
        *(apply_random_edits(original, n, 1 + n % 7) for n in range(2000)),
        *[original] * 1000,
    ]
    texts = {n: " ".join(text) for n, text in enumerate(corpus)}
    rows = near_duplicate_components(frame(spark, texts.items())).collect()
    base_shingles = shingle_set(texts[0], 5)
    shingles_by_id = {n: shingle_set(text, 5) for n, text in texts.items()}
    similar_ids = {
        n
        for n, s in shingles_by_id.items()
        if 5 * len(s & base_shingles) >= 4 * len(s | base_shingles)
    }
    assert {row.doc_id for row in rows if row.component_id == 0} == similar_ids
    assert len(similar_ids) < 2700 and sum(comparisons) < 5 * 2000


def test_dense_cluster_without_original_yields_few_candidate_pairs(spark, comparisons):
    texts = {
        n: " ".join(apply_random_edits(generate_words("original", 300), n, 6))
        for n in range(1200)
    }
    rows = near_duplicate_components(
        frame(spark, texts.items()), Similarity(3, 0.85)
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == brute_force_components(
        texts, 3, 85
    )
    assert sum(comparisons) < 10 * len(texts)


def test_lsh_forest_finds_nearest_neighbour_in_dense_region(spark):
    variants = [
        apply_random_edits(generate_words("shared", 300), n, 8) for n in range(100)
    ]
    corpus = [
        text
        for n, v in enumerate(variants)
        for text in (v, apply_random_edits(v, f"twin {n}", 1))
    ]
    documents_df = frame(spark, enumerate(map(" ".join, corpus)))
    forest = ForestConfig(region_size=8, neighbours=1)
    sketches_df = documents_df.select(
        "doc_id", forest.sketch("text", Similarity()).alias("sketch")
    )
    with scratch(spark) as save:
        entries_df = save(
            find_colliding_entries(sketches_df.select("doc_id", "sketch.*"), save),
            "entries",
        )
        candidate_pairs = forest.nearest_neighbours(entries_df, save).collect()
        assert not entries_df.filter(forest.is_crowded()).isEmpty()
    assert sorted(candidate_pairs) == [(n, n ^ 1) for n in range(200)]


EDGE_CASE_DOCUMENTS = [
    *[(1, None), (2, None), (3, ""), (4, " \n")],
    *[(5, "Two words"), (6, "two\tWORDS "), (7, "two"), (8, "É"), (9, "é")],
    *[(10, "a b c d e f g h"), (11, "a b c d e f g h i"), (12, "a b c d e f g x")],
    *[(13, "same row"), (13, "same row"), (None, "same row"), (None, "same row")],
    *[(14, "one text"), (15, "one text"), (15, "another text"), (16, "another text")],
]


def test_handles_edge_case_rows_threshold_boundary_and_long_texts(spark):
    long_doc = generate_words("long", 100_000)
    texts = [
        long_doc,
        apply_random_edits(long_doc, 1, 500),
        long_doc[:50_000] + generate_words("other end", 50_000),
    ]
    documents_df = frame(
        spark, [*EDGE_CASE_DOCUMENTS, *enumerate(map(" ".join, texts), start=20)]
    )
    rows = near_duplicate_components(documents_df).collect()
    duplicate_to_component = {
        row.doc_id: row.component_id for row in rows if not row.kept
    }
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 3
    assert duplicate_to_component == {6: 5, 11: 10, 15: 14, 16: 14, 21: 20}
    assert [row for row in rows if row.doc_id is None] == [(None, 1, None, True)] * 2


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    documents_df = frame(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "1 AS kept", "2 AS row", "3 AS `a.b`"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    expected = [
        row
        for row in dict.fromkeys(EDGE_CASE_DOCUMENTS)
        if row[0] not in (6, 11, 15, 16)
    ] + [EDGE_CASE_DOCUMENTS[14]]
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        ((*row, 1, 2, 3) for row in expected), key=str
    )


def test_chain_and_star_graphs_converge_in_few_iterations_with_small_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 600)
    chain_df = spark.range(2000).selectExpr("id - 1000 AS a", "id - 999 AS b")
    star_df = spark.range(1, 3000).selectExpr("20000 + id AS a", "20000L AS b")
    saved_names = []

    def save(df, name):
        saved_names.append(name)
        return frames.materialize(df)

    groups = components.label_components(chain_df.union(star_df), save).groupBy(
        "component"
    )
    component_stats = (
        groups.agg(F.min("node"), F.max("node"), count("*")).drop("component").collect()
    )
    assert sorted(component_stats) == [(-1000, 1000, 2001), (20000, 22999, 3000)]
    assert 2 < saved_names.count("roots") < 8


def test_lsh_forest_tree_count_meets_target_miss_rate():
    num_trees = ForestConfig().trees(Similarity(5, 0.8))
    assert (1 - 0.8**6) ** num_trees <= 1e-6 < (1 - 0.8**6) ** (num_trees - 1)
    assert ForestConfig().trees(Similarity(5, 1.0)) == 1


def test_duplicate_groups_plan_matches_sql(spark, data_dirs):
    groups_df = plans.duplicate_groups(spark, data_dirs["sf0.01"])
    assert_matches_sql(groups_df, "duplicate_groups", data_dirs["sf0.01"])
