"""Tests for the factorization machine and quality classifier on held-out and synthetic data."""

from itertools import combinations

import numpy as np
import pytest

from logweir.llm import plans
from logweir.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from logweir.llm.quality import keep_good_documents, score_quality, train_quality_model
from logweir.sources.tables import read_table
from tests.llm.support import get_physical_plan, generate_text

DOCUMENT_SCHEMA = "doc_id bigint, text string, kind string"
LABEL_SCHEMA = "doc_id bigint, quality int"
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(3, 9))
    features = np.array([0, 2, 3, 7, 8])
    values = rng.normal(0, 0.5, size=5)
    pairwise_sum = sum(
        factors[:, i] @ factors[:, j] * x * y
        for (i, x), (j, y) in combinations(zip(features, values), 2)
    )
    rows = SparseRows(np.array([0, 5]), features, values)
    expected = 1 / (1 + np.exp(-(0.3 + weights[features] @ values + pairwise_sum)))
    model = FactorizationMachine(0.3, weights, factors)
    assert model.probabilities(rows) == pytest.approx([expected])


def test_factorization_machine_learns_nonlinear_xor():
    bits = np.random.default_rng(0).integers(2, size=(400, 2))
    rows = SparseRows(np.arange(401) * 2, (bits + [0, 2]).ravel(), np.ones(800))
    labels = (bits[:, 0] ^ bits[:, 1]).astype(float)
    assert (
        np.abs(
            fit_factorization_machine(rows, labels, width=4).probabilities(rows)
            - labels
        ).max()
        < 0.1
    )


def test_learns_interaction_between_structure_and_metadata(spark):
    def make_document(n):
        text = generate_text(n, 30 + n % 50)
        return (
            n,
            text.replace(" ", " | ") if n % 2 else text,
            "table" if n % 4 < 2 else "essay",
        )

    # Pipe-delimited text is labeled good in tables and bad in essays; prose is the opposite.
    label_by_id = {n: int(n % 4 in (1, 2)) for n in range(400)}
    documents_df = spark.createDataFrame(
        map(make_document, label_by_id), DOCUMENT_SCHEMA
    ).coalesce(2)
    labels_df = spark.createDataFrame(list(label_by_id.items())[:300], LABEL_SCHEMA)
    model = train_quality_model(
        documents_df, labels_df, ["kind"], max_training_rows=200
    )
    scored_rows = score_quality(documents_df.filter("doc_id >= 300"), model).collect()
    assert (
        np.mean([row.predicted == label_by_id[row.doc_id] for row in scored_rows])
        >= 0.98
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 80) if n % 2 else "buy now!!! " * (20 + n), None)
        for n in range(60)
    ]
    rows += [
        (60, None, None),
        (61, "", "x"),
        (None, generate_text(1, 80), None),
        *rows[:2],
    ]
    rows += [
        (62, generate_text(62, 200_000), None),
        (63, generate_text(63, 200) + " buy now!!!" * 100_000, None),
    ]
    labels = [(n, n % 2) for n in range(61)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (99, 1),
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "'x' AS score", "1 AS label"
    )
    model = train_quality_model(
        documents_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    scored_df = score_quality(documents_df, model)
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert all(
        0 <= score <= 1 for score in scores.values()
    ) and "Exchange" not in get_physical_plan(scored_df)
    assert scores[60] == scores[61] and scores[None] == scores[1]
    assert scores[63] < 0.5 < scores[62]

    filtered_df = keep_good_documents(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [
        n for n, *_ in rows if scores[n] >= 0.5
    ]


def test_score_is_one_half_without_training_data(spark):
    documents_df = spark.createDataFrame([(1, "text", None)], DOCUMENT_SCHEMA)
    model = train_quality_model(
        documents_df.limit(0), spark.createDataFrame([], LABEL_SCHEMA), ["kind"]
    )
    assert score_quality(documents_df, model).select(
        "score", "predicted"
    ).collect() == [(0.5, 1)]
    assert score_quality(documents_df.limit(0), model).isEmpty()


def test_quality_scores_plan_is_accurate_on_holdout_set(spark, data_dirs):
    scored_df = plans.quality_scores(spark, data_dirs["sf0.1"])
    holdout_df = scored_df.join(
        read_table(spark, data_dirs["sf0.1"], "labels"), "doc_id"
    ).filter("held_out")
    hits_df = holdout_df.selectExpr("quality", "int(predicted = quality) AS hit")
    recall_by_class = dict(hits_df.groupBy("quality").avg("hit").collect())
    assert recall_by_class[0] >= 0.9 and recall_by_class[1] >= 0.98


def test_holdout_labels_language_and_source_do_not_leak_into_scores(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["sf0.01"]
    flipped_label_expr = f"IF({HOLDOUT_PREDICATE}, 1 - quality, quality) AS quality"
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = (
        read_table(spark, data_dir, "documents").drop("lang", "source").repartition(3)
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    before_df, after_df = (
        plans.quality_scores(spark, path) for path in (data_dir, str(tmp_path))
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())
    assert before_df.filter(
        f"held_out != ({HOLDOUT_PREDICATE}) OR predicted != int(score >= 0.3)"
    ).isEmpty()
