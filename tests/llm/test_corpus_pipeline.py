"""End-to-end pipeline tests, and per-stage tests on edge case and empty input."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logweir.llm import plans
from logweir.llm.frames import materialize
from logweir.sources.tables import read_table
from tests.llm.support import DOCUMENT_SCHEMA, brute_force_components, get_physical_plan


def run_stages(spark, documents_df, data_dir):
    """Run the stages in order and return the collected input followed by each stage's output."""
    stage_dfs = [documents_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_stage_outputs_are_correct_and_match_full_run(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    documents_df = read_table(spark, data_dir, "documents")
    _, filtered, deduplicated, mixed, encoded = run_stages(
        spark, documents_df, data_dir
    )

    passed_ids = {row.doc_id for row in filtered}
    labels = read_table(spark, data_dir, "labels").collect()
    confusion_matrix = Counter(
        (label.quality, label.doc_id in passed_ids) for label in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]

    components = brute_force_components(
        {row.doc_id: row.text for row in filtered}, 5, 80
    )
    assert (
        sorted(row.doc_id for row in deduplicated)
        == sorted(set(components.values()))
        != sorted(passed_ids)
    )

    token_counts = Counter()
    for row in mixed:
        token_counts[row.lang] += len(row.text.split())
    shares = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert set(mixed) < set(deduplicated) and shares == pytest.approx(
        plans.LANGUAGE_WEIGHTS, abs=0.04
    )

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{plans.TOKENIZER_FILE}"
    )
    expected = sorted((row.doc_id, tokenizer.encode(row.text).ids) for row in mixed)
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(encoded)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_long_texts_and_column_conflicts(
    spark, data_dirs, name, stage
):
    source_rows = read_table(spark, data_dirs["sf0.001"], "documents").collect()
    long_text = " ".join(row.text for row in source_rows * 3)
    edge_cases = [
        (None,) * 5,
        (900, "", "en", "s", 0),
        (901, long_text, None, None, -1),
        (None, *source_rows[1][1:]),
    ]
    conflicting_columns = (
        "score",
        "kept",
        "rate",
        "posteriors",
        "ids",
        "row",
        "label",
        "id",
    )
    documents_df = spark.createDataFrame(
        [*source_rows, *source_rows[:9], *edge_cases], DOCUMENT_SCHEMA
    ).selectExpr("*", *(f"'x' AS {column}" for column in conflicting_columns))
    result_df = stage(spark, materialize(documents_df), data_dirs["sf0.001"])
    if name == "tokens":
        assert result_df.filter("n_tokens = size(ids)").count() == documents_df.count()
    else:
        assert result_df.dtypes == documents_df.dtypes
        assert set() < set(result_df.collect()) < set(documents_df.collect())


def test_tokenize_encodes_and_decodes_in_one_pass(spark, data_dirs):
    texts = ["Plain words.", "Größe, déjà vu: 😀\n\tend", "word " * 50_000, "", None]
    rows = [(doc_id, text, "en", "s", 0) for doc_id, text in enumerate(texts)]
    result_df = plans.tokenize(
        spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), data_dirs["sf0.001"]
    )
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{plans.TOKENIZER_FILE}"
    )
    token_ids = [tokenizer.encode(text or "").ids for text in texts]
    decoded = tokenizer.decode_batch(token_ids, skip_special_tokens=False)
    digests = [sha256(text.encode()).hexdigest() for text in decoded]
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert [(row.ids, row.decoded_sha256) for row in result_df.collect()] == list(
        zip(token_ids, digests)
    )


def test_empty_corpus_returns_no_rows_at_any_stage(spark, data_dirs):
    empty_df = materialize(spark.createDataFrame([], DOCUMENT_SCHEMA))
    assert run_stages(spark, empty_df, data_dirs["sf0.001"]) == [[]] * 5
