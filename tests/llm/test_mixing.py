"""Tests for soft-membership data mixing on synthetic domains with distinct vocabularies."""

import random
from collections import Counter

import numpy as np
import pytest

from logweir.llm import plans
from logweir.llm.domains import train_domain_classifier
from logweir.llm.mixing import sample_mixture, fit_mixture, with_sampling_rates
from tests.llm.support import DOCUMENT_SCHEMA, get_physical_plan, generate_words

SCHEMA = "doc_id bigint, text string, domain string"
VOCABULARIES = {domain: generate_words(domain, 40) for domain in ("web", "code", "law")}
WEIGHTS = {"web": 2, "code": 1, "law": 1}


def text(seed, **word_counts):
    rng = random.Random(seed)
    return " ".join(
        w for d, n in word_counts.items() for w in rng.choices(VOCABULARIES[d], k=n)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    domains = ["web"] * 700 + ["code"] * 150 + ["law"] * 80
    single_domain = [
        (n, text(n, **{domain: 10 + n % 40}), domain)
        for n, domain in enumerate(domains)
    ]
    mixed_domain = [(1000 + n, text(n, web=10, law=10), None) for n in range(70)]
    edge_cases = [
        (None, text(0, code=5), None),
        (2000, None, "web"),
        (2001, " ", "law"),
        single_domain[0],
    ]
    return (
        spark.createDataFrame([*single_domain, *mixed_domain, *edge_cases], SCHEMA)
        .coalesce(3)
        .cache()
    )


@pytest.fixture(scope="module")
def classifier(corpus):
    return train_domain_classifier(
        corpus.filter("doc_id % 2 = 0"), [*WEIGHTS, "unseen"]
    )


def expected_tokens(rows):
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def test_expected_tokens_match_targets_with_soft_membership(corpus, classifier):
    mixture = fit_mixture(corpus, classifier, WEIGHTS | {"unseen": 5})
    rates_df = with_sampling_rates(corpus.withColumnRenamed("domain", "truth"), mixture)
    rows = rates_df.collect()
    total_tokens = sum(len((row.text or "").split()) for row in rows)
    assert expected_tokens(rows) == pytest.approx(
        total_tokens * np.array([0.5, 0.25, 0.25]), rel=1e-3
    )
    assert expected_tokens(rows) == pytest.approx(mixture.expected)
    assert all(row.domain == row.truth for row in rows if row.truth and row.n_tokens)
    mixed_domain = [row for row in rows if row.n_tokens == 20 and not row.truth]
    assert len(mixed_domain) == 70 and all(
        0.02 < row.posteriors[2] < 0.98 for row in mixed_domain
    )
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        total_tokens, rel=0.06
    )
    blank_predictions = [
        (row.posteriors, row.domain) for row in rows if not row.n_tokens
    ]
    assert blank_predictions == [(pytest.approx([1 / 3] * 3), "web")] * 2
    assert "Exchange" not in get_physical_plan(rates_df)


def test_sampling_rates_match_reference_projected_descent(corpus, classifier):
    weights, max_rate = {"code": 1, "law": 1}, 3.0
    mixture = fit_mixture(corpus, classifier, weights, epochs=0.8, max_rate=max_rate)
    rows = with_sampling_rates(corpus, mixture).collect()
    posteriors = np.array([row.posteriors for row in rows])
    domain_tokens = posteriors * np.array([[row.n_tokens] for row in rows])
    targets = 0.8 * domain_tokens.sum() * np.array([0, 0.5, 0.5])
    scales = np.maximum(domain_tokens.sum(axis=0), targets / max_rate)
    rates = np.full(len(rows), 0.8)
    for _ in mixture.steps:
        rates = np.clip(
            rates - posteriors @ ((rates @ domain_tokens - targets) / scales),
            0,
            max_rate,
        )
    assert [row.rate for row in rows] == pytest.approx(rates, abs=1e-9)
    assert rates.min() == 0 and rates.max() == max_rate
    assert mixture.expected[1] == pytest.approx(targets[1], rel=1e-3)
    assert mixture.expected[2] < targets[2]


def test_sampling_replicates_full_rows_despite_column_collisions(corpus, classifier):
    mixture = fit_mixture(corpus, classifier, WEIGHTS)
    input_df = corpus.selectExpr(
        "*", "1 AS row", "2 AS posteriors", "3 AS rate", "4 AS `a.b`"
    )
    expected_copies = Counter()
    for row in with_sampling_rates(input_df, mixture).collect():
        expected_copies[row.doc_id] += row.copies
    sampled_df = sample_mixture(input_df.repartition(5), mixture)
    assert sampled_df.dtypes == input_df.dtypes
    assert Counter(row.doc_id for row in sampled_df.collect()) == +expected_copies
    assert (
        sampled_df.exceptAll(input_df)
        .join(input_df, "text", "anti")
        .filter("text != ''")
        .isEmpty()
    )


def test_long_text_is_counted_and_classified_without_truncation(spark, classifier):
    documents_df = spark.createDataFrame(
        [(1, text(1, web=50_000, law=250_000), None)], SCHEMA
    )
    (row,) = with_sampling_rates(
        documents_df, fit_mixture(documents_df, classifier, {"law": 1})
    ).collect()
    assert (row.n_tokens, row.domain, row.copies) == (300_000, "law", 1)


def test_skips_reweighting_without_documents_or_labels(corpus, classifier):
    empty_df = corpus.limit(0)
    assert sample_mixture(
        empty_df, fit_mixture(empty_df, classifier, WEIGHTS)
    ).isEmpty()
    unlabeled_mixture = fit_mixture(
        corpus, train_domain_classifier(empty_df, list(WEIGHTS)), WEIGHTS
    )
    assert set(
        with_sampling_rates(corpus, unlabeled_mixture)
        .select("domain", "copies")
        .collect()
    ) == {(None, 1)}
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(corpus, classifier, {"web": -1})


def test_mixture_rates_plan_matches_language_weights(spark, data_dirs):
    rows = plans.mixture_rates(spark, data_dirs["sf0.01"]).collect()
    shares = expected_tokens(rows) / sum(row.n_tokens for row in rows)
    assert len(rows) == 1000
    assert shares == pytest.approx(list(plans.LANGUAGE_WEIGHTS.values()), abs=1e-3)


@pytest.mark.parametrize("rare", [30, 1])
def test_upsamples_rare_languages_to_target_weights(spark, tmp_path, rare):
    langs = ["en"] * (1000 - 3 * rare) + ["de", "fr", "es"] * rare
    rows = [
        (n, " ".join(generate_words(lang, 20)), lang, "s", 0)
        for n, lang in enumerate(langs)
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    shares = (
        expected_tokens(plans.mixture_rates(spark, str(tmp_path)).collect()) / 20_000
    )
    assert shares == pytest.approx(list(plans.LANGUAGE_WEIGHTS.values()), abs=1e-3)
    sampled_counts = (
        plans.mix_languages(spark, documents_df, str(tmp_path))
        .groupBy("lang")
        .count()
        .collect()
    )
    shares = {lang: count / 1000 for lang, count in sampled_counts}
    assert shares == pytest.approx(plans.LANGUAGE_WEIGHTS, abs=0.04)


def test_logs_missed_targets(corpus, classifier, caplog):
    fit_mixture(corpus, classifier, WEIGHTS)
    assert "misses its targets" not in caplog.text
    fit_mixture(corpus, classifier, WEIGHTS, max_rate=1.0)
    assert "misses its targets" in caplog.text
