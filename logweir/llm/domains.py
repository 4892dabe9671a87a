"""A naive Bayes classifier that estimates the probability of a text belonging to each domain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from logweir.llm.batches import (
    HashedWords,
    hash_words,
    list_array,
    matrix_to_list_array,
    counts_to_offsets,
    sliced_udf,
    struct_array,
)

BUCKETS = 2**15

# Words are not independent, so cap a text's effective word count to avoid overconfident posteriors.
_EVIDENCE_WORDS = 8
_SMOOTHING = 0.05


@dataclass(frozen=True)
class DomainClassifier:
    """Per-domain log-likelihoods of hashed words, with a uniform prior over domains."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray

    def membership(self, text: Column | str) -> Column:
        """Return a struct of the text's ``n_words`` and ``posteriors``, ordered as in ``domains``.

        Null or empty text gets a uniform posterior.
        """
        return sliced_udf(self._classify, "n_words bigint, posteriors array<double>")(
            text
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        buckets = _word_buckets(words)
        logits = np.zeros((len(texts), len(self.domains)))
        for domain_index, log_probs in enumerate(self.log_likelihoods):
            logits[:, domain_index] = np.bincount(
                words.rows, log_probs[buckets], len(texts)
            )
        logits *= (_EVIDENCE_WORDS / np.maximum(words.counts, _EVIDENCE_WORDS))[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        posteriors = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        return struct_array(
            n_words=words.counts, posteriors=matrix_to_list_array(posteriors)
        )


def train_domain_classifier(
    labelled_df: DataFrame,
    domains: Sequence[str],
    domain_column: str = "domain",
    text_column: str = "text",
) -> DomainClassifier:
    """Train a classifier on hashed word counts from the rows labelled with one of ``domains``.

    Null and unlisted labels are ignored, and domains with no words are excluded from the model.
    Counting is distributed; only one count per domain and bucket is collected to the driver.
    """
    buckets = sliced_udf(_bucket_lists, "array<int>")(text_column)
    bucket_counts = (
        labelled_df.filter(col(domain_column).isin(list(domains)))
        .select(col(domain_column).alias("domain"), explode(buckets).alias("bucket"))
        .groupBy("domain", "bucket")
        .count()
        .toArrow()
    )
    labels = bucket_counts["domain"].to_numpy()
    seen_domains = tuple(domain for domain in domains if (labels == domain).any())
    frequencies = np.zeros((len(seen_domains), BUCKETS))
    for row, domain in zip(frequencies, seen_domains):
        domain_counts = bucket_counts.filter(labels == domain)
        row[domain_counts["bucket"].to_numpy()] = domain_counts["count"].to_numpy()
        row /= row.sum()
    return DomainClassifier(
        seen_domains, np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / BUCKETS)
    )


def _word_buckets(words: HashedWords) -> np.ndarray:
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int32)


def _bucket_lists(texts: pa.Array) -> pa.Array:
    words = hash_words(texts)
    return list_array(_word_buckets(words), counts_to_offsets(words.counts))
