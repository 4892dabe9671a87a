"""Score the quality of documents with a factorisation machine.

The features are structural text statistics, hashed words and, optionally, hashed metadata. Feature
interactions capture dependencies: for example, a short text may be less repetitive than a long one.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, expr, lit, pmod, struct

from logweir.llm.batches import (
    HashedWords,
    hash_words,
    list_array,
    counts_to_offsets,
    sliced_udf,
    struct_array,
    text_bytes,
)
from logweir.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from logweir.llm.frames import sample_at_most

# Byte classes whose frequency in a text is measured. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_WORD_STATISTICS = 7
_NUM_STATISTICS = len(_BYTE_CLASSES) + 1 + _NUM_WORD_STATISTICS
_METADATA_BUCKETS = 2**10
_WORD_BUCKETS = 2**15
_WORD_FEATURE_OFFSET = _NUM_STATISTICS + _METADATA_BUCKETS
_NUM_FEATURES = _WORD_FEATURE_OFFSET + _WORD_BUCKETS

# The L2 norm of the word vector, which roughly matches that of the standardised statistics.
_WORD_NORM = 3
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 5


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation of each structural statistic over the training rows."""

    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows) -> "Scaling":
        statistics = rows.values[_statistic_indices(rows)]
        if not len(statistics):
            return cls(np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS))
        return cls(
            statistics.mean(axis=0), np.maximum(statistics.std(axis=0), _MIN_STDDEV)
        )

    def apply(self, rows: SparseRows) -> SparseRows:
        values = rows.values.copy()
        indices = _statistic_indices(rows)
        z_scores = (values[indices] - self.means) / self.spreads
        values[indices] = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
        return rows._replace(values=values)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. ``metadata`` holds SQL expressions used as categorical features."""

    machine: FactorizationMachine
    scaling: Scaling
    metadata: tuple[str, ...]

    def score(self, text: Column | str) -> Column:
        return sliced_udf(self._score, "double")(text, _metadata_buckets(self.metadata))

    def _score(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(
            self.machine.probabilities(
                self.scaling.apply(_extract_features(texts, metadata))
            )
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_training_rows: int = 10_000,
    rank: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the model on the full texts of at most ``max_training_rows`` labelled documents.

    Labels are 1 for good and 0 for bad; other values, null labels and null ids are ignored. A
    duplicated id counts once, with the mean of its labels. Only the sample's labels are broadcast
    and only its features are collected. With no training examples, every score is 0.5.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    ).filter("id IS NOT NULL AND label IN (0, 1)")
    mean_labels = valid_labels.groupBy("id").agg(avg("label").alias("label"))
    sample = sample_at_most(mean_labels, max_training_rows, "id")
    inputs = documents.select(
        col(id_column).alias("id"),
        col(text_column).alias("text"),
        _metadata_buckets(metadata).alias("metadata"),
    )
    featurize = sliced_udf(_feature_lists, "features array<int>, values array<float>")
    examples = (
        inputs.join(broadcast(sample), "id")
        .groupBy("id", "label")
        .agg(F.max(struct("text", "metadata")).alias("row"))
        .select("id", "label", featurize("row.text", "row.metadata").alias("row"))
        .select("id", "label", "row.*")
        .toArrow()
        .sort_by("id")
    )
    rows = SparseRows(
        counts_to_offsets(pc.list_value_length(examples["features"]).to_numpy()),
        *(
            pc.list_flatten(examples[name]).to_numpy()
            for name in ("features", "values")
        ),
    )
    scaling = Scaling.of(rows)
    fm_model = fit_factorization_machine(
        scaling.apply(rows), examples["label"].to_numpy(), _NUM_FEATURES, rank
    )
    return QualityModel(fm_model, scaling, tuple(metadata))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (probability of being good) and ``predicted`` (1 if >= ``threshold``, else 0).

    Every row is scored on its full text, without a shuffle. A null text is scored as an empty
    one, null metadata is a separate category, and identical rows get identical scores.
    """
    scored = documents.withColumn("score", model.score(text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def keep_good_documents(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts to be good, unchanged."""
    return documents.filter(model.score(text_column) >= threshold)


def _metadata_buckets(metadata: Sequence[str]) -> Column:
    hashes = (F.hash(lit(sql), expr(sql).cast("string")) for sql in metadata)
    return array(*(pmod(h, lit(_METADATA_BUCKETS)) for h in hashes)).cast("array<int>")


def _feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    offsets, features, values = _extract_features(texts, metadata)
    return struct_array(
        features=list_array(features, offsets), values=list_array(values, offsets)
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a sparse row per text: statistics, metadata, and hashed words with a fixed L2 norm."""
    words = hash_words(texts)
    buckets = (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    flat_indices, counts = np.unique(
        words.rows * _WORD_BUCKETS + buckets, return_counts=True
    )
    word_rows, buckets = np.divmod(flat_indices, _WORD_BUCKETS)
    term_freqs = counts / words.counts[word_rows]
    statistics = np.hstack(
        (_byte_statistics(texts), _word_statistics(words, word_rows, term_freqs))
    )
    statistic_rows, columns = np.indices(statistics.shape).reshape(2, -1)
    categories = metadata.flatten().to_numpy()
    category_rows = np.repeat(np.arange(len(texts)), len(categories) // len(texts))

    rows = np.concatenate((statistic_rows, category_rows, word_rows))
    features = np.concatenate(
        (columns, _NUM_STATISTICS + categories, _WORD_FEATURE_OFFSET + buckets)
    )
    word_values = _WORD_NORM * np.sqrt(term_freqs)
    values = np.concatenate((statistics.ravel(), np.ones(len(categories)), word_values))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        counts_to_offsets(np.bincount(rows)),
        features[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def _byte_statistics(texts: pa.Array) -> np.ndarray:
    """Return each text's byte class frequencies, square-rooted to spread out small values."""
    data, offsets = text_bytes(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    lengths = np.diff(offsets)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * num_classes, lengths) + byte_to_class[data]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])


def _word_statistics(
    words: HashedWords, rows: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute length and repetition statistics from each text's words and term frequencies."""
    num_texts = len(words.counts)
    lengths = np.maximum(words.counts, 1)

    def repetition_rate(lag: int) -> np.ndarray:
        is_repeat = words.hashes[lag:] == words.hashes[:-lag]
        is_repeat &= words.rows[lag:] == words.rows[:-lag]
        return np.bincount(words.rows[lag:][is_repeat], minlength=num_texts) / lengths

    entropy = np.bincount(rows, -term_freqs * np.log(term_freqs), num_texts)
    return np.column_stack(
        (
            words.counts == 0,
            np.log(lengths),
            np.bincount(rows, minlength=num_texts) / lengths,
            np.sqrt(np.bincount(rows, np.square(term_freqs), num_texts)),
            entropy / np.log1p(lengths),
            repetition_rate(1),
            repetition_rate(2),
        )
    )


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.offsets[:-1, None] + np.arange(_NUM_STATISTICS)
