"""Plans that apply the operators to full tables with production parameters.

Each plan is a function of ``(spark, data_dir)``. The stages at the end also take the input
documents, so that they can be chained in a pipeline.
"""

import os
from collections.abc import Callable
from functools import wraps
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from logweir.llm.approximate_search import approximate_top_k
from logweir.llm.bpe import Vocabulary, decode_ids, encode_and_decode, encode_texts
from logweir.llm.chat import format_chats
from logweir.llm.domains import train_domain_classifier
from logweir.llm.exact_search import exact_top_k, quantize
from logweir.llm.frames import sample_approx
from logweir.llm.html_extraction import extract_main_text
from logweir.llm.mixing import Mixture, sample_mixture, fit_mixture, with_sampling_rates
from logweir.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from logweir.llm.quality import (
    QualityModel,
    keep_good_documents,
    score_quality,
    train_quality_model,
)
from logweir.llm.shingles import Similarity
from logweir.sources.tables import read_table

NEIGHBOURS = 20
QUERY_FILTER = "vec_id % 20 = 0"
QUANTIZATION_SCALE = 64

QUALITY_THRESHOLD = 0.3
QUALITY_FOLDS = 5
LENGTH_BUCKET = "floor(log2(greatest(coalesce(n_chars, length(text)), 1)))"

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}
LANGUAGE_EXAMPLES = 10_000

TOKENIZER_FILE = "word_bpe_49k.json"

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_small_arrow_batches(
    job: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Limit the session's Arrow batches to 4 MB, unless a size is already configured.

    Both the JVM and Python hold each batch off-heap, and the default size is far larger.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
            spark.conf.set(_BATCH_SIZE_SETTING, "4m")
        return job(spark, *args, **kwargs)

    return wrapper


@_with_small_arrow_batches
def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target token proportion."""
    documents = read_table(spark, data_dir, "documents")
    return with_sampling_rates(documents, _fit_language_mixture(documents)).select(
        "doc_id", "source", "domain", "posteriors", "n_tokens", "rate", "copies"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top-k neighbours of every twentieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", quantize("embedding", QUANTIZATION_SCALE)
    )
    return exact_top_k(vectors, vectors.filter(QUERY_FILTER), NEIGHBOURS)


@_with_small_arrow_batches
def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping those that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate neighbours of every twentieth embedding with a calibrated k-means tree."""
    vectors = read_table(spark, data_dir, "embeddings")
    return approximate_top_k(vectors, vectors.filter(QUERY_FILTER), NEIGHBOURS)


@_with_small_arrow_batches
def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = _vocabulary(tokenizer_dir)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


@_with_small_arrow_batches
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` fold."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(
        documents, _fit_quality_model(spark, data_dir), QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


@_with_small_arrow_batches
def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_components(documents, Similarity(width=3, threshold=0.85))


@_with_small_arrow_batches
def filter_by_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones in ``data_dir``."""
    return keep_good_documents(
        documents, _fit_quality_model(spark, data_dir), QUALITY_THRESHOLD
    )


@_with_small_arrow_batches
def deduplicate(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per cluster, at 80% Jaccard similarity of five-word shingles."""
    return drop_near_duplicates(documents, Similarity(width=5, threshold=0.8))


@_with_small_arrow_batches
def mix_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Resample documents so that each language gets its target token proportion."""
    return sample_mixture(documents, _fit_language_mixture(documents))


@_with_small_arrow_batches
def tokenize(
    spark: SparkSession,
    documents: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token ids and a SHA-256 digest of the decoded text."""
    return encode_and_decode(documents, _vocabulary(tokenizer_dir)).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def equivalent_sql(plan: str) -> str:
    """Return the equivalent DuckDB query over table views, for a plan expressible in SQL."""
    return (files("logweir.llm") / "sql" / f"{plan}.sql").read_text()


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % QUALITY_FOLDS).eqNullSafe(0)


def _fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(
        read_table(spark, data_dir, "documents"), labels, [LENGTH_BUCKET]
    )


def _fit_language_mixture(documents: DataFrame) -> Mixture:
    labelled = sample_approx(documents, LANGUAGE_EXAMPLES, "doc_id")
    classifier = train_domain_classifier(
        labelled, list(LANGUAGE_WEIGHTS), domain_column="lang"
    )
    return fit_mixture(documents, classifier, LANGUAGE_WEIGHTS)


def _vocabulary(tokenizer_dir: str | None) -> Vocabulary:
    return Vocabulary.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
