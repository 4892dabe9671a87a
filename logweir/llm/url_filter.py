"""Allow or block URLs using explicit rules, falling back to a trained model.

The model is a logistic regression on hashed character n-grams of host and path. Training uses
Spark ML, and inference is one projection of built-in functions, with no shuffle or Python UDF.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from logweir.execution import cached

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PARTS = ("host", "path")


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A bias, and a weight for each hash bucket of host n-grams and of path n-grams.

    Each part's n-gram counts are L1-normalized, so a long path cannot dominate the host features.
    """

    bias: float
    host_weights: Sequence[float] = (0.0,)
    path_weights: Sequence[float] = (0.0,)

    def block_probability(self, host: Column, path: Column) -> Column:
        score = _mean_weight(host, self.host_weights) + _mean_weight(
            path, self.path_weights
        )
        return 1 / (1 + exp(-self.bias - score))


def url_parts(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Without ``://`` both are empty."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def train_url_model(
    labelled: DataFrame,
    num_buckets: int = 2**14,
    reg_param: float = 1e-7,
    max_iterations: int = 30,
) -> UrlModel:
    """Fit the model on every row of a table with the columns ``url`` and ``blocked`` (boolean).

    Rows with a null in either are ignored, and duplicate rows add weight. Unless both classes are
    present, the model predicts the smoothed block rate for every URL, or 0.5 with no examples.
    """
    examples = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL").select(
        col("blocked").cast("double").alias("label"),
        *(_ngram_hashes(part).alias(name) for name, part in url_parts("url").items()),
    )
    for part in _PARTS:
        hashing_tf = HashingTF(
            numFeatures=num_buckets, inputCol=part, outputCol=f"{part}_counts"
        )
        normalizer = Normalizer(
            p=1.0, inputCol=f"{part}_counts", outputCol=f"{part}_shares"
        )
        examples = normalizer.transform(hashing_tf.transform(examples))
    assembler = VectorAssembler(
        inputCols=[f"{p}_shares" for p in _PARTS], outputCol="features"
    )
    with cached(assembler.transform(examples).select("label", "features")) as vectors:
        blocked, allowed = vectors.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not blocked or not allowed:
            return UrlModel(math.log((blocked + 1) / (allowed + 1)))
        lr_model = LogisticRegression(
            regParam=reg_param, maxIter=max_iterations, standardization=False
        ).fit(vectors)
    weights = lr_model.coefficients.toArray().round(6).tolist()
    return UrlModel(lr_model.intercept, weights[:num_buckets], weights[num_buckets:])


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` to every row.

    The longest matching rule applies, and block rules take precedence in a tie. If no rule matches,
    ``rule`` is null and the URL is blocked if its probability is above ``threshold``. A null URL is
    treated as empty. Long URLs are scored in full, in linear time.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {sorted(unknown)}")
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    rule_names = [when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    rule_verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(url_parts(url_column))
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )


def _ngram_hashes(part: Column) -> Column:
    padded = concat(lit("^"), part, lit("$"))
    # A lookahead finds overlapping n-grams in one pass; substring would rescan the text for each.
    ngrams = (
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in NGRAM_LENGTHS
    )
    return transform(concat(*ngrams), lambda ngram: xxhash64(ngram))


def _mean_weight(part: Column, weights: Sequence[float]) -> Column:
    weight_array = from_json(lit(json.dumps(list(weights))), "array<double>")

    def add_weight(acc: Column, ngram_hash: Column) -> Column:
        # For integer terms this matches HashingTF's bucket assignment.
        weight = get(weight_array, pmod(F.hash(ngram_hash), lit(len(weights))))
        return struct(
            (acc.weight + weight).alias("weight"), (acc.grams + 1).alias("grams")
        )

    initial = struct(lit(0.0).alias("weight"), lit(0).alias("grams"))
    return aggregate(
        _ngram_hashes(part),
        initial,
        add_weight,
        lambda acc: acc.weight / greatest(acc.grams, lit(1)),
    )
