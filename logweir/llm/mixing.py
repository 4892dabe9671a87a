"""Resample documents to match target token proportions per domain, using soft domain membership.

A classifier gives document i a posterior p[i, k] for each domain k. Sampled at rate r[i], its t[i]
tokens add r[i] t[i] p[i, k] to the expected total of that domain. The rates are fitted by projected
gradient descent on the squared distance between those totals and the targets. Tokens here are
whitespace-delimited words.
"""

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    col,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    struct,
)

from logweir.llm.domains import DomainClassifier
from logweir.llm.frames import scratch, uniform_hash

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Per-document sampling rates, stored as a sequence of gradient descent steps.

    A document's gradient is the dot product of its posteriors and one coefficient per domain.
    Replaying these ``steps``, clipping to [0, max_rate] after each, gives the document's rate, so
    no iteration has to write a table of rates. ``expected`` holds the expected token count per
    domain, for comparison with ``targets``.
    """

    classifier: DomainClassifier
    first_rate: float
    max_rate: float
    steps: tuple[list[float], ...] = ()
    targets: tuple[float, ...] = ()
    expected: tuple[float, ...] = ()

    def rate(self, posteriors: Column) -> Column:
        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = sum(
                (posteriors[k] * step[k] for k in range(len(self.targets))), rate
            )
            return greatest(lit(0.0), least(lit(self.max_rate), updated_rate))

        steps = from_json(lit(json.dumps(self.steps)), "array<array<double>>")
        return aggregate(steps, lit(self.first_rate), apply_step)


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
    text_column: str = "text",
) -> Mixture:
    """Fit sampling rates that split the token budget across domains according to ``weights``.

    The budget is ``epochs`` times the corpus's token count. Texts are classified once, and each
    iteration is one aggregation over their posteriors. Fitting stops when the largest error or the
    largest change in the domain totals is at most ``tolerance`` times the budget. Rates are
    unbounded unless ``max_rate`` is set, so a rare domain is oversampled as much as its target
    requires. Infeasible targets get a least-squares fit, and missing the targets logs a warning
    with each domain's totals.

    Classifier domains without a weight get a target of zero. Weights of unknown domains are
    redistributed to the others. With no tokens or no weighted domain, all rates are equal.
    """
    if min(weights.values(), default=0) < 0 or not 0 < epochs <= max_rate:
        raise ValueError(
            "weights must not be negative, and epochs must lie in (0, max_rate]"
        )
    mixture = Mixture(classifier, float(epochs), float(max_rate))
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains]
    )
    if not domain_weights.any():
        return mixture
    with scratch(documents.sparkSession) as save:
        classified = documents.select(
            classifier.membership(text_column).alias("membership")
        )
        memberships = save(classified.select("membership.*"), "memberships")
        expected = _expected_tokens(memberships, mixture)
        if not (budget := expected.sum()):
            return mixture
        targets = budget * domain_weights / domain_weights.sum()
        # Dividing each squared error by at least the domain's token count keeps step size 1 stable.
        scales = np.maximum(np.maximum(expected / epochs, targets / max_rate), 1)
        mixture = replace(mixture, targets=tuple(targets.tolist()))
        for _ in range(max_iterations):
            if np.abs(targets - expected).max() <= tolerance * budget:
                break
            step = ((targets - expected) / scales).tolist()
            mixture = replace(mixture, steps=(*mixture.steps, step))
            previous, expected = expected, _expected_tokens(memberships, mixture)
            if np.abs(expected - previous).max() <= tolerance * budget:
                break
    if np.abs(targets - expected).max() > tolerance * budget:
        totals = map(
            "{} {:.0f} of {:.0f}".format, classifier.domains, expected, targets
        )
        _log.warning("the mixture misses its targets, in tokens: %s", ", ".join(totals))
    return replace(mixture, expected=tuple(expected.tolist()))


def with_sampling_rates(
    documents: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, the most likely ``domain``, ``rate`` and ``copies``.

    ``copies`` is the rate stochastically rounded using a hash of id and text, so its expected value
    is the rate. Ids may be null or duplicated; duplicate rows each count and get the same number of
    copies. A null or empty text has no tokens. Ties resolve to the first domain. Needs no shuffle.
    """
    membership = mixture.classifier.membership(text_column)
    domains = lit(list(mixture.classifier.domains)).cast("array<string>")
    argmax = array_position("posteriors", array_max("posteriors")).cast("int") - 1
    return (
        documents.withColumns(
            {"n_tokens": membership.n_words, "posteriors": membership.posteriors}
        )
        .withColumns(
            {"domain": get(domains, argmax), "rate": mixture.rate(col("posteriors"))}
        )
        .withColumn("copies", _copy_count(col("rate"), seed, id_column, text_column))
    )


def sample_mixture(
    documents: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row unchanged, ``copies`` times, as computed by :func:`with_sampling_rates`."""
    posteriors = mixture.classifier.membership(text_column).posteriors
    classified = documents.select(
        struct("*").alias("row"), posteriors.alias("posteriors")
    )
    row = col("row")
    rate = mixture.rate(col("posteriors"))
    copies = _copy_count(rate, seed, row[id_column], row[text_column])
    # Explode placeholders: an array of rows would hold all copies of a rare text in memory at once.
    return classified.select(row, explode(array_repeat(lit(True), copies))).select(
        "row.*"
    )


def _copy_count(rate: Column, seed: int, *keys: Column | str) -> Column:
    return floor(rate + uniform_hash(f"mixture {seed}", *keys)).cast("int")


def _expected_tokens(memberships: DataFrame, mixture: Mixture) -> np.ndarray:
    posteriors = col("posteriors")
    weighted = memberships.withColumn(
        "drawn", col("n_words") * mixture.rate(posteriors)
    )
    totals = [
        F.sum(weighted.drawn * posteriors[k])
        for k in range(len(mixture.classifier.domains))
    ]
    return np.array([total or 0.0 for total in weighted.agg(*totals).first()])
