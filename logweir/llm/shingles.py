"""Word shingle sets and an exact Jaccard similarity threshold test."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

from logweir.llm.batches import (
    hash_words,
    list_array,
    matrix_to_list_array,
    counts_to_offsets,
    sliced_udf,
    struct_array,
)

PARITY_WORDS = 32
# 2^64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``width``-word shingles meet a Jaccard ``threshold``.

    All comparisons use integer arithmetic, so a pair exactly at the threshold is similar.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold's numerator and denominator."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def whole_set(self, text: Column | str) -> Column:
        """Return a struct of the text's ``shingles`` (64-bit hashes) and ``parities`` bitmap.

        Each shingle flips one bit of the bitmap, so shared shingles cancel out under XOR. The
        Hamming distance between two bitmaps is thus a lower bound on the size of the sets'
        symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set
        similarity joins with bitwise operations", 2020).
        """

        def build_sets(texts: pa.Array) -> pa.Array:
            hashes, offsets = shingle_sets(texts, self.width)
            rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
            parities = np.zeros((len(texts), PARITY_WORDS), np.uint64)
            np.bitwise_xor.at(
                parities, (rows, hashes // 64 % PARITY_WORDS), 1 << hashes % 64
            )
            return struct_array(
                shingles=list_array(hashes.view(np.int64), offsets),
                parities=matrix_to_list_array(parities.view(np.int64)),
            )

        return sliced_udf(build_sets, "shingles array<bigint>, parities array<bigint>")(
            text
        )

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that is similar to one of ``size``, given ``overlap``.

        Two sets are similar if and only if the second is no larger than this bound.
        """
        numerator, denominator = self.ratio
        return (
            call_function(
                "div",
                overlap.cast("bigint") * (numerator + denominator),
                lit(numerator),
            )
            - size
        )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, with per-text offsets.

    A text of fewer than ``width`` words has one shingle, and one without words has none.
    """
    words = hash_words(texts)
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    positions = np.arange(len(words.rows)) + words.rows * (width - 1)
    padded = np.zeros(len(words.rows) + len(texts) * (width - 1), np.uint64)
    padded[positions] = words.hashes
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    is_start = (
        np.arange(len(positions))
        < (counts_to_offsets(words.counts)[:-1] + counts)[words.rows]
    )
    starts = positions[is_start]
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = mix64(hashes ^ padded[starts + step])

    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = hashes[1:] != hashes[:-1]
    is_new[offsets[:-1][counts > 0]] = True
    return hashes[is_new], counts_to_offsets(is_new)[offsets]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
