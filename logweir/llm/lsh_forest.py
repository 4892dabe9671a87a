"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree labels a document with its own sequence of MinHash values and is represented by the sort
order of these labels. Similar documents share long prefixes, so they sort next to each other.

A label is packed into one integer. Its high bits, the *root*, hash the minimum prefix that
neighbours must share; each further level adds a digit. An *entry* is a row of ``tree``, ``label``,
``doc_id`` and ``size``, the document's shingle count.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from logweir.llm.batches import matrix_to_list_array, sliced_udf, struct_array
from logweir.llm.shingles import Similarity, mix64, shingle_sets
from logweir.operators.components import Save

_LEVELS = 4
_DIGIT_BITS = 4


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for an LSH forest.

    The number of trees is chosen so that a pair at the similarity threshold shares a root of
    ``root_depth`` values with probability at least ``1 - miss_rate``. A node with more than
    ``region_size`` documents is oversized and is searched one level deeper. ``neighbours`` is the
    maximum number of candidates kept per document.
    """

    root_depth: int = 6
    miss_rate: float = 1e-6
    region_size: int = 16
    neighbours: int = 2
    seed: int = 0

    def trees(self, similarity: Similarity) -> int:
        tree_miss_rate = 1 - similarity.threshold**self.root_depth
        return (
            math.ceil(math.log(self.miss_rate, tree_miss_rate)) if tree_miss_rate else 1
        )

    def sketch(self, text: Column | str, similarity: Similarity) -> Column:
        """Return a struct of the shingle set's ``size``, 128-bit ``fingerprint`` and ``labels``."""
        shape = (self.trees(similarity), self.root_depth + _LEVELS)
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )

        def sketch_texts(texts: pa.Array) -> pa.Array:
            hashes, offsets = shingle_sets(texts, similarity.width)
            sizes = np.diff(offsets)
            labels = np.zeros((len(texts), len(multipliers)), np.int64)
            labels[sizes > 0] = _minhash_labels(
                hashes, offsets[:-1][sizes > 0], multipliers | 1
            )
            digests = [
                xxhash.xxh3_128_digest(hashes[a:b])
                for a, b in pairwise(offsets.tolist())
            ]
            return struct_array(
                size=sizes, fingerprint=digests, labels=matrix_to_list_array(labels)
            )

        schema = "size bigint, fingerprint binary, labels array<bigint>"
        return sliced_udf(sketch_texts, schema)(text)

    def is_crowded(self) -> Column:
        return col("members") > self.region_size

    def nearest_neighbours(self, entries: DataFrame, save: Save) -> DataFrame:
        """Return candidate pairs ``(a, b)`` where ``b`` is a top-scoring neighbour of ``a``.

        Documents that are adjacent in a region's sort order are scored by their common prefix
        length, summed across trees.
        """
        window = Window.partitionBy("tree", "depth", "node", "salt").orderBy(
            "label", "doc_id"
        )
        label_xor = col("label").bitwiseXOR(lag("label").over(window))
        shared_digits = sum(
            (_label_prefix(label_xor, d + 1) == 0).cast("int") for d in range(_LEVELS)
        )
        adjacent_pairs = self._regions(entries, save).select(
            "doc_id",
            lag("doc_id").over(window).alias("previous"),
            (self.root_depth + shared_digits).alias("prefix"),
        )
        scores = (
            adjacent_pairs.filter("previous != doc_id")
            .selectExpr(
                "stack(2, doc_id, previous, previous, doc_id) AS (a, b)", "prefix"
            )
            .groupBy("a", "b")
            .agg(F.sum("prefix").alias("score"))
        )
        rank = row_number().over(Window.partitionBy("a").orderBy(desc("score"), "b"))
        return (
            scores.withColumn("rank", rank)
            .filter(f"rank <= {self.neighbours}")
            .select("a", "b")
        )

    def _regions(self, entries: DataFrame, save: Save) -> DataFrame:
        """Add the ``node`` and ``depth`` of each entry's shallowest ancestor that is not oversized.

        Leaves that are still oversized are split by ``salt`` to keep every region small.
        """
        key_columns = ("tree", "label", "doc_id")
        prefixes = (
            entries.filter(self.is_crowded())
            .select(
                *key_columns, explode(sequence(lit(1), lit(_LEVELS))).alias("depth")
            )
            .withColumn("node", _label_prefix(col("label"), col("depth")))
        )
        node_sizes = prefixes.groupBy("tree", "depth", "node").agg(
            count("*").alias("members")
        )
        split_entries = (
            prefixes.join(save(node_sizes, "node_sizes"), ["tree", "depth", "node"])
            .filter(~self.is_crowded() | (col("depth") == _LEVELS))
            .groupBy(*key_columns)
            .agg(F.min("depth").alias("depth"), F.max("members").alias("members"))
        )
        root_entries = entries.filter(~self.is_crowded()).selectExpr(
            *key_columns, "0 AS depth", "members"
        )
        num_salts = ceil(col("members") / self.region_size)
        return root_entries.union(split_entries).withColumns(
            {
                "node": _label_prefix(col("label"), col("depth")),
                "salt": pmod(xxhash64("tree", "doc_id"), num_salts),
            }
        )


def find_colliding_entries(sketches: DataFrame, save: Save) -> DataFrame:
    """Return entries that share a ``root`` bucket, with the bucket size as ``members``."""
    entries = sketches.select(
        "doc_id", "size", posexplode("labels").alias("tree", "label")
    )
    entries = entries.withColumn("root", _label_prefix(col("label"), 0))
    root_sizes = entries.groupBy("tree", "root").agg(count("*").alias("members"))
    return entries.join(
        save(root_sizes.filter("members > 1"), "shared_roots"), ["tree", "root"]
    )


def _label_prefix(label: Column, depth: Column | int) -> Column:
    """Return the label prefix that ends ``depth`` levels below the root."""
    return call_function(
        "shiftrightunsigned", label, lit(_DIGIT_BITS * (_LEVELS - depth))
    )


def _minhash_labels(
    hashes: np.ndarray, starts: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute one label per set and tree. Each odd multiplier defines one MinHash permutation."""
    keys = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    permuted = np.empty_like(keys)
    minhashes = np.empty((*multipliers.shape, len(starts)), np.uint64)
    for index, multiplier in np.ndenumerate(multipliers):
        minhashes[index] = np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), starts
        )
    levels = minhashes.swapaxes(0, 1)
    labels = np.zeros_like(levels[0])
    for values in levels[:-_LEVELS]:
        labels = mix64(labels ^ values)
    for values in levels[-_LEVELS:]:
        labels = labels << _DIGIT_BITS | mix64(values) >> (64 - _DIGIT_BITS)
    return labels.T.astype(np.int64)
