"""Generate candidate pairs from an inverted index without enumerating all pairs in a bucket.

A *posting* assigns the document ``doc_id``, which has ``size`` shingles, to a ``bucket``. Its
``reach`` is the size of the largest shingle set that the document can match through that bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    flatten,
    inline,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from logweir.llm.batches import counts_to_offsets, sliced_udf, struct_array
from logweir.llm.shingles import PARITY_WORDS, Similarity
from logweir.operators.components import Save
from logweir.operators.lookup import skew_aware_join

_POSTINGS_PER_BLOCK = 512
_HEADER_FIELDS = ("doc_id", "size", "reach", "component")
_PACKED_DTYPE = np.dtype(
    [
        *((name, np.int64) for name in _HEADER_FIELDS),
        ("parities", np.uint64, PARITY_WORDS),
    ]
)
_SIZE_FILTER = "size <= other.reach AND other.size <= reach"


def root_postings(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Convert forest entries to postings bucketed by root, with ``reach`` based on size alone."""
    size = col("size")
    bucket = xxhash64("tree", "root")
    max_partner_size = similarity.largest_partner(size, overlap=size)
    return entries.select(
        bucket.alias("bucket"), "doc_id", size, max_partner_size.alias("reach")
    )


def rare_shingle_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build postings such that any two similar ``sets`` share a bucket and pass the size filter.

    This is prefix and position filtering (Xiao et al., "Efficient similarity joins for near
    duplicate detection", 2008). With shingles ordered by ascending frequency, two sets overlap at
    most in their first common shingle and those after it. So only a set's rarest shingles need
    postings, and a set with many shingles found in no other set needs none.
    """
    shingles = sets.selectExpr(
        "doc_id", "version", "size", "explode(shingles) AS bucket"
    )
    frequencies = shingles.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "bucket"
    )
    ranked = skew_aware_join(shingles, frequencies, "bucket", "inner").withColumn(
        "remaining", row_number().over(frequency_window)
    )
    max_partner_size = similarity.largest_partner(col("size"), overlap=col("remaining"))
    return ranked.filter(max_partner_size >= col("remaining")).select(
        "bucket", "doc_id", "size", max_partner_size.alias("reach")
    )


def hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting ``a`` with its bucket's hub ``b``, the most representative document.

    Among edited copies the hub is the original, which may be a copy's only match.
    """
    hub = F.max(
        struct((col("reach") - col("size")).alias("room"), "doc_id", "size", "reach")
    )
    hubs = postings.groupBy("bucket").agg(hub.alias("other"))
    paired = skew_aware_join(postings, hubs, "bucket", "inner").filter(_SIZE_FILTER)
    return paired.selectExpr("doc_id AS a", "other.doc_id AS b")


def unconnected_pairs(
    postings: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    save: Save,
) -> DataFrame:
    """Return unconnected pairs ``(a, b)`` that share a bucket and pass the size and bitmap filters.

    Only *outsiders* probe for matches: postings outside their bucket's largest component that pass
    the bucket's size filter. A bucket with a single component therefore needs no comparisons.
    Outsider blocks are joined with all blocks of their bucket and filtered on the parity bitmaps of
    their ``sets``, so even a dense bucket of near misses yields very few pairs.
    """
    candidates = save(_candidate_postings(postings, components, save), "contenders")
    block_counts = candidates.groupBy("bucket").agg(
        ceil(count("*") / _POSTINGS_PER_BLOCK).alias("member_blocks"),
        ceil(count_if("outside") / _POSTINGS_PER_BLOCK).alias("outsider_blocks"),
    )
    unresolved = skew_aware_join(
        candidates, block_counts.filter("outsider_blocks > 0"), "bucket", "inner"
    )
    unresolved = save(
        unresolved.join(sets.select("doc_id", "parities"), "doc_id"), "contested"
    )

    outsiders = _pack_blocks(
        unresolved.filter("outside"), "outsider_blocks"
    ).selectExpr(
        "bucket",
        "postings AS outsiders",
        "explode(sequence(0, member_blocks - 1)) AS block",
    )
    block_pairs = outsiders.join(
        _pack_blocks(unresolved, "member_blocks"), ["bucket", "block"]
    )
    filter_udf = sliced_udf(
        partial(_filter_candidate_pairs, *similarity.ratio),
        "array<struct<a: bigint, b: bigint>>",
    )
    return block_pairs.select(inline(filter_udf("postings", "outsiders")))


def _candidate_postings(
    postings: DataFrame, components: DataFrame, save: Save
) -> DataFrame:
    """Size-filter the postings of multi-component buckets, adding ``component`` and ``outside``."""
    labelled = postings.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = save(
        labelled.withColumn("component", coalesce("component", "doc_id")), "postings"
    )
    component_stats = labelled.groupBy("bucket", "component").agg(
        count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        count("*").alias("components"),
        F.max(struct("members", "component")).component.alias("largest"),
        struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "other"
        ),
    )
    multi_component = skew_aware_join(
        labelled, buckets.filter("components > 1"), "bucket", "inner"
    )
    size_filtered = multi_component.filter(_SIZE_FILTER)
    return size_filtered.selectExpr(
        *labelled.columns, "component != largest AS outside"
    )


def _pack_blocks(postings: DataFrame, count_column: str) -> DataFrame:
    """Hash each bucket's postings into ``count_column`` flat blocks in ``_PACKED_DTYPE`` layout."""
    block = pmod(xxhash64("doc_id"), col(count_column)).alias("block")
    packed = flatten(collect_list(concat(array(*_HEADER_FIELDS), "parities")))
    return postings.groupBy("bucket", "member_blocks", block).agg(
        packed.alias("postings")
    )


def _filter_candidate_pairs(
    part: int, whole: int, members: pa.Array, outsiders: pa.Array
) -> pa.Array:
    """For each block pair, return the id pairs that may meet the threshold ``part / whole``."""
    pairs = []
    for blocks in zip(members, outsiders):
        x, y = (block.values.to_numpy().view(_PACKED_DTYPE) for block in blocks)
        x_column = x[:, None]
        hamming_dist = np.zeros((len(x), len(y)), np.int64)
        for x_bits, y_bits in zip(x["parities"].T, y["parities"].T.copy()):
            hamming_dist += np.bitwise_count(x_bits[:, None] ^ y_bits)
        x_indices, y_indices = np.nonzero(
            (x_column["component"] != y["component"])
            & (x_column["size"] <= y["reach"])
            & (y["size"] <= x_column["reach"])
            & (
                hamming_dist * (whole + part)
                <= (x_column["size"] + y["size"]) * (whole - part)
            )
        )
        pairs.append((x["doc_id"][x_indices], y["doc_id"][y_indices]))
    a, b = map(np.concatenate, zip(*pairs))
    offsets = pa.array(counts_to_offsets([len(ids) for ids, _ in pairs]), pa.int32())
    return pa.ListArray.from_arrays(offsets, struct_array(a=a, b=b))
