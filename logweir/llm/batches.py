"""Run NumPy and Arrow kernels over a column in slices, to limit memory use per task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` on slices of about 1 MB, never splitting a row.

    Slice size is estimated from the first argument, which must hold strings or lists of numbers.
    """

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, stop in _slice_bounds(columns[0]):
                yield kernel(*(column[start:stop] for column in columns))

    return arrow_udf(apply_kernel, return_type)


class HashedWords(NamedTuple):
    """Word hashes in input order, the row index of each word, and the word count of each row."""

    hashes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Lowercase A-Z, split on ASCII whitespace and hash words to 64 bits. Nulls yield no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    unique_tokens = encoded.dictionary
    codes = encoded.indices.to_numpy()
    token_bytes = unique_tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
    )
    is_word = (pc.binary_length(unique_tokens).to_numpy() > 0)[codes]
    rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
    return HashedWords(
        hashes[codes[is_word]], rows, np.bincount(rows, minlength=len(texts))
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _slice_bounds(column: pa.Array) -> Iterator[tuple[int, int]]:
    is_list = pa.types.is_nested(column.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(column).fill_null(
        0
    )
    sizes = (
        lengths.to_numpy().astype(np.int64) * (8 if is_list else 1)
        + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // _SLICE_BYTES, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(column)])
