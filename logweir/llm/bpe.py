"""Encode and decode text with a byte-level BPE vocabulary, splitting at forced boundaries.

Two bytes that are never adjacent in any vocabulary token can never be merged, so the position
between them is a forced token boundary. The fragments between boundaries are independent. Each task
merges all of its uncached fragments in one vectorised batch and concatenates their tokens.

Vocabularies are JSON files from the ``tokenizers`` library, and the output matches that library's.
It is used only for normalisation and pre-tokenization, where Unicode versions matter.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from logweir.llm.batches import (
    list_array,
    counts_to_offsets,
    sliced_udf,
    struct_array,
    text_bytes,
)

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 and above.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_MAX_CACHE_BYTES = 12 * 2**20
_MAX_CACHED_CHUNK_LENGTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables built from a tokenizer file.

    ``byte_ids[last, byte]`` is the token id of a single byte, where ``last`` marks the end of a
    word. ``pairs`` and ``merged`` list the merges by rank. ``joinable[a, b]`` is false at a forced
    boundary. No merge produces a token of more than ``longest`` bytes.
    """

    tokens: pa.Array
    added: dict[str, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    joinable: np.ndarray
    longest: int
    word_splitter: str
    decodes_bytes: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file on the driver; executors do not need a copy of it."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        ids = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (ids | added_tokens).items()
        }
        vocab_size = max(id_to_token) + 1
        merge_ids = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64
        ).reshape(-1, 3)
        _validate_merge_order(merge_ids, vocab_size)

        byte_encoder = _bytes_to_unicode()
        byte_decoder = _unicode_to_bytes()
        joinable = np.zeros((256, 256), bool)
        for token in ids:
            for a, b in pairwise(token.removesuffix(suffix).translate(byte_decoder)):
                joinable[ord(a) % 256, ord(b) % 256] = True
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        return cls(
            tokens=pa.array(
                [id_to_token.get(token_id) for token_id in range(vocab_size)]
            ),
            added=added_tokens,
            byte_ids=np.array(
                [[ids[char + end] for char in byte_encoder] for end in ("", suffix)]
            ),
            pairs=merge_ids[:, 0] * vocab_size + merge_ids[:, 1],
            merged=merge_ids[:, 2],
            joinable=joinable,
            longest=max((len(a + b) for a, b in merges), default=1),
            word_splitter=json.dumps(spec | {"model": empty_model, "added_tokens": []}),
            decodes_bytes=spec["decoder"] is not None,
        )


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add a column of token ids, without shuffling, truncating, padding or adding special tokens.

    Null or empty text yields an empty list. Added tokens that appear in the text get their own ids.
    Invalid UTF-8 is replaced with U+FFFD, and duplicate rows are preserved.
    """
    encode_udf = sliced_udf(_Encoder(vocabulary).encode, "array<int>")
    return documents.withColumn(ids_column, encode_udf(make_valid_utf8(text_column)))


def decode_ids(
    documents: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each list of ids, including special tokens.

    A byte-level decoder restores the original text, replacing invalid UTF-8 with U+FFFD. If the
    tokenizer file has no decoder, tokens are joined with spaces. Null and unknown ids are skipped,
    and a null list decodes to an empty string.
    """
    return documents.withColumn(
        text_column, sliced_udf(_make_decoder(vocabulary), "string")(ids_column)
    )


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``ids`` as in :func:`encode_texts` and ``decoded`` as in :func:`decode_ids`.

    Uses one Python worker per task, whereas chaining the two functions uses two.
    """
    encode = _Encoder(vocabulary).encode
    decode = _make_decoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return struct_array(ids=ids, decoded=decode(ids))

    result = sliced_udf(round_trip, "ids array<int>, decoded string")(
        make_valid_utf8(text_column)
    )
    return documents.withColumns({"ids": result.ids, "decoded": result.decoded})


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    tokens, decodes_bytes = vocabulary.tokens, vocabulary.decodes_bytes
    if decodes_bytes:
        byte_decoder = _unicode_to_bytes()
        tokens = pa.array(
            [_token_bytes(token or "", byte_decoder) for token in tokens.to_pylist()]
        )

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if pieces.null_count:
            offsets = counts_to_offsets(
                pieces.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        grouped = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pieces.drop_null()
        )
        if not decodes_bytes:
            return pc.binary_join(grouped, " ")
        joined = pc.binary_join(grouped, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    return decode


def find_forced_boundaries(vocabulary: Vocabulary, data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that cannot share a token with the preceding byte."""
    return np.concatenate(([True], ~vocabulary.joinable[data[:-1], data[1:]]))[
        : len(data)
    ]


class _Encoder:
    """A per-task encoder that caches the token ids of short chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks = pd.Index(vocabulary.pairs)
        self._splitter = Tokenizer.from_str(vocabulary.word_splitter)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks, text_offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        ids = self._look_up(encoded.dictionary.cast(pa.string())).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, encoding only the cache misses."""
        is_hit = pc.is_in(self._known, chunks)
        hits = self._known.filter(is_hit)
        hit_ids = self._known_ids.filter(is_hit)
        misses = chunks.filter(pc.invert(pc.is_in(chunks, hits)))
        miss_ids = self._encode_chunks(misses.to_numpy(zero_copy_only=False).tolist())
        if self._known.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            is_cacheable = pc.less_equal(
                pc.binary_length(misses), _MAX_CACHED_CHUNK_LENGTH
            )
            self._known = pa.concat_arrays([self._known, misses.filter(is_cacheable)])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, miss_ids.filter(is_cacheable)]
            )
        indices = pc.index_in(chunks, pa.concat_arrays([hits, misses]))
        return pa.concat_arrays([hit_ids, miss_ids]).take(indices)

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        words, chunk_offsets, added_ids = self._words(chunks)
        word_offsets = counts_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        data = np.frombuffer(
            "".join(words).translate(_unicode_to_bytes()).encode("latin-1"), np.uint8
        )
        is_word_end = np.zeros(len(data), np.intp)
        is_word_end[word_offsets[1:] - 1] = 1
        symbols = self._vocabulary.byte_ids[is_word_end, data]
        symbols[word_offsets[list(added_ids)]] = list(added_ids.values())
        is_boundary = find_forced_boundaries(self._vocabulary, data)
        is_boundary[word_offsets[:-1]] = True

        token_ids = self._merge(symbols, is_boundary)
        is_start = token_ids >= 0
        return list_array(
            token_ids[is_start],
            counts_to_offsets(is_start)[word_offsets[chunk_offsets]],
        )

    def _words(self, chunks: list[str]) -> tuple[list[str], list[int], dict[int, int]]:
        """Pre-tokenize chunks; return the words, chunk offsets and added token ids by word index.

        Each added token is replaced with a single-byte placeholder.
        """
        normalizer = self._splitter.normalizer
        split = self._splitter.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer else str
        words, offsets, added_ids = [], [0], {}
        for chunk in chunks:
            for part in self._added.split(chunk):
                if part in self._vocabulary.added:
                    added_ids[len(words)] = self._vocabulary.added[part]
                    words.append("_")
                else:
                    words += [word for word, _ in split(normalize(part))]
            offsets.append(len(words))
        return words, offsets, added_ids

    def _merge(self, symbols: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the id of the token starting at each byte, or -1 if none.

        Each round applies the best-ranked merge in every fragment and removes finished fragments.
        Long fragments also apply any merge that is too far from a better-ranked one to conflict.
        """
        no_merge = len(self._ranks)
        vocab_size = len(self._vocabulary.tokens)
        token_ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        while len(symbols):
            ranks = self._ranks.get_indexer(symbols[:-1] * vocab_size + symbols[1:])
            ranks = np.append(
                np.where((ranks < 0) | is_boundary[1:], no_merge, ranks), no_merge
            )
            starts = np.flatnonzero(is_boundary)
            lengths = np.diff(starts, append=len(is_boundary))
            best_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = best_ranks != no_merge
            token_ids[positions[~is_active]] = symbols[~is_active]

            should_merge = ranks == best_ranks
            if lengths.max() > 3 * self._vocabulary.longest:
                should_merge |= _is_local_best_rank(ranks, self._vocabulary.longest)
            left_indices = np.flatnonzero(should_merge & (ranks != no_merge))
            # In a run such as "aaa" the pairs overlap, so only every other pair is merged.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(left_indices, prepend=-2) == 1, 0, left_indices)
            )
            left_indices = left_indices[(left_indices - run_starts) % 2 == 0]
            symbols[left_indices] = self._vocabulary.merged[ranks[left_indices]]
            is_active[left_indices + 1] = False
            symbols = symbols[is_active]
            positions = positions[is_active]
            is_boundary = is_boundary[is_active]
        return token_ids


def _is_local_best_rank(ranks: np.ndarray, block_size: int) -> np.ndarray:
    """Return a mask of the pairs that rank best in their own block and both adjacent blocks.

    A token that consumed one of a pair's symbols first would have to grow from a better-ranked pair
    within ``block_size`` positions. Consecutive equal pairs overlap, so they qualify only together.
    """
    block_mins = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), block_size)), 1, "edge"
    )
    window_mins = np.minimum.reduce((block_mins[:-2], block_mins[1:-1], block_mins[2:]))
    is_best = ranks == np.repeat(window_mins, block_size)[: len(ranks)]
    run_starts = np.flatnonzero(np.diff(ranks, prepend=-1))
    return np.repeat(
        np.logical_and.reduceat(is_best, run_starts),
        np.diff(run_starts, append=len(ranks)),
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or newline that precedes a word; no word spans two chunks.

    Returns the chunks, as zero-copy views of the texts, and each text's offsets into them.
    """
    data, offsets = text_bytes(texts)
    starts_word = np.arange(256) > ord(" ")
    starts_word[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & starts_word[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def _bytes_to_unicode() -> list[str]:
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return [
        chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _unicode_to_bytes() -> dict[int, int]:
    return {ord(char): byte for byte, char in enumerate(_bytes_to_unicode())}


def _token_bytes(token: str, byte_decoder: dict[int, int]) -> bytes:
    if all(ord(char) in byte_decoder for char in token):
        return token.translate(byte_decoder).encode("latin-1")
    return token.encode()


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    normalizer = spec["normalizer"] or {}
    normalizer_types = {
        step.get("type") for step in normalizer.get("normalizers", [normalizer])
    }
    if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)):
        raise ValueError(f"the model must be BPE without {_UNSUPPORTED_MODEL_OPTIONS}")
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        raise ValueError(
            "the pre-tokenizer must end in ByteLevel, without a prefix space"
        )
    if normalizer_types & {"Strip", "Prepend"}:
        raise ValueError(
            "normalizers that treat the ends of a text specially are not supported"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("the decoder must be ByteLevel or absent")
    for token in spec["added_tokens"]:
        if any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS)) or re.search(
            "[ \n]", token["content"]
        ):
            raise ValueError(
                f"the added token {token['content']!r} is not a plain word"
            )


def _validate_merge_order(merges: np.ndarray, vocab_size: int) -> None:
    """Check that no merge uses a token produced by a later merge.

    Applying a merge at every position at once is only correct under this condition.
    """
    ranks = np.arange(len(merges))
    producer_ranks = np.full(vocab_size, -1)
    np.maximum.at(producer_ranks, merges[:, 2], ranks)
    if (producer_ranks[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError("a merge uses a token that a later merge makes")
