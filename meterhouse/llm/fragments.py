"""Shared utilities for both byte-level tokenizers: vocabulary loading and a cache of encoded fragments."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from meterhouse.llm.tasks import to_byte_buffer
from meterhouse.operators.joins import get_broadcast_limit
from meterhouse.sources.filesystem import FileSystem

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Use larger slices than usual, because each slice's lookup scans the whole cache.
TOKENIZER_SLICE_BYTES = 3 * 2**20
CACHED_FRAGMENTS = 800_000
MAX_CACHE_BYTES = 2**24

_BYTE = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_OTHER_ASCII = (_BYTE < 0x80) & ~_IS_LETTER
# In UTF-8, every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
_IS_NEVER_WHITESPACE = ~_IS_WHITESPACE & ~np.isin(_BYTE, [0xC2, 0xE1, 0xE2, 0xE3])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file to the executors. A path without a scheme is local to the driver."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    content = FileSystem(spark, uri).read_bytes(uri)
    if len(content) > max(get_broadcast_limit(spark), MAX_CACHE_BYTES):
        raise ValueError(f"{path} is too large to send to every executor")
    return spark.sparkContext.broadcast(content)


class FragmentCache:
    """Encodes whole texts, calling the tokenizer only for fragments that are not cached.

    Texts are split only where ``SPLIT_PATTERN`` would split them in any context: between an ASCII letter and an ASCII
    non-letter, and before the last character of a whitespace run. The token ids therefore match the unsplit text's.
    """

    def __init__(self, encode_fragments: Callable[[list[str]], pa.ListArray]):
        self._encode_fragments = encode_fragments
        self._fragments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # Arrow would otherwise retain the memory freed by earlier slices, which exceeds the size of the cache itself.
        pa.default_memory_pool().release_unused()
        fragments, text_offsets = _split_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(text_offsets), token_ids.values
        )

    def _look_up(self, distinct_fragments: pa.Array) -> pa.ListArray:
        match_indices = (
            pc.index_in(self._fragments, value_set=distinct_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = distinct_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(cache_misses)
        )

        texts = [
            fragment.decode(errors="replace")
            for fragment in cache_misses.to_numpy(zero_copy_only=False)
        ]
        self._fragments = pa.concat_arrays([self._fragments, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_fragments(texts)])
        token_ids = self._ids.take(cache_indices)
        # Frequent fragments are cached early, so evict the newer half.
        while (
            len(self._fragments) > CACHED_FRAGMENTS
            or self._fragments.total_values_length > MAX_CACHE_BYTES
        ):
            half = len(self._fragments) // 2
            self._fragments, self._ids = self._fragments[:half], self._ids[:half]
        return token_ids


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of fragments and return it with each text's offset into that array."""
    data, offsets = to_byte_buffer(texts)
    current_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _IS_WHITESPACE[current_bytes] & _IS_NEVER_WHITESPACE[next_bytes]
    # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= _IS_LETTER[current_bytes] & _IS_OTHER_ASCII[next_bytes]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ), np.searchsorted(bounds, offsets)
