"""Hash words and word n-grams. Words are delimited by ASCII whitespace: space, tab, LF, VT, FF or CR."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from meterhouse.llm.tasks import sizes_to_offsets

# Odd multipliers taken from the SplitMix64 generator.
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``(2, n_words)`` array of independent 64-bit word hashes for all texts, and each text's word offsets."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    digests = b"".join(
        map(
            xxh3_128_digest,
            encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    hashes = (
        np.frombuffer(digests, "<u8")
        .reshape(-1, 2)
        .T.take(encoded.indices.to_numpy()[is_word], axis=1)
    )
    return hashes, sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]


def chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = left * _MULTIPLIERS[0]
    mixed += right
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MULTIPLIERS[1]
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, combine: Callable = chained
) -> np.ndarray:
    """Reduce each sliding window along the last axis, doubling the window until it reaches ``window_size``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[..., :-step], values[..., step:])
        current_size += step
    return values
