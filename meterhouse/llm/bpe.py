"""Byte-level BPE tokenization for DataFrames. Rows are encoded within their partitions, with no shuffle.

``ranks_path`` points to a token rank file. Special tokens are not recognized and are encoded as ordinary text.
Null or empty text encodes to an empty array, null or empty ids decode to an empty string, and long texts are never
truncated. Duplicate rows are preserved, and empty input produces empty output.
"""

from functools import cached_property, lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.fragments import (
    SPLIT_PATTERN,
    TOKENIZER_SLICE_BYTES,
    FragmentCache,
    broadcast_vocabulary,
)
from meterhouse.llm.tasks import sliced_udf, to_struct_array
from meterhouse.llm.transducers import BpeTransducer, StreamDecoder, parse_ranks

# Letters and digits added after Unicode 16.0. The tokenizer libraries treat them as punctuation.
_RECENT_CODE_POINTS = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F""".split()
_RECENT_AS_PUNCTUATION = {
    code_point: "#"
    for first, _, last in (span.partition("-") for span in _RECENT_CODE_POINTS)
    for code_point in range(int(first, 16), int(last or first, 16) + 1)
}
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


def encode_texts(
    documents: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Encode ``text_column`` into a new ``token_ids`` column."""
    ranks = broadcast_vocabulary(documents.sparkSession, ranks_path)

    def encode(texts):
        return _get_codec(ranks.value).encode(texts)

    encode = sliced_udf(
        documents.sparkSession, encode, "array<int>", TOKENIZER_SLICE_BYTES
    )
    return documents.withColumn("token_ids", encode(text_column))


def decode_ids(
    sequences: DataFrame, ranks_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``. Unknown or null ids and malformed bytes decode to replacement characters."""
    ranks = broadcast_vocabulary(sequences.sparkSession, ranks_path)

    def decode(ids):
        return _get_codec(ranks.value).decode(ids)

    return sequences.withColumn(
        "decoded_text", sliced_udf(sequences.sparkSession, decode, "string")(ids_column)
    )


def encode_and_decode(
    documents: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and their ``decoded_text`` in a single Python UDF pass."""
    ranks = broadcast_vocabulary(documents.sparkSession, ranks_path)

    def round_trip(texts):
        codec = _get_codec(ranks.value)
        ids = codec.encode(texts)
        return to_struct_array(ids=ids, text=codec.decode(ids))

    round_trip = sliced_udf(
        documents.sparkSession,
        round_trip,
        "ids array<int>, text string",
        TOKENIZER_SLICE_BYTES,
    )
    encoded = documents.withColumn("token_ids", round_trip(text_column))
    return encoded.withColumns(
        {"token_ids": F.col("token_ids.ids"), "decoded_text": F.col("token_ids.text")}
    )


class Codec:
    """BPE encoder and decoder for one vocabulary, operating on Arrow arrays."""

    def __init__(self, rank_file: bytes):
        self._ranks = parse_ranks(rank_file)
        self._transducer = BpeTransducer(self._ranks)
        self._cache = FragmentCache(self._encode_fragments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        start = 0
        texts = []
        for size in sequences.value_lengths().fill_null(0).to_pylist():
            texts.append(self._decoder.decode(ids[start : start + size]))
            start += size
        return pa.array(texts, pa.string())

    @cached_property
    def _decoder(self) -> StreamDecoder:
        return StreamDecoder(self._ranks)

    def _encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        return pa.array(
            map(self._encode_fragment, fragments),
            pa.list_(pa.int32()),
            size=len(fragments),
        )

    def _encode_fragment(self, fragment: str) -> list[int]:
        ids = []
        for piece in _pretokenize(fragment):
            ids += self._transducer.encode(piece.encode())
        return ids


def _pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens, using the same Unicode character classes as the tokenizer libraries."""
    masked = text if text.isascii() else text.translate(_RECENT_AS_PUNCTUATION)
    if masked == text:
        return _SPLIT_REGEX.findall(text)
    return [
        text[match.start() : match.end()] for match in _SPLIT_REGEX.finditer(masked)
    ]


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> Codec:
    """Return the worker's cached codec, so transducer states are reused across tasks."""
    return Codec(rank_file)
