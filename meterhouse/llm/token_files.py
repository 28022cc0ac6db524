"""Store a corpus as one stream of bit-packed token ids in document order, sharded across files written by tasks."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterhouse.llm.fragments import (
    TOKENIZER_SLICE_BYTES,
    FragmentCache,
    broadcast_vocabulary,
)
from meterhouse.llm.packed_format import PackedReader, PackedWriter, bits_per_token
from meterhouse.llm.stores import (
    create_file,
    repartition_by_file,
    new_file_name,
    open_file,
    read_manifest,
    write_files,
)
from meterhouse.llm.tasks import (
    lists_of,
    slice_by_size,
    distribute_package,
    iter_slices,
)
from meterhouse.operators.ordered import with_running_total
from meterhouse.session import materialize

IDS_PER_FILE = 2**27

_IDS_PER_BATCH = 2**19
_FRAGMENTS_PER_CALL = 2**10
_MANIFEST_SCHEMA = pa.schema(
    {"name": pa.string()}
    | dict.fromkeys(
        ["first_doc_id", "last_doc_id", "n_documents", "n_tokens"], pa.int64()
    )
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_file: int = IDS_PER_FILE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the ids to a new folder and return its manifest.

    ``tokenizer_path`` points to a Hugging Face ``tokenizers`` file. Special token strings are encoded as plain text.
    Documents are sorted by ascending id, nulls last, with ties broken by a hash of the text. Duplicate rows are kept.
    Null or empty text produces only the end id, and empty input produces no files. Other columns are ignored.
    Files roll over at a document boundary shortly after reaching ``ids_per_file``.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)

    def write_partition(
        batches: Iterator[pa.RecordBatch], location: str
    ) -> Iterator[dict]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], slice_bytes)
        )
        for file_index, first_chunk in enumerate(chunks):
            encoder = _get_encoder(vocabulary.value)
            name = new_file_name(file_index, ".ids")
            with create_file(location, name) as sink:
                writer = PackedWriter(
                    sink, bits_per_token(max(encoder.largest_id, end_id) + 1)
                )
                for chunk in chain([first_chunk], chunks):
                    encoded = encoder.encode(chunk["text"])
                    offsets = encoded.offsets.to_numpy()
                    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
                    writer.append(chunk["doc_id"], ids, np.diff(offsets) + 1)
                    if writer.n_tokens >= ids_per_file:
                        break
                doc_ids = writer.finish()
            min_doc_id, max_doc_id = pc.min_max(doc_ids).as_py().values()
            yield dict(
                zip(
                    _MANIFEST_SCHEMA.names,
                    [name, min_doc_id, max_doc_id, len(doc_ids), writer.n_tokens],
                )
            )

    slice_bytes = min(TOKENIZER_SLICE_BYTES, ids_per_file)
    texts = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.col(text_column).alias("text"),
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    return write_files(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        folder,
        write_partition,
        _MANIFEST_SCHEMA,
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document with its ``doc_id``, global ``start`` offset and ``token_ids``.

    With ``as_bytes``, the ids are one binary value of little-endian 32-bit integers, the layout training loaders map.
    """

    def read_partition(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["path"]) as source:
                reader = PackedReader(source)
                sizes = np.diff(reader.starts)
                for rows in slice_by_size(sizes, _IDS_PER_BATCH):
                    ids = reader.ids(
                        reader.starts[rows.start], reader.starts[rows.stop]
                    )
                    token_ids = (_ids_to_bytes if as_bytes else lists_of)(
                        ids, sizes[rows]
                    )
                    starts = entry["start"] + reader.starts[rows]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[rows],
                            "start": starts,
                            "token_ids": token_ids,
                        }
                    )

    files = repartition_by_file(_read_manifest_with_offsets(spark, folder))
    return files.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, token_ids {'binary' if as_bytes else 'array<int>'}",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as chunks, each with its ``start`` offset and ``token_ids``.

    Only files and blocks that overlap the range are read. The range is clipped to the bounds of the stream.
    """

    def read_partition(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["path"]) as source:
                reader, end = PackedReader(source), min(
                    stop - entry["start"], entry["n_tokens"]
                )
                for offset in range(
                    max(start - entry["start"], 0), end, _IDS_PER_BATCH
                ):
                    ids = reader.ids(offset, min(offset + _IDS_PER_BATCH, end))
                    yield pa.record_batch(
                        [[entry["start"] + offset], lists_of(ids, [len(ids)])],
                        ["start", "token_ids"],
                    )

    files = _read_manifest_with_offsets(spark, folder).filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    return repartition_by_file(files).mapInArrow(
        read_partition, "start bigint, token_ids array<int>"
    )


def _ids_to_bytes(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.array(
        [
            chunk.tobytes()
            for chunk in np.split(ids.astype("<u4"), np.cumsum(sizes)[:-1])
        ],
        pa.binary(),
    )


def _read_manifest_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest with each file's ``start`` offset in the stream. File names sort in stream order."""
    distribute_package(spark)
    files = with_running_total(read_manifest(spark, folder), ["name"], "n_tokens")
    return materialize(
        files.select(
            "path",
            "n_tokens",
            (F.col("running_total") - F.col("n_tokens")).alias("start"),
        )
    )


class HuggingFaceEncoder:
    """A ``tokenizers`` wrapper that caches each distinct word's encoding for plain byte-level tokenizers."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_str(definition.decode())
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cache = (
            FragmentCache(self._encode_fragments)
            if _is_plain_byte_level(json.loads(definition))
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            return self._cache.encode(texts)
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        ids, sizes = [], []
        for offset in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[offset : offset + _FRAGMENTS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            sizes += np.bincount(encoded.word_ids, minlength=len(batch)).tolist()
        return lists_of(np.array(ids, np.int32), sizes)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer applies the standard byte-level regex split with no other preprocessing."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> HuggingFaceEncoder:
    """Return the worker's cached encoder, so that its word cache is reused across tasks."""
    return HuggingFaceEncoder(definition)
