"""A file format for token ids, bit-packed at the minimum width that fits the vocabulary's largest id.

All numbers are little-endian::

    blocks      concatenated token ids, BLOCK_IDS per block, least significant bit first, padded to a multiple of 64 ids
    offsets     int64 per block, plus an end offset: the block's byte offset in the file
    starts      int64 per document, plus an end offset: the document's token offset in the file
    doc ids     int64 per document
    validity    one byte per document: 0 if the document id is null
    trailer     MAGIC, bits per id, ids per block, block count, document count
"""

import struct

import numpy as np
import pyarrow as pa

from meterhouse.llm.tasks import sizes_to_offsets

MAGIC = b"MHTOKEN1"
BLOCK_IDS = 2**12

_TRAILER = struct.Struct("<8sqqqq")
_LANES = 64


def bits_per_token(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids. Each group of 64 fills exactly ``bits`` words, so one shift packs a lane in all groups."""
    if len(token_ids) and (token_ids.min() < 0 or int(token_ids.max()) >> bits):
        raise ValueError(f"an id does not fit into {bits} bits")
    lanes = (
        np.pad(token_ids, (0, -len(token_ids) % _LANES))
        .reshape(-1, _LANES)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        words[word] |= values << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= values >> np.uint64(64 - shift)
    return words.T.tobytes()


def unpack_bits(packed: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of 64 token ids, including any padding."""
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, bits).T)
    lanes = np.empty((_LANES, words.shape[1]), np.int32)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            values |= words[word + 1] << np.uint64(64 - shift)
        lanes[lane] = values & np.uint64(2**bits - 1)
    return lanes.T.ravel()


class PackedWriter:
    """Appends documents to a file, buffering only the index and less than one block of token ids."""

    def __init__(self, sink: pa.NativeFile, bits: int):
        self._sink, self._bits = sink, bits
        self._waiting = np.empty(0, np.int32)
        self._doc_ids, self._sizes = [], []
        self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Append documents. ``sizes`` gives the number of tokens in each document."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._sizes.append(sizes)
        self.n_tokens += len(token_ids)
        token_ids = np.concatenate([self._waiting, token_ids])
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_IDS]
        )
        self._sink.write(pack_bits(full_blocks, self._bits))

    def finish(self) -> pa.Array:
        """Flush the last block, write the index and trailer, and return all document ids."""
        self._sink.write(pack_bits(self._waiting, self._bits))
        offsets = np.append(
            np.arange(0, self.n_tokens, BLOCK_IDS) * self._bits // 8, self._sink.tell()
        )
        doc_ids = pa.concat_arrays(self._doc_ids)
        for section in (
            offsets,
            sizes_to_offsets(np.concatenate(self._sizes)),
            doc_ids.fill_null(0).to_numpy(),
        ):
            self._sink.write(section.astype("<i8").tobytes())
        self._sink.write(doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes())
        self._sink.write(
            _TRAILER.pack(MAGIC, self._bits, BLOCK_IDS, len(offsets) - 1, len(doc_ids))
        )
        return doc_ids


class PackedReader:
    """Random-access file reader. Document ``doc_ids[n]`` spans the token range ``[starts[n], starts[n + 1])``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER.size
        trailer = source.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.startswith(MAGIC):
            raise ValueError("not a whole file of packed token ids")
        _, self._bits, self._block_ids, n_blocks, n_documents = _TRAILER.unpack(trailer)
        index_size = 8 * (n_blocks + 1) + 8 * (n_documents + 1) + 9 * n_documents
        index = source.read_at(index_size, trailer_offset - index_size)
        index_values = np.frombuffer(index[: index_size - n_documents], "<i8")
        self._offsets, self.starts, doc_ids = np.split(
            index_values, [n_blocks + 1, n_blocks + n_documents + 2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=~np.frombuffer(index[index_size - n_documents :], bool)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"ids {start} to {stop} are not in this file")
        first_block, n_skipped = divmod(start, self._block_ids)
        byte_start, byte_end = self._offsets[
            [first_block, -(-stop // self._block_ids)]
        ].tolist()
        return unpack_bits(
            self._source.read_at(byte_end - byte_start, byte_start), self._bits
        )[n_skipped : n_skipped + stop - start]
