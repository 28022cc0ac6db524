from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterhouse.llm.fragments import get_tokenizer_path
from meterhouse.llm.packed_format import (
    BLOCK_IDS,
    PackedReader,
    PackedWriter,
    bits_per_token,
    pack_bits,
    unpack_bits,
)
from meterhouse.llm.queries import TOKENIZER_FILE
from meterhouse.llm.token_files import (
    HuggingFaceEncoder,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import create_documents_df, generate_text, with_clashing_columns
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS


def make_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_bit_width_is_minimal_for_vocab_size():
    assert [bits_per_token(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack_bits(np.array([8]), 3)


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31])
def test_bit_packing_is_little_endian_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(2**bits, size=149), 2**bits - 1
    )
    packed = pack_bits(ids, bits)
    assert len(packed) == 192 * bits // 8
    assert int.from_bytes(packed, "little") == sum(
        int(token_id) << bits * i for i, token_id in enumerate(ids)
    )
    assert unpack_bits(packed, bits)[:150].tolist() == ids.tolist()


def test_reader_supports_range_reads_and_rejects_truncated_file():
    ids = np.random.default_rng(0).integers(2**17, size=3 * BLOCK_IDS + 5)
    sink = pa.BufferOutputStream()
    writer = PackedWriter(sink, 17)
    for doc_id, doc_tokens in enumerate(np.split(ids, [7, BLOCK_IDS + 9])):
        writer.append(pa.array([doc_id]), doc_tokens, np.array([len(doc_tokens)]))
    writer.finish()
    content = sink.getvalue()
    reader = PackedReader(pa.BufferReader(content))
    for start, stop in [
        (0, 0),
        (0, len(ids)),
        (BLOCK_IDS - 1, BLOCK_IDS + 1),
        (3 * BLOCK_IDS, len(ids)),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.ids(0, len(ids) + 1)
    with pytest.raises(ValueError):
        PackedReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    rng = Random(1)
    reference_encode = make_reference_encoder(name)
    texts = [
        None,
        *[
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(1500)
        ],
    ]
    actual = HuggingFaceEncoder(Path(get_tokenizer_path(name)).read_bytes()).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == [reference_encode(text) for text in texts]


def test_edge_case_rows_round_trip_in_id_order_across_files(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(2)
    reference_encode = make_reference_encoder(TOKENIZER_FILE)
    folder = str(tmp_path / "a stream")
    rows = [
        (-5, None),
        (-1, ""),
        (0, generate_text(rng, 60_000)),
        (7, "twin"),
        (7, "twin"),
    ]
    rows += [
        *[(10 + n, generate_text(rng, 40)) for n in range(60)],
        (2**62, "last id"),
        (None, "no id"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rng.sample(rows, len(rows))), "token_ids"
    )
    manifest = write_token_files(
        docs_df, folder, get_tokenizer_path(TOKENIZER_FILE), end_id=0, ids_per_file=300
    ).collect()
    assert len(manifest) > 12
    # Simulate an orphaned file left by a task attempt whose executor was lost.
    Path(folder, manifest[0].name.replace(".ids", "x.ids")).write_bytes(
        Path(folder, manifest[0].name).read_bytes()
    )

    tokens_by_doc = [[*reference_encode(text), 0] for _, text in rows]
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows],
            accumulate(map(len, tokens_by_doc), initial=0),
            tokens_by_doc,
        )
    )
    assert [
        tuple(row) for row in read_token_files(spark, folder).orderBy("start").collect()
    ] == expected
    token_stream = [token_id for doc_tokens in tokens_by_doc for token_id in doc_tokens]
    chunks = sorted(
        read_token_range(
            spark, folder, len(token_stream) - 2_000, len(token_stream) + 9
        ).collect()
    )
    assert [
        token_id for chunk in chunks for token_id in chunk.token_ids
    ] == token_stream[-2_000:]


def test_empty_input_writes_no_token_files_and_existing_directory_raises(
    spark, tmp_path
):
    args = (
        create_documents_df(spark, []),
        str(tmp_path / "stream"),
        get_tokenizer_path(TOKENIZER_FILE),
        0,
    )
    assert (
        write_token_files(*args).collect()
        == read_token_files(spark, args[1]).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)
