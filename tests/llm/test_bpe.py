"""Tests for BPE encoding and decoding. All texts and malformed byte sequences are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import fragments, transducers
from meterhouse.llm.bpe import Codec, decode_ids, encode_and_decode, encode_texts
from meterhouse.llm.fragments import SPLIT_PATTERN, get_tokenizer_path
from meterhouse.llm.queries import RANKS_FILE
from meterhouse.llm.transducers import (
    REPLACEMENT_CHAR,
    BpeTransducer,
    StreamDecoder,
    parse_ranks,
)
from tests.builders import create_df
from tests.llm.corpus import (
    assert_passed_through,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = [
    *"abe's\n\n   \t\r.,-=01é漢😀\xa0\N{EM SPACE}\x1c\x85",
    "'ll",
    " the",
    "<|endoftext|>",
]


def reference_bpe_encode(piece: bytes, ranks: dict) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("seed", range(10))
def test_transducer_matches_reference_with_shuffled_ranks_and_unreachable_tokens(seed):
    rng = Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    transducer = BpeTransducer(ranks)
    for piece in (bytes(rng.choices(b"abc", k=rng.randrange(30))) for _ in range(200)):
        assert transducer.encode(piece) == reference_bpe_encode(piece, ranks)


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_when_caches_overflow(name, monkeypatch):
    monkeypatch.setattr(transducers, "CACHED_STATES", 50)
    monkeypatch.setattr(fragments, "CACHED_FRAGMENTS", 50)
    content = Path(get_tokenizer_path(name)).read_bytes()
    rng = Random(0)
    reference_encoder = tiktoken.Encoding(
        name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=parse_ranks(content),
        special_tokens={},
    )
    codec = Codec(content)
    for _ in range(3):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(500)
        ]
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == [
            reference_encoder.encode_ordinary(text) for text in texts
        ]
        assert codec.decode(ids).to_pylist() == texts


def test_pretokenization_matches_tiktoken_for_recent_unicode_letters_and_digits(
    library_ids,
):
    alphanumeric_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(0x40000)))
    )
    recent_chars = [
        character for character in alphanumeric_chars if not character.isprintable()
    ]
    texts = [f"{character}'s" for character in recent_chars] + [
        "a\u088f's 1\U00011de0'll é\U000323b0\U000323b1!'d"
    ]
    codec = Codec(Path(get_tokenizer_path(RANKS_FILE)).read_bytes())
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert sum(ids != library_ids(text) for text, ids in zip(texts, encoded)) == 0


def test_lookahead_does_not_grow_with_input_length(ranks):
    transducer, lookaheads = BpeTransducer(ranks), []
    for repeats in (400, 20_000):
        for pattern in (b"a", b"-", b"the", "漢".encode()):
            transducer.encode(pattern * repeats)
        lookaheads.append(transducer.longest_lookahead())
    assert lookaheads[0] == lookaheads[1] <= 2 * max(map(len, ranks))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5"
            ),
            max_size=4,
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = StreamDecoder(BYTE_RANKS)
    text = ""
    pending_bytes = b""
    for chunk in chunks:
        decoded_chunk, pending_bytes = decoder.feed(chunk, pending_bytes)
        text += decoded_chunk
    assert text + decoder.decode([], pending_bytes) == bytes(sum(chunks, [])).decode(
        errors="replace"
    )


def test_multibyte_character_is_buffered_only_until_complete(ranks, library_ids):
    decoder, (letter_id, emoji_start_id, emoji_end_id) = StreamDecoder(
        ranks
    ), library_ids("a😀")
    text, pending_bytes = decoder.feed([letter_id, emoji_start_id])
    assert (text, decoder.feed([emoji_end_id], pending_bytes)) == ("a", ("😀", b""))


def test_edge_case_rows_round_trip(spark, library_ids):
    texts = [
        None,
        "",
        " ",
        "".join(EDGE_CASE_FRAGMENTS),
        (None, "twin"),
        (None, "twin"),
        generate_text(Random(0), 200_000),
        "x" * 5_000,
    ]
    df = with_clashing_columns(
        create_documents_df(spark, texts), "token_ids", "decoded_text"
    )
    rows = encode_and_decode(df, get_tokenizer_path(RANKS_FILE)).collect()
    assert len(rows) == len(texts)
    assert all(
        (row.token_ids, row.decoded_text)
        == (library_ids(row.text or ""), row.text or "")
        for row in rows
    )
    assert_passed_through(rows)


def test_encode_and_decode_work_independently(spark, library_ids):
    path = get_tokenizer_path(RANKS_FILE)
    assert encode_texts(
        create_documents_df(spark, ["né 😀"]), path
    ).first().token_ids == library_ids("né 😀")
    assert encode_texts(create_documents_df(spark, []), path).collect() == []
    sequences = [
        None,
        [],
        library_ids("né 😀"),
        library_ids("😀")[:1],
        [-1, None, 10**6],
    ]
    decoded = decode_ids(
        create_df(spark, "token_ids array<int>", [(ids,) for ids in sequences]), path
    ).collect()
    assert [row.decoded_text for row in decoded] == [
        "",
        "",
        "né 😀",
        REPLACEMENT_CHAR,
        REPLACEMENT_CHAR * 3,
    ]
