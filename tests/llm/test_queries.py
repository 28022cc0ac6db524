"""Validate the built-in queries on generated tables against reference SQL, tokenizer libraries and held-out labels."""

import re
import struct
from hashlib import sha256
from html.parser import HTMLParser
from itertools import accumulate
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from meterhouse.llm import expected_sql, queries
from tests.comparing import assert_same_rows, connect_to_snapshot
from tests.llm.test_token_files import make_reference_encoder


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def table(folder: str, table_name: str, key_column: str, value_column: str) -> dict:
    return dict(
        sorted(
            zip(
                *pq.read_table(
                    f"{folder}/{table_name}.parquet", columns=[key_column, value_column]
                )
                .to_pydict()
                .values()
            )
        )
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.shingle_classes, expected_sql.JACCARD_COMPONENTS_SQL),
        (queries.repeated_passage_removal, expected_sql.REPEATED_PASSAGE_REMOVAL_SQL),
        (queries.archived_captures, expected_sql.ARCHIVED_CAPTURES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with connect_to_snapshot(folder) as connection:
        assert_same_rows(query(spark, folder).collect(), connection.sql(sql).fetchall())


def test_bpe_round_trip_digests_match_reference(spark, folder, library_ids):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in table(folder, "documents", "doc_id", "text").items()
        for ids in [library_ids(text)]
    ]
    assert_same_rows(queries.bpe_round_trip(spark, folder).collect(), expected)


def test_token_stream_offsets_and_checksums_match_reference(spark, folder):
    texts = table(folder, "documents", "doc_id", "text")
    encode = make_reference_encoder(queries.TOKENIZER_FILE)
    sequences = [[*encode(text), 0] for text in texts.values()]
    checksums = [crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in sequences]
    expected = zip(
        texts,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        checksums,
    )
    assert_same_rows(queries.packed_token_stream(spark, folder).collect(), expected)


def test_language_identification_accuracy_on_held_out_documents(spark, folder):
    labels = table(folder, "documents", "doc_id", "lang")
    rows = queries.document_languages(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_contamination_matches_10_gram_overlap_with_benchmark(spark, folder):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*[words[start:] for start in range(10)]))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, table(folder, "benchmark", "item_id", "text").values())
    )
    texts = table(folder, "documents", "doc_id", "text")
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, folder).collect()
    } == expected


def test_every_embedding_is_assigned_to_a_cluster(spark, folder):
    clusters_df = queries.embedding_classes(spark, folder)
    assert clusters_df.dtypes == [
        *[(name, "bigint") for name in ("vec_id", "n_links", "component_id")],
        ("kept", "boolean"),
    ]
    assert sorted(row.vec_id for row in clusters_df.collect()) == list(
        table(folder, "embeddings", "vec_id", "label")
    )


def test_text_extraction_preserves_visible_letters_in_order(spark, folder):
    class VisibleTextParser(HTMLParser):
        text, is_hidden = "", False

        def handle_starttag(self, tag, attributes):
            self.is_hidden = tag in ("script", "style", "title")

        def handle_data(self, data):
            self.text += "" if self.is_hidden else data

    pages = table(folder, "pages", "page_id", "html")
    for row in queries.page_texts(spark, folder).collect():
        parser = VisibleTextParser()
        parser.feed(pages.pop(row.page_id))
        assert list(filter(str.isalpha, row.text)) == list(
            filter(str.isalpha, parser.text)
        )
    assert not pages
