"""Tests for reading and writing WARC files. All pages, URLs and archives, including corrupt ones, are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from meterhouse.llm.warc import (
    assemble_captures,
    list_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from meterhouse.llm.warc_format import decode_records, digest
from tests.builders import create_df
from tests.llm.corpus import with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAYLOAD = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: str = ""
) -> bytes:
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}Content-Length: {len(block)}\r\n"
    return f"{header}\r\n{block}\r\n\r\n".encode()


def page_id(metadata: list) -> str | None:
    (record,) = metadata
    return record.fields.get("page-id")


def test_edge_case_pages_round_trip_across_archives(spark, tmp_path, no_broadcasts):
    long_html = "<p>long" * 400_000
    rows = [
        (5, "http://a.example/ä b\r\nX: 1", EDGE_CASE_PAYLOAD),
        (2, None, EDGE_CASE_PAYLOAD),
        (2, None, EDGE_CASE_PAYLOAD),
        (None, "", EDGE_CASE_PAYLOAD),
    ]
    rows += [
        (7, "http://b.example", None),
        (8, "http://b.example", ""),
        (9, "http://c.example/x?y#z", long_html),
    ]
    pages_df = with_clashing_columns(create_df(spark, PAGES_SCHEMA, rows), "original")
    archives_df = write_archives(pages_df, str(tmp_path / "crawl"), bytes_per_archive=1)
    captures = resolve_revisits(assemble_captures(read_records(archives_df))).collect()

    actual = Counter()
    for capture in captures:
        payload_record = (capture.original or capture).response
        assert (
            capture.response.declared_digest
            == f"sha1:{payload_record.payload_digest}"
            == f"sha1:{digest(payload_record.payload)}"
        )
        assert capture.response.record_type == (
            "revisit" if capture.original else "response"
        )
        refers_to = capture.original and page_id(capture.original.metadata)
        actual[
            page_id(capture.metadata),
            capture.response.target_uri,
            payload_record.payload.decode(),
            refers_to,
        ] += 1
    assert actual == Counter(
        [
            ("2", "about:blank", EDGE_CASE_PAYLOAD, None),
            ("2", "about:blank", EDGE_CASE_PAYLOAD, "2"),
            ("5", "http://a.example/%C3%A4%20b%0D%0AX:%201", EDGE_CASE_PAYLOAD, "2"),
            (None, "about:blank", EDGE_CASE_PAYLOAD, "2"),
            ("7", "http://b.example", "", None),
            ("8", "http://b.example", "", "7"),
            ("9", "http://c.example/x?y#z", long_html, None),
        ]
    )
    requests = {
        (request.start_line, request.fields["host"])
        for capture in captures
        for request in capture.requests
    }
    assert ("GET /x?y HTTP/1.1", "c.example") in requests
    contents = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "crawl").glob("*.warc.gz")
    ]
    assert (
        len(contents) == 7
        and sum(content.count(EDGE_CASE_PAYLOAD.encode()) for content in contents) == 1
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "é"), (2, "u", "é"), (3, "u", "a"), (4, "u", "a")],
    )
    records_df = read_records(
        write_archives(pages_df, str(tmp_path / "crawl"), min_revisit_bytes=2),
        keep_payloads=False,
    )
    type_counts = Counter(row.record_type for row in records_df.collect())
    assert (
        type_counts["response"],
        type_counts["revisit"],
        type_counts["request"],
        type_counts["metadata"],
    ) == (3, 1, 4, 4)


def test_assembles_captures_from_links_in_either_direction_across_archives(
    spark, tmp_path
):
    folder = tmp_path / "a+b %41 crawl"
    folder.mkdir()
    responses = [
        make_warc_record("response", "r1", block="one"),
        make_warc_record("resource", "r2", "q2"),
        make_warc_record("response", "bare"),
    ]
    related_records = [
        make_warc_record("metadata", "m1", "q1", "r1"),
        make_warc_record("request", "q1", "r1"),
        make_warc_record("request", "q2"),
    ]
    related_records += [
        make_warc_record("metadata", "m2", "q2"),
        make_warc_record("request", "q3", "lost"),
        make_warc_record("metadata", "m3", "lost"),
    ]
    skewed_records = [
        make_warc_record("response", "hot"),
        *[make_warc_record("metadata", f"h{i}", "hot") for i in range(60)],
    ]
    Path(folder, "one.warc").write_bytes(
        b"".join(
            [
                make_warc_record("warcinfo", "info"),
                *responses,
                make_warc_record("request", "lone"),
            ]
        )
    )
    Path(folder, "two.warc.gz").write_bytes(
        gzip.compress(b"".join(related_records + skewed_records))
    )

    rows = assemble_captures(
        read_records(list_archives(spark, str(folder))), records_per_row=10
    ).collect()
    assert {
        row.capture_id: (
            row.response and row.response.payload,
            [record.record_id for record in row.requests + row.metadata],
        )
        for row in rows
        if row.capture_id != "<hot>"
    } == {
        "<r1>": (b"one", ["<q1>", "<m1>"]),
        "<r2>": (b"", ["<q2>", "<m2>"]),
        "<bare>": (b"", []),
        "<lost>": (None, ["<q3>", "<m3>"]),
        "<lone>": (None, ["<lone>"]),
    }
    hot_key_rows = [row for row in rows if row.capture_id == "<hot>"]
    assert (
        sum(len(row.metadata) for row in hot_key_rows) == 60
        and max(len(row.metadata) for row in hot_key_rows) <= 20
    )
    assert [row.part for row in hot_key_rows if row.response] == [0]


@pytest.mark.parametrize(
    "content",
    [b"not an archive", make_warc_record("response", "r", block="twelve bytes")[:-10]],
)
def test_corrupt_archive_raises(content):
    with pytest.raises(ValueError):
        list(decode_records(pa.BufferReader(content)))


def test_empty_input_produces_no_archives_or_captures(spark, tmp_path):
    archives_df = write_archives(
        create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "crawl")
    )
    assert (
        archives_df.collect()
        == resolve_revisits(assemble_captures(read_records(archives_df))).collect()
        == []
    )
