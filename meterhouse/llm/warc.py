"""Write pages to WARC archives, read archive records, and group them into captures."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.stores import (
    create_file,
    repartition_by_file,
    new_file_name,
    open_file,
    write_files,
)
from meterhouse.llm.tables import KeyedTable
from meterhouse.llm.tasks import distribute_package, iter_slices
from meterhouse.llm.warc_format import (
    WARC_FIELDS_CONTENT_TYPE,
    HTTP_CONTENT_TYPE,
    decode_records,
    digest,
    encode_record,
    split_block,
)
from meterhouse.operators.joins import join_group_aggregates, materialize_join_side
from meterhouse.session import materialize

PAGE_ID_FIELD = "page-id"
BYTES_PER_ARCHIVE = 2**30

# Standard WARC profile URI for a revisit whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BYTES_PER_BATCH = 2**22
_RECORDS_PER_BATCH = 2**12
_EMPTY_DIGEST = digest(b"")
_CAPTURE_RECORD_TYPES = ("resource", "response", "revisit")
_MANIFEST_SCHEMA = pa.schema(
    {"name": pa.string(), "n_captures": pa.int64(), "n_bytes": pa.int64()}
)
_COLUMN_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "concurrent_to": "warc-concurrent-to",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        [*_COLUMN_FIELDS, "path", "start_line", "payload_digest"], pa.string()
    )
    | {
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    bytes_per_archive: int = BYTES_PER_ARCHIVE,
) -> DataFrame:
    """Write each page's ``page_id``, ``url`` and ``html`` to a new folder of WARC files and return the manifest.

    Each page produces a request, a response and a metadata record containing its id. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id gets the response, and the others get a revisit
    record that refers to it. Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL
    becomes ``about:blank``, and invalid URI characters are percent-encoded. Every row becomes a separate capture,
    including duplicate rows and rows with a null id, which sort last. Other columns are ignored, and empty input
    produces no archives.
    """
    keyed_pages = KeyedTable(pages, "page_id", "html")
    crawl_id = uuid4()
    warc_date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(
        batches: Iterator[pa.RecordBatch], location: str
    ) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for file_index, first_row in enumerate(rows):
            file_name = new_file_name(file_index, ".warc.gz")
            n_captures = 0
            with create_file(location, file_name) as sink:
                warcinfo_fields = {
                    "WARC-Type": "warcinfo",
                    "WARC-Record-ID": _make_record_id(crawl_id, file_name),
                    "WARC-Date": warc_date,
                }
                n_bytes = sink.write(
                    encode_record(
                        warcinfo_fields | {"Content-Type": WARC_FIELDS_CONTENT_TYPE},
                        b"format: WARC File Format 1.1\r\n",
                    )
                )
                for row in chain([first_row], rows):
                    n_bytes, n_captures = (
                        n_bytes + sink.write(_encode_capture(row, crawl_id, warc_date)),
                        n_captures + 1,
                    )
                    if n_bytes >= bytes_per_archive:
                        break
            yield {"name": file_name, "n_captures": n_captures, "n_bytes": n_bytes}

    payload = F.ifnull(F.col("row.html"), F.lit("")).cast("binary")
    dedup_candidates = keyed_pages.rows.where(F.length(payload) >= min_revisit_bytes)
    digests = materialize(
        dedup_candidates.select("key", F.unhex(F.sha2(payload, 256)).alias("sha256"))
    )
    duplicate_groups = (
        digests.groupBy("sha256")
        .agg(F.min("key").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = join_group_aggregates(
        digests, duplicate_groups, ["sha256"], "n", salt_by="key"
    ).where("key != original")
    rows = keyed_pages.attach(revisits.select("key", "original"))
    rows = rows.select(
        "key", "original", "row.page_id", "row.url", payload.alias("payload")
    )
    return write_files(rows, folder, write_partition, _MANIFEST_SCHEMA)


def _encode_capture(page: dict, crawl_id: UUID, warc_date: str) -> bytes:
    uri = quote(page["url"] or "about:blank", _URI_PUNCTUATION)
    capture_id = _make_record_id(crawl_id, page["key"])

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        fields: dict[str, str],
        block: bytes,
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": warc_date,
            "WARC-Target-URI": uri,
        }
        return encode_record(
            common_fields | fields | {"Content-Type": content_type}, block
        )

    def build_concurrent_record(
        record_type: str, content_type: str, block: str
    ) -> bytes:
        record_id = _make_record_id(crawl_id, f"{page['key']}/{record_type}")
        return build_record(
            record_type,
            record_id,
            content_type,
            {"WARC-Concurrent-To": capture_id},
            block.encode(),
        )

    record_type, body, fields = (
        "response",
        page["payload"],
        {"WARC-Payload-Digest": f"sha1:{digest(page['payload'])}"},
    )
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
    if page["original"] is not None:
        record_type, body = "revisit", b""
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(crawl_id, page["original"]),
        }
    host, _, resource = uri.partition("#")[0].partition("//")[2].partition("/")
    return (
        build_concurrent_record(
            "request",
            f"{HTTP_CONTENT_TYPE}; msgtype=request",
            f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        )
        + build_record(
            record_type,
            capture_id,
            f"{HTTP_CONTENT_TYPE}; msgtype=response",
            fields,
            http_header.encode() + body,
        )
        + build_concurrent_record(
            "metadata",
            WARC_FIELDS_CONTENT_TYPE,
            (
                ""
                if page["page_id"] is None
                else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
            ),
        )
    )


def _make_record_id(crawl_id: UUID, name: object) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid5(crawl_id, str(name))}>"


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` of each archive in a folder or glob without a manifest, such as another crawler's output."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(location).select("path")


def read_records(archives: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Read the archive at each ``path`` into one row per record. Each archive is streamed by a single task.

    ``fields`` holds the HTTP headers or metadata fields. ``payload_bytes`` and ``payload_digest`` are computed from
    the bytes read, even when ``keep_payloads=False`` leaves ``payload`` null. A corrupt archive fails the read.
    """
    distribute_package(archives.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as source:
                rows, batch_bytes = [], 0
                for warc_fields, block in decode_records(source):
                    rows.append(_record_to_row(path, warc_fields, block, keep_payloads))
                    batch_bytes += len(block)
                    if (
                        batch_bytes >= _BYTES_PER_BATCH
                        or len(rows) >= _RECORDS_PER_BATCH
                    ):
                        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                        rows, batch_bytes = [], 0
                if rows:
                    yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)

    records = repartition_by_file(archives.select("path")).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    concurrent_ids = F.regexp_extract_all(
        F.ifnull("concurrent_to", F.lit("")), F.lit(r"[^\s,]+"), 0
    )
    return records.withColumns(
        {"concurrent_to": concurrent_ids, "date": F.col("date").try_cast("timestamp")}
    )


def _record_to_row(
    path: str, warc_fields: dict[str, str], block: bytes, keep_payload: bool
) -> tuple:
    start_line, fields, payload = split_block(
        warc_fields.get("content-type", ""), block
    )
    derived_values = (
        path,
        start_line,
        digest(payload) if payload else _EMPTY_DIGEST,
        fields,
        len(payload),
    )
    return (
        *map(warc_fields.get, _COLUMN_FIELDS.values()),
        *derived_values,
        payload if keep_payload else None,
    )


def assemble_captures(records: DataFrame, records_per_row: int = 100) -> DataFrame:
    """Group records into captures, each with a ``capture_id``, ``response``, and ``requests`` and ``metadata`` arrays.

    The response may also be a revisit or resource record. A request or metadata record belongs to a response if
    either references the other in ``WARC-Concurrent-To``, even across archives, or if it references a record that is
    directly linked to the response. Ties go to the lowest id. Unmatched records form captures with a null response,
    keyed by the id they reference or, failing that, their own id.

    A capture with more than roughly ``records_per_row`` records is split across additional rows with ``part`` > 0 and
    a null response. Duplicate records are preserved, other record types are dropped, and empty input returns no rows.
    """
    record_id = F.ifnull("record_id", F.md5(F.to_json(F.struct("*"))))
    records = materialize(
        records.select(_RECORD_SCHEMA.names).withColumn("record_id", record_id)
    )
    responses = records.where(F.col("record_type").isin(*_CAPTURE_RECORD_TYPES))
    concurrent_records = records.where(F.col("record_type").isin("request", "metadata"))

    record_to_capture = materialize(
        _map_records_to_captures(responses, concurrent_records)
    )
    part_counts = record_to_capture.groupBy("capture_id").agg(
        F.ceil(F.count("*") / records_per_row).alias("parts")
    )
    record_struct = F.struct(*_RECORD_SCHEMA.names)
    grouped_records = (
        concurrent_records.join(record_to_capture, "record_id")
        .join(
            materialize_join_side(part_counts.where("parts > 1")), "capture_id", "left"
        )
        .groupBy(
            "capture_id",
            F.pmod(F.xxhash64("record_id"), F.ifnull("parts", F.lit(1))).alias("part"),
        )
        .agg(F.collect_list(record_struct).alias("records"))
    )
    captures = responses.select(
        F.col("record_id").alias("capture_id"),
        F.expr("0L AS part"),
        record_struct.alias("response"),
    )
    requests = _filter_records_by_type("request").alias("requests")
    metadata = _filter_records_by_type("metadata").alias("metadata")
    joined = captures.join(grouped_records, ["capture_id", "part"], "full")
    return joined.select("capture_id", "part", "response", requests, metadata)


def _filter_records_by_type(record_type: str) -> Column:
    """Return a capture's ``records`` of the given type, sorted by record id."""

    def compare_ids(left: Column, right: Column) -> Column:
        return (left.record_id > right.record_id).cast("int") - (
            left.record_id < right.record_id
        ).cast("int")

    return F.array_sort(
        F.filter(
            F.ifnull("records", F.array()),
            lambda record: record.record_type == record_type,
        ),
        compare_ids,
    )


def _map_records_to_captures(
    responses: DataFrame, concurrent_records: DataFrame
) -> DataFrame:
    """Map the ``record_id`` of each request and metadata record to its ``capture_id``."""
    references = concurrent_records.select(
        "record_id", F.explode_outer("concurrent_to").alias("named")
    )
    references = references.withColumn("named", F.ifnull("named", "record_id"))
    links_to_responses = references.join(
        responses.selectExpr("record_id AS named"), "named", "semi"
    ).select("record_id", "named")
    links_from_responses = responses.select(F.explode("concurrent_to"), "record_id")
    direct_links = materialize(
        links_to_responses.union(links_from_responses)
        .groupBy("record_id")
        .agg(F.min("named").alias("capture_id"))
    )
    fallback_links = (
        references.join(direct_links, "record_id", "anti")
        .join(direct_links.withColumnRenamed("record_id", "named"), "named", "left")
        .groupBy("record_id")
        .agg(F.ifnull(F.min("capture_id"), F.min("named")))
    )
    return direct_links.union(fallback_links)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original`` with the ``response`` and ``metadata`` of the capture a revisit refers to, or null if none."""
    captures = materialize(captures.drop("original"))
    rows = captures.select(
        F.struct("*").alias("row"), F.col("response.refers_to").alias("wanted")
    )
    revisits = rows.where(F.col("wanted").isNotNull())
    non_revisits = captures.where(F.col("response.record_type") != "revisit")
    non_revisits = non_revisits.select(
        F.col("capture_id").alias("wanted"),
        F.struct("response", "metadata").alias("original"),
    )
    originals = (
        revisits.groupBy("wanted")
        .count()
        .join(non_revisits, "wanted", "left")
        .dropDuplicates(["wanted"])
    )
    resolved = join_group_aggregates(
        revisits, originals, ["wanted"], "count", "row.capture_id"
    ).select("row.*", "original")
    return resolved.unionByName(
        rows.where(F.col("wanted").isNull()).select("row.*"), allowMissingColumns=True
    )
