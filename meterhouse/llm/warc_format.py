"""Encode and parse WARC 1.1 (ISO 28500) records, and parse the HTTP messages they contain."""

import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa

HTTP_CONTENT_TYPE = "application/http"
WARC_FIELDS_CONTENT_TYPE = "application/warc-fields"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 31
_MAX_LINE_BYTES = 2**24
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def encode_record(fields: dict[str, str], block: bytes) -> bytes:
    """Encode a record as its own gzip member, so it can be read independently of earlier records."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    return zlib.compress(record, level=1, wbits=_GZIP_WINDOW_BITS)


def decode_records(source: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from a plain or gzipped archive. Raise if it is corrupt."""
    is_gzip = source.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
    source.seek(0)
    stream = io.BufferedReader(
        pa.CompressedInputStream(source, "gzip") if is_gzip else source, 2**18
    )
    while version := stream.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:40]!r}")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"record {fields.get('warc-record-id')} is cut short or has no length"
            )
        yield fields, block


def parse_fields(raw_fields: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name. Values of a repeated field are joined with commas."""
    fields = {}
    for line in _HEADER_FOLD.sub(" ", raw_fields.decode(errors="replace")).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def split_block(
    content_type: str, block: bytes
) -> tuple[str | None, dict[str, str], bytes]:
    """Split a content block into its HTTP start line, HTTP headers or metadata fields, and undecoded payload."""
    if content_type.startswith(WARC_FIELDS_CONTENT_TYPE):
        return None, parse_fields(block), b""
    if not content_type.startswith(HTTP_CONTENT_TYPE):
        return None, {}, block
    separator = _END_OF_HEADERS.search(block)
    start_line, _, headers = block[: separator.start()].partition(b"\n")
    return (
        start_line.decode(errors="replace").strip(),
        parse_fields(headers),
        block[separator.end() :],
    )
