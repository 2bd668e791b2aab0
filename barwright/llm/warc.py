"""Read and write web archives (WARC 1.1, ISO 28500), with each record compressed as a separate gzip member."""

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    map_batches,
    sanitize_text,
    iter_text_chunks,
)
from barwright.sources import files

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_START_PATTERN = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n)++)\r\n")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DIGEST_PATTERN = re.compile(r"(md5|sha-?(?:1|256|512)):([0-9a-z]+)=*")
_RECORD_END = b"\r\n\r\n"
_RECORD_SCHEMA = "file string, offset long, length long, intact boolean, type string, url string, payload binary"


@dataclass(frozen=True)
class Record:
    """A byte range of an archive file: one valid record, or corrupt data if ``headers`` is empty."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""

    @property
    def intact(self) -> bool:
        return bool(self.headers)

    @property
    def type(self) -> str | None:
        return self.headers.get("warc-type")

    @property
    def url(self) -> str | None:
        """The target URI, without the angle brackets that WARC 1.0 puts around it."""
        uri = self.headers.get("warc-target-uri")
        return uri[1:-1] if uri and uri[0] + uri[-1] == "<>" else uri

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block


def _compute_block_digest(block: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(block).digest()).decode()}"


def _is_digest_mismatch(digest: str, block: bytes) -> bool:
    """Return whether a base32 or hex digest fails to match the block. Unrecognized digest formats are ignored."""
    declared = _DIGEST_PATTERN.fullmatch(digest.lower())
    if not declared:
        return False
    actual = hashlib.new(
        declared[1].replace("-", ""), block, usedforsecurity=False
    ).digest()
    encodings = actual.hex(), b32encode(actual).decode().rstrip("=").lower()
    return any(
        len(encoded) == len(declared[2]) and encoded != declared[2]
        for encoded in encodings
    )


def _build_record(
    warc_type: str,
    name: str,
    captured_at: datetime,
    block: bytes,
    extra_headers: dict[str, str],
) -> bytes:
    """Build an uncompressed record. Its ID is derived from its name and content, so task retries are deterministic."""
    digest = _compute_block_digest(block)
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {digest}').urn}>",
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Block-Digest": digest,
        **extra_headers,
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{header}: {value}\r\n" for header, value in headers.items()
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _RECORD_END


def build_response_record(
    page_id: int | None, url: str, html: str, captured_at: datetime
) -> bytes:
    body = html.encode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
    target_uri = (
        re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
        or "about:blank"
    )
    extra_headers = {
        "WARC-Target-URI": target_uri,
        "Content-Type": "application/http; msgtype=response",
    }
    return _build_record(
        "response",
        f"{page_id} {target_uri}",
        captured_at,
        http_header.encode() + body,
        extra_headers,
    )


def _parse_uncompressed_record(data: bytes, offset: int) -> Record | None:
    header_match = _HEADER_PATTERN.match(data, offset)
    if not header_match:
        return None
    unfolded = _LINE_FOLD_PATTERN.sub(" ", header_match[1].decode(errors="replace"))
    header_fields = (line.partition(":") for line in unfolded.split("\r\n")[:-1])
    headers = {name.lower(): value.strip() for name, _, value in header_fields}
    if not re.fullmatch(
        "[0-9]{1,10}", content_length := headers.get("content-length", "")
    ):
        return None
    end = header_match.end() + int(content_length)
    if not data.startswith(_RECORD_END, end):
        return None
    block = data[header_match.end() : end]
    if _is_digest_mismatch(headers.get("warc-block-digest", ""), block):
        return None
    return Record(offset, end + len(_RECORD_END) - offset, headers, block)


def _parse_record_at(data: bytes, offset: int) -> Record | None:
    """Parse the record at ``offset``. Return None if it is truncated, malformed or fails a checksum."""
    if data[offset] != 0x1F:
        return _parse_uncompressed_record(data, offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    end = offset
    try:
        while not decompressor.eof and end < len(data):
            chunk = data[end : end + (1 << 14)]
            parts.append(decompressor.decompress(chunk))
            end += len(chunk)
    except zlib.error:
        return None
    content = b"".join(parts)
    record = _parse_uncompressed_record(content, 0) if decompressor.eof else None
    if record is None or record.length != len(content):
        return None
    return Record(
        offset,
        end - len(decompressor.unused_data) - offset,
        record.headers,
        record.block,
    )


def split_records(data: bytes) -> Iterator[Record]:
    """Split an uncompressed or per-record gzipped file into records that cover every byte.

    Corrupt byte ranges are yielded without headers, and parsing resumes at the next valid record.
    """
    consumed = position = 0
    while match := _RECORD_START_PATTERN.search(data, position):
        if record := _parse_record_at(data, match.start()):
            if consumed < record.offset:
                yield Record(consumed, record.offset - consumed)
            yield record
            consumed = position = record.offset + record.length
        else:
            position = match.start() + 1
    if consumed < len(data):
        yield Record(consumed, len(data) - consumed)


def _write_archives(blocks: DataFrame, output_dir: str, blocks_per_file: int) -> None:
    """Write the binary column ``content`` to ``.warc.gz`` files in a new directory. Each value must end in a NUL byte.

    Spark has no binary sink, but its text sink passes bytes through and commits files safely when tasks are retried.
    It appends a separator to each value, so the trailing NUL byte is stripped and used as the line separator.
    """
    spark = blocks.sparkSession
    text = F.substring("content", 1, F.octet_length("content") - 1).cast("string")
    writer = blocks.select(text).write.option("maxRecordsPerFile", blocks_per_file)
    writer.text(output_dir, compression="none", lineSep="\0")
    for name in list(files.list_dir(spark, output_dir)):
        partition_id, file_index = re.fullmatch(
            r"part-(\d+)-.*c(\d+)\.txt", name
        ).groups()
        files.move(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/pages-{partition_id}-{file_index}.warc.gz",
        )


def _compress_pages(
    batches: Iterator[pa.RecordBatch], captured_at: datetime, level: int
) -> Iterator[Columns]:
    for chunk, pages in iter_text_chunks(batches):
        rows = zip(chunk["page_id"].to_pylist(), chunk["url"].to_pylist(), pages)
        members = [
            zlib.compress(build_response_record(*row, captured_at), level, _GZIP_WBITS)
            for row in rows
        ]
        # A gzip member ends with the high byte of its uncompressed size, which is zero for records under 16 MiB.
        if members[-1][-1]:
            padding_record = _build_record(
                "metadata", _compute_block_digest(members[-1]), captured_at, b"", {}
            )
            members.append(zlib.compress(padding_record, level, _GZIP_WBITS))
        yield {"content": [b"".join(members)]}


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    file_bytes: int = 1 << 25,
    level: int = 3,
) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC response record, without a shuffle.

    ``output_dir`` must not exist yet. Each file holds about ``file_bytes`` of uncompressed pages and is gzipped at
    ``level``. Null HTML is written as an empty page, a null or empty URL becomes ``about:blank``, and whitespace and
    control characters in URLs are percent-encoded.
    """
    sanitized_pages = pages.select(
        "page_id", sanitize_text("url"), sanitize_text("html").alias("text")
    )
    blocks = map_batches(
        sanitized_pages,
        partial(_compress_pages, captured_at=captured_at, level=level),
        "content binary",
    )
    _write_archives(blocks, output_dir, max(1, file_bytes // CHUNK_BYTES))


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files as rows of ``file`` (the relative path) and ``content``.

    Each file is loaded whole, so it must be under 2 GB and fit in a task's memory. Empty files are skipped.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_path = F.substr(
        "path", F.lit(len(files.qualify_path(spark, input_dir).rstrip("/")) + 2)
    )
    return (
        reader.load(input_dir)
        .filter("length > 0")
        .select(relative_path.alias("file"), "content")
    )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def to_columns(file: str, records: list[Record]) -> Columns:
        names = "offset", "length", "intact", "type", "url", "payload"
        return {"file": [file] * len(records)} | {
            name: [getattr(rec, name) for rec in records] for name in names
        }

    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            records = []
            for record in split_records(content.as_py()):
                records.append(record)
                if record.offset - records[0].offset >= CHUNK_BYTES:
                    yield to_columns(file, records)
                    records = []
            yield to_columns(file, records)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``file``, ``offset``, ``length``, ``type``, ``url`` and ``payload`` of each record under ``input_dir``.

    Each corrupt byte range produces a row with ``intact`` set to false.
    """
    return map_batches(
        read_archive_files(spark, input_dir), _read_records, _RECORD_SCHEMA
    )
