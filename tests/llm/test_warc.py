"""Tests for WARC round trips and replica fixity audits. The pages and the corruption are synthetic."""

import gzip
import hashlib
import random
from base64 import b32encode
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from barwright.llm import fixity, warc
from tests.llm.support import create_df
from tests.support import in_order, collect_sorted_rows

CAPTURED_AT = datetime(2017, 2, 1, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"


def make_uncompressed_record(page_id: int, size: int = 2_000) -> bytes:
    page = random.Random(page_id).randbytes(size).hex()
    return warc.build_response_record(
        page_id, f"https://example.com/{page_id}", page, CAPTURED_AT
    )


GZIP_MEMBERS = [
    gzip.compress(make_uncompressed_record(page_id), mtime=0) for page_id in range(300)
]
MEMBER_OFFSETS = [0, *accumulate(map(len, GZIP_MEMBERS))]


def write_replicas(
    tmp_path, **files_by_replica: dict[str, list[bytes]]
) -> dict[str, str]:
    for replica, files in files_by_replica.items():
        (tmp_path / replica / "crawl").mkdir(parents=True)
        for name, members in files.items():
            (tmp_path / replica / name).write_bytes(b"".join(members))
    return {replica: str(tmp_path / replica) for replica in files_by_replica}


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def test_write_read_round_trip(spark, tmp_path):
    pages = [
        (page_id, f"https://example.com/{page_id}", f"<p>é{page_id}</p>" * 9_000)
        for page_id in range(20)
    ]
    pages += [
        pages[0],
        (20, "https://example.com/nested", make_uncompressed_record(1).decode()),
        (21, "x:huge", "\x00" * 2**24),
    ]
    archive_dir = tmp_path / "archive"
    edge_case_pages = [(None, None, None), (22, "a b\r\n", "")]
    warc.write_warc(
        create_df(spark, pages + edge_case_pages, PAGES_SCHEMA),
        str(archive_dir),
        CAPTURED_AT,
        file_bytes=1,
    )
    records_df = warc.read_warc(spark, str(archive_dir))
    expected = [(url, html.encode()) for _, url, html in pages] + [
        ("about:blank", b""),
        ("a%20b%0D%0A", b""),
    ]
    assert collect_sorted_rows(
        records_df.filter("NOT type <=> 'metadata'"), "url", "payload"
    ) == in_order(expected)
    files = list(archive_dir.glob("*.warc.gz"))
    assert len(files) > 3 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    assert records_df.groupBy().sum("length").first()[0] == sum(
        file.stat().st_size for file in files
    )


def test_corrupt_byte_changes_merkle_root_but_not_other_leaves():
    for middle_record in (
        make_uncompressed_record(1, 20),
        gzip.compress(make_uncompressed_record(1, 20)),
    ):
        original_leaves, *_, original_root = fixity.build_merkle_levels(
            GZIP_MEMBERS[0] + middle_record + GZIP_MEMBERS[2]
        )
        for offset in range(len(middle_record)):
            leaves, *_, root = fixity.build_merkle_levels(
                GZIP_MEMBERS[0] + flip_bit(middle_record, offset) + GZIP_MEMBERS[2]
            )
            assert root[0]["digest"] != original_root[0]["digest"]
            assert (leaves[0], leaves[-1]) == (
                original_leaves[0],
                original_leaves[-1],
            ) and len(leaves) == 3


def test_audit_traverses_only_corrupted_subtree(spark, tmp_path):
    intact_files = {
        "crawl/a.warc.gz": GZIP_MEMBERS,
        "b.warc": [make_uncompressed_record(1)],
    }
    corrupted_files = intact_files | {
        "crawl/a.warc.gz": [
            *GZIP_MEMBERS[:150],
            flip_bit(GZIP_MEMBERS[150], 900),
            *GZIP_MEMBERS[151:],
        ]
    }
    replicas = write_replicas(
        tmp_path, one=intact_files, two=corrupted_files, three=intact_files
    )
    location = ("two", "crawl/a.warc.gz", MEMBER_OFFSETS[150], len(GZIP_MEMBERS[150]))
    assert collect_sorted_rows(fixity.audit_replicas(spark, replicas)) == [
        (*location, "damaged", None, None),
        (*location, "missing", "https://example.com/150", "one"),
    ]
    suspect_offsets = collect_sorted_rows(
        fixity.find_suspect_records(fixity.build_merkle_trees(spark, replicas), 3),
        "offset",
    )
    assert {offset >> 16 for (offset,) in suspect_offsets} == {
        MEMBER_OFFSETS[150] >> 16
    }


def test_audit_reports_missing_rewritten_moved_and_identically_damaged_records(
    spark, tmp_path
):
    truncated_files = {"cut.warc.gz": [GZIP_MEMBERS[0][:99]]}
    original_files = truncated_files | {
        "lost.warc.gz": GZIP_MEMBERS[:1],
        "rewritten.warc.gz": GZIP_MEMBERS[:2],
        "shifted.warc.gz": GZIP_MEMBERS[:2],
    }
    modified_files = truncated_files | {
        "lost.warc.gz": [],
        "rewritten.warc.gz": [GZIP_MEMBERS[0], GZIP_MEMBERS[9]],
        "shifted.warc.gz": GZIP_MEMBERS[1:2],
    }
    findings_df = fixity.audit_replicas(
        spark,
        write_replicas(
            tmp_path, one=original_files, two=modified_files, three=original_files
        ),
    )
    assert collect_sorted_rows(findings_df, "file", "finding", "replica", "offset") == [
        *(
            ("cut.warc.gz", "damaged", replica, 0)
            for replica in ("one", "three", "two")
        ),
        ("lost.warc.gz", "missing", "two", 0),
        ("rewritten.warc.gz", "missing", "two", MEMBER_OFFSETS[1]),
        ("rewritten.warc.gz", "outvoted", "two", MEMBER_OFFSETS[1]),
        ("shifted.warc.gz", "missing", "two", 0),
        ("shifted.warc.gz", "moved", "two", 0),
    ]


def test_empty_input_writes_valid_empty_replicas(spark, tmp_path):
    replicas = {name: str(tmp_path / name) for name in ("one", "two")}
    for replica_dir in replicas.values():
        warc.write_warc(create_df(spark, [], PAGES_SCHEMA), replica_dir, CAPTURED_AT)
    assert (
        collect_sorted_rows(warc.read_warc(spark, replicas["one"]))
        == collect_sorted_rows(fixity.audit_replicas(spark, replicas))
        == []
    )


def make_third_party_record(headers: str, block: bytes = b"page") -> bytes:
    """Build a synthetic uncompressed record in the style of other archiving tools."""
    return (
        f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("algorithm", ["md5", "sha1", "SHA-1", "sha256", "sha-512"])
@pytest.mark.parametrize(
    "spell", [bytes.hex, lambda digest: b32encode(digest).decode()]
)
def test_common_digest_formats_detect_modified_block(algorithm, spell):
    digest = hashlib.new(algorithm.replace("-", "").lower(), b"page").digest()
    header = f"WARC-Block-Digest: {algorithm}:{spell(digest)}"
    data = (
        make_third_party_record(header)
        + make_third_party_record(header, b"cage")
        + make_third_party_record(header)
    )
    assert [record.intact for record in warc.split_records(data)] == [True, False, True]


@pytest.mark.parametrize(
    "digest", ["", "crc32:0a1b2c3d", "sha1:dnATzg7g9tesAHWHkS66MQTPqrw="]
)
def test_record_with_unknown_digest_format_is_treated_as_intact(digest):
    (record,) = warc.split_records(
        make_third_party_record(f"WARC-Block-Digest: {digest}")
    )
    assert record.intact


def test_parses_folded_headers_and_bracketed_uris():
    headers = "WARC-Type:\r\n\tresource\r\nWARC-Target-URI:\r\n <http://a.example/b>"
    (record,) = warc.split_records(make_third_party_record(headers))
    assert (record.type, record.url) == ("resource", "http://a.example/b")
