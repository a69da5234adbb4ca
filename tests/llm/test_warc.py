"""Test ARC reading and WARC conversion with hand-built valid and corrupt archives."""

import gzip
import hashlib
import random
import uuid
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dawnchorus.llm import archive_files
from dawnchorus.llm.archive_files import (
    _to_text_writer_batch,
    read_arc,
    read_warc,
    write_archives,
)
from dawnchorus.llm.warc import convert_arc, list_captures
from tests.support import assert_same_rows, rows_of, settings

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE = "<p>é</p>".encode() * 20
# A payload that mimics record headers and contains every byte value.
ADVERSARIAL_PAYLOAD = (
    b"\n\nhttp://x/ 1.2.3.4 19990101000000 text/html 3\nWARC/1.1\r\n\r\n"
    + bytes(range(256))
)


def record(version: int, url: str, block: bytes, date: str = "19970214093000") -> bytes:
    v2_fields = " 200 abc123 - 77 old.arc" * (version == 2)
    return (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc(version: int, *records: bytes) -> list[bytes]:
    return [
        record(version, f"filedesc://v{version}.arc", b"%d 0 Tests\nURL\n" % version),
        *records,
    ]


def convert_and_read_warc(spark, tmp_path: Path, files: dict[str, bytes]):
    (tmp_path / "arc").mkdir()
    for name, content in files.items():
        (tmp_path / "arc" / name).write_bytes(content)
    convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    return read_warc(spark, f"{tmp_path}/warc")


def test_converts_arc_v1_and_v2_to_valid_warc_records(spark, tmp_path):
    v1_records = arc(
        1,
        record(1, "http://a/late copy", HTTP_HEADERS + PAGE, "19990101000000"),
        record(
            1, "http://a/tricky", HTTP_HEADERS + ADVERSARIAL_PAYLOAD, "199702140930"
        ),
        record(1, "http://a/small", HTTP_HEADERS + b"x" * 99),
        record(1, "dns:a", b"a. 60 IN A 192.0.2.7", "19971399000000"),
    )
    v2_records = arc(
        2,
        record(2, "http://b/first", HTTP_HEADERS + PAGE),
        record(2, "http://b/small", HTTP_HEADERS + b"x" * 99),
        record(2, "http://b/empty", HTTP_HEADERS),
        record(2, "http://b/long", HTTP_HEADERS + b"z" * 5_000_000),
        *[record(2, "http://b/twice", HTTP_HEADERS + b"y" * 100)] * 2,
    )
    files = {
        "1.arc": b"".join(v1_records),
        "2.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    records = convert_and_read_warc(spark, tmp_path, files)
    expected = [
        ("http://a/late%20copy", PAGE, "http://b/first"),
        ("http://a/tricky", ADVERSARIAL_PAYLOAD, None),
        ("http://a/small", b"x" * 99, None),
        ("http://b/first", PAGE, None),
        ("http://b/small", b"x" * 99, None),
        ("http://b/empty", b"", None),
        ("http://b/long", b"z" * 5_000_000, None),
        ("http://b/twice", b"y" * 100, None),
        ("http://b/twice", b"y" * 100, "http://b/twice"),
    ]
    assert_same_rows(
        list_captures(records, F.col("headers")["warc-target-uri"]),
        [
            {
                "label": url,
                "payload_bytes": len(payload),
                "payload_digest": hashlib.sha256(payload).hexdigest(),
                "record_type": "revisit" if original_url else "response",
                "refers_to": original_url,
            }
            for url, payload, original_url in expected
        ],
    )

    rows = records.collect()
    by_url = {row.headers.get("warc-target-uri"): row for row in rows}
    assert by_url["http://a/tricky"].headers["warc-date"] == "1997-02-14T09:30:00Z"
    assert by_url["dns:a"].headers["warc-date"] == "1970-01-01T00:00:00Z"
    assert [by_url[url].headers["warc-type"] for url in ("dns:a", None)] == [
        "resource",
        "warcinfo",
    ]
    assert by_url["http://a/late%20copy"][2:] == (HTTP_HEADERS, b"")
    ids = {uuid.UUID(row.headers["warc-record-id"].strip("<>")) for row in rows}
    assert len(ids) == len(v1_records + v2_records) and {
        record_id.version for record_id in ids
    } == {5}
    for row in rows:
        digest = hashlib.sha256(row.http_headers + row.payload).hexdigest()
        assert row.headers["warc-block-digest"] == f"sha256:{digest}"

    members = []
    for path in (tmp_path / "warc").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == len(rows)
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )


def test_reading_resumes_after_corrupt_gzip_members(spark, tmp_path):
    records = arc(
        2,
        *(
            record(2, f"http://a/{n}", HTTP_HEADERS + ADVERSARIAL_PAYLOAD)
            for n in range(6)
        ),
    )
    members = [gzip.compress(raw_record) for raw_record in records]
    members[1] += bytes(9)
    members[3] = members[3][:10] + b"\xff\x1f\x8b" * 20
    members[5] = b"no" + members[5][2:]
    (tmp_path / "broken.arc.gz").write_bytes(b"".join(members))
    rows = read_arc(spark, str(tmp_path)).orderBy("offset").collect()[1:]
    actual = [row.problem or row.url[-1] for row in rows]
    assert actual == ["0", "1", "corrupt", "3", "corrupt", "5"]
    assert {(row.archive, row.version) for row in rows} == {("v2.arc", 2)}
    assert {row.payload for row in rows if not row.problem} == {ADVERSARIAL_PAYLOAD}
    assert len({row.offset for row in rows}) == len(rows)


def test_malformed_records_are_retained_and_flagged_without_losing_valid_records(
    spark, tmp_path
):
    valid = record(1, "http://a/sound", HTTP_HEADERS + PAGE)
    to_truncate = record(1, "http://a/cut", HTTP_HEADERS + PAGE)
    files = {
        "stray.arc": b"".join(arc(1, b"stray line\n", valid, to_truncate[:-50])),
        "broken.arc.gz": gzip.compress(arc(2)[0]) + b"not gzip",
    }
    rows = convert_and_read_warc(spark, tmp_path, files).collect()
    actual = sorted(
        (row.headers["warc-type"], row.headers.get("arc-problem", "")) for row in rows
    )
    assert actual == [
        ("metadata", "corrupt"),
        ("metadata", "unreadable"),
        ("response", ""),
        ("response", "truncated"),
        *[("warcinfo", "")] * 2,
    ]
    assert b"stray line\n" in [row.payload for row in rows]


def test_reads_additional_arc_v2_fields(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(
        b"".join(arc(2, record(2, "http://a/", HTTP_HEADERS)))
    )
    actual = read_arc(spark, str(tmp_path)).filter("offset > 0")
    assert_same_rows(
        actual, [{"archive": "v2.arc", "status": "200", "checksum": "abc123"}]
    )


def test_empty_folder_returns_no_records(spark, tmp_path):
    assert convert_and_read_warc(spark, tmp_path, {}).collect() == []


@pytest.mark.parametrize("size", [0, 5, 17 << 20])
def test_member_with_line_separator_is_valid_gzip(size):
    line = _to_text_writer_batch([gzip.compress(bytes(size), 1)] * 2)["content"][
        0
    ].as_py()
    assert gzip.decompress(line + b"\0") == bytes(2 * size)


def test_long_header_line_is_parsed_as_one_record(spark, tmp_path):
    url = "http://a/" + "long/" * 20_000
    records = convert_and_read_warc(
        spark,
        tmp_path,
        {"a.arc": b"".join(arc(1, record(1, url, HTTP_HEADERS + PAGE)))},
    )
    actual = [
        (row.headers.get("warc-target-uri"), row.payload) for row in records.collect()
    ]
    assert actual[1:] == [(url, PAGE)]


def test_archives_roll_over_by_size_and_each_starts_with_header(spark, tmp_path):
    payloads = [
        random.Random(n).randbytes(30_000 if n == 9 else 900) for n in range(40)
    ]
    header, *captures = arc(
        2, *(record(2, "http://a/", payload) for payload in payloads)
    )
    rows = [(raw_record, raw_record is header) for raw_record in (header, *captures)]
    records = spark.createDataFrame(rows, "record binary, is_header boolean").coalesce(
        1
    )
    write_archives(records, f"{tmp_path}/arc", ".arc.gz", file_bytes=5_000)
    sizes = sorted(path.stat().st_size for path in (tmp_path / "arc").glob("*.arc.gz"))
    assert sizes[-2] < 6_500 and sizes[-1] < 36_000
    actual = read_arc(spark, f"{tmp_path}/arc").filter("offset > 0")
    assert_same_rows(
        actual,
        [{"payload": payload, "version": 2, "problem": None} for payload in payloads],
    )


def test_streaming_oversized_files_matches_whole_file_read(
    spark, tmp_path, monkeypatch
):
    payloads = [random.Random(n).randbytes(3_000) for n in range(20)]
    records = arc(2, *(record(2, "http://a/", payload) for payload in payloads))
    members = [gzip.compress(raw_record) + bytes(40) for raw_record in records]
    members[5] = b"no" + members[5][2:]
    for name, parts in {
        "100% é.arc.gz": members,
        "a.arc": records,
        "b.arc": records[:2],
    }.items():
        (tmp_path / name).write_bytes(b"".join(parts))
    expected = rows_of(read_arc(spark, str(tmp_path)))
    assert len(expected) == 2 * len(records) + 2

    monkeypatch.setattr(archive_files, "WHOLE_FILE_BYTES", 10_000)
    monkeypatch.setattr(archive_files, "_BATCH_BYTES", 17)
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "10000"}):
        assert_same_rows(read_arc(spark, str(tmp_path)), expected)
    assert not archive_files._can_stream("unknown://store/a.arc")
