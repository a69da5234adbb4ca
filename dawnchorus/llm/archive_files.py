"""Read ARC and WARC files into rows, and write rows as record-compressed archive files.

Spark lists and commits the files, so any storage it supports will work. It loads each file whole
into a task, so output files are kept small. Large inputs, such as crawler output, are streamed
through Arrow instead, provided Arrow can open them.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dawnchorus.llm.corpus import use_small_batches
from dawnchorus.sources.schemas import conform
from dawnchorus.sources.storage import change_suffix, input_bytes

FILE_HEADER = "filedesc://"
_BATCH_BYTES = 4 << 20
# Starting a Python task costs as much as reading megabytes, so small files are coalesced.
_TASK_BYTES = 32 << 20
# Larger files are streamed: Spark would keep several copies of each in memory, and cannot load
# files of 2 GB or more.
WHOLE_FILE_BYTES = 64 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_PADDING = re.compile(rb"\0*")
_INFLATE_BYTES = 16 << 10
_BUFFER_BYTES = 64 << 10

# ARC header patterns by format version. Old crawlers left spaces in URLs, so anchor on the date.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>\S.*?) "
)
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_HEADER_PREFIX + rb"(?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ "
        rb"(?P<length>\d{1,18})\r?\n"
    ),
}
_ARC_SCHEMA = (
    "file string, archive string, version int, offset bigint, url string, ip string, date string, "
    "content_type string, status string, checksum string, location string, problem string, "
    "http_headers binary, payload binary"
)
_WARC_SCHEMA = (
    "file string, headers map<string, string>, http_headers binary, payload binary"
)
_HTTP_HEADERS = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)


def _read_chunk(file: io.BufferedReader, start: int) -> bytes:
    """Read a chunk at offset ``start``. The result is empty only at EOF."""
    file.seek(start)
    return file.read1(_INFLATE_BYTES)


def _skip_padding(file: io.BufferedReader, start: int) -> int:
    while padding_length := _PADDING.match(_read_chunk(file, start)).end():
        start += padding_length
    return start


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. The gzip module is slow when members are small."""

    def __init__(self, file: io.BufferedReader, start: int):
        self._file = file
        self._start = start
        self._given = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._given

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            if self._inflater.eof:
                self._start = _skip_padding(self._file, self._start)
                if not _read_chunk(self._file, self._start):
                    return 0
                self._inflater = zlib.decompressobj(_GZIP_WBITS)
            inflater = self._inflater
            chunk = _read_chunk(self._file, self._start)
            data = inflater.decompress(chunk, len(buffer))
            if not (chunk or data or inflater.eof):
                raise EOFError("A gzip member breaks off")
            self._start += len(chunk) - len(
                inflater.unused_data or inflater.unconsumed_tail
            )
        buffer[: len(data)] = data
        self._given += len(data)
        return len(data)


def _open(file: io.BufferedReader, start: int = 0) -> BinaryIO:
    """Return an uncompressed stream over a plain or gzipped file, from offset ``start``."""
    file.seek(start)
    if file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        return io.BufferedReader(_GzipMemberReader(file, start), _BUFFER_BYTES)
    file.seek(start)
    return file


def _find_member_end(file: io.BufferedReader, start: int) -> int | None:
    """Return the end offset of the gzip member at ``start``, or None if there is no valid one."""
    inflater = zlib.decompressobj(_GZIP_WBITS)
    with suppress(zlib.error):
        while chunk := _read_chunk(file, start):
            inflater.decompress(chunk)
            start += len(chunk)
            if inflater.eof:
                return start - len(inflater.unused_data)
    return None


def _find_resync_offset(file: io.BufferedReader, start: int) -> int | None:
    """Find the next valid gzip member after the first corruption at or beyond ``start``."""
    while end := _find_member_end(file, start):
        start = _skip_padding(file, end)
    while chunk := _read_chunk(file, start + 1):
        skipped, magic_byte, _ = chunk.partition(_GZIP_MAGIC[:1])
        start += len(skipped) + len(magic_byte)
        if magic_byte and _find_member_end(file, start):
            return start
    return None


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, as a corrupt file may misstate it or be truncated."""
    chunks = []
    try:
        while length > 0 and (chunk := stream.read1(min(length, _BATCH_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
    except EOFError:
        pass
    return b"".join(chunks)


def _split_http(block: bytes) -> dict:
    match = _HTTP_HEADERS.match(block)
    end = match.end() if match else 0
    return {"http_headers": block[:end], "payload": block[end:]}


def _parse_arc_header(line: bytes, version: int) -> tuple[dict, int] | None:
    """Parse a header line into its fields and the ARC version in effect from that line on."""
    for candidate_version in (
        (2, 1) if line.startswith(FILE_HEADER.encode()) else (version,)
    ):
        if match := _ARC_HEADER_PATTERNS[candidate_version].fullmatch(line):
            fields = match.groupdict().items()
            return {
                name: value.decode(errors="replace") for name, value in fields
            }, candidate_version
    return None


def _read_arc_segment(
    stream: BinaryIO, version: int, archive: str | None, first: int
) -> Iterator[dict]:
    """Yield records until EOF or the next stream corruption, with offsets starting at ``first``."""
    offset = first
    try:
        while line := stream.readline():
            if header := _parse_arc_header(line, version):
                record, version = header
                declared_length = int(record.pop("length"))
                block = _read_up_to(stream, declared_length)
                record |= _split_http(block)
                record["problem"] = (
                    "truncated" if len(block) < declared_length else None
                )
                if record["url"].startswith(FILE_HEADER):
                    archive = record["url"].removeprefix(FILE_HEADER)
            else:
                record = {"problem": "unreadable", "http_headers": b"", "payload": line}
            if line.strip():
                yield record | {
                    "archive": archive,
                    "version": version,
                    "offset": offset,
                }
            offset = first + stream.tell()
    except (EOFError, zlib.error):
        metadata = {"archive": archive, "version": version, "offset": offset}
        yield {**metadata, "problem": "corrupt", **_split_http(b"")}


def _read_arc_records(file: io.BufferedReader) -> Iterator[dict]:
    start, context = 0, (1, None, 0)
    while start is not None:
        last_record = {}
        for last_record in _read_arc_segment(_open(file, start), *context):
            yield last_record
        if last_record.get("problem") != "corrupt":
            return
        start = _find_resync_offset(file, start)
        context = (
            last_record["version"],
            last_record["archive"],
            last_record["offset"] + 1,
        )


def _read_warc_records(file: io.BufferedReader) -> Iterator[dict]:
    stream = _open(file)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:80]!r}")
        headers, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t":
                headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        declared_length = int(headers["content-length"])
        block = _read_up_to(stream, declared_length)
        if len(block) < declared_length:
            raise ValueError(f"Record {headers.get('warc-record-id')} breaks off")
        is_http = headers.get("content-type", "").startswith("application/http")
        parts = (
            _split_http(block) if is_http else {"http_headers": b"", "payload": block}
        )
        yield {"headers": list(headers.items()), **parts}


def _open_arrow_file(name: str) -> pa.NativeFile:
    """Open a Spark file URI with Arrow, which needs percent-encoding and ``s3:`` for ``s3a:``."""
    fs, path = FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", name), safe="/:@"))
    return fs.open_input_file(path)


def _can_stream(name: str) -> bool:
    with suppress(OSError, pa.ArrowException), _open_arrow_file(name):
        return True
    return False


def _load_input_files(spark: SparkSession, path: str) -> DataFrame:
    """Load each file's ``path`` and ``content``; ``content`` is null for files to be streamed."""
    raw_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files_df = raw_df.select("path", "content")
    num_tasks = max(
        spark.sparkContext.defaultParallelism, input_bytes(files_df) // _TASK_BYTES
    )
    large_df = files_df.where(F.col("length") > WHOLE_FILE_BYTES).drop("content")
    if (sample_path := large_df.agg(F.min("path")).first()[0]) and _can_stream(
        sample_path
    ):
        small_df = files_df.where(F.col("length") <= WHOLE_FILE_BYTES).coalesce(
            num_tasks
        )
        return large_df.unionByName(small_df, allowMissingColumns=True)
    return files_df.coalesce(num_tasks)


def _read_files(
    spark: SparkSession,
    path: str,
    records: Callable[[io.BufferedReader], Iterator[dict]],
    schema: str,
) -> DataFrame:
    use_small_batches(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_records(batch: pa.RecordBatch) -> Iterator[dict]:
        for name, data in zip(batch["path"].to_pylist(), batch["content"]):
            raw = (
                pa.BufferReader(data.as_buffer())
                if data.is_valid
                else _open_arrow_file(name)
            )
            with io.BufferedReader(raw, _BATCH_BYTES) as file:
                yield from ({"file": name, **record} for record in records(file))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for record in chain.from_iterable(map(iter_records, batches)):
            rows.append(record)
            size += len(record["payload"]) + 1_000
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return _load_input_files(spark, path).mapInArrow(read_partition, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped ARC v1 or v2 files into one row per record, including file headers.

    Header lines may have any length. Records are delimited only by their declared length, so a
    payload may contain arbitrary bytes. ``problem`` is ``truncated`` for a record cut short by EOF,
    ``unreadable`` for an unparseable line, which is kept as the payload, and ``corrupt`` where
    decompression fails. Reading resumes at the next valid gzip member, and later offsets continue
    from the point of corruption.
    """
    return _read_files(spark, path, _read_arc_records, _ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into one row per record, lowercasing header names. Corrupt files raise."""
    return _read_files(spark, path, _read_warc_records, _WARC_SCHEMA)


def _to_text_writer_batch(members: list[bytes]) -> pa.RecordBatch:
    """Concatenate gzip members, minus the final zero byte that Spark adds as the line separator.

    That byte is the most significant byte of the last record's length (gzip ISIZE). It is nonzero
    for records of 16 MiB or more, so an empty member is appended to supply the zero.
    """
    if members[-1][-1]:
        members = [*members, gzip.compress(b"", mtime=0)]
    return pa.record_batch({"content": [b"".join([*members[:-1], members[-1][:-1]])]})


def write_archives(
    records: DataFrame,
    path: str,
    suffix: str,
    file_bytes: int = 32 << 20,
    level: int = 3,
) -> None:
    """Write archives to a new directory, with each binary ``record`` as a separate gzip member.

    A file rolls over after the record that brings it to ``file_bytes``. A record marked
    ``is_header`` starts a new file and is repeated at the top of each of its rollover files.
    """

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        header, members, size = [], [], 0
        for batch in batches:
            for record, is_header in zip(
                batch["record"], batch["is_header"].to_pylist()
            ):
                member = gzip.compress(record.as_buffer(), level, mtime=0)
                if members and (is_header or size >= file_bytes):
                    yield _to_text_writer_batch(members)
                    members = [] if is_header else list(header)
                    size = 0
                header = [member] if is_header else header
                members.append(member)
                size += len(member)
        if members:
            yield _to_text_writer_batch(members)

    use_small_batches(records.sparkSession)
    df = conform(records, {"record": "binary", "is_header": "boolean"})
    files_df = df.mapInArrow(build_archives, "content binary").select(
        F.col("content").cast("string")
    )
    files_df.write.options(maxRecordsPerFile=1).text(
        path, compression="none", lineSep="\0"
    )
    change_suffix(records.sparkSession, path, ".txt", suffix)
