"""Convert legacy ARC crawls to WARC 1.1, deduplicating payloads with revisit records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dawnchorus.llm.archive_files import FILE_HEADER, read_arc, write_archives
from dawnchorus.llm.corpus import materialise
from dawnchorus.operators.joins import lookup_join

# The WARC revisit profile for identical payloads, and the UUID namespace for URLs (RFC 4122).
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_NAMESPACE = "6ba7b8119dad11d180b400c04fd430c8"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def _record_id() -> Column:
    """Build a version 5 UUID from the file, offset, URL and date, so ids are stable across runs."""
    name = F.concat_ws(" ", "file", "offset", "url", "date").cast("binary")
    hex_digest = F.sha1(F.concat(F.unhex(F.lit(_URL_NAMESPACE)), name))
    variant = F.translate(hex_digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    fields = [
        hex_digest.substr(1, 8),
        hex_digest.substr(9, 4),
        hex_digest.substr(14, 3),
        variant,
    ]
    fields += [hex_digest.substr(18, 3), hex_digest.substr(21, 12)]
    return F.format_string("<urn:uuid:%s-%s-5%s-%s%s-%s>", *fields)


def _warc_date() -> Column:
    """Format an ARC date, with or without seconds, as ISO 8601. Invalid dates become the epoch."""
    digits = F.rpad("date", 14, "0")
    iso_date = F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return F.when(iso_date.try_cast("timestamp").isNotNull(), iso_date).otherwise(
        _UNKNOWN_DATE
    )


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _with_warc_metadata(arc_records: DataFrame) -> DataFrame:
    """Add ``record_id``, ``warc_date``, ``record_type``, ``payload_digest`` and ``target``."""
    record_type = (
        F.when(F.col("url").isNull(), "metadata")
        .when(F.col("url").startswith(FILE_HEADER), "warcinfo")
        .when(F.length("http_headers") > 0, "response")
        .otherwise("resource")
    )
    return arc_records.withColumns(
        {
            "record_id": _record_id(),
            "warc_date": _warc_date(),
            "record_type": record_type,
            "payload_digest": _digest(F.col("payload")),
            "target": F.replace(
                F.translate("url", "\t\r", "  "), F.lit(" "), F.lit("%20")
            ),
        }
    )


def _find_revisits(records: DataFrame, min_bytes: int, precedence: Column) -> DataFrame:
    """Return the ``record_id`` and ``original`` capture of each response with a duplicate payload."""
    valid_responses = records.filter("record_type = 'response' AND problem IS NULL")
    capture = F.struct(precedence.alias("rank"), "record_id", "target", "warc_date")
    candidates = valid_responses.filter(F.length("payload") >= min_bytes)
    digest_index = materialise(
        candidates.select("payload_digest", capture.alias("capture"))
    )
    payloads = digest_index.groupBy("payload_digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("captures")
    )
    captures = digest_index.select("payload_digest", "capture.record_id")
    duplicates = lookup_join(
        captures, payloads.filter("captures > 1"), "payload_digest", "inner"
    )
    return materialise(
        duplicates.filter("record_id != original.record_id").select(
            "record_id", "original"
        )
    )


def _format_header_fields(fields: Mapping[str, Column]) -> Column:
    """Format fields as CRLF-terminated ``name: value`` lines, skipping null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines).cast("binary")


def _serialise_records(records: DataFrame) -> DataFrame:
    record_type = F.col("record_type")
    original = F.col("original")
    problem = F.col("problem")
    is_warcinfo = record_type == "warcinfo"
    is_revisit = original.isNotNull()
    warcinfo_fields = {
        "format": F.lit("WARC File Format 1.1"),
        "description": F.format_string(
            "Converted from %s, ARC version %d", "archive", "version"
        ),
        "arc-header": F.trim(
            F.regexp_replace(F.col("payload").cast("string"), r"\s+", " ")
        ),
    }
    block = (
        F.when(is_warcinfo, _format_header_fields(warcinfo_fields))
        .when(is_revisit, F.col("http_headers"))
        .otherwise(F.concat("http_headers", "payload"))
    )
    content_type = (
        F.when(is_warcinfo, "application/warc-fields")
        .when(record_type == "response", "application/http;msgtype=response")
        .when(F.col("content_type").contains("/"), F.col("content_type"))
        .otherwise("application/octet-stream")
    )
    is_capture = record_type.isin("response", "resource")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(record_type),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("warc_date"),
        "WARC-Target-URI": F.when(is_capture, F.col("target")),
        "WARC-IP-Address": F.when(
            is_capture & ~F.col("ip").isin("-", "0.0.0.0"), F.col("ip")
        ),
        "WARC-Payload-Digest": F.when(is_capture, F.col("payload_digest")),
        "WARC-Block-Digest": _digest(F.col("block")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": original.warc_date,
        "WARC-Truncated": F.when(problem == "truncated", "unspecified"),
        "ARC-Problem": problem,
        "ARC-Source": F.concat("archive", F.lit(" "), "offset"),
        "Content-Type": content_type,
        "Content-Length": F.length("block"),
    }
    parts = (
        F.lit(b"WARC/1.1\r\n"),
        _format_header_fields(headers),
        F.lit(b"\r\n"),
        "block",
        F.lit(b"\r\n\r\n"),
    )
    return records.withColumn("block", block).select(F.concat(*parts).alias("record"))


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    revisit_bytes: int = 100,
    precedence: Column | None = None,
) -> None:
    """Convert each ARC record to a WARC record and write them to the new directory ``warc_path``.

    File headers become ``warcinfo``, HTTP captures ``response``, other captures ``resource`` and
    corrupt byte ranges ``metadata``, so nothing is dropped. Responses with identical payloads of at
    least ``revisit_bytes`` are deduplicated: the first by ``precedence`` keeps the payload, with ties
    broken by the smallest record id, and the rest become ``revisit`` records that refer to it.
    ``precedence`` is an expression over the columns of ``read_arc`` and defaults to the date.

    Payloads may be empty or of any length. Invalid dates become the epoch, and an empty input
    directory produces archives with no records.
    """
    records = _with_warc_metadata(read_arc(spark, arc_path))
    precedence = F.col("warc_date") if precedence is None else precedence
    revisits = _find_revisits(records, revisit_bytes, precedence)
    write_archives(
        _serialise_records(records.join(revisits, "record_id", "left")),
        warc_path,
        ".warc.gz",
    )


def list_captures(warc_records: DataFrame, label: Column) -> DataFrame:
    """List each response or revisit with its ``label``, payload size and digest, and ``refers_to``.

    ``label`` is an expression over the columns of ``read_warc``. ``payload_bytes`` and
    ``payload_digest`` are computed from the stored payload. For a revisit, they come from the
    original response, whose label is ``refers_to``, and are null if that response is missing.
    """
    headers = F.col("headers")
    captures = warc_records.select(
        label.alias("label"),
        headers["warc-type"].alias("record_type"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "stored_in"
        ),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    captures = materialise(captures.filter("record_type IN ('response', 'revisit')"))
    responses = captures.filter("record_type = 'response'")
    originals = responses.drop("record_type").withColumnRenamed("label", "refers_to")
    revisits = captures.filter("record_type = 'revisit'").select(
        "label", "record_type", "stored_in"
    )
    resolved = lookup_join(revisits, originals, "stored_in")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("stored_in")
