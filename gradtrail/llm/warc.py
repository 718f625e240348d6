"""WARC records (ISO 28500), and a content-addressed archive for them.

A record is stored in two columns. ``head`` holds its exact bytes up to the payload: the WARC header and, for HTTP
records, the HTTP header. ``payload`` holds the rest of its block, with its SHA-256 in ``digest``. The archive
stores all heads in one table and deduplicated payloads in another. Joining them on the digest reconstructs the
original records.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    expr,
    length,
    lit,
    lower,
    md5,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
)

from gradtrail.operators.skew import broadcast_if_small
from gradtrail.session import SHUFFLE_CLEANUP_CONF, settings
from gradtrail.sources.store import StoredTable

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

_DOUBLE_CRLF = "\r\n\r\n"
_RECORDS_PER_BATCH = 200


def extract_header_field(head: Column | str, name: str) -> Column:
    """Extract a WARC header field from ``head`` or a full record. Returns null if the field is missing."""
    header = substring_index(decode(head, "ISO-8859-1"), _DOUBLE_CRLF, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def build_warc_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Convert each (``page_id``, ``url``, ``html``) row to a (``position``, ``head``, ``payload``, ``digest``) record.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest ID becomes a response and
    the rest become revisits. A revisit keeps its ``payload`` column, but its serialised record omits the payload.

    Null HTML becomes an empty payload, and a null or empty URL is written as ``about:blank``. Spaces, tabs and line
    breaks in a URL are percent-encoded. A page with a null ID is a response that no revisit refers to. Duplicate rows
    produce duplicate records, so rows that tie for the lowest ID are all responses. Other columns are ignored,
    payloads are never truncated, and empty input produces empty output.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    hashed_df = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    by_digest = hashed_df.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates_df = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    ).filter("copies > 1")
    originals_df = broadcast_if_small(duplicates_df.drop("copies"))
    is_revisit = coalesce(col("first_id") < col("page_id"), lit(False))

    def build_record_id(id_col: str) -> Column:
        md5_hex = md5(concat_ws(":", id_col, "digest"))
        return regexp_replace(
            md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    target_uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in " \t\r\n":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
            "WARC-Record-ID": build_record_id("page_id"),
            "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": target_uri,
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, build_record_id("first_id")),
            "Page-ID": col("page_id"),
            "Refers-To-Page-ID": when(is_revisit, col("first_id")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    head = concat(warc_header, http_header).cast("binary")
    return hashed_df.join(originals_df, "digest", "left").select(
        col("page_id").alias("position"), head.alias("head"), "payload", "digest"
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(_DOUBLE_CRLF))


class ContentArchive:
    """Stores the ``heads`` and ``payloads`` tables in one directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.heads, self.payloads = (
            StoredTable(spark, f"{folder}/{name}") for name in ("heads", "payloads")
        )

    def add(self, records: DataFrame, tag: str | None = None) -> None:
        """Append records from ``build_warc_records`` or ``read_warc_files``. Repeating the last ``tag`` is a no-op.

        Each payload is keyed by the SHA-256 of its stored bytes, and the job fails if a record's header declares a
        different one. A revisit without a payload uses its declared digest. Payloads are committed first, so a
        partial failure never leaves a head without its payload.
        """
        digest_header = lower(extract_header_field("head", "WARC-Payload-Digest"))
        declared = nullif(
            regexp_extract(digest_header, "^sha256:([0-9a-f]{64})$", 1), lit("")
        )
        computed = col("digest")
        digest = when(
            declared != computed,
            _raise_digest_error(
                "a record's payload does not have its stated digest ", declared
            ),
        )
        file = col("file") if "file" in records.columns else lit(None).cast("string")
        heads_df = records.select(
            file.alias("file"),
            "position",
            "head",
            digest.otherwise(coalesce(computed, declared)).alias("digest"),
        )

        # Deduplicate on the payload bytes. Map-side aggregation means a frequent payload is shuffled once per task.
        payloads_df = (
            records.select("payload")
            .dropna()
            .distinct()
            .withColumn("digest", sha2("payload", 256))
        )
        if self.payloads.exists():
            payloads_df = payloads_df.join(self.payloads.read(), "digest", "anti")
        with settings(
            self.spark,
            {**SHUFFLE_CLEANUP_CONF, "spark.sql.parquet.compression.codec": "zstd"},
        ):
            self.payloads.append(payloads_df, tag)
            self.heads.append(heads_df, tag)

    def records(self) -> DataFrame:
        """Return every archived record with its ``digest``, full ``payload`` and original bytes as ``record``.

        Reading fails if a payload does not match its digest or a response's payload is missing. The payload of
        a revisit is null if its original was never added.
        """
        digest_matches = sha2("payload", 256) == col("digest")
        verified_payload = when(digest_matches, col("payload")).otherwise(
            _raise_digest_error("the archive has a damaged payload ", "digest")
        )
        joined_df = self.heads.read().join(
            self.payloads.read().withColumn("payload", verified_payload),
            "digest",
            "left",
        )
        required_payload = coalesce(
            "payload", _raise_digest_error("the archive lacks the payload ", "digest")
        )
        body = when(
            extract_header_field("head", "WARC-Type") == REVISIT, lit(b"")
        ).otherwise(required_payload)
        return joined_df.withColumn(
            "record", concat("head", body, lit(_DOUBLE_CRLF.encode()))
        )


def _raise_digest_error(message: str, digest: Column | str) -> Column:
    return raise_error(concat(lit(message), digest))


def write_warc_files(
    records: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Write each ``record`` to a new directory of WARC files, ordered by ``file`` and ``position``."""
    sorted_df = records.orderBy("file", "position")
    # The text writer does not validate bytes, and its line separator restores the record terminator.
    unterminated = expr(
        f"substring(record, 1, length(record) - {len(_DOUBLE_CRLF)})"
    ).cast("string")
    sorted_df.select(unterminated).write.text(folder, compression, lineSep=_DOUBLE_CRLF)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files (under 2 GB each) into records keyed by ``file`` and ``position``.

    Revisit records have a null payload. A malformed or truncated file fails the job.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.struct(
            {
                "file": pa.string(),
                "position": pa.int64(),
                "head": pa.binary(),
                "payload": pa.binary(),
            }
        )
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                rows = (
                    (file_path, position, *parts)
                    for position, parts in enumerate(
                        _split_records(file_path, content.as_buffer())
                    )
                )
                while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, schema))

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    records_df = files_df.mapInArrow(
        parse_batches, "file string, position long, head binary, payload binary"
    )
    return records_df.withColumn("digest", sha2("payload", 256))


def _split_records(
    file_path: str, content: pa.Buffer
) -> Iterator[tuple[bytes, bytes | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    terminator = _DOUBLE_CRLF.encode()
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        while (
            not header.endswith(terminator)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(terminator)) != terminator:
            raise ValueError(
                f"{file_path} has a malformed WARC record before byte {stream.tell()}"
            )
        if re.search(rb"(?i)\r\nWARC-Type:[ \t]*revisit\r\n", header):
            yield header + block, None
        else:
            is_http = (
                re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
                and terminator in block
            )
            payload_start = block.index(terminator) + len(terminator) if is_http else 0
            yield header + block[:payload_start], block[payload_start:]
