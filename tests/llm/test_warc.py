"""All pages and records in these tests, including the corrupt ones, are synthetic."""

import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from gradtrail.llm import warc
from gradtrail.session import settings
from tests.llm.corpora import create_test_df
from tests.support import FIXED_TIMESTAMP, values

PAGE_SCHEMA = "page_id long, url string, html string"


def record(warc_type: str, block: bytes, *header_fields: str) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"WARC-Type: {warc_type}",
            *header_fields,
            f"content-length:  {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    huge = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n" * 50_000
    pages = [
        (5, "http://a.test/5", large),
        (3, "http://a.test/ 3\r\nPage-ID: 0", large),
        (None, None, large),
    ]
    pages += [
        (6, "", small),
        (7, None, small),
        (8, None, None),
        (9, None, ""),
        *[(10, "http://a.test/ü", huge)] * 2,
    ]
    archive = warc.ContentArchive(spark, f"{tmp_path}/archive")
    archive.add(
        warc.build_warc_records(
            create_test_df(spark, pages, PAGE_SCHEMA), FIXED_TIMESTAMP
        )
    )

    header_cols = (
        warc.extract_header_field("record", name)
        for name in ("Page-ID", "WARC-Type", "Refers-To-Page-ID")
    )
    assert values(archive.records(), *header_cols, col("payload").cast("string")) == [
        (None, "response", None, large),
        *[("10", "response", None, huge)] * 2,
        ("3", "response", None, large),
        ("5", "revisit", "3", large),
        *(
            (page_id, "response", None, html)
            for page_id, html in zip("6789", [small, small, "", ""], strict=True)
        ),
    ]
    digests = sorted(
        hashlib.sha256(html.encode()).hexdigest() for html in (large, small, huge, "")
    )
    assert values(archive.payloads.read(), "digest") == digests

    warc.write_warc_files(archive.records(), f"{tmp_path}/files")
    restored_archive = warc.ContentArchive(spark, f"{tmp_path}/copy")
    restored_archive.add(warc.read_warc_files(spark, f"{tmp_path}/files"))
    assert values(restored_archive.records(), "record", "payload") == values(
        archive.records(), "record", "payload"
    )


def test_skewed_payload_is_spread_across_partitions(spark, tmp_path):
    html_expr = "repeat(md5(string(id * (id % 2))), 4) AS html"
    pages_df = spark.range(4000, numPartitions=8).selectExpr(
        "id AS page_id", "'http://a.test/' AS url", html_expr
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        archive = warc.ContentArchive(spark, f"{tmp_path}/archive")
        warc_df = warc.build_warc_records(pages_df, FIXED_TIMESTAMP)
        archive.add(warc_df)
        for records_df in (warc_df, archive.records()):
            partition_sizes = Counter(
                row.task
                for row in records_df.withColumn("task", spark_partition_id()).collect()
            )
            assert partition_sizes.total() == 4000
            assert max(partition_sizes.values()) <= 1000


def test_external_files_round_trip_exactly_with_deduplicated_payloads(spark, tmp_path):
    image = bytes(range(256))
    content_type = "Content-Type: application/http;msgtype=response"
    files = {
        "a.warc": [
            record("warcinfo", b"software: test"),
            record("response", b"HTTP/1.0 200 OK\r\n\r\n" + image, content_type),
        ],
        "b.warc.gz": [
            record(
                "response", b"HTTP/1.1 200 \xff\r\nX: y\r\n\r\n" + image, content_type
            ),
            record("resource", image),
        ],
    }
    archive = warc.ContentArchive(spark, f"{tmp_path}/archive")
    for name, records in [*files.items(), ("b.warc.gz", files["b.warc.gz"])]:
        (tmp_path / name).write_bytes(
            b"".join(map(gzip.compress if name.endswith("gz") else bytes, records))
        )
        archive.add(warc.read_warc_files(spark, f"{tmp_path}/{name}"), tag=name)
    assert values(archive.payloads.read(), "payload") == [image, b"software: test"]

    warc.write_warc_files(archive.records(), f"{tmp_path}/out", compression="none")
    output_bytes = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "out").glob("part-*"))
    )
    assert output_bytes == b"".join(files["a.warc"] + files["b.warc.gz"])


def test_rejects_digest_mismatch_and_truncated_file(spark, tmp_path):
    archive = warc.ContentArchive(spark, f"{tmp_path}/archive")
    corrupt_records = {
        "stated digest": record(
            "resource", b"abc", f"WARC-Payload-Digest: sha256:{'0' * 64}"
        ),
        "malformed": record("resource", b"abc")[:-5],
    }
    for index, (message, content) in enumerate(corrupt_records.items()):
        (tmp_path / f"{index}.warc").write_bytes(content)
        with pytest.raises(Exception, match=message):
            archive.add(warc.read_warc_files(spark, f"{tmp_path}/{index}.warc"))
    assert not archive.heads.exists()


def test_read_raises_on_corrupt_or_missing_payload(spark, tmp_path):
    archive = warc.ContentArchive(spark, str(tmp_path))
    archive.add(
        warc.build_warc_records(
            create_test_df(spark, [(1, None, "text")], PAGE_SCHEMA), FIXED_TIMESTAMP
        )
    )
    payloads_df = archive.payloads.read()
    for invalid_df, message in [
        (payloads_df.withColumn("payload", lit(b"test")), "damaged"),
        (payloads_df.limit(0), "lacks"),
    ]:
        archive.payloads.replace(invalid_df)
        with pytest.raises(Exception, match=message):
            archive.records().collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = warc.ContentArchive(spark, str(tmp_path))
    archive.add(
        warc.build_warc_records(create_test_df(spark, [], PAGE_SCHEMA), FIXED_TIMESTAMP)
    )
    assert archive.records().collect() == []
