"""Tests for ingesting delivered files. All file contents, including the corrupt bytes, are synthetic."""

import csv
import io
import os
import random

from pyspark.sql.functions import posexplode, substring_index, transform

from gradtrail.plans.intake import queries
from gradtrail.session import settings
from gradtrail.sources import csv_text
from gradtrail.sources.csv_records import read_records
from gradtrail.sources.tables import Tables
from tests.support import assert_same_rows, table, values


def test_record_and_field_parsing_matches_csv_module(spark):
    rng = random.Random(11)
    texts = [
        "".join(
            rng.choices(["a", "é", " ", "\\", ",", ",", '"', '"', "\n", "\r\n"], k=25)
        )
        for _ in range(500)
    ]
    parsed_records = transform(csv_text.records("text"), csv_text.fields)
    files = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, records in files.select("text", parsed_records).collect():
        assert records == [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ], repr(text)


def redecode_as_utf8(text: str | None) -> str:
    return (text or "").encode("latin-1").decode("utf-8", "ignore")


def test_inbox_files_are_ordered_by_modification_time(spark, tmp_path):
    for mtime, name in enumerate(["b/résumé 1.txt", "a/z.csv", "a/y.csv"], 1):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name[0])
        os.utime(tmp_path / name, (mtime, mtime))
    inbox = Tables(spark, None, {"delivered_files": str(tmp_path)})["delivered_files"]
    assert values(inbox, "file_id", "file_name", "file_bytes") == [
        (1, "résumé 1.txt", b"b"),
        (2, "z.csv", b"a"),
        (3, "y.csv", b"a"),
    ]


def test_manually_maintained_files_preserve_line_order(spark, tmp_path):
    (tmp_path / "degrees.csv").write_bytes(
        b'\xef\xbb\xbftitle,type\r\nBA,\r\n"B\xff, A",Bachelor\'s\r\n'
    )
    (tmp_path / "cases.csv").write_text(
        "\N{BYTE ORDER MARK}all\nopen,selectivity,Open\n"
    )
    tables = Tables(
        spark,
        None,
        {
            "degree_list": f"{tmp_path}/degrees.csv",
            "odds_cases": f"{tmp_path}/cases.csv",
        },
    )
    assert tables["degree_list"].collect() == [
        (2, "BA", None),
        (3, "B, A", "Bachelor's"),
    ]
    assert tables["odds_cases"].collect() == [
        (1, "all", []),
        (2, "open", ["selectivity", "Open"]),
    ]


TINY_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "0",
}


def test_records_and_numbering_are_preserved_across_input_splits(spark, tmp_path):
    rng = random.Random(17)
    tokens = ["a", "é", " ", "\r", ",", ",", '"', '"', "\n", "\r\n"]
    texts = {
        name: "".join(rng.choices(tokens, k=4000)) + 'a"a\n'
        for name in ("one.csv", "two.csv")
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    unsplit_files = spark.createDataFrame(
        list(texts.items()), "file string, text string"
    )
    expected = unsplit_files.select("file", posexplode(csv_text.records("text")))
    with settings(spark, TINY_SPLIT_CONF):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        records = read_records(spark, str(tmp_path), csv_text.LATIN_1)
    actual = values(records, substring_index("file", "/", -1), "record_no", "record")
    assert actual == values(expected, *expected.columns)
    assert sum("\n" in record for _, _, record in actual) > 100


def test_export_rows_are_independent_of_split_size(spark, awkward_dir, tmp_path):
    export = Tables(spark, awkward_dir)["crm_enrollments"].limit(60).coalesce(1)
    export.write.csv(path := f"{tmp_path}/export.csv", header=True, escape='"')
    expected = Tables(spark, None, {"crm_enrollments": path})[
        "crm_enrollments"
    ].toArrow()
    with settings(spark, TINY_SPLIT_CONF):
        assert_same_rows(
            Tables(spark, None, {"crm_enrollments": path})["crm_enrollments"], expected
        )
