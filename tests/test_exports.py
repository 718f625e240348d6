"""Tests for CSV exports and inbox folders on the small-file and large-file read paths. All data is synthetic."""

import csv
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gradtrail import cli
from gradtrail.session import settings
from gradtrail.sources.csv_exports import read_csv
from gradtrail.sources.store import StoredTable
from tests.support import sort_nulls_first, values

SCHEMA = "id string, note string, score int, flag boolean"
NOTES = [
    "a,b",
    'say "hi"',
    "back\\",
    "two\r\nlines",
    "one\nfeed\r",
    " outer ",
    "#007",
    "李😀",
]


@pytest.fixture(params=["128m", "40"], ids=["small files", "large files"])
def any_route(request, spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def export(path: Path, *rows, line_end: str = "\n", encoding: str = "utf-8") -> str:
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(
            file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
        ).writerows(rows)
    return str(path)


def test_resolves_reordered_missing_and_extra_columns_by_name(
    spark, tmp_path, any_route
):
    export(
        tmp_path / "plain.csv",
        ["id", "note", "score", "flag"],
        *(["01", note, 1, "true"] for note in NOTES),
    )
    reordered_rows = ["Flag", "two\nlines", " SCORE", "id", "note"], *(
        ["false", "x", 2, "02", note] for note in NOTES
    )
    export(tmp_path / "wider [1] 100%.csv", *reordered_rows)
    partial_rows = (
        ["id", "note"],
        [],
        *(["03", note] for note in NOTES),
        ["04", ""],
        ["05"],
    )
    export(
        tmp_path / "partial {a,b}.csv",
        *partial_rows,
        line_end="\r\n",
        encoding="utf-8-sig",
    )
    export(tmp_path / "unreadable.csv", ["score", "id"], ["many", "06"])
    export(tmp_path / "empty.csv")
    df = read_csv(spark, str(tmp_path), SCHEMA)
    row_templates = [("01", 1, True), ("02", 2, False), ("03", None, None)]
    rows_with_notes = [
        (key, note, *rest) for note in NOTES for key, *rest in row_templates
    ]
    assert values(df, *df.columns) == sort_nulls_first(
        rows_with_notes + [(key, None, None, None) for key in ("04", "05", "06")]
    )


@pytest.mark.parametrize("header", [["note", "score"], ["id", "note", "NOTE"]])
def test_rejects_header_with_missing_id_or_duplicate_column(
    spark, tmp_path, any_route, header
):
    with pytest.raises(ValueError, match="lacks id or repeats"):
        read_csv(spark, export(tmp_path / "wrong.csv", header, ["x" * 50]), SCHEMA)


def test_load_crm_selects_and_casts_requested_fields(spark, tmp_path):
    files = {
        "--contacts": export(
            tmp_path / "c.csv",
            ["hs_gpa", "last_name", "contact_id"],
            [3.5, "Doe", "C1"],
        ),
        "--accounts": export(tmp_path / "a.csv"),
        "--enrollments": export(tmp_path / "e.csv", ["enrollment_id"]),
    }
    options = [arg for option in files.items() for arg in option]
    cli.main(
        [
            "load-crm",
            *options,
            "--fields",
            "contacts=contact_id,hs_gpa,low_income",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    contacts_df, accounts_df = (
        StoredTable(spark, f"{tmp_path}/out/crm_{name}").read()
        for name in ("contacts", "accounts")
    )
    assert (
        contacts_df.collect() == [("C1", 3.5, None, f"file:{tmp_path}/c.csv")]
        and accounts_df.isEmpty()
    )
    assert dict(contacts_df.dtypes)["low_income"] == "boolean"
