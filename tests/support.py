"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gradtrail.catalog import build_standalone_sql
from gradtrail.operators.skew import MAX_GROUP_ROWS_SETTING
from gradtrail.sources.schemas import DETAIL_COLUMNS, SCHEMAS
from gradtrail.sources.tables import CrmTables

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}

# Treat groups of more than 20 rows as skewed, and stop AQE from coalescing their slices into one partition.
SMALL_TASK_CONF = {
    MAX_GROUP_ROWS_SETTING: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SNAPSHOT_DATE = date(2024, 8, 21)
FIXED_TIMESTAMP = datetime(2024, 9, 1, 12, 30, 15, 123456, UTC)

# Default column values for each table, used unless a test overrides them.
DEFAULTS = {
    "registry_detail": {
        "feed": "direct",
        "snapshot_date": SNAPSHOT_DATE,
        "your_unique_identifier": "S1_",
        "record_found_y_n": "Y",
        "high_school_grad_date": "20190610",
        "college_code_branch": "000100-00",
        "college_name": "NORTH",
        "two_year_4_year": "4-year",
        "graduated": "N",
    },
    "delivered_files": {"folder": "inbox", "received_at": FIXED_TIMESTAMP},
    "crm_contacts": {
        "last_name": "Doe",
        "hs_class": "2019",
        "high_school": "Hill",
        "last_modified": FIXED_TIMESTAMP,
    },
    "crm_accounts": {"account_name": "North"},
    "crm_enrollments": {
        "contact_id": "C1",
        "account_id": "A1",
        "last_modified": FIXED_TIMESTAMP,
    },
}


def build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. Omitted numeric or enrollment keys use the 1-based row number."""
    schema = pa.schema(
        [
            (field.split()[0], ARROW_TYPES[field.split()[1]])
            for field in SCHEMAS[name].split(",")
        ]
    )
    key_field = schema[0]

    def fill_defaults(row_number: int, row: Mapping) -> dict:
        generated_key = (
            row_number if key_field.type == pa.int64() else f"E{row_number:04d}"
        )
        return {key_field.name: generated_key, **DEFAULTS.get(name, {}), **row}

    return pa.Table.from_pylist(
        [fill_defaults(row_number, row) for row_number, row in enumerate(rows, 1)],
        schema,
    )


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), SCHEMAS[name])


def crm(
    spark: SparkSession,
    contacts=({"contact_id": "C1"},),
    accounts=({"account_id": "A1"},),
    enrollments=(),
) -> CrmTables:
    return CrmTables(
        table(spark, "crm_contacts", *contacts),
        table(spark, "crm_accounts", *accounts),
        table(spark, "crm_enrollments", *enrollments),
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def term(begin: str | None, end: str | None, **columns) -> dict:
    return {"enrollment_begin": begin, "enrollment_end": end, **columns}


def make_graduation_row(day: str | None, title: str | None = None, **columns) -> dict:
    return {"graduated": "Y", "graduation_date": day, "degree_title": title, **columns}


def make_delivered_file(effective_date: str, *rows: Mapping) -> dict:
    """Build a ``delivered_files`` row containing a detail CSV generated from the given partial rows."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, DETAIL_COLUMNS, extrasaction="ignore")
    writer.writeheader()
    writer.writerows({**DEFAULTS["registry_detail"], **row} for row in rows)
    name = f"x-DETAIL-EFFDT-{effective_date}-RUNDT-20241001.csv"
    return {"file_name": name, "file_bytes": buffer.getvalue().encode("latin-1")}


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns into a sorted list: plain values for one column, tuples for several."""
    return sort_nulls_first(
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    )


def sort_nulls_first(items: Iterable) -> list:
    """Sort values or tuples with nulls first."""
    return sorted(items, key=_sort_key)


def run_sql(folder: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB over the tables in ``folder``, replacing any named in ``overrides``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS.keys() - overrides.keys():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
            )
        for name, arrow_table in overrides.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


def stated(folder: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run the reference SQL query ``name`` in DuckDB and return its result."""
    return run_sql(folder, build_standalone_sql(name), **overrides)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, including duplicates, ignoring row order."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(zip(*side.to_pydict().values(), strict=True), key=_sort_key)
        for side in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert got == wanted or _is_close(
            got, wanted
        ), f"{actual.column_names}\ngot    {got}\nwanted {wanted}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(value):
    if isinstance(value, tuple | list):
        return True, [_sort_key(item) for item in value]
    return value is not None, round(value, 7) if isinstance(value, float) else value


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
