"""Readers for input tables stored as Parquet, CSV files or inbox folders."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    get,
    posexplode,
    regexp_replace,
    substring_index,
)
from pyspark.sql.types import StructType

from gradtrail.functions.text import blanks_to_null
from gradtrail.operators.numbering import number_rows
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.session import read_with_small_splits
from gradtrail.sources import csv_text
from gradtrail.sources.csv_exports import read_csv
from gradtrail.sources.csv_records import get_max_split_bytes
from gradtrail.sources.folders import Folder
from gradtrail.sources.schemas import LARGE_FILE, SCHEMAS

MAX_BYTES_PER_BATCH = 256 * 2**30


class CrmTables(NamedTuple):
    """The contact, account and enrollment tables from the alumni CRM."""

    contacts: DataFrame
    accounts: DataFrame
    enrollments: DataFrame


class SchoolRecords(NamedTuple):
    """The school network's internal graduate, student and site tables."""

    graduates: DataFrame
    student_history: DataFrame
    site_history: DataFrame


class Tables:
    """Loads input tables by name from ``folder/NAME.parquet``, unless overridden in ``paths``.

    Paths ending in ``.csv`` are read as UTF-8 CSV; for exports, columns are matched by header name.
    ``delivered_files`` may also point directly to the inbox folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        paths: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._paths = {
            name: f"{folder}/{name}.parquet" for name in SCHEMAS if folder
        } | dict(paths or {})

    def _path(self, name: str) -> str:
        if name not in self._paths:
            raise KeyError(f"no location is known for the table {name}")
        return self._paths[name].rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        path, schema = self._path(name), SCHEMAS[name]
        if name == "delivered_files" and not path.endswith(".parquet"):
            return read_inbox(self.spark, path)
        if name == "registry_detail" and not path.endswith(".csv"):
            return read_with_small_splits(
                self.spark, lambda session: session.read.schema(schema).parquet(path)
            )
        if not path.endswith(".csv"):
            return self.spark.read.schema(schema).parquet(path)
        if name == "odds_cases":
            return read_case_file(self.spark, path)
        return (read_list if schema.lstrip().startswith("line_no") else read_csv)(
            self.spark, path, schema
        )

    def crm(self) -> CrmTables:
        return CrmTables(
            self["crm_contacts"], self["crm_accounts"], self["crm_enrollments"]
        )

    def schools(self) -> SchoolRecords:
        return SchoolRecords(
            self["graduates"], self["student_history"], self["site_history"]
        )

    def stream(
        self, name: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly added files."""
        path = self._path(name)
        if path.endswith(".csv") or (
            name == "delivered_files" and not path.endswith(".parquet")
        ):
            # The file source reads each path once, so it would miss a file redelivered under the same name.
            raise ValueError(
                f"only Parquet tables can be followed, but {name} is at {path}; use a batch command"
            )
        if Folder(self.spark, path).is_file():
            # The file source treats a plain path as a directory, so use a glob pattern to match a single file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        return reader.parquet(path)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained CSV file into ``line_no`` and ``cells`` columns, dropping invalid UTF-8 bytes."""
    text = csv_text.redecode_as_utf8(decode("content", csv_text.LATIN_1))
    text = regexp_replace(text, "^\N{BYTE ORDER MARK}", "")
    exploded_records = posexplode(csv_text.records(text)).alias("position", "record")
    records_df = spark.read.format("binaryFile").load(path).select(exploded_records)
    line_no = (col("position") + 1).cast("long")
    return records_df.select(
        line_no.alias("line_no"), csv_text.fields(col("record")).alias("cells")
    )


def read_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually maintained lookup CSV with a header. Keeps line numbers, as later lines override earlier ones."""
    column_names = StructType.fromDDL(schema).names[1:]
    columns = (
        get("cells", position).alias(name) for position, name in enumerate(column_names)
    )
    return blanks_to_null(
        _read_numbered_lines(spark, path)
        .filter("line_no > 1")
        .select("line_no", *columns)
    )


def read_case_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless CSV in which each line has a case name followed by any number of cells."""
    lines_df = _read_numbered_lines(spark, path)
    return lines_df.selectExpr(
        "line_no", "cells[0] AS case_name", "slice(cells, 2, size(cells)) AS cells"
    )


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` into the ``delivered_files`` schema, assigning IDs in arrival order.

    Files larger than the maximum split size are not loaded. Their paths are returned in ``large_file`` instead.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    listing_df = number_rows(
        files_df.select("path", "modificationTime"),
        [],
        ["modificationTime", "path"],
        "file_id",
    )
    is_large = col("length") > get_max_split_bytes(spark)
    large_files_df = files_df.filter(is_large).select(
        "path", col("_metadata.file_path").alias(LARGE_FILE)
    )
    contents_df = (
        files_df.filter(~is_large)
        .select("path", "content")
        .unionByName(large_files_df, allowMissingColumns=True)
    )
    return contents_df.join(broadcast_if_small(listing_df), "path").select(
        "file_id",
        regexp_replace("path", r"/[^/]*\z", "").alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("received_at"),
        col("content").alias("file_bytes"),
        LARGE_FILE,
    )
