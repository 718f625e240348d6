"""Load CRM CSV exports. The columns and their order vary by the report or data loader that produced the file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gradtrail.operators.skew import broadcast_if_small
from gradtrail.session import run_concurrently
from gradtrail.sources.csv_exports import read_csv
from gradtrail.sources.schemas import SCHEMAS
from gradtrail.sources.store import write_table
from gradtrail.sources.tables import CrmTables

SOURCE_FILE = "source_file"


class Export(NamedTuple):
    """The files, directories or glob patterns for one CRM object, and the fields to read (all by default)."""

    files: Sequence[str]
    fields: Sequence[str] | None = None


def load_exports(
    spark: SparkSession,
    contacts: Export,
    accounts: Export,
    enrollments: Export,
    output: str,
) -> CrmTables:
    """Create or replace a typed table for each CRM object under ``output``, adding a ``source_file`` column.

    All file headers are validated before any table is replaced.
    """
    exports = {
        "crm_contacts": contacts,
        "crm_accounts": accounts,
        "crm_enrollments": enrollments,
    }
    read_tasks = (
        partial(
            read_csv, spark, source.files, SCHEMAS[name], source.fields, SOURCE_FILE
        )
        for name, source in exports.items()
    )
    loaded = zip(exports, run_concurrently(spark, *read_tasks), strict=True)
    return CrmTables(
        *run_concurrently(
            spark,
            *(partial(write_table, f"{output}/{name}", df) for name, df in loaded),
        )
    )


def denormalize_enrollments(crm: CrmTables) -> DataFrame:
    """Left-join contact and account columns onto each enrollment, skipping columns that are already present."""
    denormalized = crm.enrollments
    for join_key, dimension in (
        ("contact_id", crm.contacts),
        ("account_id", crm.accounts),
    ):
        extra_columns = [
            name for name in dimension.columns if name not in denormalized.columns
        ]
        joined = denormalized.join(
            broadcast_if_small(dimension.select(join_key, *extra_columns)),
            join_key,
            "left",
        )
        denormalized = joined.select(*denormalized.columns, *extra_columns)
    return denormalized
