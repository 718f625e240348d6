"""The registry import job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from gradtrail.defaults import GAP_DAYS
from gradtrail.operators.timelines import Timelines
from gradtrail.plans.importer import lookups, sessions
from gradtrail.plans.importer.records import build_enrollment_records
from gradtrail.plans.intake import detail_files
from gradtrail.session import run_concurrently
from gradtrail.sources.snapshots import select_snapshot
from gradtrail.sources.store import write_table
from gradtrail.sources.tables import CrmTables, Tables

RESULT_FILE = "import.csv"


class IncompleteLookupError(Exception):
    """Raised when a strict import finds colleges or degree titles missing from the lookup tables."""


@dataclass(frozen=True)
class RegistryImport:
    """Import pipeline for a registry snapshot, using the college and degree lookup tables.

    ``snapshot`` may contain multiple snapshots. Each is imported independently and identified by ``verified_date``.
    """

    snapshot: DataFrame
    college_list: DataFrame
    degree_list: DataFrame
    gap_days: int = GAP_DAYS

    @classmethod
    def of_newest_snapshot(
        cls, tables: Tables, gap_days: int = GAP_DAYS
    ) -> RegistryImport:
        return cls(
            select_snapshot(tables["registry_detail"]),
            tables["college_list"],
            tables["degree_list"],
            gap_days,
        )

    def rows(self) -> DataFrame:
        return sessions.import_rows(self.snapshot, self.college_list)

    def sessions(self) -> Timelines:
        return sessions.sessionize(self.rows(), [self.gap_days])

    def sessions_with_status(self) -> Timelines:
        return sessions.with_session_status(self.sessions())

    def records(self, crm: CrmTables) -> DataFrame:
        return build_enrollment_records(
            self.sessions_with_status(), self.degree_list, crm
        )

    def write_missing_colleges(self, output: str) -> DataFrame:
        return write_table(
            f"{output}/missing_colleges.csv",
            lookups.missing_colleges(self.snapshot, self.college_list),
        )

    def write_missing_degrees(self, output: str) -> DataFrame:
        return write_table(
            f"{output}/missing_degrees.csv",
            lookups.missing_degrees(self.snapshot, self.degree_list),
        )

    def run(self, crm: CrmTables, output: str, strict: bool = False) -> DataFrame:
        """Write both missing-lookup reports, the quarantined rows and the enrollment records, and return the records.

        A ``strict`` run writes the reports first and raises ``IncompleteLookupError`` if either is non-empty.
        """
        spark = self.snapshot.sparkSession
        report_tasks = [
            lambda: self.write_missing_colleges(output),
            lambda: self.write_missing_degrees(output),
        ]
        if strict and not all(
            report.isEmpty() for report in run_concurrently(spark, *report_tasks)
        ):
            raise IncompleteLookupError(
                f"add the lines of missing_colleges.csv and missing_degrees.csv in {output} first"
            )
        return run_concurrently(
            spark,
            lambda: write_table(f"{output}/{RESULT_FILE}", self.records(crm)),
            lambda: write_table(
                f"{output}/quarantine.csv", sessions.filter_invalid_rows(self.rows())
            ),
            *(() if strict else report_tasks),
        )[0]


def import_detail_file(
    path: str,
    college_list: DataFrame,
    degree_list: DataFrame,
    crm: CrmTables,
    output: str,
    effective_date: date,
    gap_days: int = GAP_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Import a detail file directly from CSV, evaluating attendance status as of ``effective_date``."""
    parsed = detail_files.read_detail_file(
        college_list.sparkSession, path, effective_date
    )
    snapshot = detail_files.as_registry_detail(
        detail_files.accepted_records(parsed, "snapshot_date")
    )
    records = RegistryImport(snapshot, college_list, degree_list, gap_days).run(
        crm, output, strict
    )
    write_table(f"{output}/rejected_records.csv", detail_files.rejected_records(parsed))
    return records
