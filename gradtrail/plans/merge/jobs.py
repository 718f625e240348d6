"""The merge job and the downstream jobs that consume its output files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from gradtrail.functions.dates import format_file_date
from gradtrail.plans.crm.enrollments import FIELDS
from gradtrail.plans.crm.stored_copy import StoredContacts, StoredEnrollments
from gradtrail.plans.intake.manifest import newest_merge_outputs
from gradtrail.plans.merge import cases, matches, notes
from gradtrail.session import checkpoint, run_concurrently
from gradtrail.sources.folders import Folder
from gradtrail.sources.store import StoredTable, publish, write_table
from gradtrail.sources.tables import CrmTables

UPDATES = "enr_update"
INSERTS = "new_enr"
CONTACTS = "con_update"
MATCH_TABLE_PATH = "debug/match_table.csv"


def dated_file_name(kind: str, run_date: date) -> str:
    return f"{kind}_{format_file_date(run_date)}.csv"


def build_change_files(matched: DataFrame, run_date: date) -> dict[str, DataFrame]:
    """Return the CRM enrollment updates and inserts, keyed by file name."""
    return {
        dated_file_name(UPDATES, run_date): matches.enrollment_updates(matched),
        dated_file_name(INSERTS, run_date): matches.new_enrollments(matched),
    }


def run_merge(
    imported: DataFrame, crm: CrmTables, output_dir: str, run_date: date
) -> DataFrame:
    """Reconcile imported records with the CRM and return the match table.

    Writes four dated files to load into the CRM: enrollment updates, enrollment inserts, all review notes,
    and the contacts to review. Match diagnostics are written to the ``debug`` folder.
    """
    imported = checkpoint(imported)
    matched = checkpoint(matches.reconcile(imported, crm))
    unmatched = matched.filter("crm IS NULL").select("session_id", "case_no")
    flags = checkpoint(notes.build_review_flags(matched, notes.review_note(run_date)))
    files = {
        **build_change_files(matched, run_date),
        dated_file_name("con_long", run_date): flags,
        dated_file_name(CONTACTS, run_date): notes.aggregate_flags_by_contact(flags),
        MATCH_TABLE_PATH: matches.match_table(matched),
        "debug/unmatched_import.csv": imported.join(unmatched, "session_id"),
        "debug/unmatched_crm.csv": matches.get_unmatched_enrollments(matched),
        "debug/case_counts.csv": matches.case_counts(matched).withColumn(
            "description", cases.description()
        ),
    }
    return publish(imported.sparkSession, output_dir, files)[MATCH_TABLE_PATH].read()


def mark_for_review(
    matched: DataFrame, contacts: StoredContacts, run_date: date
) -> DataFrame:
    """Write review notes to the flagged contacts in the stored CRM copy and return those contacts."""
    flagged = checkpoint(
        notes.aggregate_flags_by_contact(
            notes.build_review_flags(matched, notes.review_note(run_date))
        )
    )
    contacts.update(flagged.drop("flags"))
    return flagged


def find_latest_change_files(
    spark: SparkSession, folder: str
) -> dict[str, StoredTable]:
    """Return the latest fully written update and insert files in a merge output folder, keyed by kind."""
    names = Folder(spark, folder).names(f"{{{UPDATES},{INSERTS}}}_*.csv")
    completed = [
        name for name in names if StoredTable(spark, f"{folder}/{name}").exists()
    ]
    listing = spark.range(1).select(
        lit(folder).alias("folder"),
        posexplode(lit(completed).cast("array<string>")).alias("file_id", "file_name"),
    )
    latest_files = newest_merge_outputs(listing).collect()
    if len(latest_files) < 2:
        raise FileNotFoundError(f"{folder} lacks an {UPDATES} or a {INSERTS} file")
    return {
        row.kind: StoredTable(spark, f"{folder}/{row.file_name}")
        for row in latest_files
    }


def apply_latest_change_files(folder: str, export: CrmTables, location: str) -> None:
    """Load ``export`` into the CRM copy at ``location``, then apply the latest merge output in ``folder``."""
    spark = export.contacts.sparkSession
    latest_files = find_latest_change_files(spark, folder)
    StoredEnrollments(spark, location, export.enrollments).apply(
        latest_files[UPDATES].read(), latest_files[INSERTS].read()
    )
    date_suffix = latest_files[UPDATES].path.removeprefix(f"{folder}/{UPDATES}")
    flagged = StoredTable(spark, f"{folder}/{CONTACTS}{date_suffix}").read()
    StoredContacts(spark, location, export.contacts).update(flagged.drop("flags"))


def attach_status(imported: DataFrame, folder: str) -> DataFrame:
    """Write copies of the latest update and insert files, enriched with the registry's full-time or part-time code.

    Returns the union of both new files, with a ``kind`` column identifying the source.
    """
    spark = imported.sparkSession
    status_codes = imported.select("session_id", "enrollment_status")

    def write_with_status(source: StoredTable, kind: str) -> DataFrame:
        df = source.read()
        enriched = df.join(status_codes, "session_id", "left").select(
            *df.columns, "enrollment_status"
        )
        written = write_table(
            source.path.removesuffix(".csv") + "_enrollment_status.csv", enriched
        )
        return written.withColumn("kind", lit(kind))

    latest_files = find_latest_change_files(spark, folder)
    updates, inserts = run_concurrently(
        spark,
        lambda: write_with_status(latest_files[UPDATES], "update"),
        lambda: write_with_status(latest_files[INSERTS], "new"),
    )
    return updates.unionByName(inserts, allowMissingColumns=True).select(
        "kind",
        "enrollment_id",
        "session_id",
        "contact_id",
        "account_id",
        *FIELDS,
        "enrollment_status",
    )
