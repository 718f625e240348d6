"""Deduplicate CRM contacts and enrollments.

No step enumerates pairs or collects a group's rows. Surviving records are selected by aggregation, and a contact's
enrollments are reduced to one row per day before interval merging. Only groups with duplicates are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr, flatten, struct

from gradtrail.operators.intervals import merge_intervals
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.plans.crm.enrollments import typed_enrollments
from gradtrail.session import checkpoint, run_concurrently
from gradtrail.sources.store import StoredTable, UpsertTable, merge_latest_by_key

# Matching enrollments are duplicates if their start dates are fewer than this many days apart.
DUPLICATE_START_TOLERANCE_DAYS = 60


def find_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Return the duplicate contacts to remove, with ``replaced_by`` set to the student's highest contact id."""
    identified_contacts = contacts.filter("network_student_id <> ''")
    students = identified_contacts.groupBy("network_student_id").agg(
        expr("max(contact_id) AS replaced_by"), expr("count(*) n")
    )
    duplicates = identified_contacts.join(
        broadcast_if_small(students.filter("n > 1")), "network_student_id"
    )
    return duplicates.filter("contact_id <> replaced_by").select(
        *contacts.columns, "replaced_by"
    )


def resolve_duplicate_enrollments(
    enrollments: DataFrame,
    duplicate_contacts: DataFrame,
    tolerance_days: int = DUPLICATE_START_TOLERANCE_DAYS,
) -> DataFrame:
    """Assign each enrollment an ``action`` (kept, moved or removed) after remapping ``duplicate_contacts``.

    Enrollments with the same contact, account and degree type are grouped transitively when they start fewer than
    ``tolerance_days`` apart. Each group keeps its most recently modified row, with ties broken by highest id. Rows
    with no contact, account or start date are never treated as duplicates.
    """
    contact_mapping = broadcast_if_small(
        duplicate_contacts.select("contact_id", "replaced_by")
    )
    df = typed_enrollments(enrollments, "last_modified").join(
        contact_mapping, "contact_id", "left"
    )
    df = df.withColumns(
        {
            "old_contact_id": df.contact_id,
            "contact_id": coalesce("replaced_by", "contact_id"),
        }
    )
    # A struct join key makes the degree type comparison null-safe.
    df = df.withColumn("subject", struct("contact_id", "account_id", "degree_type"))

    intervals = df.dropna(subset=["contact_id", "account_id", "start_date"]).selectExpr(
        "subject",
        "start_date",
        "start_date AS end_date",
        "array(start_date) AS days",
        "1L AS entries",
        "struct(last_modified, enrollment_id) AS latest",
    )
    aggregations = {
        "days": lambda days: flatten(collect_set(days)),
        "entries": F.sum,
        "latest": F.max,
    }
    duplicate_groups = merge_intervals(
        intervals, ["subject"], tolerance_days - 1, aggregations
    ).filter("entries > 1")
    groups_by_day = duplicate_groups.selectExpr(
        "subject",
        "explode(days) AS start_date",
        "latest.enrollment_id AS kept_id",
        "entries",
    )
    return df.join(
        broadcast_if_small(groups_by_day), ["subject", "start_date"], "left"
    ).selectExpr(
        "enrollment_id",
        "old_contact_id",
        "contact_id",
        "account_id",
        "coalesce(kept_id, enrollment_id) AS kept_id",
        "coalesce(entries, 1) AS entries",
        """CASE WHEN kept_id <> enrollment_id THEN 'removed' WHEN contact_id <> old_contact_id THEN 'moved'
                ELSE 'kept' END AS action""",
    )


class DeduplicatedCrm:
    """Deduplicated contact and enrollment tables under ``location``, plus archives of all removed rows.

    Removed rows are archived in full with their ``replaced_by`` id, so an incorrect merge can be undone.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.contacts = StoredTable(spark, f"{location}/contacts")
        self.enrollments = StoredTable(spark, f"{location}/enrollments")
        self.removed_contacts, self.removed_enrollments = (
            UpsertTable(
                spark,
                f"{location}/removed_{entity}s",
                merge_latest_by_key(f"{entity}_id"),
            )
            for entity in ("contact", "enrollment")
        )

    def deduplicate(
        self,
        contacts: DataFrame,
        enrollments: DataFrame,
        tolerance_days: int = DUPLICATE_START_TOLERANCE_DAYS,
    ) -> DataFrame:
        """Write all four tables and return the result of ``resolve_duplicate_enrollments``.

        Removed rows are archived first and contacts are overwritten last, so an interrupted run never loses rows or
        leaves orphaned enrollments. Rerunning on the deduplicated tables is a no-op.
        """
        duplicate_contacts = checkpoint(find_duplicate_contacts(contacts))
        decisions = checkpoint(
            resolve_duplicate_enrollments(
                enrollments, duplicate_contacts, tolerance_days
            )
        )
        changes = decisions.filter("action <> 'kept'").selectExpr(
            "enrollment_id",
            "contact_id AS moved_to",
            "nullif(kept_id, enrollment_id) AS replaced_by",
        )
        resolved = enrollments.join(changes, "enrollment_id", "left")
        run_concurrently(
            contacts.sparkSession,
            lambda: self.removed_contacts.upsert(duplicate_contacts),
            lambda: self.removed_enrollments.upsert(
                resolved.dropna(subset="replaced_by").drop("moved_to")
            ),
        )
        deduplicated = resolved.filter("replaced_by IS NULL").withColumn(
            "contact_id", coalesce("moved_to", "contact_id")
        )
        self.enrollments.replace(deduplicated.select(*enrollments.columns))
        self.contacts.replace(contacts.join(duplicate_contacts, "contact_id", "anti"))
        return decisions
