"""Persisted copies of the CRM contact and enrollment tables, which jobs apply their changes to.

On initialization, each table is synced with the export: new rows are inserted, and rows with a later
``last_modified`` replace the stored version. Updates that still match no row are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from gradtrail.plans.crm.enrollments import FIELDS, typed_enrollments
from gradtrail.session import checkpoint, run_concurrently
from gradtrail.sources.store import StoredTable, UpsertTable, merge_latest_by_key
from gradtrail.vocabulary import MISSING_ID

ENROLLMENT_COLUMNS = (
    "enrollment_id",
    "session_id",
    "contact_id",
    "account_id",
    *FIELDS,
    "change_kind",
)

_FOREIGN_KEYS = ["contact_id", "account_id"]
_RETIRED = "retired"


def _filter_newer_rows(export: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return exported rows that are newer than their stored version or not yet stored (flagged ``is_new``)."""
    joined = export.join(
        stored.select(key, struct("last_modified").alias("stored")), key, "left"
    )
    newer = joined.filter("stored IS NULL OR struct(last_modified) > stored")
    return checkpoint(newer.select(*export.columns, isnull("stored").alias("is_new")))


class StoredContacts:
    """The ``contacts`` table under ``location``, synced with ``export``."""

    def __init__(self, spark: SparkSession, location: str, export: DataFrame):
        self._table = UpsertTable(
            spark,
            f"{location}/contacts",
            merge_latest_by_key("contact_id"),
            "contact_id",
        )
        self.quarantine = StoredTable(spark, f"{location}/quarantined_contact_changes")
        if not self._table.exists():
            self._table.replace(export)
        elif not (
            newer := _filter_newer_rows(export, self.read(), "contact_id")
        ).isEmpty():
            self._table.upsert(newer.drop("is_new"))

    def read(self) -> DataFrame:
        return self._table.read()

    def update(self, changes: DataFrame) -> None:
        """Update matching contacts with the columns in ``changes``. Only those contacts are written.

        ``quarantine`` is overwritten with the changes that match no stored contact.
        """
        contacts = self.read()
        unchanged_columns = [
            name for name in contacts.columns if name not in changes.columns
        ]
        updated = contacts.select("contact_id", *unchanged_columns).join(
            changes, "contact_id"
        )
        run_concurrently(
            contacts.sparkSession,
            lambda: self.quarantine.replace(
                changes.join(contacts, "contact_id", "anti")
            ),
            lambda: self._table.upsert(updated.select(*contacts.columns)),
        )


class StoredEnrollments:
    """The ``enrollments`` table under ``location``, synced with ``export``.

    Until the CRM assigns it an id, an inserted row is *pending* and keyed by ``verified_date`` and ``session_id``.
    It is retired (soft-deleted) when an export contains a new row with the same contact, account and start date.
    """

    def __init__(self, spark: SparkSession, location: str, export: DataFrame):
        key = expr(
            "struct(enrollment_id, if(enrollment_id IS NULL, struct(verified_date, session_id), NULL))"
        )
        self._table = UpsertTable(
            spark, f"{location}/enrollments", merge_latest_by_key(key), key
        )
        self.quarantine = StoredTable(spark, f"{location}/quarantined_changes")
        default_columns = {
            "session_id": lit(None).cast("long"),
            "change_kind": lit("kept"),
        }
        df = typed_enrollments(export, "last_modified").withColumns(default_columns)
        df = df.select(*ENROLLMENT_COLUMNS, "last_modified")
        if not self._table.exists():
            self._table.replace(df)
        elif not (
            newer := _filter_newer_rows(df, self._table.read(), "enrollment_id")
        ).isEmpty():
            join_key = struct(*_FOREIGN_KEYS, "start_date").alias("stay")
            matched_pending = (
                self._pending()
                .withColumn("stay", join_key)
                .join(newer.filter("is_new").select(join_key), "stay", "semi")
            )
            self._write(newer, matched_pending.withColumn("change_kind", lit(_RETIRED)))

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .filter(col("change_kind") != _RETIRED)
            .select(*ENROLLMENT_COLUMNS)
        )

    def is_at(self, tag: str) -> bool:
        return self._table.is_at(tag)

    def apply(
        self, updates: DataFrame, inserts: DataFrame, tag: str | None = None
    ) -> None:
        """Apply a merge's updates and inserts in a single idempotent write.

        An insert supersedes pending rows from earlier imports for the same contact and account. Retired rows are
        never reinserted. ``quarantine`` is overwritten with inserts whose contact or account is not in the CRM and
        updates that match no stored enrollment, with the reason in ``problem``.
        """
        stored = self._table.read()
        is_unlinked = (col("contact_id") == MISSING_ID) | (
            col("account_id") == MISSING_ID
        )
        stored_keys = stored.select("enrollment_id", *_FOREIGN_KEYS, "last_modified")
        unmatched_updates = updates.join(
            stored_keys, "enrollment_id", "anti"
        ).withColumn("problem", lit("unknown enrollment"))
        rejected_inserts = inserts.filter(is_unlinked).withColumn(
            "problem", lit("unknown contact or account")
        )
        self.quarantine.replace(
            rejected_inserts.unionByName(unmatched_updates, allowMissingColumns=True)
        )

        pending_key = struct("verified_date", "session_id").alias("origin")
        retired_keys = stored.filter(col("change_kind") == _RETIRED).select(pending_key)
        inserts = inserts.filter(~is_unlinked)
        reported_dates = inserts.groupBy(*_FOREIGN_KEYS).agg(
            F.min("verified_date").alias("reported")
        )
        superseded = (
            self._pending()
            .join(reported_dates, _FOREIGN_KEYS)
            .filter("verified_date < reported")
        )
        changes = {
            "updated": updates.join(stored_keys, "enrollment_id"),
            "inserted": inserts.withColumn("origin", pending_key).join(
                retired_keys, "origin", "anti"
            ),
            _RETIRED: superseded,
        }
        self._write(
            *(df.withColumn("change_kind", lit(kind)) for kind, df in changes.items()),
            tag=tag,
        )

    def _pending(self) -> DataFrame:
        return self.read().filter("enrollment_id IS NULL")

    def _write(
        self, df: DataFrame, *other_dfs: DataFrame, tag: str | None = None
    ) -> None:
        for other_df in other_dfs:
            df = df.unionByName(other_df, allowMissingColumns=True)
        self._table.upsert(df.select(*ENROLLMENT_COLUMNS, "last_modified"), tag)
