"""Backfill a copy of the CRM from every registry snapshot, oldest first.

Imports are independent, so all pending imports share one scan and one shuffle. Merges are sequential: each *cycle*
matches one import against the enrollments produced by the previous cycle. A cycle writes its own partition of six
tables concurrently, and these stay uncommitted until the snapshot is in the commit log, ``applied_snapshots``. That
single write commits all six, so a run can be interrupted at any point and resume without repeating or skipping a snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from gradtrail.defaults import GAP_DAYS
from gradtrail.plans.crm.enrollments import FIELDS, typed_enrollments
from gradtrail.plans.importer.jobs import RegistryImport
from gradtrail.plans.merge import matches
from gradtrail.plans.merge.cases import MATCH_KEY
from gradtrail.session import bulk_settings, checkpoint, run_concurrently
from gradtrail.sources.snapshots import (
    filter_direct_rows,
    list_direct_snapshot_dates,
    list_snapshot_dates,
)
from gradtrail.sources.store import StoredTable
from gradtrail.sources.tables import CrmTables
from gradtrail.vocabulary import MISSING_ID

STORED_COLUMNS = (
    "enrollment_id",
    "first_session",
    *MATCH_KEY,
    *FIELDS,
    "inserted_on",
    "updates",
    "updated_on",
)

# Tables that each cycle writes in addition to the enrollments.
JOURNAL_TABLES = (
    "updates",
    "inserts",
    "quarantined_inserts",
    "unpaired_import",
    "unpaired_crm",
)

_SNAPSHOT_DATE_COLUMN = "snapshot_date"
_LEDGER = "applied_snapshots"
_START = "starting_enrollments"
_IMPORTS = "imports"
_VERSIONS = "enrollments"


class CatchUp:
    """A versioned copy of the CRM enrollments under ``location``, with the journal tables of each merge cycle."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def applied(self) -> list[date]:
        """Return the committed snapshot dates, oldest first."""
        commit_log = self._table(_LEDGER)
        return list_snapshot_dates(commit_log.read()) if commit_log.exists() else []

    def enrollments(self, as_of: date = date.max) -> DataFrame:
        """Return the enrollments from the last committed cycle on or before ``as_of``.

        Inserted rows have no ``enrollment_id``. They are identified by ``first_session``, the session that added them
        on ``inserted_on``. ``updates`` counts the cycles that updated a row, and ``updated_on`` is the date of the latest.
        """
        return self._after([day for day in self.applied() if day <= as_of])

    def journal(self, name: str) -> DataFrame:
        """Return the committed rows of one of the ``JOURNAL_TABLES``, each with its ``snapshot_date``."""
        return (
            self._table(name)
            .read()
            .filter(col(_SNAPSHOT_DATE_COLUMN).isin(self.applied()))
        )

    def run(
        self,
        detail: DataFrame,
        college_list: DataFrame,
        degree_list: DataFrame,
        crm: CrmTables,
        gap_days: int = GAP_DAYS,
    ) -> DataFrame:
        """Apply the pending direct snapshots in ``detail`` and return the resulting ``enrollments``.

        Only the first run reads ``crm.enrollments``. When a snapshot arrives late, the cycles of later snapshots are
        rolled back and replayed after it, so the result is independent of arrival order.
        """
        if not self._table(_START).exists():
            self._table(_START).replace(
                _to_stored_schema(typed_enrollments(crm.enrollments))
            )
        applied = self.applied()
        committed, pending = _plan_backfill(applied, list_direct_snapshot_dates(detail))
        if committed != applied:
            self._commit(committed)
        if pending:
            records = RegistryImport(
                filter_direct_rows(detail, pending), college_list, degree_list, gap_days
            ).records(crm)
            with bulk_settings(self.spark):
                self._write(
                    _IMPORTS,
                    records.withColumn(_SNAPSHOT_DATE_COLUMN, col("verified_date")),
                    pending,
                )
        for day in pending:
            outputs = run_merge_cycle(
                self._partition(_IMPORTS, day), self._after(committed), crm, day
            )
            partitions = {
                name: df.withColumn(_SNAPSHOT_DATE_COLUMN, lit(day))
                for name, df in outputs.items()
            }
            run_concurrently(
                self.spark,
                *(
                    partial(self._write, name, df, [day])
                    for name, df in partitions.items()
                ),
            )
            committed = [*committed, day]
            self._commit(committed)
        return self._after(committed)

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/{name}")

    def _partition(self, name: str, day: date) -> DataFrame:
        return (
            self._table(name)
            .read()
            .filter(col(_SNAPSHOT_DATE_COLUMN) == day)
            .drop(_SNAPSHOT_DATE_COLUMN)
        )

    def _after(self, committed: Sequence[date]) -> DataFrame:
        return (
            self._partition(_VERSIONS, committed[-1])
            if committed
            else self._table(_START).read()
        )

    def _write(self, name: str, df: DataFrame, snapshot_dates: Sequence[date]) -> None:
        self._table(name).replace_partitions(
            df, _SNAPSHOT_DATE_COLUMN, [str(day) for day in snapshot_dates]
        )

    def _commit(self, committed: list[date]) -> None:
        snapshot_dates = explode(lit(committed).cast("array<date>")).alias(
            _SNAPSHOT_DATE_COLUMN
        )
        self._table(_LEDGER).replace(
            self.spark.range(1, numPartitions=1).select(snapshot_dates)
        )


def _plan_backfill(
    applied: list[date], available: list[date]
) -> tuple[list[date], list[date]]:
    """Return the applied snapshots that remain valid and the pending snapshots to apply after them."""
    first_pending = min(set(available) - set(applied), default=date.max)
    if missing := [
        str(day) for day in applied if day > first_pending and day not in available
    ]:
        raise ValueError(
            f"{first_pending} came late, so these snapshots are needed again: {', '.join(missing)}"
        )
    return [day for day in applied if day < first_pending], [
        day for day in available if day >= first_pending
    ]


def run_merge_cycle(
    imported: DataFrame, stored: DataFrame, crm: CrmTables, day: date
) -> dict[str, DataFrame]:
    """Merge one import into ``stored`` and return the resulting enrollments and ``JOURNAL_TABLES``, by table name."""
    stored = _with_surrogate_ids(stored)
    in_scope = matches.filter_to_covered_classes(stored, imported, crm.contacts)
    matched = checkpoint(matches.build_match_table(imported, in_scope, crm.accounts))
    updates = matches.enrollment_updates(matched)
    inserts = matches.new_enrollments(matched)
    is_linked = (col("contact_id") != MISSING_ID) & (col("account_id") != MISSING_ID)

    is_updated = isnotnull("new")
    updated = stored.join(
        updates.select("enrollment_id", struct(*FIELDS).alias("new")),
        "enrollment_id",
        "left",
    )
    updated = updated.withColumns(
        {
            **{
                name: when(is_updated, col("new")[name]).otherwise(col(name))
                for name in FIELDS
            },
            "updates": col("updates") + is_updated.cast("int"),
            "updated_on": when(is_updated, day).otherwise(col("updated_on")),
        }
    )
    inserted = inserts.filter(is_linked).withColumns(
        {"first_session": col("session_id"), "inserted_on": lit(day)}
    )
    return {
        _VERSIONS: _to_stored_schema(_restore_original_ids(updated)).union(
            _to_stored_schema(inserted)
        ),
        "updates": _restore_original_ids(updates),
        "inserts": inserts.filter(is_linked),
        "quarantined_inserts": inserts.filter(~is_linked),
        "unpaired_import": imported.join(
            matched.filter("crm IS NULL").select("session_id", "case_no"), "session_id"
        ),
        "unpaired_crm": _restore_original_ids(
            matches.get_unmatched_enrollments(matched)
        ),
    }


def _to_stored_schema(df: DataFrame) -> DataFrame:
    """Conform ``df`` to the stored table's schema, filling missing columns with defaults."""
    defaults = {
        "enrollment_id": "string(NULL)",
        "first_session": "bigint(NULL)",
        "inserted_on": "date(NULL)",
        "updates": "0",
        "updated_on": "date(NULL)",
    }
    return df.selectExpr(
        *(
            name if name in df.columns else f"{defaults[name]} AS {name}"
            for name in STORED_COLUMNS
        )
    )


def _with_surrogate_ids(stored: DataFrame) -> DataFrame:
    """Assign every row a surrogate id for matching. Inserted rows sort after all others, by ``first_session``."""
    # Flip the sign bit so that the hex strings sort in signed numeric order.
    sort_key = "lpad(hex(first_session ^ shiftleft(1L, 63)), 16, '0')"
    surrogate_id = f"coalesce('crm ' || enrollment_id, 'new ' || {sort_key} || ' ' || first_session)"
    return stored.withColumn("enrollment_id", expr(surrogate_id))


def _restore_original_ids(df: DataFrame) -> DataFrame:
    is_inserted = col("enrollment_id").startswith("new ")
    return df.withColumns(
        {
            "enrollment_id": when(
                ~is_inserted, substr("enrollment_id", lit(len("crm ") + 1))
            ),
            "first_session": when(
                is_inserted, substring_index("enrollment_id", " ", -1)
            ).cast("long"),
        }
    )
