"""Streaming aggregation over CRM enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gradtrail.plans.crm.derived_fields import (
    get_attending_enrollments,
    combine_attendances,
)
from gradtrail.sources.tables import CrmTables
from gradtrail.streaming.live_table import StreamingAggregateTable


def currently_enrolled(
    contacts_df: DataFrame, accounts_df: DataFrame
) -> StreamingAggregateTable:
    """Build a table with one row per known, currently attending contact, listing colleges in enrollment order."""

    def summarise(enrollments_df: DataFrame) -> DataFrame:
        return get_attending_enrollments(
            CrmTables(contacts_df, accounts_df, enrollments_df)
        )

    return StreamingAggregateTable(
        "currently_enrolled", summarise, combine_attendances, "contact_id"
    )
