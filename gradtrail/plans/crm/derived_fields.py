"""Contact and account fields that are derived from enrollments and go stale when entered manually."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    equal_null,
    flatten,
    lit,
    sort_array,
    when,
)

from gradtrail.functions.text import blank_to_null
from gradtrail.plans.crm.enrollments import with_account
from gradtrail.sources.tables import CrmTables
from gradtrail.vocabulary import (
    ATTENDING,
    GRADUATED,
    LEFT_STATUSES,
    MATRICULATING,
    STARTED_STATUSES,
)

CHANGE, NO_CHANGE = "CHANGE", "NO CHANGE"

# Maps each account-level total to the enrollment statuses it counts.
STATUSES_BY_COLLEGE_TOTAL = {
    "attending": (ATTENDING,),
    "graduated": (GRADUATED,),
    "matriculating": (MATRICULATING,),
    "left_college": LEFT_STATUSES,
}


def get_attending_enrollments(crm: CrmTables) -> DataFrame:
    """Return one summary row per attending enrollment of a known contact. Enrollments may be a streaming DataFrame."""
    attending_df = crm.enrollments.filter(col("status") == ATTENDING).join(
        crm.contacts, "contact_id", "semi"
    )
    return with_account(attending_df, crm.accounts).selectExpr(
        "contact_id",
        "1L AS attending_count",
        "if(account_name <> '', array(struct(enrollment_id, account_name)), NULL) AS colleges",
        "last_modified AS last_change",
    )


def combine_attendances(summaries: DataFrame) -> DataFrame:
    """Aggregate to one summary per contact. ``enrolled_at`` lists colleges in enrollment id order, or is null if none."""
    combined_df = summaries.groupBy("contact_id").agg(
        F.sum("attending_count").alias("attending_count"),
        sort_array(flatten(collect_list("colleges"))).alias("colleges"),
        F.max("last_change").alias("last_change"),
    )
    return combined_df.withColumn(
        "enrolled_at", blank_to_null(array_join("colleges.account_name", "; "))
    )


def currently_enrolled(crm: CrmTables) -> DataFrame:
    """Return each contact's manually entered and recomputed "currently enrolled at" values, and whether they differ."""
    comparison_df = crm.contacts.join(
        combine_attendances(get_attending_enrollments(crm)), "contact_id", "left"
    ).select(
        "contact_id",
        coalesce("attending_count", lit(0)).alias("attending_count"),
        blank_to_null("currently_enrolled_at").alias("old_enrolled_at"),
        col("enrolled_at").alias("new_enrolled_at"),
    )
    is_unchanged = equal_null("old_enrolled_at", "new_enrolled_at")
    return comparison_df.withColumn(
        "change_status", when(is_unchanged, NO_CHANGE).otherwise(CHANGE)
    )


def compute_college_totals(crm: CrmTables) -> DataFrame:
    """Count each account's enrollments by status, and the distinct contacts who ever started there (``alumni``)."""
    status = col("status")
    totals_df = crm.enrollments.groupBy("account_id").agg(
        *(
            count_if(status.isin(*statuses)).alias(name)
            for name, statuses in STATUSES_BY_COLLEGE_TOTAL.items()
        ),
        count_distinct(
            when(status.isin(*STARTED_STATUSES), blank_to_null("contact_id"))
        ).alias("alumni"),
    )
    return (
        crm.accounts.select("account_id", "account_name")
        .join(totals_df, "account_id", "left")
        .fillna(0)
    )
