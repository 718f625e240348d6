"""Jobs that correct CRM data or export per-school extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count

from gradtrail.functions.text import folder_name, safe_label
from gradtrail.operators.numbering import number_rows
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.plans.crm.derived_fields import CHANGE, currently_enrolled
from gradtrail.plans.crm.stored_copy import StoredContacts
from gradtrail.sources.store import publish
from gradtrail.sources.tables import CrmTables


def fix_currently_enrolled(crm: CrmTables, output: str) -> DataFrame:
    """Recompute every contact's "currently enrolled at" text and write back the changed values.

    The comparison report, including its source enrollments and accounts, is published before changes are applied.
    """
    spark = crm.contacts.sparkSession
    contacts = StoredContacts(spark, output, crm.contacts)
    report = {
        "contacts.csv": currently_enrolled(crm._replace(contacts=contacts.read())),
        "enrollments.csv": crm.enrollments,
        "accounts.csv": crm.accounts.join(
            crm.enrollments.select("account_id").distinct(), "account_id", "semi"
        ),
    }
    comparison = publish(spark, f"{output}/currently_enrolled_report", report)[
        "contacts.csv"
    ].read()
    changed = comparison.filter(col("change_status") == CHANGE)
    contacts.update(
        changed.selectExpr("contact_id", "new_enrolled_at AS currently_enrolled_at")
    )
    return comparison


def extract_schools(crm: CrmTables, output: str) -> DataFrame:
    """Write contacts and their related enrollments and accounts partitioned by school, and return the row counts.

    Each partition directory is named after the school's position in the sorted list and a prefix of its name.
    """
    contacts = crm.contacts.filter("high_school <> ''")
    schools = number_rows(
        contacts.select("high_school").distinct(), [], ["high_school"], "list_position"
    )
    schools = schools.withColumn(
        "school",
        folder_name(concat_ws(" ", "list_position", safe_label("high_school"))),
    )

    contacts = contacts.join(broadcast_if_small(schools), "high_school").select(
        *crm.contacts.columns, "school"
    )
    enrollments = crm.enrollments.join(
        contacts.select("contact_id", "school"), "contact_id"
    )
    accounts = crm.accounts.join(
        enrollments.select("account_id", "school").distinct(), "account_id"
    )
    extracts = {
        "contacts": contacts,
        "enrollments": enrollments.select(*crm.enrollments.columns, "school"),
        "accounts": accounts,
    }
    # Rebalancing writes each small school to one file while still splitting large schools across tasks.
    rebalanced = {name: df.hint("rebalance", "school") for name, df in extracts.items()}
    published = publish(
        contacts.sparkSession, output, rebalanced, dict.fromkeys(extracts, ["school"])
    )

    for name, table in published.items():
        schools = schools.join(
            table.read().groupBy("school").agg(count("*").alias(name)), "school", "left"
        )
    return schools.select(
        "high_school", col("list_position").cast("int"), *extracts
    ).fillna(0)
