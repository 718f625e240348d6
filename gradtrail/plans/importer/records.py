"""Map sessions to the CRM enrollment schema and link them to CRM contacts and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from gradtrail.functions.text import title_case
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.operators.timelines import Timelines
from gradtrail.plans.importer.sessions import with_degree_type
from gradtrail.sources.tables import CrmTables
from gradtrail.vocabulary import ATTENDING, MISSING_ID, REGISTRY_SOURCE


def build_enrollment_records(
    sessions: Timelines, degree_list: DataFrame, crm: CrmTables
) -> DataFrame:
    """Build one record per session, which must have a ``status``. If several CRM ids match, use the highest."""
    contacts = crm.contacts.groupBy(col("network_student_id").alias("student_id"))
    accounts = crm.accounts.groupBy("nces_id").agg(
        F.max("account_id").alias("account_id")
    )
    linked = sessions.look_up(
        contacts.agg(F.max("contact_id").alias("contact_id"))
    ).rows
    return with_degree_type(
        linked.join(broadcast_if_small(accounts), "nces_id", "left"), degree_list
    ).select(
        "session_id",
        "student_id",
        title_case("last_name").alias("last_name"),
        title_case("first_name").alias("first_name"),
        "hs_class",
        "nces_id",
        "college_name",
        coalesce("contact_id", lit(MISSING_ID)).alias("contact_id"),
        coalesce("account_id", lit(MISSING_ID)).alias("account_id"),
        "start_date",
        when(col("status") != ATTENDING, col("end_date")).alias("end_date"),
        "status",
        "degree_type",
        lit(REGISTRY_SOURCE).alias("data_source"),
        "verified_date",
        col("degree_title").alias("degree_text"),
        col("major").alias("major_text"),
        "enrollment_status",
    )
