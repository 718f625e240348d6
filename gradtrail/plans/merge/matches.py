"""Build the match table and derive CRM updates and inserts from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    equal_null,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from gradtrail.functions.text import recode, starts_with_any
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.plans.crm.enrollments import (
    FIELDS,
    corrected_degree_type,
    typed_enrollments,
    with_account,
)
from gradtrail.plans.merge import cases
from gradtrail.plans.merge.assignment import assign_matches
from gradtrail.plans.merge.cases import MATCH_KEY, in_cases
from gradtrail.session import checkpoint
from gradtrail.sources.tables import CrmTables
from gradtrail.vocabulary import (
    COORDINATOR_SOURCE,
    EMPLOYMENT,
    MILITARY,
    TRANSCRIPT_SOURCE,
)

# The registry omits a student's first terms more often than staff enter them by mistake, so keep a CRM
# start date that is more than this many days before the imported one.
EARLIER_START_DAYS = 180


def get_in_scope_enrollments(imported: DataFrame, crm: CrmTables) -> DataFrame:
    """Return the typed CRM enrollments of contacts in the high school classes covered by the import."""
    return filter_to_covered_classes(
        typed_enrollments(crm.enrollments), imported, crm.contacts
    )


def filter_to_covered_classes(
    enrollments: DataFrame, imported: DataFrame, contacts: DataFrame
) -> DataFrame:
    classes = broadcast_if_small(imported.select("hs_class").distinct())
    covered_contacts = contacts.join(classes, "hs_class", "semi").select(
        "contact_id", "hs_class"
    )
    return enrollments.join(covered_contacts, "contact_id").select(
        "enrollment_id", *MATCH_KEY, "hs_class", *FIELDS
    )


def reconcile(imported: DataFrame, crm: CrmTables) -> DataFrame:
    """Run ``build_match_table`` on an import and the in-scope enrollments of a CRM export."""
    return build_match_table(
        imported, get_in_scope_enrollments(imported, crm), crm.accounts
    )


def build_match_table(
    imported: DataFrame, crm_enrollments: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row per matched pair and one per unmatched record from either side.

    The ``imported`` and ``crm`` structs hold each side's fields and are null for a missing side. Each row
    also has its ``case_no`` and account columns, so every merge output is a projection of this table.
    The ``imported`` DataFrame is read more than once, so it should be a table or a checkpoint.
    """
    crm_enrollments = checkpoint(crm_enrollments)
    pairs = assign_matches(imported, crm_enrollments).select(
        "session_id", "enrollment_id", "match_rank"
    )
    sessions = imported.select(
        "session_id", *MATCH_KEY, struct(*FIELDS).alias("imported")
    )
    crm_rows = crm_enrollments.select(
        "enrollment_id", *MATCH_KEY, struct(*FIELDS).alias("crm")
    )

    # Salt the join key of unmatched enrollments with a hash of their id to avoid null-key skew.
    # Their null ``session_id`` prevents a false match if the hash collides with a session id.
    session_id = col("session_id")
    crm_rows = crm_rows.join(pairs, "enrollment_id", "left")
    crm_rows = crm_rows.withColumn(
        "match_key", coalesce(session_id, xxhash64("enrollment_id"))
    )
    joined = sessions.withColumn("match_key", session_id).join(
        crm_rows, ["match_key", "session_id", *MATCH_KEY], "full"
    )
    case_no = (
        when(
            isnull("crm"), cases.unmatched_case_no("imported", cases.IMPORT_ONLY_CASES)
        )
        .when(isnull("imported"), cases.unmatched_case_no("crm", cases.CRM_ONLY_CASES))
        .otherwise(col("match_rank"))
    )
    matches = joined.select(
        "session_id",
        "enrollment_id",
        case_no.alias("case_no"),
        *MATCH_KEY,
        "imported",
        "crm",
    )
    return with_account(matches, accounts)


def match_table(matches: DataFrame) -> DataFrame:
    """Flatten the imported and CRM dates and statuses into side-by-side columns."""
    return matches.selectExpr(
        "session_id",
        "enrollment_id",
        "case_no",
        *MATCH_KEY,
        "imported.start_date AS import_start",
        "imported.end_date AS import_end",
        "imported.status AS import_status",
        "crm.start_date AS crm_start",
        "crm.end_date AS crm_end",
        "crm.status AS crm_status",
    )


def case_counts(matches: DataFrame) -> DataFrame:
    """Count rows per match case, ranked by descending frequency. The sort covers at most 31 rows."""
    counts = (
        matches.dropna(subset="case_no")
        .groupBy("case_no")
        .agg(count("*").alias("frequency"))
    )
    sorted_counts = counts.selectExpr(
        "posexplode(sort_array(collect_list(struct(-frequency, case_no, frequency))))"
    )
    side = (
        when(in_cases(*cases.IMPORT_ONLY_CASES), "import")
        .when(in_cases(*cases.CRM_ONLY_CASES), "crm")
        .otherwise("both")
    )
    ranked = sorted_counts.selectExpr(
        "col.case_no", "col.frequency", "pos + 1 AS list_position"
    )
    return ranked.select("case_no", side.alias("side"), "frequency", "list_position")


def compute_class_coverage(imported: DataFrame, crm: CrmTables) -> DataFrame:
    """Count imported sessions and CRM enrollments for each high school class covered by the import.

    A class with few sessions but many CRM enrollments suggests an incomplete file.
    """
    tagged_rows = imported.dropna(subset="hs_class").selectExpr(
        "hs_class", "true AS is_imported"
    )
    tagged_rows = tagged_rows.union(
        get_in_scope_enrollments(imported, crm).selectExpr("hs_class", "false")
    )
    return tagged_rows.groupBy("hs_class").agg(
        expr("count_if(is_imported) AS imported_sessions"),
        expr("count_if(NOT is_imported) AS crm_enrollments"),
    )


def reconciled_degree_type() -> Column:
    """Resolve a pair's degree type, preferring the CRM value unless it is null or invalid for a two-year college."""
    crm_type = col("crm.degree_type")
    import_type = col("imported.degree_type")
    college_type = col("college_type")
    is_two_year = coalesce(~college_type.contains("4"), import_type.startswith("A"))
    is_crm_type_invalid = crm_type.isNull() | (
        is_two_year & ~starts_with_any(crm_type, "A", "C")
    )
    return (
        when(college_type == MILITARY, EMPLOYMENT)
        .when(is_crm_type_invalid, import_type)
        .otherwise(crm_type)
    )


def overrides_crm_degree_type(degree_type: Column) -> Column:
    """Check whether ``degree_type`` differs from a non-null degree type entered in the CRM."""
    return isnotnull("crm.degree_type") & ~equal_null(degree_type, "crm.degree_type")


def get_degree_decisions(matches: DataFrame) -> DataFrame:
    degree_type = reconciled_degree_type()
    return matches.filter("imported IS NOT NULL AND crm IS NOT NULL").select(
        "session_id",
        "enrollment_id",
        col("crm.degree_type").alias("crm_type"),
        col("imported.degree_type").alias("import_type"),
        degree_type.alias("degree_type"),
        overrides_crm_degree_type(degree_type).alias("changed"),
    )


def _merged_fields() -> Column:
    """Build the merged fields of a matched enrollment, keeping the staff-entered outcome in CRM precedence cases."""
    crm_has_precedence = in_cases(*cases.CRM_PRECEDENCE_CASES)
    crm_starts_earlier = in_cases(*cases.START_CONFLICT_CASES) & (
        datediff("imported.start_date", "crm.start_date") > EARLIER_START_DAYS
    )
    staff_source = recode(
        "crm.data_source", {TRANSCRIPT_SOURCE: TRANSCRIPT_SOURCE}, COORDINATOR_SOURCE
    )

    def use_crm_if(condition: Column, field: str) -> Column:
        return (
            when(condition, col(f"crm.{field}"))
            .otherwise(col(f"imported.{field}"))
            .alias(field)
        )

    return struct(
        use_crm_if(crm_starts_earlier, "start_date"),
        use_crm_if(
            crm_has_precedence & ~in_cases(cases.LEFT_BUT_GRADUATED_CASE), "end_date"
        ),
        use_crm_if(crm_has_precedence, "verified_date"),
        use_crm_if(crm_has_precedence, "status"),
        reconciled_degree_type().alias("degree_type"),
        when(crm_has_precedence, staff_source)
        .otherwise(col("imported.data_source"))
        .alias("data_source"),
        coalesce("imported.degree_text", "crm.degree_text").alias("degree_text"),
        coalesce("imported.major_text", "crm.major_text").alias("major_text"),
    )


def enrollment_updates(matches: DataFrame) -> DataFrame:
    """Build updates for matched enrollments and for unmatched ones with an implausible degree type."""
    corrected_type = corrected_degree_type(col("crm.degree_type"))
    is_merged = in_cases(
        *(rule.rank for rule in cases.MATCH_RULES if rule.rank != cases.NO_UPDATE_CASE)
    )
    is_corrected = in_cases(*cases.STANDALONE_CHECK_CASES) & ~equal_null(
        corrected_type, "crm.degree_type"
    )
    fields = when(is_merged, _merged_fields()).otherwise(
        col("crm").withField("degree_type", corrected_type)
    )
    updates = matches.filter(is_merged | is_corrected).withColumn("fields", fields)
    return updates.select("enrollment_id", "session_id", "case_no", "fields.*")


def new_enrollments(matches: DataFrame) -> DataFrame:
    """Return imported enrollments missing from the CRM, in the insert schema."""
    return matches.filter("crm IS NULL").select("session_id", *MATCH_KEY, "imported.*")


def get_unmatched_enrollments(matches: DataFrame) -> DataFrame:
    """Return in-scope CRM enrollments with no registry match. ``case_no`` is null if no known case applies."""
    return matches.filter("imported IS NULL").select(
        "enrollment_id", "case_no", *MATCH_KEY, "crm.*"
    )
