"""Explicit schemas for the input tables. Schema inference is never used."""

# The columns of a registry detail file, in file order.
DETAIL_COLUMNS = (
    "your_unique_identifier",
    "first_name",
    "middle_name",
    "last_name",
    "name_suffix",
    "requester_return_field",
    "record_found_y_n",
    "high_school_code",
    "high_school_grad_date",
    "college_code_branch",
    "college_name",
    "college_state",
    "two_year_4_year",
    "public_private",
    "enrollment_begin",
    "enrollment_end",
    "enrollment_status",
    "graduated",
    "graduation_date",
    "degree_title",
    "major",
    "college_sequence",
    "program_code",
)

# College-level attributes, repeated on every student row for that college.
COLLEGE_COLUMNS = (
    "college_code_branch",
    "college_name",
    "two_year_4_year",
    "public_private",
)

# Extra column added when reading an inbox folder. Holds the path of a file too large for ``file_bytes``.
LARGE_FILE = "large_file"

SCHEMAS = {
    "registry_detail": "row_id bigint, feed string, snapshot_date date, "
    + ", ".join(f"{name} string" for name in DETAIL_COLUMNS),
    "delivered_files": "file_id bigint, folder string, file_name string, received_at timestamp, file_bytes binary",
    "graduates": "student_id string, graduation_date date, graduation_year int, site_id bigint, site_short_name string",
    "student_history": """
        student_id string, school_date date, first_name string, middle_name string, last_name string,
        legal_first_name string, legal_middle_name string, legal_last_name string, birth_date date,
        gender string, federal_race string, is_sed boolean, is_ell boolean, has_iep boolean""",
    "site_history": "site_id bigint, academic_year int, site_name string, site_short_name string, ceeb_code string",
    "college_list": """
        line_no bigint, opeid string, nces_id string, college_name string, college_state string,
        public_private string""",
    "degree_list": "line_no bigint, degree_title string, degree_type string",
    "crm_contacts": """
        contact_id string, last_name string, first_name string, network_student_id string, hs_class string,
        high_school string, ethnicity string, gender string, first_generation boolean, low_income boolean,
        special_education boolean, highest_act int, hs_gpa double, currently_enrolled_at string,
        needs_review boolean, review_reason string, last_modified timestamp""",
    "crm_accounts": """
        account_id string, account_name string, nces_id string, college_type string, retention_pct string,
        grad_pct string, grad_aah_pct string, transfer_pct string, transfer_aah_pct string""",
    "crm_enrollments": """
        enrollment_id string, contact_id string, account_id string, start_date string, end_date string,
        verified_date string, status string, degree_type string, data_source string, degree_text string,
        major_text string, withdrawal_reason string, withdrawal_code string, last_modified timestamp""",
    "admission_results": """
        result_id bigint, student_id string, hs_class string, nces_id string, college_name string,
        selectivity string, race_group string, gpa string, act string, act25 string, act50 string, y string""",
    "odds_cases": "line_no bigint, case_name string, cells array<string>",
}
