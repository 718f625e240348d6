import pytest

from gradtrail import cli
from gradtrail.plans.crm.stored_copy import StoredContacts, StoredEnrollments
from gradtrail.sources.store import StoredTable
from gradtrail.sources.tables import Tables
from gradtrail.streaming import registry
from tests.support import assert_same_rows, stated, values, write_tables


def test_import_merge_upsert_pipeline_matches_reference_sql(
    spark, awkward_dir, tmp_path
):
    def run_command(command: str, output_dir: str, *options: str) -> None:
        cli.main(
            [
                command,
                "--data",
                awkward_dir,
                "--output",
                f"{tmp_path}/{output_dir}",
                *options,
            ]
        )

    run_command("import-snapshot", "import")
    run_command(
        "merge",
        "merge",
        "--import-output",
        f"{tmp_path}/import",
        "--run-date",
        "2024-10-31",
    )
    run_command("attach-status", "merge", "--import-output", f"{tmp_path}/import")
    run_command("upsert", "crm", "--merge-output", f"{tmp_path}/merge")
    crm_export = Tables(spark, awkward_dir).crm()
    crm_path = f"{tmp_path}/crm"
    assert_same_rows(
        StoredEnrollments(spark, crm_path, crm_export.enrollments).read(),
        stated(awkward_dir, "crm_upsert"),
    )
    flagged_df = (
        StoredContacts(spark, crm_path, crm_export.contacts)
        .read()
        .filter("needs_review")
    )
    review_cols = ["contact_id", "review_reason"]
    assert_same_rows(
        flagged_df.select(review_cols),
        stated(awkward_dir, "contact_review").select(review_cols),
    )


def test_report_reads_csv_exports(spark, awkward_dir, tmp_path):
    options = []
    for name in ("crm_contacts", "crm_accounts", "crm_enrollments"):
        writer = Tables(spark, awkward_dir)[name].write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False
        )
        writer.csv(f"{tmp_path}/{name}.csv", ignoreTrailingWhiteSpace=False)
        options += ["--table", f"{name}={tmp_path}/{name}.csv"]
    cli.main(
        ["report", *options, "--output", f"{tmp_path}/out", "--run-date", "2024-10-31"]
    )
    summary_df = StoredTable(spark, f"{tmp_path}/out/graduation_summary.csv").read()
    assert_same_rows(summary_df, stated(awkward_dir, "graduation_milestones"))


def test_follow_processes_available_data_and_exits(spark, awkward_dir, tmp_path):
    cli.main(["follow", "--data", awkward_dir, "--output", str(tmp_path)])
    assert_same_rows(
        registry.stays().read(spark, str(tmp_path)),
        stated(awkward_dir, "stream_enrollment_sessions"),
    )


@pytest.mark.parametrize(
    "command",
    [
        "ingest",
        "recover-identifiers",
        "publish",
        "refresh --with-history",
        "update-terms --rebuild",
        "crm-bouts",
        "submission --newest-class 2024",
        "update-crm",
        "catch-up",
        "deduplicate",
        "fix-enrolled-at",
        "backup",
        "extracts",
        "report",
        "advise",
        "odds --variants school act25",
    ],
)
def test_jobs_run_on_empty_tables(spark, tmp_path, command):
    cli.main(
        [
            *command.split(),
            "--data",
            write_tables(tmp_path / "empty"),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert list(tmp_path.glob("out/**/_commits/*.json"))
