"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from gradtrail.catalog import get_named_queries
from gradtrail.defaults import GAP_DAYS
from gradtrail.functions.text import quote_identifier
from gradtrail.operators.slices import nulls_last
from gradtrail.plans.crm import jobs as crm_jobs
from gradtrail.plans.crm.backup import write_backup
from gradtrail.plans.crm.duplicates import (
    DUPLICATE_START_TOLERANCE_DAYS,
    DeduplicatedCrm,
)
from gradtrail.plans.crm.exports import Export, load_exports
from gradtrail.plans.importer.jobs import (
    RESULT_FILE,
    RegistryImport,
    import_detail_file,
)
from gradtrail.plans.intake.jobs import ingest_snapshots, stack_legacy_exports
from gradtrail.plans.intake.recovery import Recovery
from gradtrail.plans.merge import jobs as merge_jobs
from gradtrail.plans.merge.catch_up import CatchUp
from gradtrail.plans.odds.applications import ABSOLUTE_VARIANT, RELATIVE_VARIANTS
from gradtrail.plans.odds.jobs import write_models
from gradtrail.plans.odds.models import score_applications
from gradtrail.plans.outcomes import jobs as outcome_jobs
from gradtrail.plans.outcomes.offers import compare_offers_to_enrollment
from gradtrail.plans.outcomes.stopouts import build_outreach_list
from gradtrail.plans.report.jobs import (
    build_contact_histories,
    write_alumni_lists,
    write_report,
)
from gradtrail.plans.report.standing import compute_standings
from gradtrail.plans.warehouse import audits
from gradtrail.plans.warehouse import crm_bouts as crm_flavour
from gradtrail.plans.warehouse.jobs import Warehouse
from gradtrail.session import build_session
from gradtrail.sources.snapshots import select_snapshot, list_snapshot_dates
from gradtrail.sources.store import StoredTable, write_table
from gradtrail.sources.tables import Tables
from gradtrail.streaming import registry
from gradtrail.streaming.contacts import currently_enrolled
from gradtrail.streaming.inbox import StreamingInbox


def ingest(tables: Tables, output: str) -> None:
    """Load the delivered detail files and legacy exports as text."""
    ingest_snapshots(tables["delivered_files"], output)
    stack_legacy_exports(tables["delivered_files"], output)


def recover_identifiers(tables: Tables, output: str) -> None:
    """Match registry rows without a known identifier to graduates, and write the detail with the recovered ids."""
    Recovery(tables["registry_detail"], tables.schools()).write(output)


def publish(tables: Tables, output: str, gap_days: int, database: str) -> None:
    """Create or replace the whole warehouse from the loaded snapshots, and register its tables for SQL queries."""
    Warehouse(tables.spark, output, database).publish(
        tables["registry_detail"], tables.schools(), gap_days
    )


def sql(
    tables: Tables,
    output: str,
    warehouse: str,
    database: str,
    statement: str,
    parameter: Sequence[str],
) -> None:
    """Run a query with :name parameters over the tables of a published warehouse, and store its result."""
    Warehouse(tables.spark, warehouse, database).attach()
    session = tables.spark.newSession()
    session.sql("USE IDENTIFIER(:name)", {"name": quote_identifier(database)})
    write_table(
        output, session.sql(statement, dict(entry.split("=", 1) for entry in parameter))
    )


def refresh(
    tables: Tables, output: str, with_history: bool, gap_days: int, database: str
) -> None:
    """Load the delivered files into the warehouse, clean them, and republish the enrollment and degree tables."""
    history_df = tables["registry_detail"] if with_history else None
    warehouse = Warehouse(tables.spark, output, database)
    row_counts_df = warehouse.refresh(
        tables["delivered_files"], tables.schools(), history_df, gap_days
    )
    write_table(
        f"{output}/row_counts.csv",
        row_counts_df.sort(*nulls_last(["table_name", "as_of"])),
    )


def update_terms(
    tables: Tables, output: str, snapshot: date | None, rebuild: bool, gap_days: int
) -> None:
    """Incrementally merge one snapshot into the stored term table without reprocessing the others."""
    warehouse = Warehouse(tables.spark, output)
    detail_df = tables["registry_detail"]
    if rebuild:
        warehouse.rebuild_terms(detail_df, gap_days)
    else:
        warehouse.merge_into_terms(select_snapshot(detail_df, snapshot), gap_days)


def crm_bouts(
    tables: Tables, output: str, snapshot: date | None, gap_days: int
) -> None:
    """Write one snapshot's bouts (continuous enrollment periods) in the format loaded into the CRM."""
    snapshot_df = select_snapshot(tables["registry_detail"], snapshot)
    write_table(f"{output}/crm_bouts", crm_flavour.clean_bouts(snapshot_df, gap_days))


def submission(tables: Tables, output: str, newest_class: int) -> None:
    """Write the registry submission file of recent graduates."""
    Warehouse(tables.spark, output).write_submission_file(
        tables.schools(), newest_class
    )


def check_answer(
    tables: Tables, output: str, submitted: str, snapshot: date | None
) -> None:
    """Reconcile a snapshot with the submission file, reporting students found, lost, never found or omitted."""
    submitted_df = StoredTable(tables.spark, submitted).read()
    write_table(
        f"{output}/answer.csv",
        audits.reconcile_submission(submitted_df, tables["registry_detail"], snapshot),
    )


def audit(tables: Tables, output: str, warehouse: str, run_date: date) -> None:
    """Compare a published warehouse with the CRM, for every graduate and semester."""
    raw_df, terms_df = (
        Warehouse(tables.spark, warehouse).table(name).read()
        for name in ("raw", "student_terms")
    )
    latest_snapshot_date = max(list_snapshot_dates(raw_df), default=None)
    audit_df = audits.audit_against_crm(
        terms_df, tables["college_list"], tables.crm(), latest_snapshot_date, run_date
    )
    write_table(f"{output}/warehouse_crm_audit", audit_df)


def subgroups(tables: Tables, output: str, warehouse: str, database: str) -> None:
    """Report college entry and completion gaps between student subgroups from a published warehouse."""
    outcomes_df = outcome_jobs.report_subgroups(
        Warehouse(tables.spark, warehouse, database)
    )
    write_table(f"{output}/subgroup_outcomes.csv", outcomes_df)


def import_snapshot(
    tables: Tables, output: str, snapshot: date | None, gap_days: int, strict: bool
) -> None:
    """Convert a loaded snapshot into enrollment records for the CRM."""
    snapshot_df = select_snapshot(tables["registry_detail"], snapshot)
    RegistryImport(
        snapshot_df, tables["college_list"], tables["degree_list"], gap_days
    ).run(tables.crm(), output, strict)


def import_file(
    tables: Tables,
    output: str,
    detail_file: str,
    effective_date: date,
    gap_days: int,
    strict: bool,
) -> None:
    """Convert a detail file into enrollment records for the CRM."""
    lookup_dfs = tables["college_list"], tables["degree_list"]
    import_detail_file(
        detail_file, *lookup_dfs, tables.crm(), output, effective_date, gap_days, strict
    )


def merge(tables: Tables, output: str, import_output: str, run_date: date) -> None:
    """Reconcile an import with the CRM and write the update, insert and review files."""
    imported_df = StoredTable(tables.spark, f"{import_output}/{RESULT_FILE}").read()
    merge_jobs.run_merge(imported_df, tables.crm(), output, run_date)


def attach_status(tables: Tables, output: str, import_output: str) -> None:
    """Add the full-time or part-time code to the latest update and insert files in the output folder."""
    merge_jobs.attach_status(
        StoredTable(tables.spark, f"{import_output}/{RESULT_FILE}").read(), output
    )


def upsert(tables: Tables, output: str, merge_output: str) -> None:
    """Sync new data from the export into a stored copy of the CRM, then upsert the latest merge output."""
    merge_jobs.apply_latest_change_files(merge_output, tables.crm(), output)


def update_crm(tables: Tables, output: str, run_date: date, gap_days: int) -> None:
    """Run import, merge, upsert and a before-and-after report, resuming after the last completed stage."""
    outcome_jobs.update_crm(tables, output, run_date, gap_days)


def catch_up(tables: Tables, output: str, gap_days: int) -> None:
    """Backfill a stored copy of the CRM with all unprocessed snapshots, oldest first."""
    lookup_dfs = tables["college_list"], tables["degree_list"]
    CatchUp(tables.spark, output).run(
        tables["registry_detail"], *lookup_dfs, tables.crm(), gap_days
    )


def load_crm(
    tables: Tables,
    output: str,
    contacts: list[str],
    accounts: list[str],
    enrollments: list[str],
    fields: list[str],
) -> None:
    """Load CSV exports of the three CRM objects into typed tables, mapping columns by each file's header."""
    paths_by_object = {
        "contacts": contacts,
        "accounts": accounts,
        "enrollments": enrollments,
    }
    exports = {name: Export(paths) for name, paths in paths_by_object.items()}
    for name, selected_fields in (entry.split("=", 1) for entry in fields):
        exports[name] = Export(paths_by_object[name], selected_fields.split(","))
    load_exports(tables.spark, output=output, **exports)


def deduplicate(tables: Tables, output: str, same_stay_days: int) -> None:
    """Write deduplicated CRM contacts and enrollments, along with the removed rows."""
    crm_dfs = tables["crm_contacts"], tables["crm_enrollments"]
    write_table(
        f"{output}/decisions.csv",
        DeduplicatedCrm(tables.spark, output).deduplicate(*crm_dfs, same_stay_days),
    )


def fix_enrolled_at(tables: Tables, output: str) -> None:
    """Recompute each contact's "currently enrolled at" field."""
    crm_jobs.fix_currently_enrolled(tables.crm(), output)


def backup(tables: Tables, output: str, run_date: date) -> None:
    """Back up the CRM as compressed CSV and verify the copy."""
    write_backup(tables.crm(), output, run_date)


def extracts(tables: Tables, output: str, run_date: date) -> None:
    """Write a CRM extract and alumni lists for each school."""
    crm_jobs.extract_schools(tables.crm(), output)
    write_alumni_lists(tables["crm_contacts"], output, run_date)


def report(
    tables: Tables,
    output: str,
    run_date: date,
    schools: Sequence[str] | None,
    summary_mode: bool,
    verbose: bool,
) -> None:
    """Write the persistence report."""
    write_report(tables.crm(), output, run_date, schools, summary_mode, verbose)


def advise(tables: Tables, output: str, run_date: date, gap_days: int) -> None:
    """Write the adviser reports: the stop-out outreach list and the enrollment outcomes of admission offers."""
    outreach_df = build_outreach_list(
        RegistryImport.of_newest_snapshot(tables, gap_days)
    )
    write_table(
        f"{output}/stopout_outreach.csv",
        outreach_df.sort(*nulls_last(["hs_class", "call_order"])),
    )
    standings_df = compute_standings(
        build_contact_histories(tables.crm(), run_date), run_date
    )
    offer_outcomes_df = compare_offers_to_enrollment(
        standings_df, tables["crm_accounts"], tables["admission_results"]
    )
    write_table(f"{output}/admission_follow_through.csv", offer_outcomes_df)


def odds(tables: Tables, output: str, variants: Sequence[str]) -> None:
    """Fit an admission model for every case in the case file, and score all applications with them."""
    results_df = tables["admission_results"]
    cases_df = tables["odds_cases"]
    models = write_models(results_df, cases_df, output, variants)
    write_table(
        f"{output}/application_odds",
        score_applications(results_df, cases_df, models, variants),
    )


def follow(tables: Tables, output: str, every: str | None, gap_days: int) -> None:
    """Update all streaming tables, either once or continuously."""
    registry_tables = (
        registry.earned_degrees(),
        registry.build_term_history_table(),
        registry.stays(gap_days),
        registry.build_student_standings_table(gap_days),
        registry.unknown_colleges(tables["college_list"]),
    )
    enrolled_table = currently_enrolled(tables["crm_contacts"], tables["crm_accounts"])
    deliveries_df, enrollments_df, detail_df = map(
        tables.stream, ("delivered_files", "crm_enrollments", "registry_detail")
    )
    active_queries = [
        StreamingInbox(tables.spark, output).start(deliveries_df, every),
        enrolled_table.start(enrollments_df, output, every),
        *(table.start(detail_df, output, every) for table in registry_tables),
    ]
    # awaitTermination raises if a query has failed, so poll round-robin to surface errors while the others still run.
    while active_queries := [
        stream for stream in active_queries if not stream.awaitTermination(1)
    ]:
        pass


def query(tables: Tables, output: str, name: str) -> None:
    """Run a named query over the data folder and store its result."""
    write_table(
        f"{output}/{name}", get_named_queries()[name](tables.spark, tables.folder)
    )


COMMANDS: tuple[Callable[..., None], ...] = (
    ingest,
    recover_identifiers,
    publish,
    sql,
    refresh,
    update_terms,
    crm_bouts,
    submission,
    check_answer,
    audit,
    subgroups,
    import_snapshot,
    import_file,
    merge,
    attach_status,
    upsert,
    update_crm,
    catch_up,
    load_crm,
    deduplicate,
    fix_enrolled_at,
    backup,
    extracts,
    report,
    advise,
    odds,
    follow,
    query,
)


def _get_argument_specs() -> dict[str, dict]:
    """Return the ``add_argument`` keyword arguments for each command parameter."""
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "output": {"required": True, "help": "folder to write to"},
        "gap_days": {
            "type": int,
            "default": GAP_DAYS,
            "help": "longest break within one stay (default %(default)s)",
        },
        "run_date": {**date_spec, "default": date.today(), "help": "default: today"},
        "snapshot": {**date_spec, "help": "default: the newest"},
        "effective_date": {
            **date_spec,
            "required": True,
            "help": "the day that the file is as of",
        },
        "detail_file": {"required": True},
        "with_history": {
            "action": "store_true",
            "help": "also load registry_detail; needed once",
        },
        "database": {
            "default": "default",
            "help": "the schema in which the published tables get their names",
        },
        "warehouse": {"required": True, "help": "output folder of publish or refresh"},
        "statement": {"required": True, "metavar": "SQL"},
        "parameter": {"action": "append", "default": [], "metavar": "NAME=VALUE"},
        "submitted": {
            "required": True,
            "help": "the submission file, as the submission command wrote it",
        },
        **dict.fromkeys(
            ("contacts", "accounts", "enrollments"),
            {"required": True, "nargs": "+", "metavar": "PATH"},
        ),
        "fields": {
            "action": "append",
            "default": [],
            "metavar": "OBJECT=FIELD,...",
            "help": "default: all",
        },
        "same_stay_days": {
            "type": int,
            "default": DUPLICATE_START_TOLERANCE_DAYS,
            "help": "starts closer than this are one stay",
        },
        "rebuild": {
            "action": "store_true",
            "help": "build the table from all snapshots; needed once",
        },
        "newest_class": {"type": int, "required": True, "metavar": "YEAR"},
        "strict": {
            "action": "store_true",
            "help": "stop if the college list or the degree list is incomplete",
        },
        "import_output": {"required": True, "help": "output folder of the import"},
        "merge_output": {"required": True, "help": "output folder of the merge"},
        "schools": {"nargs": "+", "metavar": "NAME", "help": "default: all"},
        "summary_mode": {
            "action": "store_true",
            "help": "do not break classes down by school",
        },
        "verbose": {
            "action": "store_true",
            "help": "add persistence figures to the student sheets",
        },
        "variants": {
            "nargs": "+",
            "choices": (ABSOLUTE_VARIANT, *RELATIVE_VARIANTS),
            "default": (ABSOLUTE_VARIANT,),
        },
        "every": {
            "metavar": "INTERVAL",
            "help": "keep looking for input this often, such as '10 minutes'",
        },
        "name": {
            "required": True,
            "choices": sorted(get_named_queries()),
            "metavar": "QUERY",
        },
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gradtrail", description="Follow high-school graduates through college."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    argument_specs = _get_argument_specs()
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--data",
            metavar="FOLDER",
            help="folder that holds the input tables as NAME.parquet",
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a table kept elsewhere",
        )
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(
                "--" + name.replace("_", "-"), **argument_specs[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    table_paths = dict(entry.split("=", 1) for entry in options.pop("table"))
    command(Tables(build_session(), options.pop("data"), table_paths), **options)
