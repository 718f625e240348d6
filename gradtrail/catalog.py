"""Catalog of named queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "gradtrail.plans.intake",
    "gradtrail.plans.warehouse",
    "gradtrail.plans.importer",
    "gradtrail.plans.crm",
    "gradtrail.plans.merge",
    "gradtrail.plans.report",
    "gradtrail.plans.odds",
    "gradtrail.plans.outcomes",
    "gradtrail.streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (import_module(f"{package}.queries") for package in PACKAGES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every ``sql/NAME.sql`` file (DuckDB dialect), keyed by name."""
    files = (
        file
        for package in PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    )
    sql_paths = (file for file in files if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in sql_paths
    }


def get_sql_dependencies(name: str) -> list[str]:
    """Return the statements that ``name`` depends on, directly or transitively, in topological order."""
    referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_files()[name])
    dependencies = (
        dep
        for table in referenced_tables
        if table in sql_files()
        for dep in (*get_sql_dependencies(table), table)
    )
    return list(dict.fromkeys(dependencies))


def build_standalone_sql(name: str) -> str:
    """Build SQL for ``name`` that reads only the input tables, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql_files()[cte]}\n)"
        for cte in (*get_sql_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
