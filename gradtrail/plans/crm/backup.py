"""Back up the CRM as compressed CSV and verify the backup's integrity."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from gradtrail.functions.dates import format_file_date
from gradtrail.functions.text import sql_text
from gradtrail.session import checkpoint, run_concurrently
from gradtrail.sources.store import write_table
from gradtrail.sources.tables import CrmTables

# Row count and a checksum (the sum of row hashes) that covers every value but is independent of row order.
_FINGERPRINT_SQL = "struct(count(*) AS row_count, sum(cast(xxhash64(to_json(struct(*))) AS decimal(38, 0))) AS hashes)"


class BackupVerificationError(Exception):
    """Raised when the data read back from a backup does not match its source."""


def write_backup(crm: CrmTables, output_path: str, run_date: date) -> DataFrame:
    """Write all three CRM tables to a folder named after ``run_date`` and return per-column statistics for the backup.

    Backups for other dates are not modified. Each table is read back and verified against its source.
    """
    folder = format_file_date(run_date)

    def back_up_table(table_name: str, source_df: DataFrame) -> DataFrame:
        backup_df = write_table(
            f"{output_path}/{folder}/{table_name}.csv.gz", source_df
        )
        stats_df = checkpoint(
            backup_df.selectExpr(
                f"{_FINGERPRINT_SQL} AS fingerprint",
                f"{_column_stats_sql(backup_df)} AS columns",
            )
        )
        if (
            stats_df.first().fingerprint
            != source_df.selectExpr(_FINGERPRINT_SQL).first()[0]
        ):
            raise BackupVerificationError(f"{table_name} in {output_path}/{folder}")
        return stats_df.select(
            lit(table_name).alias("table_name"),
            "fingerprint.row_count",
            inline("columns"),
        )

    backup_jobs = (
        partial(back_up_table, f"crm_{name}", source_df)
        for name, source_df in crm._asdict().items()
    )
    return reduce(
        DataFrame.union, run_concurrently(crm.contacts.sparkSession, *backup_jobs)
    ).select(
        "table_name",
        "column_name",
        lit(folder).alias("backup_folder"),
        "row_count",
        "filled_count",
        "text_length",
    )


def _column_stats_sql(df: DataFrame) -> str:
    """Build SQL for an array of each column's name, count of non-empty values and, for strings, total length."""

    def build_stats_struct(name: str, dtype: str) -> str:
        count_sql = f"count(`{name}`)"
        length_sql = "bigint(NULL)"
        if dtype == "string":
            count_sql = f"count_if(`{name}` <> '')"
            length_sql = f"coalesce(sum(length(`{name}`)), 0)"
        return f"struct({sql_text(name)} AS column_name, {count_sql} AS filled_count, {length_sql} AS text_length)"

    return f"array({', '.join(build_stats_struct(name, dtype) for name, dtype in df.dtypes)})"
