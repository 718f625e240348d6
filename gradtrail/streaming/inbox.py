"""Streaming ingestion of registry detail files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from gradtrail.plans.intake import detail_files as files
from gradtrail.session import checkpoint, run_concurrently
from gradtrail.sources.store import StoredTable, UpsertTable
from gradtrail.streaming.live_table import start_foreach_batch


def _merge_log_entries(entries: DataFrame) -> DataFrame:
    latest_delivery = F.max(
        struct("file_id", "snapshot_date", "header_ok", "accepted", "rejected")
    )
    merged_df = entries.groupBy(*files.FILE_KEY).agg(
        latest_delivery.alias("copy"), F.sum("deliveries").alias("deliveries")
    )
    return merged_df.select(
        *files.FILE_KEY,
        "copy.file_id",
        "copy.snapshot_date",
        "deliveries",
        "copy.header_ok",
        "copy.accepted",
        "copy.rejected",
    )


class StreamingInbox:
    """Maintains the raw, quarantine and load log tables under ``output``.

    Records are append-only. The load log is committed last and tracks the latest delivery of each file;
    reads of the other two tables are filtered against it. A redelivered file therefore supersedes its previous
    version without rewriting other files, and each batch becomes visible atomically. Superseded rows
    are dropped when their folders are compacted.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        self._records = StoredTable(spark, f"{output}/records")
        self._rejects = StoredTable(spark, f"{output}/quarantine")
        self._log = UpsertTable(
            spark, f"{output}/load_log", _merge_log_entries, "folder"
        )

    def log(self) -> DataFrame:
        """Return one row per file with its delivery count and the load result of its latest delivery."""
        return self._log.read()

    def raw(self) -> DataFrame:
        return self._of_last_copies(self._records.read())

    def quarantine(self) -> DataFrame:
        return self._of_last_copies(self._rejects.read())

    def _of_last_copies(self, df: DataFrame) -> DataFrame:
        return df.join(self.log().select("file_id"), "file_id", "semi")

    def start(
        self, deliveries_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            deliveries_df,
            self._load,
            f"{self._output}/_progress/inbox",
            trigger_interval,
        )

    def catch_up(self, deliveries_df: DataFrame) -> DataFrame:
        """Ingest all files delivered since the last run and return the load log."""
        self.start(deliveries_df).awaitTermination()
        if not self._log.exists():
            self._load(
                self._spark.createDataFrame([], deliveries_df.schema), "nothing yet"
            )
        return self.log()

    def _load(self, batch_df: DataFrame, tag: str) -> None:
        parsed_df = checkpoint(files.parse_files(files.detail_files(batch_df)))
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._records.append(
                files.accepted_records(parsed_df, "snapshot_date"),
                tag,
                ["snapshot_date"],
            ),
            lambda: self._rejects.append(
                files.rejected_records(parsed_df, "snapshot_date"), tag
            ),
        )
        log_entries_df = parsed_df.groupBy(
            *files.FILE_KEY, "file_id", "snapshot_date", "header_ok"
        ).agg(
            expr("1L AS deliveries"),
            expr(f"count_if({files.IS_ACCEPTED}) AS accepted"),
            expr("count_if(record_no > 0 AND problem IS NOT NULL) AS rejected"),
        )
        self._log.upsert(_merge_log_entries(log_entries_df), tag)
        self._records.compact(self._of_last_copies, ["snapshot_date"])
        self._rejects.compact(self._of_last_copies)
