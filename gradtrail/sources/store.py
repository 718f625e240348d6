"""Output tables with atomic commits.

Spark's file writers can neither replace a table atomically nor update rows. Every write therefore goes
to a new folder, ``commit_no=N``, and only becomes visible once the next file in ``_commits`` lists it. A failed
write leaves the table unchanged, and in-flight readers are unaffected because files are never deleted.
``StoredTable.unused_folders`` lists the folders that a retention policy may delete.
"""

from __future__ import annotations

import bisect
import itertools
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from gradtrail.operators.skew import broadcast_if_small
from gradtrail.session import run_concurrently
from gradtrail.sources import csv_text
from gradtrail.sources.folders import Folder

COMMIT_NO = "commit_no"

# Maximum number of data folders before the most recent ones are compacted into one.
MAX_UNMERGED_COMMITS = 16

# An older folder is included in a compaction only once the newer folders total this fraction of its size.
COMPACTION_RATIO = 0.25

MergeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Commit:
    """Metadata describing the full state of a table after a write."""

    number: int
    schema: dict
    folders: list[str]
    tag: str | None


class StoredTable:
    """A single-writer table stored as Parquet, or as CSV if ``path`` ends in ``.csv`` or ``.csv.gz``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._is_csv = path.endswith((".csv", ".csv.gz"))

    def exists(self) -> bool:
        return self._latest() is not None

    def is_at(self, tag: str) -> bool:
        """Check whether the latest commit has ``tag``, so that a restarted job can skip that write."""
        latest = self._latest()
        return latest is not None and latest.tag == tag

    def read(self) -> DataFrame:
        return self._load(self._required()).drop(COMMIT_NO)

    def columns(self) -> StructType:
        return StructType.fromJson(self._required().schema)

    def current_folders(self) -> list[str]:
        """Return the data folders of the latest commit, for use by external readers."""
        return [f"{self.path}/{folder}" for folder in self._required().folders]

    def unused_folders(self) -> list[str]:
        """Return the unreferenced folders left by superseded or aborted writes."""
        latest = self._required()
        referenced_folders = {folder.split("/")[0] for folder in latest.folders}
        older_folders = (
            name
            for name in self._folder.names(f"{COMMIT_NO}=*")
            if int(name.split("=")[1]) < latest.number
        )
        return [
            f"{self.path}/{name}"
            for name in older_folders
            if name not in referenced_folders
        ]

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), tag: str | None = None
    ) -> None:
        """Create or fully overwrite the table."""
        commit_no, folder = self._write(rows, partition_by)
        self._commit(Commit(commit_no, rows.schema.jsonValue(), [folder], tag))

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_col: str,
        extra_partition_values: Sequence[str] = (),
    ) -> None:
        """Overwrite only the partitions present in ``rows`` or listed in ``extra_partition_values``."""
        folders = self._folders()
        if not all(f"/{partition_col}=" in folder for folder in folders):
            raise ValueError(
                f"{self.path} was not written one {partition_col} at a time"
            )
        commit_no, folder = self._write(rows, [partition_col])
        new_partitions = self._folder.names(f"{folder}/{partition_col}=*")
        replaced_partitions = {
            *new_partitions,
            *(f"{partition_col}={value}" for value in extra_partition_values),
        }
        folders = [
            existing
            for existing in folders
            if existing.split("/")[1] not in replaced_partitions
        ]
        self._commit(
            Commit(
                commit_no,
                rows.schema.jsonValue(),
                folders + [f"{folder}/{name}" for name in new_partitions],
                None,
            )
        )

    def append(
        self, rows: DataFrame, tag: str | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows. Retrying the latest write with the same ``tag`` is a no-op."""
        if tag is None or not self.is_at(tag):
            commit_no, folder = self._write(rows, partition_by)
            self._commit(
                Commit(
                    commit_no, rows.schema.jsonValue(), [*self._folders(), folder], tag
                )
            )

    def compact(
        self, merge: MergeFn | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Compact the most recent folders once the folder limit is exceeded. Write amplification is logarithmic."""
        latest = self._required()
        if len(latest.folders) <= MAX_UNMERGED_COMMITS:
            return
        sizes = [self._folder.size_of(folder) for folder in latest.folders]
        start_idx = len(latest.folders) - 2
        while (
            start_idx
            and sum(sizes[start_idx:]) >= COMPACTION_RATIO * sizes[start_idx - 1]
        ):
            start_idx -= 1
        rows = self._load(replace(latest, folders=latest.folders[start_idx:]))
        compacted_df = (merge(rows) if merge else rows).select(
            *rows.drop(COMMIT_NO).columns
        )
        commit_no, folder = self._write(compacted_df, partition_by)
        self._commit(
            replace(
                latest, number=commit_no, folders=[*latest.folders[:start_idx], folder]
            )
        )

    def _commit_count(self) -> int:
        """Count commits by binary search to avoid a directory listing. Relies on consecutively numbered files."""

        def is_missing(version: int) -> bool:
            return not self._folder.holds(_get_commit_path(version))

        upper_bound = next(
            2**exponent for exponent in itertools.count() if is_missing(2**exponent)
        )
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _latest(self) -> Commit | None:
        count = self._commit_count()
        return (
            Commit(**json.loads(self._folder.read_text(_get_commit_path(count))))
            if count
            else None
        )

    def _required(self) -> Commit:
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"no finished write in {self.path}")
        return latest

    def _folders(self) -> list[str]:
        latest = self._latest()
        return latest.folders if latest else []

    def _write(self, rows: DataFrame, partition_by: Sequence[str]) -> tuple[int, str]:
        latest = self._latest()
        candidate_numbers = itertools.count(latest.number + 1 if latest else 1)
        commit_no = next(
            n for n in candidate_numbers if not self._folder.holds(f"{COMMIT_NO}={n}")
        )
        folder = f"{COMMIT_NO}={commit_no}"
        self._save(rows.write.partitionBy(*partition_by), f"{self.path}/{folder}")
        return commit_no, folder

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        if self._is_csv:
            compression = "gzip" if self.path.endswith(".gz") else "none"
            writer.options(**csv_text.WRITE_OPTIONS).csv(path, compression=compression)
        else:
            writer.parquet(path)

    def _commit(self, commit: Commit) -> None:
        self._folder.create_text(
            _get_commit_path(self._commit_count() + 1), json.dumps(asdict(commit))
        )

    def _load(self, commit: Commit) -> DataFrame:
        """Read all folders in ``commit``, including the commit number that wrote each row."""
        schema = StructType.fromJson(commit.schema).add(COMMIT_NO, "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        reader = (
            reader.format("csv").options(**csv_text.READ_OPTIONS)
            if self._is_csv
            else reader.format("parquet")
        )
        return reader.load(
            [f"{self.path}/{folder}" for folder in commit.folders]
        ).select(*schema.names)


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


class UpsertTable(StoredTable):
    """A merge-on-read table that writes only changed rows, so upsert cost scales with the size of the change.

    ``merge`` combines rows from multiple commits into the current table state. It is applied on read and
    materialised during compaction. Rows within a single write must already be merged. If rows with different
    ``key`` values never merge, reads only need to shuffle the keys that changed after the base commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFn,
        key: Column | str | None = None,
    ):
        super().__init__(spark, path)
        self._merge = merge
        self._key = key

    def read(self) -> DataFrame:
        latest = self._required()
        rows = self._load(latest)
        columns = rows.drop(COMMIT_NO).columns
        if len(latest.folders) == 1:
            return rows.select(*columns)
        base_size, *delta_sizes = map(self._folder.size_of, latest.folders)
        if self._key is None or sum(delta_sizes) >= COMPACTION_RATIO * base_size:
            return self._merge(rows).select(*columns)

        # Wrap the key in a struct to make the join null-safe.
        join_key = struct(self._key).alias("_key")
        base_df = self._load(replace(latest, folders=latest.folders[:1])).withColumn(
            "_key", join_key
        )
        delta_df = self._load(replace(latest, folders=latest.folders[1:]))
        changed_keys_df = broadcast_if_small(delta_df.select(join_key).distinct())
        matched_df, unmatched_df = (
            base_df.join(changed_keys_df, "_key", how).drop("_key")
            for how in ("semi", "anti")
        )
        return unmatched_df.select(*columns).union(
            self._merge(matched_df.unionByName(delta_df)).select(*columns)
        )

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        self.append(rows, tag)
        self.compact(self._merge)


def merge_latest_by_key(*keys: Column | str) -> MergeFn:
    """Return a merge function that keeps the most recently committed row for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(max_by(struct(*rows.columns), COMMIT_NO).alias("row"))
            .select("row.*")
        )

    return merge


def write_table(
    path: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a table, then read it back."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows, partition_by)
    return table.read()


def publish(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, StoredTable]:
    """Create or overwrite multiple tables in ``folder`` concurrently."""
    targets = {name: StoredTable(spark, f"{folder}/{name}") for name in tables}
    partition_cols = partition_by or {}
    run_concurrently(
        spark,
        *(
            partial(targets[name].replace, rows, partition_cols.get(name, ()))
            for name, rows in tables.items()
        ),
    )
    return targets
