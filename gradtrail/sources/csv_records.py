"""Read records in parallel from multiline CSV files of any size.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell whether it is
inside a quoted field. This module reads the file as plain text lines instead. Each line preserves the quote state,
toggles it, or resets it to a fixed value. The state at the start of each line can therefore be derived from two
running aggregates, which are carried across slices.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from gradtrail.operators.slices import max_before, apply_sliced_windows, sum_before
from gradtrail.sources import csv_text


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def escape_glob_paths(files: Iterable[str]) -> list[str]:
    """URL-decode ``_metadata.file_path`` values and escape glob characters, since readers treat paths as globs."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]


def read_records(
    spark: SparkSession, path: str | list[str], encoding: str | None = None
) -> DataFrame:
    """Return each ``record`` with its ``file`` and zero-based ``record_no``, split the same way as ``csv_text.records``.

    ``encoding`` defaults to UTF-8.
    """
    text = (
        col("value")
        if encoding is None
        else decode(col("value").cast("binary"), encoding)
    )
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        text.alias("line"),
    )
    line = col("line")
    lines = lines.withColumns(
        {
            "opens": line.contains('"') & csv_text.has_unclosed_quote(line),
            "stays_open": ~line.contains('"')
            | csv_text.has_unclosed_quote(concat(lit('"'), line)),
        }
    )

    opens_quote = col("opens")
    keeps_quote_open = col("stays_open")
    is_toggled = col("swaps") % 2 == 1
    state_reset = when(
        opens_quote == keeps_quote_open,
        struct("place", (opens_quote != is_toggled).alias("state")),
    )
    starts_in_quotes = coalesce("last_set.state", lit(False)) != is_toggled
    starts_record = (~starts_in_quotes & ~line.isin("", "\r")).cast("int")
    lines_with_state = apply_sliced_windows(
        lines,
        ["file"],
        ["place"],
        {"swaps": sum_before((opens_quote & ~keeps_quote_open).cast("int"))},
        {"last_set": max_before(state_reset)},
        {"records_before": sum_before(starts_record)},
    )

    ends_in_quotes = when(starts_in_quotes, keeps_quote_open).otherwise(opens_quote)
    fragment = when(ends_in_quotes, concat(line, lit("\n"))).otherwise(
        regexp_replace(line, r"\r\z", "")
    )
    fragments = lines_with_state.filter(starts_in_quotes | (starts_record == 1)).select(
        "file",
        (col("records_before") + starts_record - 1).alias("record_no"),
        "place",
        fragment.alias("piece"),
    )
    sorted_fragments = sort_array(collect_list(struct("place", "piece")))
    return fragments.groupBy("file", "record_no").agg(
        array_join(sorted_fragments["piece"], "").alias("record")
    )
