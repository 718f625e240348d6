"""Read CSV exports whose columns and column order vary between files.

Spark's reader applies a schema by position and reads a multiline file in a single task, so files are first grouped
by header and size. Files that fit in one split use Spark's reader, once per distinct header, while larger files are
split into records in parallel. In both cases fields are read as strings, then resolved by name and cast the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    get,
    lit,
    lower,
    min_by,
    transform,
)
from pyspark.sql.types import StructType

from gradtrail.functions.text import blank_to_null
from gradtrail.session import checkpoint
from gradtrail.sources import csv_text
from gradtrail.sources.csv_records import (
    escape_glob_paths,
    read_records,
    get_max_split_bytes,
)

# A header and its records, which have a ``file`` column and positional string columns ``_0``, ``_1``, etc.
HeaderGroup = tuple[list[str], DataFrame]


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    fields: Sequence[str] | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Read ``fields`` of ``schema`` (default: all) from UTF-8 files, directories or globs, matching by header name.

    Header case and surrounding spaces are ignored, as are unselected columns. Missing columns and empty or malformed
    values become null. Raises ``ValueError`` if a header lacks the schema's first column (the id) or repeats a
    selected column. If set, ``file_column`` names an extra column holding each row's source file path.
    """
    parsed_schema = StructType.fromDDL(schema)
    selected_fields = [parsed_schema[name] for name in fields or parsed_schema.names]

    def apply_schema(header: list[str], df: DataFrame) -> DataFrame:
        if parsed_schema.names[0] not in header or any(
            header.count(field.name) > 1 for field in selected_fields
        ):
            raise ValueError(
                f"a header in {paths} lacks {parsed_schema.names[0]} or repeats a field: {', '.join(header)}"
            )
        raw_columns = {
            name: blank_to_null(f"_{index}") for index, name in enumerate(header)
        }
        typed_columns = [
            raw_columns.get(field.name, lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in selected_fields
        ]
        return df.select(
            *typed_columns, *([col("file").alias(file_column)] if file_column else [])
        )

    empty_group = parsed_schema.names[:1], spark.range(0).selectExpr(
        "'' AS file", "'' AS _0"
    )
    header_groups = list(
        _read_header_groups(spark, [paths] if isinstance(paths, str) else list(paths))
    ) or [empty_group]
    return reduce(DataFrame.union, (apply_schema(*group) for group in header_groups))


def _read_header_groups(spark: SparkSession, paths: list[str]) -> Iterator[HeaderGroup]:
    """Yield records grouped by header. Collects distinct headers and, like scan planning, all file paths to the driver."""
    file_sizes = dict(
        spark.read.format("binaryFile")
        .load(paths)
        .select("_metadata.file_path", "length")
        .collect()
    )
    max_split_bytes = get_max_split_bytes(spark)
    remaining_files = set(file_sizes)
    lines = spark.read.text(
        escape_glob_paths(
            file for file, size in file_sizes.items() if size <= max_split_bytes
        ),
        lineSep="\n",
    )
    lines = lines.selectExpr(
        "_metadata.file_path AS file", "monotonically_increasing_id() AS place", "value"
    )
    by_file = lines.filter(~lines.value.isin("", "\r")).groupBy("file")
    first_lines = by_file.agg(min_by("value", "place").alias("record"))
    single_line_headers = first_lines.filter(
        ~csv_text.has_unclosed_quote(first_lines.record)
    )
    for header, is_crlf, files in _group_files_by_header(
        single_line_headers, first_lines.record.endswith("\r")
    ):
        remaining_files -= set(files)
        reader = spark.read.schema(
            ", ".join(f"_{index} string" for index in range(len(header)))
        )
        # An explicit lineSep stops the reader from normalizing line endings inside quoted fields.
        reader = reader.options(
            header=True, multiLine=True, escape='"', lineSep="\r\n" if is_crlf else "\n"
        )
        yield header, reader.csv(escape_glob_paths(files)).selectExpr(
            "_metadata.file_path AS file", "*"
        )
    if remaining_files:
        records = checkpoint(
            read_records(spark, escape_glob_paths(sorted(remaining_files)))
        )
        for header, files in _group_files_by_header(records.filter("record_no = 0")):
            data_records = records.filter(
                records.file.isin(files) & (records.record_no > 0)
            )
            parsed_records = data_records.select(
                "file", csv_text.fields(col("record")).alias("cells")
            )
            yield header, parsed_records.select(
                "file",
                *(
                    get("cells", index).alias(f"_{index}")
                    for index in range(len(header))
                ),
            )


def _group_files_by_header(headers: DataFrame, *extra_keys: Column) -> list[tuple]:
    column_names = transform(
        csv_text.fields(col("record")), lambda name: lower(btrim(name, lit(" \r")))
    )
    return (
        headers.groupBy(column_names, *extra_keys).agg(collect_list("file")).collect()
    )
