"""Record linkage for registry rows whose identifier is missing, a placeholder or unknown.

Rows are matched to graduates on a *blocking key*: first name, last name, school code and graduation date. A graduate
gets one key per name variant in the school's records, so every comparison is an equi-join. Both sides are deduplicated
first, so the many rows that share a placeholder id or a common name each join to a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    count,
    explode,
    lit,
    upper,
)

from gradtrail.functions.dates import compact_date
from gradtrail.functions.text import blank_to_null, student_id
from gradtrail.operators.skew import broadcast_if_small, join_in_tiles
from gradtrail.session import checkpoint
from gradtrail.sources.store import publish
from gradtrail.sources.tables import SchoolRecords

NAME = ["first_name", "last_name"]
GRADUATION_KEY = ["ceeb_code", "graduation_date"]
BLOCKING_KEY = [*NAME, *GRADUATION_KEY]

_ROW_COLUMNS = ("row_id", "snapshot_date", "your_unique_identifier")


def _normalize_name(name: str) -> Column:
    return upper(blank_to_null(name))


class Recovery:
    """Recover student ids for the rows of ``detail`` that have no known identifier.

    ``unidentified`` holds those rows with their blocking keys, and ``fits`` holds each key's candidate student ids.
    A graduate is a candidate if the school code and graduation date match and one of their records, from any date, has
    both names as either the usual or the legal name. Matching ignores case but is sensitive to accents and spaces.
    Missing values never match.
    """

    def __init__(self, detail: DataFrame, schools: SchoolRecords):
        self.detail = detail
        self.unidentified = checkpoint(
            _find_unidentified_rows(detail, schools.graduates)
        )
        self.fits = checkpoint(
            _find_candidate_graduates(
                self.unidentified.select(*BLOCKING_KEY).dropna().distinct(), schools
            )
        )

    def outcomes(self) -> DataFrame:
        """Return each unidentified row with its number of ``candidates``, and the ``student_id`` of a unique match."""
        counts = self.fits.groupBy(*BLOCKING_KEY).agg(
            count("*").alias("n"), F.min("student_id").alias("student_id")
        )
        return self.unidentified.join(
            broadcast_if_small(counts), BLOCKING_KEY, "left"
        ).selectExpr(
            *_ROW_COLUMNS,
            "coalesce(n, 0) AS candidates",
            "if(n = 1, student_id, NULL) AS student_id",
        )

    def namesakes(self) -> DataFrame:
        """Return the candidates for blocking keys that match multiple graduates, for manual review."""
        return self.fits.join(
            self.fits.groupBy(*BLOCKING_KEY).count().filter("count > 1"),
            BLOCKING_KEY,
            "semi",
        )

    def mended_detail(self) -> DataFrame:
        """Return ``detail`` with recovered ids in the registry's format, ready for the warehouse or the import."""
        recovered = (
            self.outcomes()
            .dropna(subset="student_id")
            .selectExpr("row_id", "student_id || '_' AS recovered")
        )
        joined = self.detail.join(recovered, "row_id", "left")
        identifier = coalesce("recovered", "your_unique_identifier")
        return joined.withColumn("your_unique_identifier", identifier).select(
            *self.detail.columns
        )

    def write(self, output: str) -> None:
        tables = {
            "recovery": self.outcomes(),
            "namesakes.csv": self.namesakes(),
            "mended_detail": self.mended_detail(),
        }
        publish(self.detail.sparkSession, output, tables)


def _find_unidentified_rows(detail: DataFrame, graduates: DataFrame) -> DataFrame:
    """Return the rows whose id matches no graduate, with their blocking keys.

    Distinct ids are checked first. Usually few are unknown, so they can be broadcast to avoid shuffling ``detail``.
    """
    df = detail.withColumn("student_id", coalesce(student_id(), lit("")))
    known_ids = graduates.filter("student_id <> ''").select("student_id").distinct()
    unknown_ids = (
        df.select("student_id").distinct().join(known_ids, "student_id", "anti")
    )
    return df.join(broadcast_if_small(unknown_ids), "student_id", "semi").select(
        *_ROW_COLUMNS,
        *(_normalize_name(name).alias(name) for name in NAME),
        blank_to_null("high_school_code").alias("ceeb_code"),
        compact_date("high_school_grad_date").alias("graduation_date"),
    )


def _find_candidate_graduates(keys: DataFrame, schools: SchoolRecords) -> DataFrame:
    """Return the graduates that match each blocking key.

    Name variants and graduations are filtered to those in ``keys`` before they are joined, to limit fan-out.
    """
    names_df = schools.student_history
    for name in NAME:
        variants = array_distinct(
            array_compact(
                array(_normalize_name(name), _normalize_name(f"legal_{name}"))
            )
        )
        names_df = names_df.withColumn(name, explode(variants))
    names_df = (
        names_df.select("student_id", *NAME)
        .distinct()
        .join(keys.select(*NAME).distinct(), NAME, "semi")
    )

    school_codes = broadcast_if_small(
        schools.site_history.select("site_id", "ceeb_code").distinct()
    )
    graduations = (
        schools.graduates.join(school_codes, "site_id")
        .select("student_id", *GRADUATION_KEY)
        .distinct()
    )
    graduations = graduations.join(
        broadcast_if_small(keys.select(*GRADUATION_KEY).distinct()),
        GRADUATION_KEY,
        "semi",
    )
    return join_in_tiles(names_df, graduations, ["student_id"]).join(
        keys, BLOCKING_KEY, "semi"
    )
