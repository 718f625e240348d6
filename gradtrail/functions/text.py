"""String column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    expr,
    left,
    lit,
    lower,
    nullif,
    rlike,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    url_encode,
)

# Characters that are not allowed in a sheet name.
UNSAFE_LABEL_CHARS = ".?!\"'*/[]:"
MAX_LABEL_LENGTH = 18


def blank_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def blanks_to_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace empty strings with null in the given columns, or in all string columns by default."""
    target_columns = columns or [name for name, dtype in df.dtypes if dtype == "string"]
    return df.selectExpr(
        *(
            f"nullif(`{c}`, '') AS `{c}`" if c in target_columns else f"`{c}`"
            for c in df.columns
        )
    )


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether the whole string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def student_id(identifier: Column | str = "your_unique_identifier") -> Column:
    """Extract the student id from a registry identifier by stripping its underscore padding."""
    return btrim(identifier, lit("_"))


def title_case(name: Column | str) -> Column:
    """Capitalise every run of letters, so that ``O'NEIL-DÍAZ`` becomes ``O'Neil-Díaz``."""
    words = split(name, r"(?<=\P{L})(?=\p{L})")
    capitalised = transform(
        words,
        lambda word: concat(upper(left(word, lit(1))), lower(_drop_first_char(word))),
    )
    return array_join(capitalised, "")


def _drop_first_char(word: Column) -> Column:
    return substr(word, lit(2))


def safe_label(name: Column | str) -> Column:
    """Truncate and sanitize a name for use as a sheet name."""
    return translate(
        substring(name, 1, MAX_LABEL_LENGTH),
        UNSAFE_LABEL_CHARS,
        "_" * len(UNSAFE_LABEL_CHARS),
    )


def folder_name(label: Column | str) -> Column:
    """Escape a label to ASCII (bytes such as ``~C3``). A JVM without a UTF-8 locale cannot create non-ASCII paths."""
    return translate(url_encode(label), "+%", " ~")


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def recode(
    expression: str, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map the values of a column or SQL ``expression`` to ``labels``, using ``default`` for unmapped values."""
    branches = " ".join(
        f"WHEN {sql_text(value)} THEN {sql_text(label)}"
        for value, label in labels.items()
    )
    default_expr = "string(NULL)" if default is None else sql_text(default)
    return expr(
        f"CASE {expression} {branches} ELSE {default_expr} END"
        if labels
        else default_expr
    )


def is_one_of(expression: str, values: Sequence[str]) -> Column:
    """Check whether a column or SQL ``expression`` is in ``values``. Null input returns false rather than null."""
    return expr(
        f"coalesce({expression} IN ({', '.join(map(sql_text, values))}), false)"
    )


def starts_with_any(text: Column | str, *prefixes: str) -> Column:
    return rlike(
        text, lit(r"\A(?:" + "|".join(rf"\Q{prefix}\E" for prefix in prefixes) + ")")
    )
