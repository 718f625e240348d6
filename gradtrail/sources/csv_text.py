"""CSV read/write options and column expressions for parsing raw file contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    encode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# These options preserve quotes, backslashes, LF and CRLF line breaks, and leading/trailing whitespace on write.
WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# A null sentinel that never occurs in real data distinguishes "" (empty string) from an empty field (null).
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": chr(0xFFFF) * 2,
    "mode": "FAILFAST",
}

# All quantifiers are possessive, so matching runs in linear time and long fields cannot overflow the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"

# Matches valid two- to four-byte UTF-8 sequences (RFC 3629), with each byte decoded as a Latin-1 character.
_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)

LATIN_1 = "ISO-8859-1"


def records(text: Column | str) -> Column:
    """Split CSV text into records on LF or CRLF, skipping empty lines. Quoted fields may span lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def extract_first_record(text: Column | str) -> Column:
    return regexp_extract(text, _RECORD, 0)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def fields(record: Column) -> Column:
    """Split a record into untrimmed fields. Backslashes are treated as literal characters."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def column_name(header: Column) -> Column:
    """A heading such as ``2-YEAR/4-YEAR`` as a column name: ``two_year_4_year``."""
    return lower(
        regexp_replace(regexp_replace(header, r"\A2", "two"), "[^A-Za-z0-9]", "_")
    )


def redecode_as_utf8(latin1_text: Column | str) -> Column:
    """Re-decode Latin-1 text as UTF-8, dropping bytes that are not part of a valid sequence."""
    valid_text = regexp_replace(
        latin1_text, rf"(?=[\x80-\xFF])(?:({_UTF8_SEQUENCE})|[\x80-\xFF])", "$1"
    )
    return encode(valid_text, LATIN_1).cast("string")
