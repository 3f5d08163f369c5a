"""Strict CSV parsing implemented as column expressions.

Spark's CSV reader accepts stray quotes, padded numbers and loosely formatted dates, reports no
line numbers, and can only fail the whole job. A load must reject only the malformed file and report
the offending line, so the parsing rules are implemented here. Multiline records are not supported.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.amounts import AMOUNT_TYPE

# Possessive quantifiers are used throughout to prevent backtracking on any input.
# Group 1 captures the contents of a quoted field and group 2 captures an unquoted field.
_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"\A{_DECIMAL_PATTERN}\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A{_DECIMAL_PATTERN}[eE][+-]?+\d++\z"
_BLANK_LINE_PATTERN = r"\A[ \t]*+\z"
# Group 1 captures a file's leading blank lines and group 2 captures the header line.
_HEADER_PATTERN = r"\A\x{FEFF}?((?:[ \t]*+\r?\n)*+)((?:[^\r\n]++|\r(?!\n))*+)"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(_BLANK_LINE_PATTERN)


def extract_header_line(content: Column) -> Column:
    """Return a file's first non-blank line without the byte order mark, or null if there is none."""
    line = F.regexp_extract(content, _HEADER_PATTERN, 2)
    return F.when(~is_blank(line), line)


def parse_header_names(header: Column) -> Column:
    """Split a header into column names, trimming quotes and spaces and lowercasing ASCII letters."""
    lowercased = F.translate(header, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(
        F.split(lowercased, ","), lambda name: F.btrim(name, F.lit(' "'))
    )


def lines_without_header(content: Column) -> Column:
    """Split a file into lines, replacing the header with an empty line to preserve line numbers."""
    body = F.regexp_replace(content, _HEADER_PATTERN, "$1")
    return F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a record into unquoted, untrimmed fields, returning null if its quoting is malformed."""
    # Fields never contain a newline, so it is safe to use as a temporary delimiter.
    delimited = F.regexp_replace(
        F.concat(F.lit(","), line), f",{_FIELD_PATTERN}", "\n$1$2"
    )
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.split(unquoted, "\n")
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse an amount to two decimal places (HALF_UP), returning null if invalid or out of range.

    The decimal is cast directly from the text to stay exact. The double only guards against extreme
    exponents such as 1e-999999999, which would stall or overflow decimal arithmetic.
    """
    amount = text.try_cast(AMOUNT_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    guarded_amount = F.when(magnitude < 1e-3, F.lit(0).cast(AMOUNT_TYPE)).when(
        magnitude < 1e17, amount
    )
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), amount).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), guarded_amount
    )


def parse_field(text: Column, sql_type: str) -> Column:
    """Parse a field as its declared SQL type, returning null if it is invalid."""
    if sql_type == "string":
        return text
    return {"date": parse_date, AMOUNT_TYPE: parse_amount}[sql_type](text)
