"""Strict parsers for the dates and numbers that source systems export as strings.

Spark's built-in casts trim whitespace and accept partial dates, which can turn typos into plausible
values. These parsers return null for anything that does not match the expected format exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.functions.sql_text import quote_identifier

ISO_PATTERN = "yyyy-MM-dd"

# Sum quantities as decimals to avoid floating-point error: 0.1 + 0.2 - 0.3 must be exactly zero stock.
QUANTITY_TYPE = "decimal(28,6)"

# Takes the name of a string column and returns an expression for its parsed value.
ColumnParser = Callable[[str], Column]


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def prevent_pushdown(expr: Column) -> Column:
    """Wrap an expensive ``select`` expression so that downstream filters do not re-evaluate it.

    The optimizer pushes a filter below a projection by inlining the expression once per reference.
    It does not do this for generator output.
    """
    return F.explode_outer(F.array(expr))


def plain_text(column: str) -> Column:
    """Return the string column unchanged."""
    return F.col(quote_identifier(column))


def iso_date_sql(expr: str) -> str:
    """Build the SQL equivalent of ``iso_date`` for a SQL expression."""
    # These checks reject the looser formats that the cast accepts, and are cheaper than pattern matching.
    return f"""CASE WHEN octet_length({expr}) = 10 AND {expr} >= '0001'
                     AND substr({expr}, 5, 1) = '-' AND substr({expr}, 8, 1) = '-'
                     AND contains('0123456789', substr({expr}, 10, 1))
                    THEN try_cast({expr} AS DATE) END"""


def iso_date(column: str) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format (years 1 to 9999), or return null."""
    return F.expr(iso_date_sql(quote_identifier(column)))


def parse_timestamp(column: str, pattern: str) -> Column:
    """Parse a UTC timestamp that fully matches a Spark pattern with no time zone, such as ``d/M/yyyy HH:mm``."""

    # Validate with a regex, since Spark also accepts a sign, or any number of digits for a single-letter field.
    def token_to_regex(token: re.Match) -> str:
        if token["digits"]:
            return "[0-9]{1,2}" if len(token[0]) == 1 else f"[0-9]{{{len(token[0])}}}"
        return (
            ".+?"
            if token["words"]
            else {"[": "(?:", "]": ")?"}.get(token[0], re.escape(token[0]))
        )

    token_pattern = (
        r"(?P<digits>y+|M{1,2}+(?!M)|d+|H+|h+|m+|s+)|(?P<words>([A-Za-z])\3*|'[^']*')|."
    )
    text = plain_text(column)
    utc_timestamp = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{pattern}X"))
    return F.when(
        text.rlike(rf"\A{re.sub(token_pattern, token_to_regex, pattern)}\z"),
        utc_timestamp,
    )


def is_on_or_after(column: str, start_date: Column) -> Column:
    """Check whether the string is a valid ISO date on or after ``start_date``.

    ISO dates sort lexicographically, and comparing the raw string lets Parquet skip whole row groups.
    """
    return (plain_text(column) >= start_date.cast("string")) & iso_date(
        column
    ).isNotNull()


def is_on_or_before(column: str, end_date: Column) -> Column:
    """Check whether the string is a valid ISO date on or before ``end_date``. See ``is_on_or_after``."""
    return (plain_text(column) <= end_date.cast("string")) & iso_date(
        column
    ).isNotNull()


def plain_decimal(column: str) -> Column:
    """Parse a decimal with an optional minus sign and up to 18 integer and 6 fractional digits, or return null."""
    text = plain_text(column)
    return F.when(
        text.rlike(r"\A-?[0-9]{1,18}(?:\.[0-9]{1,6})?\z"), text.try_cast(QUANTITY_TYPE)
    )


def whole_number(column: str) -> Column:
    """Parse an integer with an optional minus sign and up to 18 digits, or return null."""
    text = plain_text(column)
    return F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))


def is_unparseable(column: str, parser: ColumnParser) -> Column:
    """Check whether ``parser`` rejects the column's value. Null counts as missing, not unparseable."""
    return F.col(column).isNotNull() & parser(column).isNull()


def fail_if_unparseable(column: str, parser: ColumnParser, result: Column) -> Column:
    """Return ``result``, or fail the job and report the offending value if ``column`` is unparseable."""
    message = F.concat(F.lit(f"unreadable {column}: '"), F.col(column), F.lit("'"))
    return F.when(is_unparseable(column, parser), F.raise_error(message)).otherwise(
        result
    )


def require_parseable(df: DataFrame, column: str, parser: ColumnParser) -> None:
    """Fail on any unparseable value. Scans only this column and does not block pushdown of later filters."""
    df.filter(fail_if_unparseable(column, parser, F.lit(False))).select().collect()


def parse_column(column: str, parser: ColumnParser, strict: bool) -> Column:
    """Parse the column with ``parser``. Unparseable values fail the job if ``strict``, and otherwise become null."""
    parsed = parser(column)
    return fail_if_unparseable(column, parser, parsed) if strict else parsed
