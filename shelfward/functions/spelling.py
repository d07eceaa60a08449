"""Normalize manually entered identifiers for matching. Case conversion applies only to ASCII letters."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfward.functions.parsing import as_column

# Space, tab and no-break space: whitespace that copy-pasting leaves around lot numbers and statuses.
PADDING = " \t\N{NO-BREAK SPACE}"


def trim_padding(text: Column | str) -> Column:
    """Trim leading and trailing ``PADDING`` characters."""
    return F.btrim(text, F.lit(PADDING))


def normalize_text(text: Column | str) -> Column:
    """Trim padding and convert to uppercase."""
    return _ascii_upper(trim_padding(text))


def canonicalize_name(name: Column | str) -> Column:
    """Uppercase and strip any version suffix and non-alphanumerics: ``Trial_ABC_v2`` becomes ``TRIALABC``."""
    return F.regexp_replace(
        _ascii_upper(as_column(name)), r"[ _-]V[0-9]+\z|[^A-Z0-9]", ""
    )


def _ascii_upper(text: Column) -> Column:
    # upper is much faster than translate, but would also convert non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.upper(text)).otherwise(
        F.translate(text, ascii_lowercase, ascii_uppercase)
    )
