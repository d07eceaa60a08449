"""JSON serialization and parsing for the ``details`` column of a finding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfward.functions.sql_text import quote_identifier

# Spark omits null fields from JSON by default, but alert consumers expect every key.
KEEP_NULLS = {"ignoreNullFields": "false"}


def details_json(*columns: str) -> Column:
    """Serialize the columns to a JSON object with one key per column, including nulls."""
    return F.to_json(F.struct(*columns), KEEP_NULLS)


def parse_json_object(column: str) -> Column:
    """Parse a single well-formed JSON object into a variant. Any other input returns an empty object.

    Variants do not allow duplicate keys, so an object with duplicates is parsed as a map, keeping the last value
    for each key. If the duplicates are in a nested object, the top-level values are kept as strings.
    """
    col_sql = quote_identifier(column)
    parse_attempts = f"try_parse_json({col_sql}), {_deduplicate_keys_sql(col_sql, 'VARIANT')}, {_deduplicate_keys_sql(col_sql, 'STRING')}"
    # The JSON parser stops after the first value, so wrap the input in an array to detect trailing content.
    is_single_value = f"json_array_length('[' || {col_sql} || ']') = 1"
    has_braces = rf"btrim({col_sql}, ' \t\r\n') LIKE '{{%}}'"
    return F.expr(
        f"coalesce(CASE WHEN {has_braces} AND {is_single_value} THEN coalesce({parse_attempts}) END, parse_json('{{}}'))"
    )


def string_field(variant: Column | str, key: str) -> Column:
    """Extract the string at ``key``, or null if the key is missing or its value is not a string."""
    value = F.try_variant_get(variant, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _deduplicate_keys_sql(col_sql: str, value_type: str) -> str:
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    entries = f"map_entries(from_json({col_sql}, 'MAP<STRING, {value_type}>', {strict_options}))"
    deduped = "filter(entries, (entry, at) -> NOT array_contains(slice(entries.key, at + 2, size(entries)), entry.key))"
    return f"to_variant_object(transform(array({entries}), entries -> map_from_entries({deduped}))[0])"
