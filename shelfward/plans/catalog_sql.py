"""DuckDB SQL equivalents of the ``catalog`` queries."""

from collections.abc import Iterable

from shelfward.plans.catalog import ALL_TABLES, SOURCE_TABLES
from shelfward.plans.shared_sql import parse_date


def _numbered_row_counts_sql(tables: Iterable[str]) -> str:
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM {name}" for name in tables
    )
    return f"""
SELECT table_name, row_number() OVER (ORDER BY table_name)::INTEGER AS position, row_count
FROM ({counts_sql}) t(table_name, row_count)"""


def _unpivot_text_columns_sql(table: str) -> str:
    text_columns_sql = f"SELECT CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN COLUMNS(*)::VARCHAR END FROM {table}"
    return f"SELECT '{table}' AS t, c, v FROM (UNPIVOT ({text_columns_sql}) ON COLUMNS(*) INTO NAME c VALUE v) WHERE v <> ''"


CATALOG_ROW_AUDIT = _numbered_row_counts_sql(SOURCE_TABLES)

SORTED_TABLE_LISTING = _numbered_row_counts_sql(ALL_TABLES)

TABLE_ROW_COUNTS = f"SELECT table_name, row_count FROM ({SORTED_TABLE_LISTING})"

TABLE_SCAN = "SELECT * FROM inventory"

CATALOG_COLUMN_LINKS = f"""
WITH cells AS (SELECT *, count(*) AS n FROM ({" UNION ALL ".join(map(_unpivot_text_columns_sql, SOURCE_TABLES))}) GROUP BY ALL),
described AS (
    SELECT *, count(*) OVER own AS size, sum(n) OVER own AS total FROM cells
    WINDOW own AS (PARTITION BY t, c) QUALIFY 2 * count({parse_date("v")}) OVER own <= size)
SELECT a.t AS from_table, a.c AS from_column, b.t AS to_table, b.c AS to_column, a.size AS from_values,
       b.size AS to_values, count(*) AS shared_values, count(*) / from_values AS containment,
       (max(a.total) - sum(a.n))::BIGINT AS unmatched_rows, b.total = b.size AS to_unique
FROM described a JOIN described b ON a.v = b.v AND a.t <> b.t
GROUP BY 1, 2, 3, 4, 5, 6, 10 HAVING containment >= 0.5"""
