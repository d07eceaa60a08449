"""Quoting and escaping for Spark SQL identifiers and string literals."""


def quote_identifier(name: str) -> str:
    """Quote a column or table name with backticks so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def qualified_table_name(database: str, table: str) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def string_literal(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
