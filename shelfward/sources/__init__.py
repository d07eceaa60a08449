"""Readers and writers for Parquet, CSV extracts, the catalog, JDBC, findings and reports."""
