"""Discover candidate join keys across tables by value overlap, regardless of column names."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfward.errors import InputError
from shelfward.functions.parsing import iso_date
from shelfward.functions.sql_text import quote_identifier
from shelfward.scale.joins import lookup_join
from shelfward.scale.scratch import stored

_COLUMN_KEY = ["table", "column"]


def find_join_candidates(
    tables: Mapping[str, DataFrame], min_containment: float = 0.5
) -> DataFrame:
    """Find string columns with at least ``min_containment`` of their distinct values in a column of another table.

    Empty strings are ignored, and columns that are mostly dates are excluded. There are no pairwise column
    joins: each table is scanned once, and grouping by value pairs only the columns that contain it.
    """
    unpivoted_dfs = [
        _unpivot_string_columns(table_name, df)
        for table_name, df in tables.items()
        if "string" in dict(df.dtypes).values()
    ]
    if not unpivoted_dfs:
        raise InputError("no table has a text column")
    value_counts = stored(
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .filter("value <> ''")
        .groupBy(*_COLUMN_KEY, "value")
        .count()
    )
    column_stats = stored(
        value_counts.groupBy(*_COLUMN_KEY)
        .agg(
            F.count("*").alias("values"),
            F.sum("count").alias("rows"),
            F.count(iso_date("value")).alias("dates"),
        )
        .filter("2 * dates <= `values`")
    )
    column_pairs = (
        value_counts.groupBy("value")
        .agg(F.collect_list(F.struct(*_COLUMN_KEY, "count")).alias("holders"))
        .select(
            "holders", F.inline("holders").alias("from_table", "from_column", "matched")
        )
        .select("*", F.inline("holders").alias("to_table", "to_column", "matching"))
        .filter("from_table <> to_table")
        .groupBy("from_table", "from_column", "to_table", "to_column")
        .agg(F.count("*").alias("shared_values"), F.sum("matched").alias("matched"))
    )
    for side in ("from", "to"):
        prefixed_stats = column_stats.toDF(
            *(f"{side}_{name}" for name in column_stats.columns)
        )
        column_pairs = lookup_join(
            column_pairs,
            prefixed_stats,
            [f"{side}_{name}" for name in _COLUMN_KEY],
            "inner",
        )
    return column_pairs.selectExpr(
        *(f"{side}_{name}" for side in ("from", "to") for name in _COLUMN_KEY),
        "from_values",
        "to_values",
        "shared_values",
        "shared_values / from_values AS containment",
        "from_rows - matched AS unmatched_rows",
        "to_rows = to_values AS to_unique",
    ).filter(F.col("containment") >= min_containment)


def _unpivot_string_columns(table_name: str, df: DataFrame) -> DataFrame:
    string_columns = [
        quote_identifier(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    return df.unpivot([], string_columns, "column", "value").withColumn(
        "table", F.lit(table_name)
    )
