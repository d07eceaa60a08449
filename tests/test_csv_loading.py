"""Tests for reading and loading CSV extracts. The malformed records are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from shelfward.errors import LoadError
from shelfward.scale.scratch import settings
from shelfward.sources.catalog import replace_table, row_counts
from shelfward.sources.files import Files
from tests.support import collect_sorted_rows, stopped_at, table


@pytest.fixture
def write(tmp_path):
    def write_file(name, content):
        path = tmp_path / "extracts" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        return str(path)

    return write_file


def override_max_partition_bytes(spark, max_bytes):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": max_bytes})


def test_row_count_mismatch_preserves_existing_table(spark, database):
    replace_table(spark.range(2), database, "numbers", expected_rows=2)
    with pytest.raises(LoadError, match="3 rows were written"):
        replace_table(spark.range(3), database, "numbers", expected_rows=4)
    assert spark.table(f"{database}.numbers").count() == 2


def test_interrupted_replace_preserves_existing_table(spark, database):
    replace_table(spark.range(2), database, "numbers")
    with stopped_at(Files, "write_text"):
        replace_table(spark.range(9).withColumn("other", F.lit(1)), database, "numbers")
    assert collect_sorted_rows(spark.table(f"{database}.numbers")) == [(0,), (1,)]
