"""Shared test helpers for Spark session setup, test DataFrames and comparison with DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from shelfward import schemas
from shelfward.runs import in_utc
from shelfward.scale.scratch import settings, get_shared_dir
from shelfward.sources.tables import SupplyTables

NOW = datetime(2025, 11, 13, 8, tzinfo=UTC)


def start_session(folder: Path) -> SparkSession:
    """Start a local Spark session with ``folder`` as its warehouse directory."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Thousands of tiny queries gain nothing from the JVM's optimizing compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(folder))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def scratch_in(spark: SparkSession, folder: str) -> Iterator[None]:
    """Run a block as if the session had been started with ``folder`` as its ``spark.checkpoint.dir``."""
    # The first directory used becomes the session's permanent checkpoint directory, so resolve it before overriding.
    get_shared_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": folder}):
            yield


def get_data_folder(name: str) -> str:
    """Return the path of the named test dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def table(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_allocation_row(lot="L1", order="O1", status="Released", **other) -> dict:
    """Build a row for the ``allocations`` table."""
    defaults = {
        "trial_alias": "T",
        "material_description": "Tablets",
        "allocated_qty": 1,
    }
    return {
        "material_component_batch": lot,
        "order_id": order,
        "order_status": status,
        **defaults,
        **other,
    }


def holding(lot="L1", expires="2030-01-01", qty="1000", warehouse="W", **other) -> dict:
    """Build a row for the ``inventory`` table."""
    defaults = {
        "trial_alias": "T",
        "description": "Tablets",
        "material_number": "M",
        "package_status": "Usable",
    }
    fields = {
        "lot_number": lot,
        "expiration_date": expires,
        "actual_qty": qty,
        "warehouse_name": warehouse,
    }
    return {**fields, **defaults, **other}


def make_visit_row(trial="T", patient="P1", day="2025-11-01", **other) -> dict:
    """Build a row for the ``visits`` table."""
    return {"trial_alias": trial, "patient": patient, "visit_date": day, **other}


def make_finding_row(id, at=NOW, **other) -> dict:
    """Build a row for the findings table."""
    defaults = {"alert_type": "EXPIRY_ALERT", "severity": "HIGH", "trial_alias": "T"}
    return {"id": id, "run_timestamp": at, **defaults, **other}


def update(update_id, finding_id, update_type, event_at, actor=None) -> dict:
    """Build a row for the ``finding_updates`` table."""
    return dict(
        zip(
            schemas.FINDING_UPDATES.names,
            (update_id, finding_id, update_type, actor, event_at),
        )
    )


def make_supply_tables(
    spark: SparkSession, allocations=(), inventory=(), visits=()
) -> SupplyTables:
    """Build the three input tables for the detectors."""
    return SupplyTables(
        table(spark, schemas.ALLOCATIONS, allocations),
        table(spark, schemas.INVENTORY, inventory),
        table(spark, schemas.VISITS, visits),
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    values = [result[name].to_pylist() for name in columns or result.column_names]
    return sort_rows(
        tuple(in_utc(v) if isinstance(v, datetime) else v for v in row)
        for row in zip(*values)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the same order as ``collect_sorted_rows``."""

    def sort_key(value):
        return (
            value is not None,
            repr(value) if isinstance(value, dict | list) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    expected = run_sql(sql, folder)
    actual_schema = df.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    actual_rows = collect_sorted_rows(df)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(map(_values_match, row, expected_row)), (
            row,
            expected_row,
        )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject a ``SimulatedCrash`` just before the given call to a method, and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_or_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_or_call), pytest.raises(SimulatedCrash):
        yield


# Disable automatic broadcast joins and partition coalescing so that small tables behave like large ones.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
