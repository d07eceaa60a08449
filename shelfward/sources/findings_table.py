"""The findings table, which stores the alerts of every run with their email and acknowledgement status.

It is a catalog table partitioned by run. Files are staged and validated before their partition is
registered, so each run is written atomically, and an update rewrites only the affected partitions.
If a job fails while registering partitions, the next job completes the registration.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.errors import InputError, FindingsValidationError
from shelfward.functions.clock import instant, run_key
from shelfward.functions.sql_text import qualified_table_name, string_literal
from shelfward.operators.alerts import summary_counts
from shelfward.operators.report import SUMMARY_FIELDS, RunSummary
from shelfward.runs import Run, utc_now
from shelfward.scale.ordering import with_row_numbers
from shelfward.scale.scratch import stored
from shelfward.schemas import FINDINGS, FINDINGS_WIDTHS
from shelfward.sources.catalog import get_table_location
from shelfward.sources.publishing import (
    PARTITION_COLUMN,
    PartitionedTable,
    repartition_for_write,
)

REQUIRED_COLUMNS = ("id", "alert_type")

# Default values for columns missing from the input.
COLUMN_DEFAULTS = {
    "id": "next",
    "run_timestamp": "now",
    "email_sent": "false",
    "acknowledged": "false",
    "created_at": "now",
}

# Equivalent defaults for SQL inserts. Parquet tables have no identity columns, so no id is generated.
_SQL_DEFAULTS = {"now": "DEFAULT current_timestamp()", "false": "DEFAULT false"}
_ATTACHED_VERSION_KEY = "shelfward.attached_version"


class AppendResult(NamedTuple):
    """The number of findings ``saved``, the run's ``alerts``, and their ``summary`` if this append wrote them."""

    saved: int
    alerts: DataFrame
    summary: RunSummary | None = None


class FindingsTable:
    """The findings table ``<database>.<table>``, stored at ``path`` or under the database location.

    If ``enforce_widths`` is set, writes with strings longer than ``FINDINGS_WIDTHS`` allows are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str = "findings",
        path: str | None = None,
        enforce_widths: bool = True,
    ) -> None:
        self.spark = spark
        self.name = qualified_table_name(database, table)
        self.enforce_widths = enforce_widths
        self._runs = PartitionedTable(
            spark, path or get_table_location(spark, database, table)
        )

    def create(self) -> bool:
        """Create the table if it does not exist, validate its schema, and return whether it was created.

        Also registers any published run partitions that are missing from the catalog.
        """
        is_new = not self.spark.catalog.tableExists(self.name)
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()} {_SQL_DEFAULTS.get(COLUMN_DEFAULTS.get(field.name), '')}"
            for field in FINDINGS
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}, run_key STRING) USING parquet "
            f"PARTITIONED BY (run_key) LOCATION {string_literal(self._runs.path)}"
        )
        expected_dtypes = [
            (field.name, field.dataType.simpleString()) for field in FINDINGS
        ] + [("run_key", "string")]
        if self.spark.table(self.name).dtypes != expected_dtypes:
            raise InputError(f"{self.name} exists, but is not a findings table")
        self._attach_runs()
        return is_new

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read findings, optionally limited to runs from ``since`` (inclusive) to ``until`` (exclusive)."""
        df = self.spark.table(self.name)
        if since is not None:
            df = df.filter(F.col("run_key") >= Run(since).key)
        if until is not None:
            df = df.filter(F.col("run_key") < Run(until).key)
        return df.drop("run_key")

    def read_run(self, run: Run) -> DataFrame:
        """Read the findings of a single run."""
        return (
            self.spark.table(self.name)
            .filter(F.col("run_key") == run.key)
            .drop("run_key")
        )

    def latest_run(self) -> Run | None:
        """Return the latest run that has findings, if any."""
        partitions = self._runs.partitions()
        return Run.from_key(max(partitions)) if partitions else None

    def holds(self, run: Run) -> bool:
        """Return whether findings are stored for ``run``."""
        return run.key in self._runs.partitions()

    def append_run(self, alerts: DataFrame, run: Run) -> AppendResult:
        """Append the alerts as the findings of ``run``. Skips the write if the run exists or has no alerts."""
        self._attach_runs()
        if self.holds(run):
            return AppendResult(0, self.read_run(run))
        numbered_df, count = self._with_ids(alerts)
        if not count:
            return AppendResult(0, numbered_df)
        findings_df = _conform_to_findings_schema(
            numbered_df.withColumn("run_timestamp", instant(run.at))
        )
        return AppendResult(
            count, numbered_df, self._store(findings_df, F.lit(run.key))
        )

    def insert(self, df: DataFrame) -> int:
        """Insert findings for any number of runs, such as a backfill, and return the number of new rows.

        Missing columns get their ``COLUMN_DEFAULTS`` or null, and supplied ids are preserved. Findings already
        in their run are skipped and the rest are added to it, so an import can be retried or split into batches.
        """
        self._attach_runs()
        df = _conform_to_findings_schema(
            df if "id" in df.columns else self._with_ids(df)[0]
        )
        key = F.coalesce(run_key("run_timestamp"), F.lit("none"))
        target_df = self.spark.table(self.name)
        existing_count = 0
        if self._runs.partitions():
            df = stored(df.join(target_df, ["id", "run_timestamp"], "left_anti"))
            is_affected = F.col("run_key").isin(
                [name for (name,) in df.select(key).distinct().collect()]
            )
            existing_df = target_df.filter(is_affected).drop("run_key")
            target_df = target_df.filter(~is_affected)
            df, existing_count = df.unionByName(existing_df), existing_df.count()
        return (
            self._store(
                repartition_for_write(df, F.col("run_timestamp")), key, target_df
            ).total_alerts
            - existing_count
        )

    def update(
        self,
        source: DataFrame,
        assignments: Mapping[str, Column],
        run: Run | None = None,
    ) -> int:
        """Update the findings whose ``id`` is in ``source``, and return the number of changed rows.

        ``source`` must have one row per id. Assignments may reference its other columns and the finding's.
        If all ids belong to one ``run``, pass it to enable partition pruning.
        """
        self._attach_runs()
        source = stored(source.withColumn("_matched", F.lit(True)))
        target_df = self.spark.table(self.name)
        if run is not None:
            target_df = target_df.filter(F.col("run_key") == run.key)
        is_changed = reduce(
            or_, (~F.col(name).eqNullSafe(value) for name, value in assignments.items())
        )
        changes_by_run = dict(
            target_df.join(source, "id")
            .filter(is_changed)
            .groupBy("run_key")
            .count()
            .collect()
        )
        if not changes_by_run:
            return 0

        updates = {
            name: F.when(F.col("_matched"), value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
        updated_df = target_df.filter(F.col("run_key").isin(list(changes_by_run))).join(
            source, "id", "left"
        )
        updated_df = updated_df.withColumns(updates).select(
            *FINDINGS.names, F.col("run_key").alias(PARTITION_COLUMN)
        )
        self._runs.write(
            repartition_for_write(updated_df, F.col(PARTITION_COLUMN)),
            F.col(PARTITION_COLUMN),
        )
        self._attach_runs()
        return sum(changes_by_run.values())

    def describe(self) -> DataFrame:
        """Return one row per column with its non-null count, whether it is required, and its default."""
        non_null_counts = ", ".join(f"count({name})" for name in FINDINGS.names)
        defaults = F.lit([COLUMN_DEFAULTS.get(name) for name in FINDINGS.names])
        name = F.get(F.lit(FINDINGS.names), "pos")
        return (
            self.read()
            .selectExpr("count(*) AS table_rows", f"array({non_null_counts}) AS filled")
            .select("table_rows", F.posexplode("filled").alias("pos", "filled_rows"))
            .select(
                name.alias("column_name"),
                (F.col("pos") + 1).alias("position"),
                "table_rows",
                "filled_rows",
                name.isin(*REQUIRED_COLUMNS).alias("required"),
                F.get(defaults, "pos").alias("default_value"),
            )
        )

    def _with_ids(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``df``, assign the next available ids, and return the result with its row count."""
        numbered_df, count = with_row_numbers(df, "id")
        return (
            numbered_df.withColumn(
                "id", F.col("id") + self._runs.notes().get("last_id", 0)
            ),
            count,
        )

    def _store(
        self, df: DataFrame, key: Column, other_runs_df: DataFrame | None = None
    ) -> RunSummary:
        with self._runs.staged(df, key) as version:
            staged_df = self.spark.read.schema(FINDINGS).parquet(version.path)
            summary, last_id = self._audit(staged_df, other_runs_df)
            version.notes["last_id"] = max(
                last_id or 0, version.notes.get("last_id", 0)
            )
        self._attach_runs()
        return summary

    def _audit(
        self, staged_df: DataFrame, other_runs_df: DataFrame | None
    ) -> tuple[RunSummary, int | None]:
        """Validate staged rows against the table's constraints, and return their summary and maximum id.

        If ``other_runs_df`` is given, ids must also be unique across both DataFrames.
        """
        rules = {
            f"lack {name}": f"{name} IS NULL"
            for name in (*REQUIRED_COLUMNS, "run_timestamp")
        }
        if self.enforce_widths:
            for name, width in FINDINGS_WIDTHS.items():
                rules[f"have a {name} of over {width} characters"] = (
                    f"length({name}) > {width}"
                )
        violations = F.expr(
            f"array({', '.join(f'count_if({predicate})' for predicate in rules.values())}) AS offenders"
        )
        stats = staged_df.agg(
            violations, F.max("id").alias("last_id"), *summary_counts()
        ).first()
        errors = [
            f"{count} rows {rule}"
            for rule, count in zip(rules, stats.offenders)
            if count
        ]
        if other_runs_df is not None and stats.total_alerts:
            id_counts = (
                staged_df.select("id")
                .unionByName(other_runs_df.select("id"))
                .groupBy("id")
                .count()
            )
            if duplicate := id_counts.filter("count > 1").first():
                errors.append(f"a row has an id that is taken ({duplicate.id})")
        if errors:
            raise FindingsValidationError(
                f"nothing was stored in {self.name}: {'; '.join(errors)}"
            )
        return RunSummary(*(stats[name] for name in SUMMARY_FIELDS)), stats.last_id

    def _attach_runs(self) -> None:
        """Add or update catalog partitions for the runs published since the last sync."""
        if not self.spark.catalog.tableExists(self.name):
            raise InputError(f"there is no findings table {self.name}; create it first")
        latest = self._runs.latest()
        last_synced = int(
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
                _ATTACHED_VERSION_KEY, 0
            )
        )
        if latest is None or latest.number == last_synced:
            return

        catalog_keys = {
            row[0].removeprefix("run_key=")
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        new_partitions = []
        for key, path in self._runs.partitions(after=last_synced).items():
            partition = f"PARTITION (run_key = {string_literal(key)})"
            location = f"LOCATION {string_literal(path)}"
            if key in catalog_keys:
                self.spark.sql(f"ALTER TABLE {self.name} {partition} SET {location}")
            else:
                new_partitions.append(f"{partition} {location}")
        if new_partitions:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(new_partitions)}")
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_ATTACHED_VERSION_KEY}' = '{latest.number}')"
        )


def _conform_to_findings_schema(df: DataFrame) -> DataFrame:
    unknown_columns = [name for name in df.columns if name not in FINDINGS.names]
    if unknown_columns:
        raise FindingsValidationError(
            f"the findings table has no columns {unknown_columns}"
        )
    defaults = {"now": instant(utc_now()), "false": F.lit(False), None: F.lit(None)}
    missing_columns = {
        name: defaults[COLUMN_DEFAULTS.get(name)]
        for name in FINDINGS.names
        if name not in df.columns
    }
    return df.withColumns(missing_columns).selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in FINDINGS
        )
    )
