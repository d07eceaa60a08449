"""The risk register: one row per risk ever observed, updated incrementally with each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.operators.history import build_register_entries
from shelfward.scale.joins import lookup_join
from shelfward.sources.publishing import VersionedFolder


class RiskRegister:
    """A risk register stored at ``path``, along with the list of runs already merged into it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = VersionedFolder(spark, path)

    def merge(self, findings: DataFrame) -> bool:
        """Upsert risks, close those absent from the latest run, and return whether a new version was written.

        ``findings`` must contain complete runs, in any order. Previously merged runs are skipped.
        """
        register = processed_runs = None
        if previous_version := self._folder.latest():
            register = self.read()
            processed_runs = self.spark.read.parquet(f"{previous_version.path}/runs")
            findings = lookup_join(
                findings, processed_runs, "run_timestamp", "left_anti"
            )
            if findings.isEmpty():
                return False

        runs = findings.select("run_timestamp")
        runs = runs if processed_runs is None else runs.unionByName(processed_runs)
        with self._folder.next_version() as version:
            runs.distinct().write.parquet(f"{version.path}/runs")
            merged_runs = self.spark.read.schema(runs.schema).parquet(
                f"{version.path}/runs"
            )
            is_open = (
                F.col("last_seen")
                == merged_runs.select(F.max("run_timestamp")).scalar()
            )
            entries = build_register_entries(findings, register).withColumn(
                "is_open", is_open
            )
            entries.write.parquet(f"{version.path}/risks")
        return True

    def read(self) -> DataFrame:
        """Return the register as of the last completed merge."""
        return self.spark.read.parquet(f"{self._folder.current().path}/risks")
