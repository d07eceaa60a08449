"""SparkSession setup for the CLI. When used as a library, the package works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_spark_session() -> SparkSession:
    """Return the active session, or create one with a persistent Hive catalog.

    Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or Spark's own configuration.
    """
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName("shelfward")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .enableHiveSupport()
        .getOrCreate()
    )
