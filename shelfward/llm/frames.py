"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfward.scale.scratch import settings, stored

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage and release its upstream shuffle files.

    Spark otherwise keeps these files until the next garbage collection, so a multi-step job would need
    disk space for all of its shuffles rather than just the largest.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stored(df)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions to parallelise compute-heavy work on a small input."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def wrap_in_struct(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest each document in a ``row`` struct and add ``extra_columns`` alongside it, avoiding name collisions."""
    return documents.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def document_key() -> Column:
    """Return a composite key that distinguishes documents with null or duplicate IDs. It sorts by ID, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Keep the first row per key. Other rows are dropped map-side, so a hot key shuffles only one row per task."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
