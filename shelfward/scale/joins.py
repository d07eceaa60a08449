"""Equi-joins that distribute a skewed key across many tasks without forcing a broadcast."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.scale.scratch import materialize, settings, stored

MATCHES_PER_SALT_BUCKET = 256

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Base automatic broadcast joins within the block on runtime shuffle statistics only.

    Spark's static estimates use compressed file sizes and ignore operations that multiply rows, so they can
    be far too low. The session's broadcast threshold still applies, but to the actual size.
    """
    threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None) or spark.conf.get(
        _BROADCAST_THRESHOLD_KEY
    )
    with settings(
        spark, {_BROADCAST_THRESHOLD_KEY: -1, _AQE_BROADCAST_THRESHOLD_KEY: threshold}
    ):
        yield


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to an aggregated ``lookup_df`` that has few rows per join key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits the
    skewed partitions of ``df``. AQE can only split a join that reads directly from two shuffles, whereas a
    plain join to an aggregate reuses the aggregate's partitioning. The null-safe comparison forces a
    separate shuffle of the lookup table, which keeps the join eligible for skew handling.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not nulls_match:
        lookup_df = lookup_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    partners_per_slice: int = MATCHES_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a many-to-many inner join on ``key``, salting skewed keys to distribute all matches evenly.

    AQE balances a join's input bytes, not its output rows: a key with many rows on both sides looks
    small but produces a straggler task. To avoid this, rows in ``right`` are first counted per key.
    Keys with more than ``partners_per_slice`` rows are salted into buckets of roughly that size, and
    the left rows are replicated to each bucket, making the output proportional to the input.
    All other keys use a regular join.
    """
    key_counts = right.filter(F.col(key).isNotNull()).groupBy(key).count()
    skewed_keys = key_counts.filter(F.col("count") > partners_per_slice)
    if skewed_keys.isEmpty():
        return left.join(right, key)

    bucket_counts = stored(
        skewed_keys.select(
            key, F.ceil(F.col("count") / partners_per_slice).alias("_slices")
        )
    )
    # Salt by row position to spread duplicate rows too. Checkpoint so recomputation cannot change the salt.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "_slices")
    salted_df = materialize(
        lookup_join(right, bucket_counts, key, "inner").withColumn("_slice", salt)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    replicated_df = lookup_join(left, bucket_counts, key, "inner").withColumn(
        "_slice", all_salts
    )
    skew_joined_df = replicated_df.join(
        salted_df.hint("merge"), [key, "_slices", "_slice"]
    ).drop("_slices", "_slice")
    return left.join(
        lookup_join(right, bucket_counts, key, "left_anti"), key
    ).unionByName(skew_joined_df)
