"""Exact deduplication that avoids shuffling the most frequent texts. Uses only built-in Spark functions.

A Misra-Gries sketch identifies candidate heavy hitters. These digests are counted exactly and the IDs to keep
are broadcast, so their duplicates are resolved map-side. Only the remaining digests are shuffled, and each
accounts for a bounded fraction of the rows, which limits skew.

The sketch is Spark's ``approx_top_k``: a fixed number of counters that are all decremented when none is
free (Anderson et al., "A high-performance algorithm for identifying frequent items in data streams", 2017).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.llm.frames import wrap_in_struct, deduplicate_by_key
from shelfward.scale.joins import lookup_join
from shelfward.scale.scratch import stored

MAX_FREQUENT = 1000

# Spark's sketch undercounts by less than 3 / counters of the rows, and reports all items above twice that bound.
_COUNTERS_PER_FREQUENT = 8
_MERGING_TASKS = 128


def find_exact_duplicates(
    documents: DataFrame, max_frequent: int = MAX_FREQUENT
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per row, keeping the largest ID for each text.

    Texts are compared in full without normalisation, and null equals the empty string. Null IDs rank lowest.
    Repeated rows each count towards ``group_size`` and get the same result. Empty input gives empty output.
    """
    digests = _compute_digests(documents)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, max_frequent))
    infrequent = digests.join(heavy_hitters, "digest", "anti")
    grouped = digests.join(heavy_hitters, "digest").unionByName(
        lookup_join(infrequent, _group_by_digest(infrequent), "digest", "inner")
    )
    return grouped.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, max_frequent: int = MAX_FREQUENT
) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all columns. Repeated rows appear once."""
    heavy_hitters = F.broadcast(
        find_heavy_hitters(_compute_digests(documents), max_frequent)
    )
    joined = wrap_in_struct(
        documents, digest=_text_digest(), doc_id=F.col("doc_id")
    ).join(heavy_hitters, "digest", "left")
    candidates = joined.filter("group_size IS NULL OR doc_id <=> keep_id").select(
        "row", "digest", "doc_id"
    )
    return deduplicate_by_key(candidates, "digest", F.desc("doc_id")).select("row.*")


def find_heavy_hitters(
    digests: DataFrame, max_frequent: int = MAX_FREQUENT
) -> DataFrame:
    """Return ``(digest, keep_id, group_size)`` for duplicate digests found in over ``1 / max_frequent`` of the rows.

    The result has fewer than ``max_frequent`` rows regardless of input size, so it is safe to broadcast.
    """
    row_count = digests.count()
    num_counters = _COUNTERS_PER_FREQUENT * max_frequent
    candidates = (
        digests.groupBy(F.spark_partition_id() % _MERGING_TASKS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate(xxhash64(digest), {num_counters}) AS summary"
            )
        )
        # Group by a constant: in a global aggregate, empty tasks still emit a sketch, which Spark fails to serialise.
        .groupBy(F.lit("all"))
        .agg(F.expr(f"approx_top_k_combine(summary, {num_counters}) AS summary"))
        .selectExpr(f"inline(approx_top_k_estimate(summary, {num_counters}))")
    )
    candidate_digests = digests.join(
        F.broadcast(candidates), F.xxhash64("digest") == F.col("item"), "semi"
    )
    return stored(
        _group_by_digest(candidate_digests).filter(
            F.col("group_size") > max(1, row_count // max_frequent)
        )
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


def _compute_digests(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", _text_digest().alias("digest")))


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
