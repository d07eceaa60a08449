"""Near-duplicate detection using SimHash fingerprints bucketed by Golay keys.

Fingerprints are deduplicated before the search, so exact duplicates add no search cost. The keys cover
every pair within the Hamming distance, and each match is verified on all 64 bits, so the clusters are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfward.llm.batches import chunked_udf, whole_text
from shelfward.llm.buckets import with_component_min, find_similar_components
from shelfward.llm.frames import (
    wrap_in_struct,
    document_key,
    deduplicate_by_key,
    checkpoint_and_release_shuffles,
    repartition_for_compute,
)
from shelfward.llm.golay import GolayKeys
from shelfward.scale.joins import lookup_join, measured_broadcasts

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SLICE_SIZE = 256
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, only A-Z are lowercased, and every occurrence of a shingle counts.
    Text shorter than ``shingle_words`` forms one shingle. Null text or text with no words has fingerprint zero.
    """

    def fingerprint_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(SEED))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        ):
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(hash_batch)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(fingerprint_text, texts.cast(pa.binary()).to_pylist())),
                np.int64,
            )
        )

    return chunked_udf(fingerprint_batch, "long")(whole_text())


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, computed from its full text.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in
    the connected component, and is null only if all its ids are null. Duplicate rows get the same result.
    Empty input returns no rows.
    """
    fingerprints = checkpoint_and_release_shuffles(
        documents.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    # Every row has a match, but an inner join would let Spark broadcast all rows if their files look small.
    return lookup_join(
        fingerprints,
        _min_per_component(fingerprints, F.col("doc_id"), max_distance),
        "fingerprint",
        "left",
    ).select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicates`` cluster: the one with the smallest id, nulls last."""
    fingerprints = checkpoint_and_release_shuffles(
        documents.select(
            document_key().alias("key"), simhash(shingle_words).alias("fingerprint")
        )
    )
    canonical_keys = (
        _min_per_component(fingerprints, F.col("key"), max_distance)
        .filter("own = least")
        .selectExpr("own AS key")
    )
    deduplicated_df = deduplicate_by_key(
        wrap_in_struct(documents, key=document_key()), "key", F.col("key")
    )
    return deduplicated_df.join(canonical_keys, "key", "semi").select("row.*")


def cluster_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Cluster the distinct fingerprints in ``node``, returning ``(node, component)`` for those with a neighbor."""
    generate_keys = GolayKeys(max_distance)

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(generate_keys(batch["node"].to_numpy())), ["key", "node"]
            )

    def within_distance(fingerprints: pa.Array) -> np.ndarray:
        bits = fingerprints.to_numpy().view(np.uint64)
        return np.bitwise_count(bits[:, None] ^ bits) <= max_distance

    def with_payloads(df: DataFrame) -> DataFrame:
        return df.withColumn("payload", F.col("node"))

    keyed_df = repartition_for_compute(nodes.select("node"), "node").mapInArrow(
        with_keys, "key long, node long"
    )
    # Each fingerprint expands to dozens of keys, but Spark estimates the output to be no larger than the input.
    with measured_broadcasts(nodes.sparkSession):
        return find_similar_components(
            keyed_df, with_payloads, within_distance, slice_size
        )


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return the minimum ``value`` for each distinct ``fingerprint`` (``own``) and for its component (``least``)."""
    nodes = checkpoint_and_release_shuffles(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(value).alias("own")
        )
    )
    with measured_broadcasts(fingerprints.sparkSession):
        return with_component_min(
            nodes, cluster_fingerprints(nodes, max_distance)
        ).withColumnRenamed("node", "fingerprint")
