"""Cluster similar items: bucket by key, verify candidates exactly, and compute connected components.

Tasks emit only edges that merge two components, rather than all similar pairs. Buckets are never dropped
or truncated, and no task holds more than two slices of a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.llm.batches import lengths_to_offsets
from shelfward.llm.frames import (
    checkpoint_and_release_shuffles,
    repartition_for_compute,
)
from shelfward.scale.graphs import connected_components
from shelfward.scale.joins import lookup_join

# Maps the payloads of n items to an n x n boolean similarity matrix.
Comparison = Callable[[pa.Array], np.ndarray]
Transform = Callable[[DataFrame], DataFrame]


def find_similar_components(
    node_keys: DataFrame,
    with_payloads: Transform,
    compare: Comparison,
    slice_size: int,
    prune_candidates: Transform | None = None,
) -> DataFrame:
    """Return ``(node, component)`` for the graph whose edges connect similar nodes that share a key.

    ``node_keys`` contains distinct ``(key, node)`` rows of longs. ``with_payloads`` receives the nodes that
    share a key and adds the ``payload`` column for ``compare``. Each component is identified by one of its nodes.

    Buckets larger than ``slice_size`` are split into slices. The first pass compares nodes within each slice,
    which takes linear time and connects most of a large near-duplicate cluster. The second pass compares only
    the nodes outside a bucket's largest component against the other slices. Between passes, ``prune_candidates``
    may drop ``(node, label, payload)`` rows that provably match no row with a different label.
    """
    members = checkpoint_and_release_shuffles(
        lookup_join(node_keys, _distinct_buckets(node_keys), "key", "inner")
    )
    payloads = checkpoint_and_release_shuffles(
        with_payloads(members.select("node").distinct())
    )

    def compute_components(tiles: DataFrame) -> DataFrame:
        return connected_components(
            _find_edges(lookup_join(tiles, payloads, "node", "inner"), compare)
        )

    slice_key = F.struct("key", _slice_id(F.col("size"), slice_size).alias("slice"))
    components = checkpoint_and_release_shuffles(
        compute_components(
            members.select(
                slice_key.alias("tile"), "node", F.col("node").alias("label")
            )
        )
    )
    large_bucket_members = members.filter(F.col("size") > slice_size)
    if large_bucket_members.isEmpty():
        return components

    nodes = payloads.join(large_bucket_members.select("node").distinct(), "node").join(
        components, "node", "left"
    )
    nodes = nodes.select(
        "node", F.coalesce("component", "node").alias("label"), "payload"
    )
    candidates = large_bucket_members.join(
        prune_candidates(nodes) if prune_candidates else nodes, "node"
    ).select("key", "node", "label")
    merged = checkpoint_and_release_shuffles(
        compute_components(
            _build_residual_tiles(
                checkpoint_and_release_shuffles(candidates), slice_size
            )
        )
    )
    newly_connected = merged.join(components, "node", "anti")
    relabelled = lookup_join(
        components, merged.toDF("component", "merged"), "component"
    )
    return relabelled.select(
        "node", F.coalesce("merged", "component").alias("component")
    ).unionByName(newly_connected)


def with_component_min(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``least`` to distinct ``(node, own)`` rows: the component's minimum ``own``, or ``own`` for isolated nodes."""
    connected_nodes = checkpoint_and_release_shuffles(nodes.join(components, "node"))
    component_mins = lookup_join(
        connected_nodes,
        connected_nodes.groupBy("component").agg(F.min("own").alias("least")),
        "component",
    )
    return nodes.join(
        component_mins.select("node", "least"), "node", "left"
    ).withColumn("least", F.coalesce("least", "own"))


def _distinct_buckets(node_keys: DataFrame) -> DataFrame:
    """Return ``(key, size)`` for multi-node buckets, deduplicated by membership since similar nodes share many keys."""
    membership_hash = F.bit_xor(F.xxhash64("node")).alias("roster")
    buckets = (
        node_keys.groupBy("key")
        .agg(F.count("*").alias("size"), membership_hash)
        .filter("size > 1")
    )
    return (
        buckets.groupBy("size", "roster").agg(F.min("key").alias("key")).drop("roster")
    )


def _slice_id(node_count: Column, slice_size: int) -> Column:
    return F.pmod(F.xxhash64("key", "node"), F.ceil(node_count / slice_size))


def _build_residual_tiles(labelled_nodes: DataFrame, slice_size: int) -> DataFrame:
    """Build tiles that pair each node outside a bucket's largest component with every node in the bucket.

    These residual nodes occupy the bucket's first slices. A tile is a pair of slices, at least one of them residual.
    """
    label_counts = labelled_nodes.groupBy("key", "label").count()
    bucket_stats = label_counts.groupBy("key").agg(
        F.max(F.struct("count", "label")).alias("top"), F.sum("count").alias("size")
    )
    largest_count = F.col("top.count")
    residual_count = F.col("size") - F.col("top.count")
    is_residual = F.col("label") != F.col("top.label")
    num_residual_slices = F.ceil(residual_count / slice_size)
    slice_id = F.when(is_residual, _slice_id(residual_count, slice_size)).otherwise(
        num_residual_slices + _slice_id(largest_count, slice_size)
    )
    num_partner_slices = num_residual_slices + F.when(
        is_residual, F.ceil(largest_count / slice_size)
    ).otherwise(0)
    tile = F.struct(
        "key",
        F.least("own", "partner").alias("first"),
        F.greatest("own", "partner").alias("second"),
    )
    multi_label_buckets = lookup_join(
        labelled_nodes, bucket_stats, "key", "inner"
    ).filter(residual_count > 0)
    slice_pairs = multi_label_buckets.withColumns(
        {
            "own": slice_id,
            "partner": F.explode(F.sequence(F.lit(0), num_partner_slices - 1)),
        }
    )
    return slice_pairs.select(tile.alias("tile"), "node", "label")


def _find_edges(tiles: DataFrame, compare: Comparison) -> DataFrame:
    """Return ``(src, dst)`` edges between labels that connect the similar nodes in each tile."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, payloads = batch["members"].flatten().flatten()
            labels = labels.to_numpy()
            min_labels = labels.copy()
            for start, end in pairwise(
                lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            ):
                min_labels[start:end] = _propagate_min_labels(
                    labels[start:end], compare(payloads[start:end])
                )
            changed = min_labels != labels
            yield pa.record_batch({"src": min_labels[changed], "dst": labels[changed]})

    tile_members = (
        repartition_for_compute(tiles, "tile")
        .groupBy("tile")
        .agg(F.collect_list(F.struct("label", "payload")).alias("members"))
    )
    return tile_members.select("members").mapInArrow(emit_edges, "src long, dst long")


def _propagate_min_labels(labels: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels
