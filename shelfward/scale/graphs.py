"""Graph algorithms implemented as iterative joins, each covering more of the graph than the last.

Each iteration's result is written to shared storage, so query plans stay small and losing an
executor costs at most the current iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfward.scale.joins import salted_join, lookup_join
from shelfward.scale.scratch import stored

MAX_SHORTCUT_GROWTH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another by the undirected ``(src, dst)`` edges.

    A component is identified by one of its nodes. Each iteration contracts every node into its minimum
    neighbour. Two out of three iterations rank by node ID, which collapses stars and cliques immediately.
    The third ranks by hash, which removes a steady fraction of the nodes regardless of topology (Boegeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = stored(_canonicalize_edges(edges))
    mappings = []
    while True:
        mapping = stored(
            _find_min_neighbours(
                edges, seed=len(mappings) if len(mappings) % 3 == 2 else None
            )
        )
        mappings.append(mapping)
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges, mapping.withColumnRenamed("node", endpoint), endpoint, "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = stored(_canonicalize_edges(edges))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        components = lookup_join(mapping, final_labels, "component").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def find_nearest_sources(
    sources: DataFrame,
    first_edges: DataFrame,
    second_edges: DataFrame,
    max_growth: float = MAX_SHORTCUT_GROWTH,
) -> DataFrame:
    """Return ``(node, hops, source)`` for every node reachable from the ``node`` column of ``sources``.

    One hop follows a ``(src, dst)`` edge in ``first_edges`` and then one in ``second_edges``. ``source`` is
    the nearest source, with ties broken by the smallest ID. Depth is unlimited and cycles are supported.

    After each iteration the two edge sets are composed into shortcut edges, doubling the hops covered by
    the next iteration. Shortcuts are counted before they are built. If they would exceed ``max_growth``
    times the input edge count, the search continues at its current stride, with the same result.
    """
    edge_sets = (stored(first_edges.distinct()), stored(second_edges.distinct()))
    max_shortcuts = max_growth * edge_sets[0].unionByName(edge_sets[1]).count()
    visited = stored(
        sources.select(
            "node", F.lit(0).alias("hops"), F.col("node").alias("source")
        ).distinct()
    )
    stride, depth, can_compose = 1, 0, True
    while True:
        frontier = visited.filter(F.col("hops") > depth - stride).withColumn(
            "hops", F.col("hops") + stride
        )
        frontier = _keep_nearest_source(
            _propagate_labels(
                _keep_nearest_source(_propagate_labels(frontier, edge_sets[0])),
                edge_sets[1],
            )
        )
        new_nodes = stored(frontier.join(visited, "node", "left_anti"))
        visited = visited.unionByName(new_nodes)
        depth = depth + stride
        if new_nodes.filter(F.col("hops") == depth).isEmpty():
            return visited
        can_compose = can_compose and _count_paths(*edge_sets) <= max_shortcuts
        if can_compose:
            shortcuts = stored(_compose_edges(*edge_sets))
            edge_sets = (shortcuts, shortcuts)
            stride = 2 * stride


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("src <> dst")
    return non_loop_edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        rank = F.lit(0) if seed is None else F.xxhash64(F.lit(seed), endpoint)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    min_endpoint = F.least(build_sort_key("src"), build_sort_key("dst"))
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_endpoint.alias("lower_end")
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("component"))


def _propagate_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        edges, labels.withColumnRenamed("node", "src"), "src", "inner"
    )
    return joined_df.selectExpr("dst AS node", "hops", "source")


def _keep_nearest_source(labels: DataFrame) -> DataFrame:
    nearest_df = labels.groupBy("node").agg(
        F.min(F.struct("hops", "source")).alias("nearest")
    )
    return nearest_df.select("node", "nearest.*")


def _count_paths(first: DataFrame, second: DataFrame) -> float:
    incoming_df = first.selectExpr("dst AS node", "1D AS arriving", "0D AS leaving")
    outgoing_df = second.selectExpr("src AS node", "0D AS arriving", "1D AS leaving")
    path_count = (F.sum("arriving") * F.sum("leaving")).alias("paths")
    return (
        incoming_df.unionByName(outgoing_df)
        .groupBy("node")
        .agg(path_count)
        .agg(F.sum("paths"))
        .first()[0]
        or 0
    )


def _compose_edges(first: DataFrame, second: DataFrame) -> DataFrame:
    joined_df = salted_join(
        first.withColumnRenamed("dst", "via"),
        second.withColumnRenamed("src", "via"),
        "via",
    )
    return joined_df.select("src", "dst").filter("src <> dst").distinct()
