"""Graph operators on lots and orders: downstream lineage of rejected lots, and orders competing for the same lots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfward.operators.orders import REJECTED_CODE, get_open_order_lines
from shelfward.operators.triage import open_orders_by
from shelfward.policy import STRICT, Policy
from shelfward.scale.graphs import connected_components, find_nearest_sources
from shelfward.scale.joins import lookup_join
from shelfward.scale.scratch import materialize


def trace_rejected_lots(
    allocations: DataFrame, inspections: DataFrame, policy: Policy = STRICT
) -> DataFrame:
    """Return rejected lots and their downstream lots at any depth, each with its count of affected open orders.

    Lot B is directly downstream of lot A if A is allocated to the order that packed B.
    """
    rejected = inspections.filter(
        F.col("usage_decision_code") == REJECTED_CODE
    ).selectExpr("batch_number AS node")
    packing_edges = inspections.selectExpr(
        "order_number AS src", "batch_number AS dst"
    ).dropna()
    allocation_edges = allocations.selectExpr(
        "material_component_batch AS src", "order_id AS dst"
    ).dropna()
    packing_orders = packing_edges.selectExpr("src AS dst").distinct()
    affected_lots = find_nearest_sources(
        rejected.dropna(),
        lookup_join(allocation_edges, packing_orders, "dst", "left_semi"),
        packing_edges,
    )
    open_orders = open_orders_by(allocations, "batch_lot", policy).withColumnRenamed(
        "batch_lot", "node"
    )
    return (
        affected_lots.join(open_orders, "node", "left")
        .fillna({"open_orders": 0})
        .withColumnsRenamed({"node": "lot_number", "source": "source_lot"})
    )


def group_competing_orders(
    allocations: DataFrame, policy: Policy = STRICT
) -> DataFrame:
    """Group open orders that share lots, directly or transitively, into connected components.

    Each order is linked only to the lowest ``order_id`` of each of its lots, so the edge count is
    linear rather than quadratic in the number of orders per lot.
    """
    order_lines = get_open_order_lines(allocations, policy)
    min_order_ids = order_lines.groupBy("batch_lot").agg(F.min("order_id").alias("dst"))
    edges = materialize(
        lookup_join(order_lines, min_order_ids, "batch_lot", "inner").selectExpr(
            "order_id AS src", "dst"
        )
    )
    orders = edges.groupBy(F.col("src").alias("node")).agg(
        F.count_if(F.col("src") == F.col("dst")).alias("lots")
    )
    members = materialize(
        orders.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_orders"),
        F.sum("lots").alias("group_lots"),
    )
    return lookup_join(members, groups, "component", "inner").select(
        F.col("node").alias("order_id"), "group_id", "group_orders", "group_lots"
    )
