"""Test distributed primitives against brute-force results and check the physical plans that use them."""

import random
import re
from collections import defaultdict
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfward.errors import InputError
from shelfward.operators.alerts import detect_alerts
from shelfward.plans import (
    demand,
    detection,
    extension,
    history,
    orders,
    quality,
    steps,
    stock,
)
from shelfward.scale import graphs
from shelfward.scale.joins import salted_join, lookup_join, measured_broadcasts
from shelfward.scale.ordering import (
    histogram_quantile,
    with_row_numbers,
    with_running_aggregate,
)
from shelfward.scale.scratch import new_scratch_path, settings, get_shared_dir
from shelfward.sources.tables import SupplyTables
from tests.support import (
    NOW,
    make_allocation_row,
    get_data_folder,
    get_final_plan,
    holding,
    sort_rows,
    collect_sorted_rows,
    make_supply_tables,
    table,
    make_visit_row,
)

EDGE_SCHEMA = "src string, dst string"
SMALL_SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.shuffle.partitions": 32,
}


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = table(spark, "key string", [["a"], ["b"], [None]])
    lookup_df = table(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key")) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, "key", "inner", nulls_match=True)
    ) == [(None, 2), ("a", 1)]


def test_lookup_join_splits_skewed_partitions_unlike_plain_join(spark, as_if_large):
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id < 30000, 0, id) AS key", "sha2(string(id), 512) AS text"
    )
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, SMALL_SKEW_LIMITS):
        assert "skew=true" in get_final_plan(
            lookup_join(skewed_df, counts_df, "key").agg(F.max("text"), F.sum("count"))
        )
        assert "skew=true" not in get_final_plan(
            skewed_df.join(counts_df, "key", "left").agg(F.max("text"), F.sum("count"))
        )


def test_measured_broadcasts_use_actual_size_and_restore_session_config(spark):
    def is_broadcast(copies):
        keys_df = (
            spark.range(100)
            .repartition(4, "id")
            .selectExpr(f"explode(sequence(id, id + {copies})) AS id")
        )
        return "BroadcastExchange" in get_final_plan(
            spark.range(50_000).join(keys_df, "id").agg(F.max("id"))
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        with measured_broadcasts(spark), measured_broadcasts(spark):
            assert is_broadcast(1) and not is_broadcast(500)
        assert is_broadcast(500)
        assert (
            spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
            is None
        )


def test_both_detectors_use_skew_joins_for_hot_lot_and_trial_keys(spark, as_if_large):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "string(id) AS lot_number",
        "string(IF(id < 20000, 0, id)) AS trial_alias",
        "trial_alias AS material_component_batch",
        *(
            f"sha2(string(id), 256) AS {name}"
            for name in ("order_id", "warehouse_name", "patient")
        ),
        *(f"'2025-11-20' AS {name}" for name in ("expiration_date", "visit_date")),
        *(f"'Tablets' AS {name}" for name in ("description", "material_description")),
        "'Created' AS order_status",
        "'1' AS actual_qty",
    )
    alerts_df = detect_alerts(SupplyTables(skewed_df, skewed_df, skewed_df), NOW)
    with settings(spark, SMALL_SKEW_LIMITS):
        assert (
            get_final_plan(alerts_df.agg(F.max("details"), F.max("location"))).count(
                "skew=true"
            )
            == 2
        )


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, as_if_large):
    keys = ["hot"] * 200 + ["few", "few", None, None]
    left_df = table(
        spark,
        "key string, a int",
        [(key, i // 2) for i, key in enumerate([*keys, "left only"])],
    )
    right_df = table(
        spark,
        "key string, b int",
        [(key, i // 190) for i, key in enumerate([*keys, "right only"])],
    )
    joined_df = salted_join(left_df, right_df, "key", partners_per_slice=4)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize(("aggregate", "step"), [(F.sum, int.__add__), (F.min, min)])
def test_running_aggregate_accumulates_across_partitions(
    spark, as_if_large, aggregate, step
):
    rng = random.Random(1)
    groups = {
        key: [rng.randrange(-99, 99) for _ in range(size)]
        for key, size in [("hot", 300), (None, 40), ("z", 1)]
    }
    rows = [
        (key, -i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    result_df = with_running_aggregate(
        table(spark, "key string, at int, value int", rows),
        "so_far",
        aggregate,
        "value",
        [F.desc("at")],
        ["key"],
    )
    expected = [
        (key, -i, running_value)
        for key in groups
        for i, running_value in enumerate(accumulate(groups[key], step))
    ]
    assert collect_sorted_rows(result_df, "key", "at", "so_far") == sort_rows(expected)


def test_row_numbers_are_consecutive_and_stable_after_filtering(spark):
    numbered_df, count = with_row_numbers(
        spark.range(100, numPartitions=10).filter("id NOT BETWEEN 0 AND 34"), "number"
    )
    assert count == 65
    assert collect_sorted_rows(numbered_df) == [
        (34 + number, number) for number in range(1, 66)
    ]
    assert collect_sorted_rows(numbered_df.filter("id = 77")) == [(77, 43)]


@pytest.mark.parametrize(
    "values", [[4], [1, 2], [5, 5, 5, 9], [-3, 0, 0, 1, 2, 2, 2, 8, 13, 21, 34]]
)
def test_histogram_quantiles_are_exact(spark, values):
    cumulative_counts = [
        (value, sum(other <= value for other in values), len(values))
        for value in set(values)
    ]
    quantiles = [0, 0.5, 0.9, 1]
    result_df = table(
        spark, "value int, so_far bigint, total bigint", cumulative_counts
    ).agg(
        *(
            histogram_quantile(quantile, "value", "so_far", "total")
            for quantile in quantiles
        )
    )
    assert list(result_df.first()) == pytest.approx(
        list(np.quantile(values, quantiles))
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(f"chain{i:04d}", f"chain{i + 1:04d}") for i in range(1000)]
    edges += [("hub", f"ray{i}") for i in range(300)]
    edges += [
        (f"left{rng.randrange(90)}", f"right{rng.randrange(90)}") for _ in range(100)
    ]
    expected_components = {}
    for edge in edges:
        merged = frozenset().union(
            *(expected_components.get(endpoint, {endpoint}) for endpoint in edge)
        )
        expected_components.update(dict.fromkeys(merged, merged))

    actual_components = defaultdict(set)
    for node, component in collect_sorted_rows(
        graphs.connected_components(
            table(spark, EDGE_SCHEMA, [*edges, ("a", "a"), ("b", None)])
        )
    ):
        actual_components[component].add(node)
    assert set(map(frozenset, actual_components.values())) == set(
        expected_components.values()
    )


def breadth_first_search(sources, first_edges, second_edges):
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = sorted(
            (hops + 1, source, target)
            for node, (hops, source) in frontier.items()
            for first_src, first_dst in first_edges
            if first_src == node
            for second_src, target in second_edges
            if second_src == first_dst and target not in visited
        )
        frontier = {
            target: (hops, source) for hops, source, target in reversed(candidates)
        }
        visited = visited | frontier
    return sorted((node, *label) for node, label in visited.items())


@pytest.mark.parametrize("shortcut_growth", [0, 0.7, 100])
def test_nearest_sources_match_bfs_with_and_without_shortcuts(spark, shortcut_growth):
    rng = random.Random(3)
    first_edges, second_edges = (
        [(str(rng.randrange(60)), str(rng.randrange(60))) for _ in range(80)]
        for _ in range(2)
    )
    sources = ["1", "2", "3", "4", "nowhere"]
    expected = breadth_first_search(sources, first_edges, second_edges)
    assert max(hops for _, hops, _ in expected) >= 4

    edge_dfs = table(spark, EDGE_SCHEMA, first_edges), table(
        spark, EDGE_SCHEMA, second_edges
    )
    result_df = graphs.find_nearest_sources(
        table(spark, "node string", zip(sources)), *edge_dfs, shortcut_growth
    )
    assert collect_sorted_rows(result_df) == expected


def test_nearest_sources_converge_in_few_iterations_on_long_cycle(spark, monkeypatch):
    first_edges = [(f"lot{i}", f"order{i}") for i in range(250)]
    second_edges = [(f"order{i}", f"lot{(i + 1) % 250}") for i in range(250)]
    writes, original_stored = [], graphs.stored
    monkeypatch.setattr(
        graphs, "stored", lambda df: writes.append(df) or original_stored(df)
    )
    result_df = graphs.find_nearest_sources(
        table(spark, "node string", [["lot0"]]),
        table(spark, EDGE_SCHEMA, first_edges),
        table(spark, EDGE_SCHEMA, second_edges),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (f"lot{i}", i, "lot0") for i in range(250)
    )
    assert len(writes) < 20


def test_scratch_path_uses_checkpoint_dir_on_cluster():
    def make_cluster_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert new_scratch_path(make_cluster_session("hdfs:///shared/"), "rows").startswith(
        "hdfs:///shared/shelfward/app/rows-"
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session(None))


@pytest.mark.parametrize(
    "plan",
    [
        detection.expiry_alerts,
        detection.shortfall_predictions,
        detection.daily_replay,
        demand.demand_backtest,
        extension.extension_verdicts,
        history.findings_run_trend,
        orders.lot_release_at_order,
        quality.trial_name_resolution,
        stock.country_stock_cover,
        stock.reallocation_candidates,
        stock.transfer_plan,
    ],
)
def test_plans_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    spark, as_if_large, plan
):
    physical_plan = (
        plan(spark, get_data_folder("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(
        "Cartesian|NestedLoop|BroadcastExchange|Python|SinglePartition", physical_plan
    )


@pytest.mark.parametrize(
    ("plan", "pushed"),
    [
        (detection.expiry_alerts, "LessThanOrEqual(expiration_date,2026-02-12)"),
        (detection.expiry_alerts, "In(order_status"),
        (detection.shortfall_predictions, "GreaterThanOrEqual(visit_date,2025-08-13)"),
        (history.findings_lookup, "GreaterThanOrEqual(run_timestamp"),
    ],
)
def test_filters_are_pushed_down_to_parquet_scan(spark, plan, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        physical_plan = (
            plan(spark, get_data_folder("sf0.001"))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert pushed in physical_plan
    assert "wh_lpn_number" not in physical_plan


def test_filters_are_pushed_down_to_parquet_scan_in_strict_mode(spark, tmp_path):
    for name, df in (
        make_supply_tables(
            spark, [make_allocation_row()], [holding()], [make_visit_row()]
        )
        ._asdict()
        .items()
    ):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        alerts_df = detect_alerts(SupplyTables.from_parquet(spark, str(tmp_path)), NOW)
        physical_plan = alerts_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "LessThanOrEqual(expiration_date,2026-02-12)" in physical_plan
        and "GreaterThanOrEqual(visit_date,2025-08-13)" in physical_plan
    )


def test_steps_count_ten_billion_pairs_without_materializing_join(spark, tmp_path):
    df = spark.range(100_000).selectExpr(
        *(
            f"'L' AS {name}"
            for name in (
                "lot_number",
                "material_component_batch",
                "trial_alias",
                "warehouse_name",
            )
        ),
        *(f"'Tablets' AS {name}" for name in ("description", "material_description")),
        *(f"string(id) AS {name}" for name in ("order_id", "patient", "actual_qty")),
        *(f"'2025-12-20' AS {name}" for name in ("expiration_date", "visit_date")),
        "'Created' AS order_status",
    )
    for name in SupplyTables._fields:
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_sorted_rows(
        steps.allocation_inventory_join(spark, str(tmp_path))
    ) == [("L", 10**10)]
    assert collect_sorted_rows(steps.severity_summary(spark, str(tmp_path))) == [
        (10**10, 0, 10**10, 0)
    ]
    assert collect_sorted_rows(
        steps.expiry_recommendation(spark, str(tmp_path)),
        "batch_lot",
        "days_until_expiry",
    ) == [("L", 36)]
