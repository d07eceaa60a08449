"""Tests for top-k search, checked against brute-force scoring of all pairs."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfward.llm import plans, plans_sql
from shelfward.llm.top_k import _threshold_candidates, quantize, top_k
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    sort_rows,
    collect_sorted_rows,
    table,
)


def make_vectors_df(spark, rows):
    return table(spark, "vec_id long, vector array<long>", rows).withColumns(
        {"score": F.lit(1), "shard": F.lit("x")}
    )


def brute_force_top_k(queries, rows, k):
    def filter_valid(records):
        return [
            (vec_id, vector)
            for vec_id, vector in records
            if None not in (vec_id, vector) and None not in vector
        ]

    for query_id, query in dict(filter_valid(queries)).items():
        scored = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in filter_valid(rows)
        ]
        top_hits = sorted(hit for hit in scored if hit[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_hits, start=1)
        )


@pytest.mark.parametrize(("slices", "largest"), [(1, 2), (2, 2), (3, 1000), (9, 2**29)])
def test_top_k_is_exact_for_any_tiling_and_breaks_ties_by_smaller_id(
    spark, slices, largest
):
    rng = Random(slices)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(7)])
        for vec_id in range(-50, 350)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(400, 600)]
    result_df = top_k(
        make_vectors_df(spark, rows[::20]),
        make_vectors_df(spark, rows),
        5,
        slices,
        block_queries=12,
        shard_vectors=150,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_top_k(rows[::20], rows, 5)
    )


@pytest.mark.parametrize("k", [2, 10])
def test_handles_edge_case_rows_and_all_negative_scores(spark, k):
    rows = [
        (0, [5, 5]),
        (1, [-1, -2]),
        (1, [-1, -2]),
        (2, [-9]),
        (3, None),
        (4, [1, None]),
        (None, [7, 7]),
    ]
    queries = [*rows, (8, [])]
    assert collect_sorted_rows(
        top_k(make_vectors_df(spark, queries), make_vectors_df(spark, rows), k)
    ) == sort_rows(brute_force_top_k(queries, rows, k))


def test_threshold_prunes_most_vectors_and_keeps_all_that_reach_cutoff():
    partial_scores = (
        np.random.default_rng(1).normal(0, 1000, (2, 1, 50_000)).astype(np.int64)
    )
    total_scores = partial_scores.sum(axis=0)[0]
    _, candidates = _threshold_candidates(
        partial_scores, np.sort(total_scores)[[-10]], 10
    )
    assert (
        set(total_scores.argsort()[-10:]) <= set(candidates) and len(candidates) < 1000
    )


def test_empty_queries_or_corpus_returns_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(empty_df, vectors_df, 3).count()
        == top_k(vectors_df, empty_df, 3).count()
        == 0
    )


def test_raises_on_score_overflow(spark):
    large_values_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="62 bits"):
        top_k(large_values_df, large_values_df, 1).count()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = enumerate(
        [[0.5, -0.0001, 0.0009], None, [1.0, None], [math.nan], [-math.inf]]
    )
    result_df = table(spark, "id int, x array<float>", rows).select(
        "id", quantize(F.col("x"), 1024)
    )
    assert [vector for _, vector in collect_sorted_rows(result_df)] == [
        [512, -1, 0],
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_plan_matches_sql(spark):
    folder = get_data_folder("sf0.1")
    assert_matches_sql(
        plans.nearest_embeddings(spark, folder), plans_sql.NEAREST_EMBEDDINGS, folder
    )
