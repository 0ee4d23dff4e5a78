"""Tests that tiled top-k vector search exactly matches brute-force search."""

import math
import random

import pytest
from pyspark.sql import functions as F

from duecast.llm import queries, queries_sql
from duecast.llm.search import quantize, top_k
from duecast.sources.metadata import create_small_df
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import get_physical_plan, collect_sorted


def make_vectors_df(spark, rows, element_type="bigint"):
    return create_small_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_top_k(query_rows, corpus_rows, k):
    neighbors = []
    for query_id, query in query_rows:
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("layout", [{}, {"tile_rows": 16, "fan_in": 3}])
def test_tiled_search_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, layout
):
    rng = random.Random(1)
    rows = [
        (n - 50, [1, 1, 1] if n % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for n in range(200)
    ]
    neighbors_df = top_k(
        make_vectors_df(spark, rows[::5]), make_vectors_df(spark, rows), 7, **layout
    )
    assert collect_sorted(neighbors_df) == brute_force_top_k(rows[::5], rows, 7)
    assert "Join" not in get_physical_plan(
        neighbors_df
    ) and "Broadcast" not in get_physical_plan(neighbors_df)
    assert "hashpartitioning(id" not in get_physical_plan(neighbors_df)


def test_handles_invalid_ragged_and_duplicate_rows_and_conflicting_columns(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [1.0, -1.0, 9.0])]
    dirty_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
        (1, [1.0, 2.0]),
        (2, [7.0]),
    ]
    df = make_vectors_df(spark, valid_rows + dirty_rows, "float").selectExpr(
        "*", "0 AS id", "0 AS shard", "0 AS score"
    )
    assert collect_sorted(top_k(df, df, 5)) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )
    assert top_k(df.limit(0), df, 5).count() == top_k(df, df.limit(0), 5).count() == 0


def test_self_matches_are_returned_only_when_requested(spark):
    df = make_vectors_df(spark, [(1, [2])])
    assert collect_sorted(top_k(df, df, 3)) == [] and collect_sorted(
        top_k(df, df, 3, skip_own=False)
    ) == [(1, 1, 1, 4)]


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_at_max_long(
    spark,
):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    assert collect_sorted(
        top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows), 2)
    ) == brute_force_top_k(rows, rows, 2)
    overflow_df = make_vectors_df(spark, [(1, [2**62]), (2, [2**62])])
    assert (
        collect_sorted(top_k(overflow_df, overflow_df, 1), "score")
        == [(2**63 - 1,)] * 2
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    df = make_vectors_df(
        spark,
        [(1, [0.999, -0.001]), (2, [math.nan]), (3, [None]), (4, [3e38])],
        "float",
    )
    quantized_df = df.select("vec_id", quantize(F.col("embedding"), 256))
    assert collect_sorted(quantized_df) == [
        (1, [255, -1]),
        (2, None),
        (3, None),
        (4, [2**63 - 1]),
    ]


def test_query_matches_sql(spark, medium_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, medium_dir),
        run_sql(queries_sql.NEAREST_VECTORS, medium_dir),
    )
