"""Tests for the threshold search, checked against hand-computed cases and a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.operators import thresholds
from duecast.settings import FLAG_COLUMN
from duecast.sources.metadata import create_small_df

SCHEMA = "score double, label int"
TEN_ROWS = list(
    zip(
        [0.9505, 0.8505, 0.7505, 0.6505, 0.5, 0.5, 0.4995, 0.2505, 0.1505, 0.0505],
        [1, 1, 0, 1, 1, 0, 0, 1, 0, 0],
    )
)
THRESHOLD_GRID = np.arange(1000) * 0.001

scores = st.one_of(
    st.floats(0, 1), st.sampled_from(THRESHOLD_GRID.tolist()), st.floats(), st.none()
)


def test_choose_thresholds_matches_hand_computed_values(spark):
    thresholds_df = thresholds.choose_thresholds(
        create_small_df(spark, TEN_ROWS, SCHEMA), "score", "label", [0, 0.35, 0.5, 1]
    )
    actual = {
        row.target: (row.k, row.n_selected, row.n_flagged, row.cure_precision)
        for row in thresholds_df.collect()
    }
    assert actual == {
        0: (951, 0, 0, 0),
        0.35: (501, 4, 4, 0.75),
        0.5: (500, 6, 4, 0.75),
        1: (0, 10, 10, 0.5),
    }


@pytest.mark.parametrize(("inclusive", "expected"), [(False, 4), (True, 6)])
def test_scores_equal_to_threshold_are_flagged_only_when_inclusive(
    spark, inclusive, expected
):
    flagged_df = thresholds.flag_top_share(
        create_small_df(spark, TEN_ROWS, SCHEMA), "score", 0.5, inclusive=inclusive
    )
    assert sum(row[FLAG_COLUMN] for row in flagged_df.collect()) == expected


def test_floor_grid_point_handles_floating_point_boundaries(spark):
    boundary_scores = np.concatenate(
        [
            THRESHOLD_GRID,
            np.nextafter(THRESHOLD_GRID, 2),
            np.nextafter(THRESHOLD_GRID, -1),
            np.arange(1002) / 1000,
        ]
    )
    grid_points_df = create_small_df(
        spark, zip(boundary_scores), "score double"
    ).select(thresholds.floor_grid_point("score"))
    assert [point for (point,) in grid_points_df.collect()] == (
        np.searchsorted(THRESHOLD_GRID, boundary_scores, side="right") - 1
    ).tolist()


def test_null_and_nan_scores_count_toward_total_and_can_make_target_unreachable(spark):
    df = create_small_df(
        spark, [(0.7, 1), (None, 1), (math.nan, 1), (math.nan, 0)], SCHEMA
    )
    result = thresholds.choose_thresholds(df, "score", "label").first()
    assert (result.meets_target, result.k, result.coverage) == (False, 700, 0)
    assert tuple(thresholds.coverage_at(df, "score", "label", 0.7).first()) == (
        0.7,
        1,
        0.25,
        1,
        1,
    )


def test_empty_input_returns_full_sweep_and_zero_threshold(spark):
    empty_df = create_small_df(spark, [], SCHEMA)
    sweep_rows = thresholds.sweep_thresholds(empty_df, "score", "label").collect()
    assert len(sweep_rows) == 1000 and {row.coverage for row in sweep_rows} == {0}
    assert thresholds.choose_thresholds(empty_df, "score").first().threshold == 0


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(scores, min_size=1, max_size=25), min_size=15, max_size=15),
    st.floats(0, 1),
)
def test_choose_thresholds_matches_brute_force_search(spark, groups, target):
    df = create_small_df(
        spark,
        [(n, score) for n, group in enumerate(groups) for score in group],
        "n int, score double",
    )
    result_by_group = {
        row.n: row
        for row in thresholds.choose_thresholds(
            df, "score", targets=[target], by=["n"]
        ).collect()
    }
    for n, group in enumerate(groups):
        values = np.array(group, dtype=float)
        coverage = (values >= THRESHOLD_GRID[:, None]).sum(axis=1) / len(values)
        k = min(range(1000), key=lambda k: (coverage[k] < target, coverage[k]))
        assert (
            result_by_group[n].k,
            result_by_group[n].coverage,
            result_by_group[n].n_flagged,
        ) == (k, coverage[k], (values > THRESHOLD_GRID[k]).sum())
