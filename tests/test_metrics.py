"""Tests for model quality and drift metrics, using hand-computed values and reference implementations."""

import itertools
import math
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.operators import drift, metrics
from duecast.operators.binning import decile_bins
from duecast.operators.evidence import compute_information_values, compute_woe
from duecast.sources.metadata import create_small_df
from tests.helpers import collect_sorted
from tests.test_thresholds import SCHEMA, TEN_ROWS

pytestmark = pytest.mark.usefixtures("many_partitions")


def compute_separation(spark, rows):
    return metrics.discrimination_metrics(
        metrics.score_counts(create_small_df(spark, rows, SCHEMA), "score", "label")
    ).first()


def test_discrimination_metrics_match_hand_computed_values(spark):
    actual = compute_separation(
        spark, [*TEN_ROWS, (math.nan, 1), (math.inf, 0), (0.3, None), (0.3, -1)]
    )
    assert (actual.n_rows, actual.auc, actual.gini, actual.ks) == pytest.approx(
        (10, 0.78, 0.56, 0.4)
    )
    assert actual.ks_score == 0.8505


def test_auc_equals_pairwise_concordance_under_monotonic_rescaling(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(60) / 60, rng.randrange(2)) for _ in range(300)]
    concordances = [
        (a > b) + (a == b) / 2
        for (a, x), (b, y) in itertools.product(rows, rows)
        if x > y
    ]
    for rescale in (float, math.exp, lambda score: 0.5 + score * 1e-12):
        rescaled_rows = [(rescale(score), label) for score, label in rows]
        assert compute_separation(spark, rescaled_rows).auc == pytest.approx(
            sum(concordances) / len(concordances)
        )


def test_large_counts_do_not_overflow(spark):
    counts_df = create_small_df(
        spark,
        [(0.9, 3 * 10**12, 10**12), (0.1, 10**12, 3 * 10**12)],
        "score double, positives bigint, negatives bigint",
    )
    actual = metrics.discrimination_metrics(counts_df).first()
    assert (actual.auc, actual.ks, actual.ks_score) == pytest.approx((0.75, 0.5, 0.9))


@pytest.mark.parametrize("rows", [[], [(0.2, 1), (0.8, 1)]])
def test_discrimination_metrics_are_null_without_both_classes(spark, rows):
    actual = compute_separation(spark, rows)
    assert (actual.n_rows, actual.auc, actual.gini, actual.ks, actual.ks_score) == (
        len(rows),
        None,
        None,
        None,
        None,
    )


def test_roc_curve_is_computed_per_group_and_starts_at_origin(spark):
    df = create_small_df(
        spark, [("a", 0.9, 1), ("a", 0.1, 0), (None, 0.5, 1)], f"model string, {SCHEMA}"
    )
    assert collect_sorted(
        metrics.roc_points(
            metrics.score_counts(df, "score", "label", ["model"]), ["model"]
        )
    ) == [
        (None, 0, None, 0, 0, 0, None),
        (None, 1, 0.5, 1, 0, 1, None),
        ("a", 0, None, 0, 0, 0, 0),
        ("a", 1, 0.9, 1, 0, 1, 0),
        ("a", 2, 0.1, 1, 1, 1, 1),
    ]


def test_precision_and_recall_skip_unlabelled_rows_and_default_to_zero(spark):
    rows = [
        ("a", 1, 1),
        ("a", 1, 0),
        ("a", 1, None),
        ("a", 0, 1),
        ("a", 0, 1),
        ("a", 0, 1),
        ("b", 0, 0),
    ]
    flags_df = create_small_df(spark, rows, "model string, flag int, label int")
    quality_df = metrics.flag_precision_recall(flags_df, "flag", "label", ["model"])
    assert collect_sorted(quality_df) == [("a", 6, 3, 0.5, 0.25), ("b", 1, 0, 0, 0)]


def test_decile_bins_match_exact_quantiles_at_any_scale(spark):
    rng = random.Random(3)
    samplers = [
        lambda: rng.randrange(4),
        lambda: rng.gauss(0, 1),
        lambda: 1 + rng.randrange(-300, 300) * 2**-52,
        lambda: 1 + 2**-11 + rng.randrange(-9, 9) * 2**-52,
        lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(290, 308),
        lambda: rng.randrange(-9000, 9000) * 5e-324,
    ]
    groups = [
        sorted(float(sampler()) for _ in range(size))
        for sampler in samplers
        for size in (1, 7, 10, 2003)
    ]
    rows = [(g, value) for g, group in enumerate(groups) for value in (*group, None)]
    actual = collect_sorted(
        decile_bins(create_small_df(spark, rows, "g int, value double"), ["g"]),
        "g",
        "bin",
        "n",
        "upper_edge",
    )

    expected = []
    for g, group in enumerate(groups):
        edges = sorted(
            {group[math.ceil(i * len(group) / 10) - 1] for i in range(1, 10)}
        )
        counts = Counter(bisect_left(edges, value) for value in group)
        expected += [
            (g, -1, 1, None),
            *(
                (g, bin_index, n, [*edges, None][bin_index])
                for bin_index, n in counts.items()
            ),
        ]
    assert actual == expected


def test_drift_metrics_match_hand_computed_values(spark):
    cohorts = {"then": [1] * 5 + [2] * 3 + [3] * 2, "now": [1] * 3 + [2] * 3 + [3] * 4}
    rows = [(week, value) for week, group in cohorts.items() for value in group]
    values_df = create_small_df(spark, rows, "week string, value double")
    baseline = drift.fit_score_baseline(values_df.filter("week = 'then'"))
    current_row, baseline_row = collect_sorted(
        drift.compute_stability_metrics(
            drift.compute_histograms(values_df, baseline, "week"), baseline, "week"
        )
    )
    assert baseline_row == ("then", 10, 0, 0, 0)
    assert current_row[2:] == pytest.approx(
        (0.240795, 0.124011, 0.4 / math.sqrt(6.1 / 9)), abs=1e-6
    )


def test_z_score_is_null_for_constant_baseline(spark):
    values_df = create_small_df(
        spark, [(1, 0.1)] * 3 + [(2, 0.1)] * 7 + [(3, 0.2)], "week int, value double"
    )
    assert (
        collect_sorted(drift.z_scores(values_df, "week", F.col("week") < 3), "z_score")
        == [(None,)] * 3
    )


def test_information_value_is_invariant_to_label_inversion(spark):
    rng = random.Random(2)
    rows = [(value, 7, int(rng.random() < value / 200)) for value in range(200)]
    df = create_small_df(spark, rows, "rising int, flat int, label int").withColumn(
        "other", 1 - F.col("label")
    )
    original_iv, inverted_iv = (
        collect_sorted(
            compute_information_values(compute_woe(df, label, ["rising", "flat"])),
            "feature",
            "n_bins",
            "iv",
        )
        for label in ("label", "other")
    )
    assert original_iv[0] == inverted_iv[0] == ("flat", 1, 0)
    assert original_iv[1] == ("rising", 10, pytest.approx(inverted_iv[1][2]))
