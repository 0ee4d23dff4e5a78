"""Tests that approximate results stay within their error bounds of the exact results."""

from datetime import timedelta

import numpy as np
import pytest

from duecast.operators import sketches
from duecast.plans import estimates
from duecast.plans.common_sql import NUMERICAL_FEATURES, WEEK_START, unpivot_snapshot
from tests.comparison import run_sql
from tests.helpers import rank_sum_auc


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(value, values, probability):
    values = np.asarray(values)
    assert value in values
    assert (values <= value).sum() >= (probability - 0.005) * len(values) - 1
    assert (values < value).sum() <= (probability + 0.005) * len(values) + 1


def assert_separation_is_close(actual_rows, scores):
    assert sorted(row.full_date for row in actual_rows) == sorted(set(scores.full_date))
    for row in actual_rows:
        period = scores[
            scores.full_date.between(row.full_date - timedelta(days=29), row.full_date)
        ]
        cured, not_cured = (
            np.sort(period.score[period.auto_cure_flag == label]) for label in (1, 0)
        )
        assert (row.n_cured, row.n_not_cured) == (len(cured), len(not_cured))
        if not len(cured) or not len(not_cured):
            assert (row.gini, row.ks) == (None, None)
            continue
        cdf_diffs = np.subtract(
            *(
                np.searchsorted(group, period.score) / len(group)
                for group in (cured, not_cured)
            )
        )
        expected = (
            2 * rank_sum_auc(period.score, period.auto_cure_flag) - 1,
            np.abs(cdf_diffs).max(),
        )
        assert (row.gini, row.ks) == pytest.approx(expected, abs=0.01)


def test_coverage_thresholds(spark, data_dir):
    sql = f"""SELECT model_name, {WEEK_START} AS week, list(score) AS scores
        FROM model_scores WHERE isfinite(score) GROUP BY ALL"""
    groups = {
        (row["model_name"], row["week"]): row["scores"]
        for row in run_sql(sql, data_dir).to_pylist()
    }
    actual_rows = estimates.approx_coverage_thresholds(spark, data_dir).collect()
    assert len(actual_rows) == len(groups)
    for model_name, week, n_rows, threshold in actual_rows:
        assert n_rows == len(groups[model_name, week])
        assert_is_quantile(threshold, groups[model_name, week], 0.65)


def test_feature_deciles(spark, data_dir):
    sql = f"""WITH {unpivot_snapshot()}
        SELECT feature, list(value) AS numbers
        FROM cells WHERE feature IN {NUMERICAL_FEATURES} AND value IS NOT NULL GROUP BY ALL"""
    features = {
        row["feature"]: row["numbers"] for row in run_sql(sql, data_dir).to_pylist()
    }
    actual_rows = sorted(estimates.approx_feature_deciles(spark, data_dir).collect())
    assert [row[:2] for row in actual_rows] == [
        (feature, decile) for feature in sorted(features) for decile in range(1, 10)
    ]
    for feature, decile, n_values, edge in actual_rows:
        assert n_values == len(features[feature])
        assert_is_quantile(edge, features[feature], decile / 10)


def test_deciles_when_input_exceeds_sketch_capacity(spark):
    for _, decile, _, edge in sketches.decile_edges(
        spark.range(500_000, numPartitions=16), ["id"]
    ).collect():
        assert_is_quantile(edge, np.arange(500_000), decile / 10)


def test_trailing_gini_and_ks(spark, data_dir):
    sql = "SELECT * FROM score_history WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND auto_cure_flag IN (0, 1)"
    assert_separation_is_close(
        estimates.approx_gini_ks(spark, data_dir).collect(),
        run_sql(sql, data_dir).to_pandas(),
    )


def test_trailing_gini_and_ks_with_narrow_score_range(spark):
    scores_df = spark.range(120_000, numPartitions=8).selectExpr(
        "DATE '2023-06-01' + int(sqrt(id) / 100) * 12 AS full_date",
        "0.5 + (pmod(hash(id), 1000) + 300 * (id % 2)) * 1e-12 AS score",
        "int(id % 2) AS auto_cure_flag",
    )
    summaries_df = sketches.daily_score_summaries(scores_df, "score", "auto_cure_flag")
    assert {len(row.cured_scores) for row in summaries_df.collect()} == {
        sketches.SUMMARY_POINTS
    }
    assert_separation_is_close(
        sketches.trailing_separation(summaries_df).collect(),
        scores_df.toArrow().to_pandas(),
    )


def test_distinct_customers(spark, data_dir):
    sql = """
        WITH known AS (
            SELECT *, date_trunc('month', entry_at)::DATE AS first FROM ledger_entries WHERE customer_id IS NOT NULL)
        SELECT m.user_id, m.first, max(entry_at), count(DISTINCT customer_id) FILTER (known.first = m.first),
               count(DISTINCT customer_id)
        FROM (SELECT DISTINCT user_id, first FROM known) m
        JOIN known ON known.user_id = m.user_id AND known.first <= m.first
        GROUP BY ALL ORDER BY ALL"""
    actual_rows = sorted(estimates.approx_distinct_customers(spark, data_dir).collect())
    for row, expected in zip(
        actual_rows,
        (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()),
        strict=True,
    ):
        assert row[:3] == expected[:3] and row[3:] == pytest.approx(
            expected[3:], rel=0.05
        )


def test_distinct_customers_for_high_cardinality_merchant(spark):
    ledger_df = spark.range(400_000).selectExpr(
        "1 AS user_id",
        "id % 300000 AS customer_id",
        "make_timestamp_ntz(2023, int(id / 200000) + 1, 1, 0, 0, 0) AS entry_at",
    )
    january, february = sorted(sketches.distinct_customers(ledger_df).collect())
    assert (*january[3:], *february[3:]) == pytest.approx(
        (200_000, 200_000, 200_000, 300_000), rel=0.03
    )
