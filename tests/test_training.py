"""Tests for model training jobs, evaluated on holdout data."""

from datetime import date

import pytest
from duecast.models.mixed import MixedModel
from duecast.models.training import Boosting
from duecast.operators.periods import between
from duecast.plans import modelling, modelling_sql, scoring_sql
from duecast.plans.common_sql import (
    NUMERICAL_FEATURES,
    TRAINING_FILTER,
    unpivot_snapshot,
)
from duecast.settings import LABEL_COLUMN
from duecast.sources.manifests import Manifest
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import rank_sum_auc, collect_sorted, stop
from tests.test_models import reference_pca

FAST_BOOSTING_PARAMS = Boosting(trees=3, min_leaf_rows=5)
HOLDOUT_ROWS_SQL = (
    "SELECT loan_id, full_date, {} FROM feature_base WHERE full_date > '2023-05-15'"
)
PERIOD_SQL = """CASE WHEN full_date <= '2023-05-15' THEN 'train' WHEN full_date <= '2023-05-25' THEN 'oot'
    WHEN full_date <= '2023-05-31' THEN 'validation' ELSE 'after' END AS sample_period"""


def compute_holdout_auc(scored_df, score_col="pred_pd", label_col=LABEL_COLUMN):
    scored_pdf = scored_df.toArrow().to_pandas()
    assert scored_pdf[score_col].between(0, 1).all()
    holdout_pdf = scored_pdf[
        (scored_pdf.full_date > "2023-05-15") & scored_pdf[label_col].isin([0, 1])
    ]
    assert len(holdout_pdf) >= 1000
    return rank_sum_auc(holdout_pdf[score_col], holdout_pdf[label_col])


def test_cure_model_meets_minimum_out_of_time_auc(spark, medium_dir):
    scored_df = modelling.train_cure_model_job(spark, medium_dir)
    expected_sql = f"SELECT loan_id, full_date, {PERIOD_SQL}, {LABEL_COLUMN} FROM feature_base WHERE full_date >= '2023-04-01'"
    assert_same_rows(scored_df.drop("pred_pd"), run_sql(expected_sql, medium_dir))
    assert compute_holdout_auc(scored_df) >= 0.65


def test_roll_model_meets_minimum_out_of_time_auc(spark, medium_dir):
    scored_df = modelling.train_roll_model(spark, medium_dir)
    assert_same_rows(
        scored_df.drop("roll_score"),
        run_sql(HOLDOUT_ROWS_SQL.format("roll_flag"), medium_dir),
    )
    assert compute_holdout_auc(scored_df, "roll_score", "roll_flag") >= 0.60


def test_reduced_model_meets_minimum_out_of_time_auc(spark, medium_dir):
    scored_df = modelling.train_reduced_model(spark, medium_dir)
    selected_features_sql = f"SELECT * FROM ({modelling_sql.INFORMATION_VALUES}) WHERE is_selected AND feature_role = 'Numerical'"
    [(n_features, n_components)] = collect_sorted(
        scored_df.select("n_features", "n_components").distinct()
    )
    unpivot_sql = f"""WITH {unpivot_snapshot(f"{TRAINING_FILTER} AND {LABEL_COLUMN} IN (0, 1)")}
        SELECT row_id, feature, value FROM cells SEMI JOIN ({selected_features_sql}) USING (feature)"""
    feature_matrix = (
        run_sql(unpivot_sql, medium_dir)
        .to_pandas()
        .pivot(index="row_id", columns="feature", values="value")
    )
    assert (n_features, n_components) == (
        feature_matrix.shape[1],
        len(reference_pca(feature_matrix, feature_matrix)[0]),
    )
    assert_same_rows(
        scored_df.select("loan_id", "full_date", LABEL_COLUMN),
        run_sql(HOLDOUT_ROWS_SQL.format(LABEL_COLUMN), medium_dir),
    )
    assert compute_holdout_auc(scored_df) >= 0.63


def test_backtest_trains_on_expanding_window_and_scores_until_next_refresh(
    spark, medium_dir
):
    scored_df = modelling.model_refresh_backtest(spark, medium_dir)
    refresh_date_sql = """CASE WHEN full_date > '2023-05-31' THEN DATE '2023-05-31' WHEN full_date > '2023-05-25'
        THEN DATE '2023-05-25' ELSE DATE '2023-05-15' END AS refresh_date"""
    expected_sql = f"""
        SELECT *, (SELECT count(*) FROM feature_base WHERE full_date <= refresh_date AND {LABEL_COLUMN} IN (0, 1)) AS n_train
        FROM ({HOLDOUT_ROWS_SQL.format(f"{LABEL_COLUMN}, {refresh_date_sql}")})"""
    assert_same_rows(scored_df.drop("pred_pd"), run_sql(expected_sql, medium_dir))
    assert compute_holdout_auc(scored_df) >= 0.63


def test_top_features_by_importance_have_higher_information_value(spark, medium_dir):
    ranking_pdf = (
        modelling.select_top_features(spark, medium_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    cardinality_sql = f"""WITH {unpivot_snapshot(f"{TRAINING_FILTER} AND {LABEL_COLUMN} IN (0, 1)")}
        SELECT feature, count(DISTINCT coalesce(value, -99999)) AS n
        FROM cells WHERE feature IN {NUMERICAL_FEATURES} GROUP BY ALL"""
    cardinality = (
        run_sql(cardinality_sql, medium_dir).to_pandas().set_index("feature").n
    )
    iv = (
        run_sql(modelling_sql.INFORMATION_VALUES, medium_dir)
        .to_pandas()
        .set_index("feature")
        .iv[ranking_pdf.feature]
    )

    assert sorted(ranking_pdf.feature) == sorted(cardinality.index)
    assert ranking_pdf.equals(
        ranking_pdf.sort_values(["importance", "feature"], ascending=[False, True])
    )
    assert list(ranking_pdf.is_selected) == [
        rank <= 100 for rank in range(1, len(ranking_pdf) + 1)
    ]
    assert (
        ranking_pdf.importance.sum() == pytest.approx(1)
        and ranking_pdf.importance.min() >= 0
    )
    assert set(ranking_pdf.set_index("feature").importance[cardinality == 1]) == {0}
    assert iv[:10].mean() > iv[10:].mean()


def test_mixed_model_learns_categorical_features_and_handles_unseen_categories(
    spark, tmp_path
):
    train_df = spark.range(600).selectExpr(
        "hash(id) AS noise", "char(97 + id % 6) AS kind", "int(id % 2) AS label"
    )
    MixedModel.train(
        train_df, Manifest.numerical(["noise"]), ["kind"], "label", FAST_BOOSTING_PARAMS
    ).save(spark, str(tmp_path))
    test_df = spark.sql(
        "SELECT 0 AS noise, explode(array('a', 'b', 'unseen', NULL)) AS kind"
    )
    scored_df = MixedModel.load(spark, str(tmp_path)).score(test_df)
    scores = dict(collect_sorted(scored_df, "kind", "pred_pd"))
    assert scored_df.columns == ["noise", "kind", "pred_pd"]
    assert (
        scores["a"] < 0.2
        and scores["b"] > 0.8
        and 0 < scores["unseen"] == scores[None] < 1
    )


def test_model_with_higher_validation_gini_scores_post_validation_rows(
    spark, medium_dir
):
    result = modelling.promote_model_job(spark, medium_dir).toArrow()
    champion_scores_sql = f"""SELECT loan_id, full_date, {PERIOD_SQL}, pred_pd AS champion_pd
        FROM ({scoring_sql.TREE_SCORES}) WHERE full_date > '2023-05-25'"""
    expected = run_sql(champion_scores_sql, medium_dir)
    assert_same_rows(result.select(expected.column_names), expected)

    result_pdf = result.to_pandas()
    validation_pdf = result_pdf[
        (result_pdf.sample_period == "validation")
        & result_pdf[LABEL_COLUMN].isin([0, 1])
    ]
    gini_by_role = {
        role: 2
        * rank_sum_auc(validation_pdf[f"{role}_pd"], validation_pdf[LABEL_COLUMN])
        - 1
        for role in ("champion", "challenger")
    }
    assert all(
        result_pdf[f"{role}_gini"].to_numpy() == pytest.approx(gini)
        for role, gini in gini_by_role.items()
    )
    [live_role] = set(result_pdf.live_model)
    assert (
        live_role == max(gini_by_role, key=gini_by_role.get)
        and gini_by_role["challenger"] > 0.2
    )
    assert (
        result_pdf.pred_pd
        == result_pdf[f"{live_role}_pd"].where(
            result_pdf.sample_period == "after", result_pdf.champion_pd
        )
    ).all()
