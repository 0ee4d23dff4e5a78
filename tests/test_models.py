"""Tests for scoring with stored and user-supplied models, and for the numerical correctness of fitted models."""

import math
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from duecast.models import trees
from duecast.models.combiner import fit_combiner
from duecast.models.components import Components, fit_pca
from duecast.models.explanation import explain_predictions, compute_node_values
from duecast.models.scoring import SuppliedModel
from duecast.models.training import Boosting, train_boosted_trees
from duecast.models.trees import Node, TreeModel
from duecast.plans import modelling
from duecast.plans.common_sql import (
    CURRENT_SCORES,
    MODULE_SCORES,
    flag_by_threshold,
    select_model_inputs,
    unpivot_snapshot,
)
from duecast.sources.manifests import Manifest
from duecast.sources.metadata import create_small_df
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import Stopped, get_physical_plan, collect_sorted, settings, stop


def make_leaf(node_id, value, is_root=False):
    return Node(node_id, 0, is_root, True, "", 0.0, node_id, node_id, node_id, value)


SPLIT_NODE = Node(0, 0, True, False, "x", 5.0, 1, 2, 3, 0.0)
STUMP_NODES = (
    SPLIT_NODE,
    make_leaf(1, -1.0),
    make_leaf(2, 1.0),
    make_leaf(3, 0.25),
    make_leaf(4, 2.0, is_root=True),
)


def predict_margins(model, df):
    return [
        round(math.log(row.pred_pd / (1 - row.pred_pd)), 9)
        for row in model.score(df).collect()
    ]


def test_splits_use_strict_less_than_and_only_untyped_inputs_stay_missing(spark):
    df = create_small_df(spark, [("4.9",), ("5",), ("--",), (None,)], "x string")
    assert predict_margins(TreeModel(Manifest(("x",)), STUMP_NODES), df) == [
        1,
        3,
        2.25,
        2.25,
    ]
    assert predict_margins(TreeModel(Manifest.numerical(["x"]), STUMP_NODES), df) == [
        1,
        3,
        1,
        1,
    ]


def test_scoring_prunes_columns_not_used_in_splits(lake):
    manifest = Manifest(("amount", "tenure_days"))
    snapshot_df = lake["feature_base"]
    amount_model = TreeModel(
        manifest, (SPLIT_NODE._replace(feature="amount"), *STUMP_NODES[1:])
    )
    assert "ReadSchema: struct<amount:decimal(12,2)>" in get_physical_plan(
        amount_model.score(snapshot_df).select("pred_pd")
    )
    assert set(
        predict_margins(
            TreeModel(manifest, STUMP_NODES[-1:]), snapshot_df.select(*manifest.inputs)
        )
    ) == {2}


@pytest.mark.parametrize(
    ("inputs", "nodes", "complaint"),
    [
        (("y",), STUMP_NODES, "not on its input list"),
        (("x",), (), "no trees"),
        (("x",), STUMP_NODES[:2], "doesn't end in a leaf"),
        (
            ("x",),
            (STUMP_NODES[0]._replace(no_id=0), *STUMP_NODES[1:]),
            "doesn't end in a leaf",
        ),
        (("x", "absent"), STUMP_NODES, "absent"),
    ],
)
def test_invalid_models_are_rejected_before_reading_data(
    spark, inputs, nodes, complaint
):
    with pytest.raises(ValueError, match=complaint):
        TreeModel(Manifest(inputs), nodes).score(spark.sql("SELECT 1 AS x, 2 AS y"))


def test_saved_model_round_trips_and_scores_without_shuffle(lake, tmp_path):
    model = TreeModel.from_lake(lake, "ANL")
    model.save(lake.spark, str(tmp_path))
    assert TreeModel.load(lake.spark, str(tmp_path)) == model
    plan = get_physical_plan(model.score(lake["feature_base"]))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_interrupted_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    previous_model = TreeModel(Manifest(("x",)), STUMP_NODES)
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no stored model"):
        TreeModel.load(spark, model_dir)
    previous_model.save(spark, model_dir)
    monkeypatch.setattr(trees, "save_manifest", stop)
    with pytest.raises(Stopped):
        TreeModel(Manifest(("y",)), STUMP_NODES[-1:]).save(spark, model_dir)
    assert TreeModel.load(spark, model_dir) == previous_model


def test_contributions_equal_differences_between_node_means(spark):
    model = TreeModel(Manifest(("unused", "x")), STUMP_NODES)
    df = create_small_df(
        spark, [(0, 1.0), (0, 9.0), (0, 9.0), (0, 9.0)], "unused int, x double"
    )
    explained_df = explain_predictions(
        model, df, compute_node_values(model, df)
    ).distinct()
    expected = [(1, 2.5, [0, -1.5], "x"), (9, 2.5, [0, 0.5], None)]
    assert (
        collect_sorted(explained_df, "x", "base_margin", "contributions", "main_reason")
        == expected
    )


def test_user_supplied_model_receives_inputs_in_manifest_order_across_batches(spark):
    def predict_proba(inputs):
        assert list(inputs.columns) == ["b", "a"]
        return [[0, value] for value in inputs.iloc[:, 0] - inputs.iloc[:, 1]]

    model = SuppliedModel(
        Manifest.numerical(["b", "a"]), SimpleNamespace(predict_proba=predict_proba)
    )
    df = spark.range(50, numPartitions=2).selectExpr("id AS a", "string(3 * id) AS b")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert [row.pred_pd for row in model.score(df).collect()] == list(
            range(0, 100, 2)
        )


def test_user_supplied_model_receives_categoricals_as_cleaned_strings(spark):
    probabilities = {"A": 0.9, "missing": 0.4}
    classifier = SimpleNamespace(
        predict_proba=lambda inputs: [
            [0, probabilities[level]] for level in inputs.bucket
        ]
    )
    model = SuppliedModel(
        Manifest(("bucket",), (("BUCKET", "Categorical"),)), classifier
    )
    df = spark.sql("SELECT explode(array('A', '--', NULL)) AS bucket")
    assert model.score(df).collect() == [("A", 0.9), ("--", 0.4), (None, 0.4)]


def test_converted_trees_match_mllib_predictions(spark, monkeypatch):
    fitted_models = []
    original_fit = GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda estimator, df: fitted_models.append(original_fit(estimator, df))
        or fitted_models[0],
    )
    train_df = spark.range(600).selectExpr(
        "nullif(id % 11, 0) AS a",
        "nullif(id % 7, 3) AS b",
        "int(id % 11 IN (0, 8, 9) OR id % 7 = 5) AS label",
    )
    manifest = Manifest(("a", "b"), (("b", "Numerical"),))
    model = train_boosted_trees(
        train_df, manifest, "label", Boosting(trees=4, depth=3, min_leaf_rows=1)
    )
    # Include half-integer values, since MLlib places its split thresholds at these midpoints.
    test_df = spark.range(400).selectExpr(
        "nullif(id % 23, 1) / 2 AS a", "nullif(id % 17, 1) / 2 AS b"
    )
    for a, b, score in model.score(test_df).collect():
        vector = Vectors.dense([-99999 if value is None else value for value in (a, b)])
        assert score == pytest.approx(
            fitted_models[0].predictProbability(vector)[1], rel=1e-12
        )


@pytest.mark.parametrize(
    "leak", ["loan_id", "auto_cure_flag", "roll_flag", "next_day_dpd"]
)
def test_training_rejects_ids_labels_and_future_data_as_inputs(lake, leak):
    with pytest.raises(ValueError, match=leak):
        train_boosted_trees(
            lake["feature_base"], Manifest(("amount", leak)), "auto_cure_flag"
        )


def test_training_requires_labelled_rows(lake):
    with pytest.raises(ValueError, match="no training rows"):
        train_boosted_trees(
            lake["feature_base"].where("roll_flag IS NULL"),
            Manifest(("amount",)),
            "roll_flag",
        )


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_input_matrix(data_dir) -> pd.DataFrame:
    sql = f"""WITH {unpivot_snapshot()}
        SELECT row_id, full_date, feature, value
        FROM cells JOIN snapshot USING (row_id) WHERE feature IN {select_model_inputs("DS")}"""
    unpivoted_pdf = run_sql(sql, data_dir).to_pandas()
    return unpivoted_pdf.pivot(
        index=["row_id", "full_date"], columns="feature", values="value"
    ).droplevel("row_id")


def reference_pca(fit_pdf: pd.DataFrame, transform_pdf: pd.DataFrame):
    fit_pdf = fit_pdf.loc[:, fit_pdf.nunique() > 1]
    means = fit_pdf.mean()
    scales = fit_pdf.fillna(means).std()
    _, singular_values, axes = np.linalg.svd(
        (fit_pdf.fillna(means) - means) / scales, full_matrices=False
    )
    eigenvalues = singular_values**2 / (len(fit_pdf) - 1)
    n_components = np.argmax(np.cumsum(eigenvalues) / len(means) >= 0.7) + 1
    coordinates = (
        (transform_pdf[means.index].fillna(means) - means) / scales
    ).to_numpy() @ axes[:n_components].T
    return (
        eigenvalues[:n_components],
        eigenvalues[:n_components] / len(means),
        coordinates,
    )


def test_pca_explained_variance_matches_svd(spark, data_dir):
    matrix = load_input_matrix(data_dir)
    eigenvalues, variance_ratios, _ = reference_pca(matrix, matrix)
    expected = np.column_stack(
        [
            np.arange(len(variance_ratios)) + 1,
            eigenvalues,
            variance_ratios,
            np.cumsum(variance_ratios),
        ]
    )
    np.testing.assert_allclose(
        sorted(modelling.pca_variance(spark, data_dir).collect()), expected, rtol=1e-9
    )


def test_pca_projections_match_svd_of_training_period(spark, data_dir):
    matrix = load_input_matrix(data_dir)
    *_, expected = reference_pca(
        matrix[(matrix.index >= "2023-04-01") & (matrix.index <= "2023-05-15")], matrix
    )
    expected = expected[np.argsort((expected**2).sum(axis=1))]
    actual = (
        modelling.pca_projection(spark, data_dir)
        .toArrow()
        .sort_by("squared_length")
        .to_pydict()
    )
    coordinates = np.array(actual["coordinates"])
    assert set(actual["n_components"]) == {expected.shape[1]}
    np.testing.assert_allclose(
        actual["squared_length"], (expected**2).sum(axis=1), rtol=1e-7
    )
    np.testing.assert_allclose(
        coordinates * np.sign((coordinates * expected).sum(axis=0)), expected, atol=1e-7
    )


def test_pca_is_scale_and_offset_invariant_and_drops_constant_features(spark, tmp_path):
    columns = [
        "id AS a",
        "1e12 + id * 1000 AS b",
        "id % 2 AS c",
        "0.1D AS flat",
        "NULL AS blank",
    ]
    df = spark.range(200).selectExpr(*columns)
    fit_pca(df, df.columns, variance=0.6).save(spark, str(tmp_path / "pca"))
    components = Components.load(spark, str(tmp_path / "pca"))
    assert components.features == ("a", "b", "c")
    assert components.eigenvalues == pytest.approx([2], abs=1e-3)


def test_combiner_weights_minimize_regularized_log_loss(spark, data_dir):
    sql = f"""SELECT 1.0::DOUBLE, txn_score, sms_score, bureau_score, auto_cure_flag
        FROM {MODULE_SCORES} JOIN {CURRENT_SCORES} USING (loan_id, full_date)
        WHERE auto_cure_flag IN (0, 1) AND COLUMNS('_score$') BETWEEN 0 AND 1"""
    examples = run_sql(sql, data_dir).to_pandas().to_numpy(dtype=float)
    inputs, labels = examples[:, :-1], examples[:, -1]
    fitted_terms = {
        term: rest
        for term, *rest in modelling.fit_module_combiner(spark, data_dir).collect()
    }
    weights, counts = np.transpose(
        [
            fitted_terms[term]
            for term in ("intercept", "txn_score", "sms_score", "bureau_score")
        ]
    )
    gradient = inputs.T @ (1 / (1 + np.exp(-inputs @ weights)) - labels) + weights * [
        0,
        1,
        1,
        1,
    ]
    assert set(counts) == {len(labels)} and np.abs(gradient).max() < 1e-9


def test_stored_combiner_scores_and_flags_loan_days_with_all_module_scores(
    spark, awkward_dir
):
    weights = {
        term: weight
        for term, weight, _ in modelling.fit_module_combiner(
            spark, awkward_dir
        ).collect()
    }
    margin = " + ".join(
        f"'{weight}'::DOUBLE * {term}" for term, weight in weights.items()
    )
    sql = f"""WITH blended AS (SELECT *, 1 AS intercept, 1 / (1 + exp(-({margin}))) AS pred_pd
                               FROM {MODULE_SCORES} WHERE n_scores = 3)
        SELECT loan_id, full_date, pred_pd, threshold, pred_pd_binary_tc_thresh
        FROM {flag_by_threshold("blended", part="full_date")}"""
    assert_same_rows(
        modelling.blend_module_scores(spark, awkward_dir), run_sql(sql, awkward_dir)
    )


def test_combiner_converges_on_separable_data_and_requires_both_classes(spark):
    train_df = spark.range(5000).selectExpr(
        "id / 5000 AS x", "int(id >= 4900) AS label"
    )
    combiner = fit_combiner(train_df, ["x"], "label")
    assert combiner.converged
    assert train_df.select(
        combiner.probability()
    ).toPandas().sum().item() == pytest.approx(100)
    assert fit_combiner(train_df.where("label = 1"), ["x"], "label") is None
    with pytest.raises(ValueError, match="didn't converge"):
        replace(combiner, converged=False).probability()
