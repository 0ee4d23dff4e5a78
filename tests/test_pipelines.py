"""Tests for Spark ML pipeline models: categorical splits, persistence and externally trained pipelines."""

import re

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from duecast.models.pipelines import SparkPipeline
from duecast.models.training import Boosting
from duecast.plans import modelling
from duecast.plans.scoring import score_pipeline_model_job
from duecast.settings import (
    CATEGORY_COLUMNS,
    FLAG_COLUMN,
    LABEL_COLUMN,
    LOAN_DAY_KEYS,
    SCORE,
)
from duecast.sources.manifests import Manifest
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import rank_sum_auc, collect_sorted

STUMP_PARAMS = Boosting(trees=1, depth=1, min_leaf_rows=1)


@pytest.fixture
def towns(spark):
    """Return towns whose labels alternate alphabetically, so no threshold on an index or frequency separates them."""
    return spark.range(600).selectExpr(
        "chr(97 + id % 12) AS town", "string(id % 7) AS size", "int(id % 2) AS label"
    )


def test_rare_levels_share_an_index_but_are_not_counted_as_unseen(spark, towns):
    df = towns.union(spark.range(50).selectExpr("concat('rare', id)", "'1'", "1"))
    model = SparkPipeline.train(
        df, Manifest(), ["town"], "label", STUMP_PARAMS, max_levels=12
    )
    assert model.classifier.getMaxBins() == 32
    assert set(
        collect_sorted(
            model.with_unseen(model.score(df)).selectExpr(
                "n_unseen", "pred_pd > 0.5", "label"
            )
        )
    ) == {
        (0, False, 0),
        (0, True, 1),
    }


@pytest.fixture
def mostly_cured(spark):
    """Return loans that cure if under 7 days past due. Label 1 is the majority, so StringIndexer maps it to index 0."""
    return spark.range(200, numPartitions=1).selectExpr(
        "double(id % 10) AS dpd", "string(int(id % 10 < 7)) AS cured"
    )


def test_rejects_target_leakage_empty_training_data_and_pipelines_without_probabilities(
    towns,
):
    with pytest.raises(ValueError, match="cannot be model inputs"):
        SparkPipeline.train(towns, Manifest(), ["roll_flag"], "label")
    with pytest.raises(ValueError, match="no training rows"):
        SparkPipeline.train(towns.where("false"), Manifest(), ["town"], "label")
    with pytest.raises(ValueError, match="no stage"):
        SparkPipeline(Manifest(), PipelineModel([VectorAssembler()]))


def assert_ranks_and_flags(results_df, min_auc):
    pdf = results_df.toPandas()
    labelled_pdf = pdf[pdf[LABEL_COLUMN].isin([0, 1])]
    assert (
        pdf[SCORE].between(0, 1).all()
        and rank_sum_auc(labelled_pdf[SCORE], labelled_pdf[LABEL_COLUMN]) >= min_auc
    )
    coverages = {k * 0.001: (pdf[SCORE] >= k * 0.001).mean() for k in range(1000)}
    threshold = min(
        (coverage, cutoff) for cutoff, coverage in coverages.items() if coverage >= 0.35
    )[1]
    assert (pdf[FLAG_COLUMN] == (pdf[SCORE] > threshold)).all()


def test_categorical_model_generalizes_out_of_time_and_counts_unseen_levels(
    spark, medium_dir
):
    results_df = modelling.categorical_model_job(spark, medium_dir)
    assert_ranks_and_flags(results_df, 0.63)
    training_rows_sql = "feature_base WHERE full_date BETWEEN '2023-04-01' AND '2023-05-15' AND auto_cure_flag IN (0, 1)"
    level_exprs = [
        f"coalesce(nullif({name}, '--'), 'missing')" for name in CATEGORY_COLUMNS
    ]
    unseen_count_expr = " + ".join(
        f"({level} NOT IN (SELECT {level} FROM {training_rows_sql}))::INT"
        for level in level_exprs
    )
    expected_sql = f"SELECT loan_id, full_date, {unseen_count_expr} AS n_unseen FROM feature_base WHERE full_date > '2023-05-15'"
    assert_same_rows(
        results_df.select(*LOAN_DAY_KEYS, "n_unseen"), run_sql(expected_sql, medium_dir)
    )


def test_random_forest_saved_by_spark_ml_generalizes_out_of_time(spark, medium_dir):
    assert_ranks_and_flags(score_pipeline_model_job(spark, medium_dir), 0.63)


def test_comparison_reports_both_categorical_encodings(spark, medium_dir):
    rows_by_period = {
        row.sample_period: row
        for row in modelling.compare_category_models(spark, medium_dir).collect()
    }
    overall = rows_by_period.pop("all")
    assert rows_by_period.keys() == {"oot", "validation", "after"}
    assert overall.n_cured == sum(row.n_cured for row in rows_by_period.values())
    assert (
        min(overall.sets_gini, overall.lifts_gini) > 0.26
        and 0 < overall.gap_std_error < overall.sets_std_error
    )
