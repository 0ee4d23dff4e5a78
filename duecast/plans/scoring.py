"""Queries that score overdue loans and flag those most likely to auto-cure."""

from contextlib import suppress
from datetime import date, timedelta
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecast.functions.dates import in_window
from duecast.jobs import features, master, scoring
from duecast.jobs.backfill import backfill
from duecast.jobs.calibration import calibrate_combined
from duecast.models.calibration import CALIBRATED_COLUMN
from duecast.models.explanation import explain_predictions, compute_node_values
from duecast.models.external import save_classifier
from duecast.models.pipelines import PIPELINE_FOLDER
from duecast.models.releases import ReleaseRegistry
from duecast.models.scoring import SuppliedModel
from duecast.models.trees import TreeModel
from duecast.operators.cleaning import clean_by_role
from duecast.operators.experiments import COMPARED_MODELS, union_tagged
from duecast.operators.modules import get_module_scores
from duecast.operators.periods import get_training_rows
from duecast.settings import (
    CHALLENGER_MODEL,
    CURE_MODEL,
    FLAG_COLUMN,
    ID_COLUMNS,
    LABEL_COLUMN,
    LOAN_DAY_KEYS,
    MISSING_NUMBER,
    SAMPLE_PERIODS,
    SCORE,
)
from duecast.sources.catalog import Catalog
from duecast.sources.lake import Lake
from duecast.sources.manifests import CATEGORICAL, NUMERICAL, Manifest, save_manifest
from duecast.sources.metadata import distinct_days
from duecast.sources.publishing import publish
from duecast.sources.scratch import checkpoint_df, temporary_folder
from duecast.sources.warehouse import Warehouse

WINDOW_START = date(2023, 6, 2)
WINDOW_END = WINDOW_START + timedelta(days=1)

# Keeps the challenger's features in their original data types, because publishing widens them.
_CHALLENGER_RESULT_SCHEMA = f"""
    loan_id bigint, full_date date, asondate_dpd int, last_day_dpd int, max_ever_dpd int, instance_number bigint,
    edi_paid_on_time_last7days bigint, collections_efficiency_last15days double, went_into_dpd1_last30_days bigint,
    days_since_last_payment int, total_repayments_until_now bigint, num_nach_bounce_last30_days bigint,
    d_30_txns bigint, tenure_days int, {SCORE} double, {FLAG_COLUMN} bigint"""


def score_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one day with the cure model, flag the top 35%, and return the published result table's main columns."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    model_path = warehouse.folder("models", CURE_MODEL)
    TreeModel.from_lake(lake, CURE_MODEL).save(spark, model_path)
    run = scoring.score_window(
        lake, warehouse, model_path, WINDOW_START, WINDOW_END, CURE_MODEL
    )
    return run.rows().select(
        "credit_score", *ID_COLUMNS, SCORE, FLAG_COLUMN, LABEL_COLUMN
    )


def score_named_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one day, reading the snapshot from a catalog table and writing the results to another."""
    lake = Lake(spark, data_dir)
    catalog = Catalog.scratch(spark)
    snapshot_table = publish(lake["feature_base"], catalog, "snapshot", "Full")
    catalog_lake = Lake(
        spark, data_dir, named={"feature_base": snapshot_table.sql_name}
    )
    run = scoring.score_window(
        catalog_lake,
        catalog,
        TreeModel.from_lake(lake, CURE_MODEL),
        WINDOW_START,
        WINDOW_END,
        "Day",
    )
    return run.rows().select(
        "credit_score", *ID_COLUMNS, SCORE, FLAG_COLUMN, LABEL_COLUMN
    )


def example_scorecard() -> SuppliedModel:
    """Build an example user-supplied scorecard with two categorical features and upper-case manifest names."""

    def predict_proba(features_pdf: pd.DataFrame) -> np.ndarray:
        credit_score = features_pdf["CREDIT_SCORE"]
        dpd = features_pdf["ASONDATE_DPD"]
        margin = (
            np.where(credit_score == MISSING_NUMBER, 0, (credit_score - 700) / 128)
            - np.where(dpd == MISSING_NUMBER, 0, dpd / 4)
            + features_pdf["RISK_BUCKET"]
            .map({"A": 1, "B": 0.5, "missing": -0.5})
            .fillna(0)
            .to_numpy()
            + features_pdf["DISPOSITION"]
            .map({"PROMISE_TO_PAY": 0.75, "missing": 0.25})
            .fillna(0)
            .to_numpy()
        )
        with np.errstate(over="ignore"):
            cure_prob = 1 / (1 + np.exp(-margin))
        return np.column_stack([1 - cure_prob, cure_prob])

    roles = dict.fromkeys(["CREDIT_SCORE", "ASONDATE_DPD"], NUMERICAL)
    roles |= dict.fromkeys(["RISK_BUCKET", "DISPOSITION"], CATEGORICAL)
    return SuppliedModel(
        Manifest(tuple(roles), tuple(roles.items())),
        SimpleNamespace(predict_proba=predict_proba),
    )


def score_supplied_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one day with a user-supplied model, the `example_scorecard`."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return scoring.score_window(
        lake, warehouse, example_scorecard(), WINDOW_START, WINDOW_END, "own"
    ).rows()


def score_pipeline_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and publish the days after the training period with a Spark ML random forest pipeline loaded by path."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    numeric_cols = lake.manifest(CHALLENGER_MODEL).distinct_inputs
    model_path = warehouse.folder("forest")
    roles = dict.fromkeys(numeric_cols, NUMERICAL) | {"risk_bucket": CATEGORICAL}
    manifest = Manifest(tuple(roles), tuple(roles.items()))
    stages = [
        FeatureHasher(inputCols=["risk_bucket"], outputCol="bucket", numFeatures=64),
        VectorAssembler(inputCols=[*numeric_cols, "bucket"], outputCol="features"),
        RandomForestClassifier(labelCol=LABEL_COLUMN, minInstancesPerNode=10, seed=1),
    ]
    train_df = clean_by_role(
        get_training_rows(lake["feature_base"], LABEL_COLUMN).select(
            *manifest.inputs, LABEL_COLUMN
        ),
        manifest,
    )
    Pipeline(stages=stages).fit(checkpoint_df(train_df)).save(
        f"{model_path}/{PIPELINE_FOLDER}"
    )
    save_manifest(spark, manifest, model_path)
    return scoring.score_window(
        lake,
        warehouse,
        model_path,
        SAMPLE_PERIODS.train_end + timedelta(days=1),
        None,
        "forest",
    ).rows()


def score_live_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four scheduled scorings as the live model changes, and return the master with each score's run and model.

    The first run uses the lake's model. The second fails because the `example_scorecard` was deployed from a temporary
    folder that has since been deleted. The third catches up after a redeployment from a persistent folder, and the
    fourth follows a rollback.
    """
    lake = Lake(spark, data_dir).without("job_runs", "score_history")
    warehouse = Warehouse.scratch(spark)
    registry = ReleaseRegistry(warehouse, CURE_MODEL)
    scorecard = example_scorecard()
    run_scoring = partial(master.score_into_master, lake, warehouse, CURE_MODEL)

    def deploy_scorecard(model_path: str) -> None:
        save_classifier(spark, scorecard.classifier, scorecard.manifest, model_path)
        registry.go_live(model_path, "supplied")

    run_scoring(run_date=SAMPLE_PERIODS.train_end)
    with temporary_folder(spark, "handover") as temp_dir:
        deploy_scorecard(temp_dir)
    with suppress(FileNotFoundError):
        run_scoring(run_date=SAMPLE_PERIODS.oot_end)
    deploy_scorecard(warehouse.folder("scorecard"))
    run_scoring(run_date=SAMPLE_PERIODS.validation_end)
    registry.roll_back(to=CURE_MODEL)
    master_table = run_scoring(
        run_date=max(
            [
                SAMPLE_PERIODS.validation_end,
                *distinct_days(lake["feature_base"], "full_date"),
            ]
        )
    )
    return master_table.read().select(
        *LOAN_DAY_KEYS, "run_no", "model_name", SCORE, "threshold", FLAG_COLUMN
    )


def score_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scoring window's threshold, precision, recall and Gini without publishing results."""
    lake = Lake(spark, data_dir)
    window_df = lake["feature_base"].where(
        in_window("full_date", WINDOW_START, WINDOW_END)
    )
    scored_df = checkpoint_df(
        TreeModel.from_lake(lake, CURE_MODEL)
        .score(window_df)
        .select(SCORE, LABEL_COLUMN)
    )
    return scoring.evaluate_scores(scored_df).to_frame(spark)


def score_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all rows since the cure model's last successful run, and return the master table after the upsert."""
    master_table = master.score_into_master(
        Lake(spark, data_dir), Warehouse.scratch(spark), CURE_MODEL
    )
    return master_table.read().select(*LOAN_DAY_KEYS, SCORE, FLAG_COLUMN, "is_new")


def score_named_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incrementally into a master table in the catalog, overwriting only the scored days."""
    lake = Lake(spark, data_dir)
    catalog = Catalog.scratch(spark)
    master_table = master.score_into_master(
        lake, Warehouse.scratch(spark), CURE_MODEL, store=catalog
    )
    return spark.table(master_table.sql_name).select(
        *LOAN_DAY_KEYS, SCORE, FLAG_COLUMN, "is_new"
    )


def score_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores for the full history, with a separate threshold per day as in the daily job."""
    lake = Lake(spark, data_dir)
    model = TreeModel.from_lake(lake, CURE_MODEL)
    return backfill(
        lake["feature_base"], model, Warehouse.scratch(spark), CURE_MODEL
    ).read()


def score_both_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the champion and challenger models, each from its own start date, and union their results."""
    runs = scoring.score_models(
        Lake(spark, data_dir), Warehouse.scratch(spark), COMPARED_MODELS
    )
    return union_tagged(
        {
            model_name: run.rows().select(
                F.lit(start_date).alias("start_date"),
                *LOAN_DAY_KEYS,
                SCORE,
                FLAG_COLUMN,
            )
            for model_name, (start_date, run) in runs.items()
        }
    )


def refresh_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the challenger's features from raw tables, then score and flag the days since its last successful run."""
    run = features.refresh_and_score(
        Lake(spark, data_dir), Warehouse.scratch(spark), CHALLENGER_MODEL
    )
    return run.rows().to(StructType.fromDDL(_CHALLENGER_RESULT_SCHEMA))


def combined_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the three modules' outputs with the second-stage model, and return its master table."""
    return (
        master.score_combined(Lake(spark, data_dir), Warehouse.scratch(spark))
        .read()
        .drop(CALIBRATED_COLUMN)
    )


def calibrated_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the second-stage model, then write its calibrated cure probabilities to a catalog master table."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    calibrate_combined(lake, warehouse)
    return master.score_combined(lake, warehouse, store=Catalog.scratch(spark)).read()


def calibrate_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the second-stage model's scores, and add raw and calibrated Brier scores for the post-training days."""
    run = calibrate_combined(Lake(spark, data_dir), Warehouse.scratch(spark))
    brier_scores = {
        "raw_brier": run.raw_brier,
        "calibrated_brier": run.calibrated_brier,
    }
    return run.table.read().withColumns(
        {name: F.lit(value).cast("double") for name, value in brier_scores.items()}
    )


def replay_as_known_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each overdue loan-day with the challenger twice: on point-in-time data, and with late-arriving rows too."""
    return features.replay_scores(
        Lake(spark, data_dir), Warehouse.scratch(spark), CHALLENGER_MODEL
    ).read()


def join_module_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction, message and bureau scores per loan-day, showing which module scores are missing."""
    return get_module_scores(Lake(spark, data_dir)["model_scores"])


def score_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cure probability of every snapshot row with the stored gradient-boosted tree model."""
    lake = Lake(spark, data_dir)
    return (
        TreeModel.from_lake(lake, CURE_MODEL)
        .score(lake["feature_base"])
        .select(*LOAN_DAY_KEYS, SCORE)
    )


def explain_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each score into feature contributions, and report the feature with the most negative contribution."""
    lake = Lake(spark, data_dir)
    model = TreeModel.from_lake(lake, CURE_MODEL)
    snapshot_df = lake["feature_base"]
    explained_df = explain_predictions(
        model, snapshot_df, compute_node_values(model, snapshot_df)
    )
    return explained_df.select(
        *LOAN_DAY_KEYS, SCORE, "base_margin", "contributions", "main_reason"
    )


def score_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the snapshot with a user-supplied heuristic model based on loan amount and bank balance."""

    def predict_proba(features_pdf: pd.DataFrame) -> np.ndarray:
        balance = features_pdf["max_available_balance"]
        margin = (
            1
            - features_pdf["amount"] / 250_000
            + np.where(balance == MISSING_NUMBER, -0.5, balance / 10_000)
        )
        with np.errstate(over="ignore"):
            cure_prob = 1 / (1 + np.exp(-margin.to_numpy()))
        return np.column_stack([1 - cure_prob, cure_prob])

    manifest = Manifest.numerical(["amount", "max_available_balance"])
    model = SuppliedModel(manifest, SimpleNamespace(predict_proba=predict_proba))
    return model.score(Lake(spark, data_dir)["feature_base"]).select(
        *LOAN_DAY_KEYS, SCORE
    )
