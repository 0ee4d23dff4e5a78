"""Queries that evaluate how well scores discriminate between cured and uncured loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.dates import month_start, week_start
from duecast.jobs.training import evaluate_holdout
from duecast.models.trees import TreeModel
from duecast.operators.comparison import compare_ginis
from duecast.operators.experiments import COMPARED_MODELS
from duecast.operators.joins import with_segments
from duecast.operators.metrics import (
    cube_counts,
    gains,
    roc_points,
    score_counts,
    discrimination_metrics,
)
from duecast.operators.modules import pivot_model_scores
from duecast.operators.versions import get_current_labels, get_current_scores
from duecast.settings import CURE_MODEL, LABEL_COLUMN, LOAN_DAY_KEYS
from duecast.sources.lake import Lake


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of the published scores, with one point per distinct score."""
    return roc_points(
        score_counts(Lake(spark, data_dir)["score_history"], "score", LABEL_COLUMN)
    )


def gini_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and Gini overall, by loan type, by risk bucket, and by both."""
    lake = Lake(spark, data_dir)
    segment_cols = ["loan_type", "risk_bucket"]
    scores_df = with_segments(
        lake["score_history"], lake["loans"], *segment_cols, repeats=True
    )
    return discrimination_metrics(
        cube_counts(scores_df, "score", LABEL_COLUMN, segment_cols),
        ["left_out", *segment_cols],
    ).selectExpr(
        "array('both', 'loan_type', 'risk_bucket', 'none')[left_out] AS grouped_by",
        *segment_cols,
        "n_rows",
        "n_positives AS n_cured",
        "auc",
        "gini",
    )


def paired_gini_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' Gini on the same loan-days, with a 95% CI for the difference, by week and overall."""
    lake = Lake(spark, data_dir)
    score_cols = {name: name.lower() for name in COMPARED_MODELS}
    labelled_df = pivot_model_scores(lake["model_scores"], score_cols).join(
        get_current_labels(lake["score_history"]), list(LOAN_DAY_KEYS)
    )
    cohort_col = F.explode(
        F.array(week_start("full_date").cast("string"), F.lit("all"))
    )
    return compare_ginis(
        labelled_df.withColumn("cohort", cohort_col),
        *score_cols.values(),
        LABEL_COLUMN,
        ["cohort"],
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual cure rates by month and score decile, with the cumulative share of cures captured."""
    scores_df = get_current_scores(Lake(spark, data_dir)["score_history"]).withColumn(
        "month_start", month_start("full_date")
    )
    return gains(
        score_counts(scores_df, "score", LABEL_COLUMN, ["month_start"]), ["month_start"]
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the saved cure model's threshold on the training period, and evaluate it on the holdout periods."""
    lake = Lake(spark, data_dir)
    return evaluate_holdout(lake["feature_base"], TreeModel.from_lake(lake, CURE_MODEL))
