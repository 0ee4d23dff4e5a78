"""Queries that select and evaluate the score threshold separating likely auto-cures from loans to call."""

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.dates import week_start
from duecast.operators.joins import with_segments
from duecast.operators.periods import in_baseline
from duecast.operators.thresholds import (
    choose_thresholds,
    closest_candidates,
    coverage_at,
    flag_top_share,
    sweep_thresholds,
)
from duecast.operators.versions import get_current_scores
from duecast.settings import LABEL_COLUMN, LOAN_DAY_KEYS
from duecast.sources.lake import Lake
from duecast.sources.scratch import checkpoint_df


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage and precision of the published scores at each of 1,000 thresholds."""
    return sweep_thresholds(
        Lake(spark, data_dir)["score_history"], "score", LABEL_COLUMN
    )


def threshold_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 thresholds that meet the coverage target by the smallest margin, ranked best first."""
    return closest_candidates(threshold_sweep(spark, data_dir)).drop("n_cured")


def coverage_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly coverage at a fixed threshold selected on the training period."""
    scores_df = Lake(spark, data_dir)["score_history"].withColumn(
        "week_start", week_start("full_date")
    )
    baseline_threshold = (
        choose_thresholds(scores_df.filter(in_baseline()), "score").first().threshold
    )
    return coverage_at(
        scores_df, "score", LABEL_COLUMN, baseline_threshold, ["week_start"]
    )


def daily_threshold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a threshold per day and report the precision and recall of the resulting flags."""
    thresholds_df = choose_thresholds(
        Lake(spark, data_dir)["score_history"], "score", LABEL_COLUMN, by=["full_date"]
    )
    return thresholds_df.select(
        "full_date",
        "n_rows",
        "threshold",
        "coverage",
        "meets_target",
        "n_flagged",
        "cure_precision",
        "cure_recall",
    )


def flag_by_risk_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the current scores with a separate threshold for each risk bucket."""
    lake = Lake(spark, data_dir)
    scores_df = get_current_scores(lake["score_history"]).select(
        *LOAN_DAY_KEYS, "score"
    )
    segmented_df = checkpoint_df(with_segments(scores_df, lake["loans"], "risk_bucket"))
    return flag_top_share(segmented_df, "score", by=["risk_bucket"]).drop("score")


def coverage_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare calls saved against false positives (flagged loans that did not cure) at 5% to 95% coverage targets."""
    targets = [percent / 100 for percent in range(5, 100, 5)]
    return choose_thresholds(
        Lake(spark, data_dir)["score_history"], "score", LABEL_COLUMN, targets
    ).selectExpr(
        "int(rint(100 * target)) AS target_pct",
        "threshold",
        "n_flagged",
        "true_cures",
        "false_cures",
        "cure_precision",
        "cure_recall",
    )
