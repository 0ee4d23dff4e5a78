"""Queries that monitor production models: performance against actual repayments, score drift and feature drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.dates import to_day, month_start, week_start
from duecast.functions.numbers import finite_or_null, nan_to_null
from duecast.jobs.monitoring import update_monitoring_report
from duecast.operators import drift
from duecast.operators.joins import with_segments
from duecast.operators.metrics import score_counts, discrimination_metrics
from duecast.operators.outcomes import with_repaid, with_repayments
from duecast.operators.periods import in_baseline
from duecast.operators.reshaping import melt_categories, melt_numbers, name_features
from duecast.operators.versions import get_current_model_scores, get_current_scores
from duecast.settings import CATEGORY_COLUMNS, CURE_MODEL, LOAN_DAY_KEYS
from duecast.sources.lake import Lake
from duecast.sources.scratch import checkpoint_df
from duecast.sources.warehouse import Warehouse

# These reports treat repayment data as complete through this date, inclusive.
OUTCOME_CUTOFF_DATE = date(2023, 6, 30)

_FEATURE_KEYS = ["feature_no"]


def _dated_snapshot(lake: Lake) -> DataFrame:
    return lake["feature_base"].filter("full_date IS NOT NULL")


def monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join repayments to the published scores, and report weekly Gini, KS, PSI, KL divergence and z-score."""
    lake = Lake(spark, data_dir)
    scores_df = get_current_scores(lake["score_history"])
    return update_monitoring_report(
        scores_df,
        lake["repayments"],
        Warehouse.scratch(spark),
        known_until=OUTCOME_CUTOFF_DATE,
    ).read()


def attach_repayment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every current score with a repayment flag and the amount repaid in the next three days."""
    lake = Lake(spark, data_dir)
    scores_df = get_current_scores(lake["score_history"]).select(
        *LOAN_DAY_KEYS, nan_to_null("score").alias("score")
    )
    return with_repayments(scores_df, lake["repayments"], OUTCOME_CUTOFF_DATE)


def monitor_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly Gini against subsequent repayments."""
    lake = Lake(spark, data_dir)
    group_cols = ["model_name", "week_start"]
    scores_df = with_repaid(
        get_current_model_scores(lake["model_scores"]),
        lake["repayments"],
        OUTCOME_CUTOFF_DATE,
    )
    counts_df = score_counts(
        scores_df.withColumn("week_start", week_start("full_date")),
        "score",
        "repaid",
        group_cols,
    )
    return discrimination_metrics(counts_df, group_cols).selectExpr(
        *group_cols, "n_rows", "n_positives AS n_repaid", "gini"
    )


def monitor_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KS statistic between payers and non-payers, and the score where it occurs, by month and risk bucket."""
    lake = Lake(spark, data_dir)
    group_cols = ["month_start", "risk_bucket"]
    scores_df = with_repaid(
        get_current_scores(lake["score_history"]),
        lake["repayments"],
        OUTCOME_CUTOFF_DATE,
    )
    scores_df = with_segments(scores_df, lake["loans"], "risk_bucket").withColumn(
        "month_start", month_start("full_date")
    )
    return discrimination_metrics(
        score_counts(scores_df, "score", "repaid", group_cols), group_cols
    ).select(*group_cols, "n_rows", "ks", "ks_score")


def monitor_score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly score PSI against its training baseline, with a per-bin breakdown."""
    scores_df = get_current_model_scores(Lake(spark, data_dir)["model_scores"])
    group_cols = ["model_name"]
    values_df = checkpoint_df(
        scores_df.select(
            *group_cols, "full_date", finite_or_null("score").alias("value")
        )
    )
    baseline_df = checkpoint_df(
        drift.fit_bins(values_df.filter(in_baseline()), group_cols)
    )
    histograms_df = drift.compute_histograms(
        values_df.withColumn("week_start", week_start("full_date")),
        baseline_df,
        "week_start",
        group_cols,
    )
    return (
        drift.compare_bins(histograms_df, baseline_df, "week_start", group_cols)
        .filter("baseline_values > 0")
        .selectExpr(
            *group_cols,
            "week_start",
            "bin",
            "bin_rows AS n_rows",
            "share AS week_share",
            "baseline_share",
            "psi"
        )
    )


def monitor_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly population stability index (PSI) of every cure model input."""
    lake = Lake(spark, data_dir)
    snapshot_df = _dated_snapshot(lake)
    features = lake.manifest(CURE_MODEL).distinct_inputs
    baseline_df = checkpoint_df(
        drift.fit_bins(
            melt_numbers(snapshot_df.filter(in_baseline()), features), _FEATURE_KEYS
        )
    )
    values_df = melt_numbers(
        snapshot_df, features, week_start("full_date").alias("week_start")
    )
    histograms_df = drift.compute_histograms(
        values_df, baseline_df, "week_start", _FEATURE_KEYS
    )
    return name_features(
        drift.compute_stability_metrics(
            histograms_df, baseline_df, "week_start", _FEATURE_KEYS
        ),
        features,
    ).drop("kl")


def monitor_category_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical feature's weekly KL divergence from the training baseline, and count unseen levels."""
    id_cols = [
        week_start("full_date").alias("week_start"),
        in_baseline().alias("is_baseline"),
    ]
    values_df = melt_categories(
        _dated_snapshot(Lake(spark, data_dir)), CATEGORY_COLUMNS, *id_cols
    )
    return name_features(
        drift.category_divergence(
            values_df, "week_start", "is_baseline", _FEATURE_KEYS
        ),
        CATEGORY_COLUMNS,
    )


def monitor_feature_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, its z-score and the missing rate for every cure model input."""
    lake = Lake(spark, data_dir)
    features = lake.manifest(CURE_MODEL).distinct_inputs
    values_df = melt_numbers(
        _dated_snapshot(lake), features, to_day("full_date").alias("score_date")
    )
    return name_features(
        drift.z_scores(
            values_df, "score_date", in_baseline("score_date"), _FEATURE_KEYS
        ),
        features,
    )
