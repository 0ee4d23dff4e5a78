"""Portfolio-level delinquency metrics: overdue episodes, roll rates and vintage curves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.features.loan_context import aggregate_daily_calls
from duecast.features.loan_history import (
    EPISODE_FEATURES,
    OUTCOME_FEATURES,
    with_history_features,
)
from duecast.features.panel import get_latest_loan_days
from duecast.functions.dates import week_start, year_month
from duecast.functions.numbers import sum_money, ratio
from duecast.settings import LOAN_DAY_KEYS

SERIOUS_DPD = 10


def _get_overdue_days(panel_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    overdue_df = with_history_features(
        panel_df, OUTCOME_FEATURES + EPISODE_FEATURES
    ).filter("asondate_dpd > 0")
    return overdue_df.join(
        aggregate_daily_calls(calls_df), list(LOAN_DAY_KEYS), "left"
    ).fillna({"n_calls": 0})


def build_delinquency_episodes(panel_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive overdue days, with its dates, maximum DPD, call count and outcome."""
    outcome_sql = """CASE WHEN count(next_day_dpd) < count(*) THEN 'open'
                      WHEN sum(n_calls) = 0 THEN 'auto_cured' ELSE 'cured_after_call' END"""
    return (
        _get_overdue_days(panel_df, calls_df)
        .groupBy("loan_id", "instance_number")
        .agg(
            F.min("full_date").alias("start_date"),
            F.max("full_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.max("asondate_dpd").alias("max_dpd"),
            F.sum("n_calls").alias("n_calls"),
            F.expr(outcome_sql).alias("outcome"),
        )
    )


def compute_roll_rates(panel_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Compute next-day cure and roll rates for overdue loans by week, DPD level and whether they were called."""
    return (
        _get_overdue_days(panel_df, calls_df)
        .filter("next_day_dpd IS NOT NULL")
        .groupBy(
            week_start("full_date").alias("week_start"),
            F.least("asondate_dpd", F.lit(SERIOUS_DPD + 1)).alias("dpd_level"),
            F.expr("n_calls > 0 AS was_called"),
        )
        .agg(
            F.count("*").alias("n_cases"),
            F.sum("auto_cure_flag").alias("n_cured"),
            F.sum("roll_flag").alias("n_rolled"),
        )
        .withColumns(
            {
                "cure_rate": ratio("n_cured", "n_cases"),
                "roll_rate": ratio("n_rolled", "n_cases"),
            }
        )
    )


def compute_vintage_curves(loan_days_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Compute cumulative serious delinquency and collection efficiency (paid / due) by disbursal month and age in weeks."""
    joined_df = get_latest_loan_days(loan_days_df).join(
        loans_df.select("loan_id", "disbursed_on"), "loan_id"
    )
    loan_weeks_df = (
        joined_df.filter("full_date >= disbursed_on")
        .groupBy(
            "loan_id",
            "disbursed_on",
            F.expr("int(datediff(full_date, disbursed_on) DIV 7) AS age_week"),
        )
        .agg(
            F.max("dpd").alias("dpd"),
            F.sum("due_amount").alias("due"),
            F.sum("paid_amount").alias("paid"),
        )
    )
    first_serious_week = F.min(
        F.when(F.col("dpd") > SERIOUS_DPD, F.col("age_week"))
    ).over(Window.partitionBy("loan_id"))
    disbursal_month = year_month("disbursed_on").alias("disbursal_ym")
    cohort_weeks_df = (
        loan_weeks_df.withColumn(
            "turns_serious", F.col("age_week") == first_serious_week
        )
        .groupBy(disbursal_month, "age_week")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if("turns_serious").alias("n_new"),
            sum_money("due").alias("due"),
            sum_money("paid").alias("paid"),
        )
    )
    cumulative_window = Window.partitionBy("disbursal_ym").orderBy("age_week")
    n_ever_serious = F.sum("n_new").over(cumulative_window)
    return cohort_weeks_df.join(
        loans_df.groupBy(disbursal_month).agg(F.count("*").alias("n_loans")),
        "disbursal_ym",
    ).select(
        "disbursal_ym",
        "age_week",
        "n_loans",
        "n_active",
        n_ever_serious.alias("n_ever_10plus"),
        ratio(n_ever_serious, "n_loans").alias("ever_10plus_share"),
        ratio(
            F.sum("paid").over(cumulative_window), F.sum("due").over(cumulative_window)
        ).alias("efficiency"),
    )
