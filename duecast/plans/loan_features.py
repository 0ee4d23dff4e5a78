"""Queries that derive loan-level features and reports from daily loan records, repayments and calls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from duecast.features import loan_history, portfolio
from duecast.features.loan_context import (
    with_calendar,
    with_contact_features,
    with_loan_attributes,
)
from duecast.features.loan_parts import LoanParts
from duecast.features.panel import daily_panel, build_date_spine
from duecast.features.repayments import build_repayment_features
from duecast.features.timeline import Family
from duecast.jobs.features import refresh_history
from duecast.settings import LOAN_DAY_KEYS
from duecast.sources.catalog import Catalog
from duecast.sources.lake import Lake
from duecast.sources.warehouse import Warehouse

# The incremental refresh builds its initial table from rows loaded before this time, then processes the rest.
INITIAL_BUILD_CUTOFF = datetime(2023, 6, 3)
REFRESHED_FEATURES = ("asondate_dpd", "max_ever_dpd", "edi_paid_on_time_last30days")


def _history(spark: SparkSession, data_dir: str, family: Family) -> DataFrame:
    return loan_history.with_history_features(feat_daily_panel(spark, data_dir), family)


def feat_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per loan and day from the daily loads, deduplicating, applying corrections and filling gaps."""
    return daily_panel(Lake(spark, data_dir)["loan_days"])


def feat_dpd_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous-day and next-day DPD and the cure and roll labels for each loan-day."""
    return _history(spark, data_dir, loan_history.OUTCOME_FEATURES)


def feat_episode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each loan's delinquency episodes and compute its running maximum DPD."""
    return _history(spark, data_dir, loan_history.EPISODE_FEATURES)


def feat_on_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instalments paid in full on their due date, over 7-day, 15-day, 30-day and lifetime windows."""
    return _history(spark, data_dir, loan_history.ON_TIME_FEATURES)


def feat_collection_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of amount paid to amount due per lookback window, uncapped and capped at each day's due."""
    return _history(spark, data_dir, loan_history.EFFICIENCY_FEATURES)


def feat_dpd_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a loan's entries into seven DPD levels per lookback window, including and excluding the current day."""
    return _history(spark, data_dir, loan_history.DPD_ENTRY_FEATURES)


def feat_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since a loan's last payment and since it was last at each DPD level, excluding the current day."""
    return _history(spark, data_dir, loan_history.RECENCY_FEATURES)


def feat_consecutive_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and flag a loan's consecutive-day transitions between nine pairs of DPD levels."""
    return _history(spark, data_dir, loan_history.DPD_TRANSITION_FEATURES)


def feat_repayments_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of each loan's successful repayments per channel."""
    lake = Lake(spark, data_dir)
    return build_repayment_features(
        build_date_spine(lake["loan_days"]), lake["repayments"]
    )


def feat_loan_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar buckets, loan terms and the fraction of tenure completed to every loaded loan-day."""
    lake = Lake(spark, data_dir)
    return with_loan_attributes(
        with_calendar(lake["loan_days"].select(*LOAN_DAY_KEYS).distinct()),
        lake["loans"],
    )


def feat_contact_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a was-called flag and the latest call disposition to each overdue loan-day."""
    overdue_days = (
        feat_daily_panel(spark, data_dir).filter("dpd > 0").select(*LOAN_DAY_KEYS)
    )
    return with_contact_features(
        overdue_days, Lake(spark, data_dir)["collection_calls"]
    )


def refresh_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table from the initial loads, refresh it incrementally, and report which rows changed."""
    loan_days = Lake(spark, data_dir)["loan_days"]
    warehouse = Warehouse.scratch(spark)
    family = loan_history.ALL_HISTORY_FEATURES.only(REFRESHED_FEATURES)
    refresh_history(loan_days, warehouse, family, loaded_before=INITIAL_BUILD_CUTOFF)
    return refresh_history(loan_days, warehouse, family)


def assemble_loan_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history, repayments, calls and bureau scores as co-bucketed tables and join them as of each overdue day."""
    feature_tables = LoanParts(Catalog.scratch(spark))
    feature_tables.store(Lake(spark, data_dir))
    return feature_tables.assemble()


def overdue_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delinquency episode with its duration, maximum DPD, call count and whether it cured without a call."""
    return portfolio.build_delinquency_episodes(
        feat_daily_panel(spark, data_dir), Lake(spark, data_dir)["collection_calls"]
    )


def dpd_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cure and roll rates by DPD level, for called and uncalled loans."""
    return portfolio.compute_roll_rates(
        feat_daily_panel(spark, data_dir), Lake(spark, data_dir)["collection_calls"]
    )


def vintage_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vintage curves by disbursal month and loan age: loans ever above DPD 10 and cumulative collection efficiency."""
    lake = Lake(spark, data_dir)
    return portfolio.compute_vintage_curves(lake["loan_days"], lake["loans"])
