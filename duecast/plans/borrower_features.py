"""Queries that derive borrower features from bank messages and ledger entries, and assemble the snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from duecast.features import ledger, messages, recoveries
from duecast.features.latest_known import with_bureau_score, with_latest_activity
from duecast.features.panel import get_latest_loan_days
from duecast.features.summaries import BorrowerSummaries
from duecast.features.timeline import Family, select_borrower_days
from duecast.jobs.features import reconcile_snapshot, write_snapshot
from duecast.settings import LOAN_DAY_KEYS
from duecast.sources.lake import Lake
from duecast.sources.metadata import distinct_days
from duecast.sources.scratch import checkpoint_df
from duecast.sources.warehouse import Warehouse

# The first incremental refresh ingests data loaded before this cutoff; the second ingests the rest.
FIRST_REFRESH_UNTIL = datetime(2023, 6, 3)

SETTLEMENT_TRENDS = """
    full_settled_trxns_overall_avg_daily partial_settled_trxns_overall_avg_daily unsettled_trxns_overall_avg_daily
    unsettled_trxns_overall_avg_monthly credit_recovered_overall_avg_daily amt_recovered_31to60_overall_avg_daily
    amt_recovered_31to60_overall_avg_monthly full_settled_trxns_3mnth_avg_daily partial_settled_trxns_3mnth_avg_daily
    unsettled_trxns_3_by_6 unsettled_trxns_3_by_12 credit_recovery_ratio_3_mnth_avg_daily credit_recovery_ratio_3_by_6
    credit_recovery_ratio_overall_mnth_avg_monthly
""".split()


def _build_message_features(
    spark: SparkSession, data_dir: str, feature_family: Family
) -> DataFrame:
    lake = Lake(spark, data_dir)
    return messages.build_message_features(
        select_borrower_days(lake["feature_base"]),
        lake["bank_messages"],
        feature_family,
    )


def _build_ledger_features(
    spark: SparkSession, data_dir: str, feature_family: Family
) -> DataFrame:
    lake = Lake(spark, data_dir)
    return ledger.build_ledger_features(
        select_borrower_days(lake["feature_base"]),
        lake["ledger_entries"],
        feature_family,
    )


def feat_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each borrower's bank and card messages as of each day the borrower appears in the snapshot."""
    return _build_message_features(spark, data_dir, messages.ACCOUNT_SUMMARY_FEATURES)


def feat_channel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each borrower's transaction counts and amounts by direction and five channels."""
    return _build_message_features(spark, data_dir, messages.CHANNEL_TOTAL_FEATURES)


def feat_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bounces and flag balance breaches, defaults and overdues over the four horizons."""
    return _build_message_features(spark, data_dir, messages.ADVERSE_HORIZON_FEATURES)


def feat_composite_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine adverse events into final, any-negative-message and any-bounce flags."""
    return _build_message_features(spark, data_dir, messages.COMPOSITE_FLAG_FEATURES)


def feat_recovery_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recovery rate and ageing of the credit each merchant has extended."""
    return _build_ledger_features(spark, data_dir, recoveries.AGEING_FEATURES)


def feat_period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily averages of each merchant's ledger counts and amounts, over recent months and overall."""
    return _build_ledger_features(spark, data_dir, ledger.AVERAGE_FEATURES)


def feat_trend_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's recoveries over the last three months with the last six and twelve months."""
    return _build_ledger_features(spark, data_dir, recoveries.TREND_FEATURES)


def feat_settlement_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each merchant's settled credits and recovery ratio, and compare recent months with longer periods."""
    trends_df = _build_ledger_features(
        spark, data_dir, ledger.ALL_LEDGER_FEATURES.only(SETTLEMENT_TRENDS)
    )
    return trends_df.select("user_id", "as_of", *SETTLEMENT_TRENDS)


def feat_ledger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each merchant's ledger activity to date: totals, active days, customers, age and recency."""
    return _build_ledger_features(
        spark,
        data_dir,
        ledger.ACTIVITY_FEATURES + ledger.CUSTOMER_FEATURES + ledger.RECENCY_FEATURES,
    )


def refresh_borrower_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all message and ledger features from stored aggregates, refreshed incrementally in two runs."""
    lake = Lake(spark, data_dir)
    summaries = BorrowerSummaries(Warehouse.scratch(spark))
    borrower_days_df = select_borrower_days(lake["feature_base"])
    summaries.refresh(lake, loaded_before=FIRST_REFRESH_UNTIL)
    summaries.fold(
        min([FIRST_REFRESH_UNTIL.date(), *distinct_days(borrower_days_df, "as_of")])
    )
    summaries.refresh(lake)
    return summaries.features(borrower_days_df)


def assemble_features_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each overdue loan-day to the latest known bureau score, bank balance and ledger transaction."""
    lake = Lake(spark, data_dir)
    overdue_df = (
        get_latest_loan_days(lake["loan_days"]).filter("dpd > 0").select(*LOAN_DAY_KEYS)
    )
    loan_days_df = overdue_df.join(
        lake["loans"].select("loan_id", "user_id"), "loan_id", "left"
    )
    scored_df = checkpoint_df(with_bureau_score(loan_days_df, lake["model_scores"]))
    return with_latest_activity(
        scored_df, lake["bank_messages"], lake["ledger_entries"]
    )


def build_feature_base_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all 278 snapshot columns for every overdue loan-day from the raw tables."""
    return write_snapshot(Lake(spark, data_dir), Warehouse.scratch(spark)).read()


def reconcile_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the snapshot built from the raw tables with the upstream one, row by row and column by column."""
    return reconcile_snapshot(Lake(spark, data_dir), Warehouse.scratch(spark)).read()
