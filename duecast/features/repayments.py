"""Loan repayment counts by payment channel."""

from pyspark.sql import DataFrame

from duecast.features.timeline import LOAN, Family
from duecast.functions.categories import normalize_channel
from duecast.functions.dates import to_day
from duecast.operators.outcomes import successful_repayments

# NACH is a bank auto-debit.
REPAYMENT_CHANNELS = ("NACH", "UPLOAD", "MANUAL", "AUTO", "OFFLINE_SETTLEMENT")

_DAILY_COUNTS = {
    channel.lower(): f"count_if(channel = '{channel}')"
    for channel in REPAYMENT_CHANNELS
} | {"total": "count(repayment_id)"}

REPAYMENT_CHANNEL_FEATURES = Family(
    daily={
        f"{name}_repayments": count_sql for name, count_sql in _DAILY_COUNTS.items()
    },
    features={
        f"{name}_repayments_until_now": LOAN.total(f"{name}_repayments")
        for name in _DAILY_COUNTS
    },
)


def build_repayment_features(
    loan_days_df: DataFrame,
    repayments_df: DataFrame,
    family: Family = REPAYMENT_CHANNEL_FEATURES,
) -> DataFrame:
    """Compute running counts of successful repayments for each distinct loan and day. Duplicates are counted once."""
    events_df = successful_repayments(repayments_df).select(
        "repayment_id",
        "loan_id",
        to_day("paid_at").alias("full_date"),
        normalize_channel("channel").alias("channel"),
    )
    return LOAN.features(loan_days_df, events_df, family, to_events=DataFrame.distinct)
