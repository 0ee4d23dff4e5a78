"""Label scores with their outcome: whether the loan made a repayment within the horizon."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.dates import to_day
from duecast.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from duecast.settings import LOAN_DAY_KEYS

HORIZON_DAYS = 3


def is_successful() -> Column:
    """Check whether a repayment succeeded, as opposed to failing or being reversed."""
    return F.col("pay_status") == "success"


def successful_repayments(repayments: DataFrame) -> DataFrame:
    """Filter to successful repayments with a loan ID. Redelivered records are not deduplicated."""
    return repayments.filter(is_successful() & F.col("loan_id").isNotNull())


def explode_to_score_dates(
    payments: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Explode each payment into one row for each of the `horizon` preceding days, adding `full_date` and `days_after`.

    This turns the range join with scores into an equi-join on loan and day.
    """
    exploded = payments.withColumn(
        "days_after", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return exploded.withColumn("full_date", F.date_sub(to_day("paid_at"), "days_after"))


def _repaid_label(has_repayment: Column, cutoff_date: date, horizon: int) -> Column:
    """Build the 0/1 label. It is null until the horizon has elapsed, even if paid, to avoid bias from early payers."""
    return F.when(
        F.col("full_date") <= cutoff_date - timedelta(days=horizon),
        has_repayment.cast("int"),
    )


def with_repaid(
    scores: DataFrame,
    repayments: DataFrame,
    cutoff_date: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Add `repaid`: 1 if the loan had a repayment in the `horizon` days after the score date, else 0.

    The label is null if the horizon extends past `cutoff_date`.
    """
    payments = successful_repayments(repayments).select("loan_id", "paid_at")
    labels = (
        explode_to_score_dates(payments, horizon)
        .select(*LOAN_DAY_KEYS)
        .distinct()
        .withColumn("repaid", F.lit(1))
    )
    joined = scores.join(labels, list(LOAN_DAY_KEYS), "left")
    return joined.withColumn(
        "repaid", _repaid_label(F.col("repaid").isNotNull(), cutoff_date, horizon)
    )


def with_repayments(
    scores: DataFrame,
    repayments: DataFrame,
    cutoff_date: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Add `repaid` as in `with_repaid`, plus the count, total amount and earliest timestamp of those repayments."""
    payments = (
        successful_repayments(repayments)
        .select("repayment_id", "loan_id", "paid_at", "amount")
        .distinct()
    )
    repayment_stats = (
        explode_to_score_dates(payments, horizon)
        .groupBy(*LOAN_DAY_KEYS)
        .agg(
            F.count("*").alias("n_repayments"),
            sum_money("amount").alias("repaid_amount"),
            F.min("paid_at").alias("first_paid_at"),
        )
    )
    return scores.join(repayment_stats, list(LOAN_DAY_KEYS), "left").withColumns(
        {
            "n_repayments": F.coalesce("n_repayments", F.lit(0)),
            "repaid_amount": F.coalesce(
                "repaid_amount", F.lit(0).cast(MONEY_TOTAL_TYPE)
            ),
            "repaid": _repaid_label(
                F.col("n_repayments").isNotNull(), cutoff_date, horizon
            ),
        }
    )
