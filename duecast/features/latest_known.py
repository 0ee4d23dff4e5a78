"""As-of lookups of the latest known loan and borrower values for each day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.dates import to_day
from duecast.functions.numbers import finite_or_null
from duecast.operators.joins import crowded_keys, join_as_of, join_salted
from duecast.operators.versions import get_latest_records
from duecast.settings import LOAN_DAY_KEYS

_USER_DAY_KEY = ["user_id", "full_date"]


def get_daily_bureau_scores(model_scores: DataFrame) -> DataFrame:
    """Return the latest finite credit bureau score per loan and day, with that day as `bureau_date`."""
    valid_df = model_scores.filter(
        (F.col("model_name") == "BUREAU") & finite_or_null("score").isNotNull()
    )
    latest_df = get_latest_records(valid_df, LOAN_DAY_KEYS, "scored_at")
    return latest_df.selectExpr(
        *LOAN_DAY_KEYS, "full_date AS bureau_date", "score AS bureau_score"
    )


def with_bureau_score(loan_days: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Add the date and value of the loan's latest finite credit bureau score."""
    return join_as_of(
        loan_days, [get_daily_bureau_scores(model_scores)], *LOAN_DAY_KEYS
    )


def with_latest_activity(
    loan_days: DataFrame, messages: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add the timestamp and amount of the borrower's latest bank balance and latest ledger transaction.

    The lookup runs once per borrower and day, regardless of how many loans the borrower has. `loan_days` is scanned
    three times and should be materialized first.
    """
    balances = messages.filter("sent_at IS NOT NULL AND available_balance IS NOT NULL")
    balances = get_latest_records(
        balances.withColumn("full_date", to_day("sent_at")),
        _USER_DAY_KEY,
        "sent_at",
        "message_id",
    )
    entries = ledger.filter("entry_kind IN ('credit', 'debit')")
    entries = get_latest_records(
        entries.withColumn("full_date", to_day("entry_at")),
        _USER_DAY_KEY,
        "entry_at",
        "entry_id",
    )

    history_dfs = [
        balances.selectExpr(
            *_USER_DAY_KEY, "sent_at AS balance_at", "available_balance"
        ),
        entries.selectExpr(
            *_USER_DAY_KEY, "entry_at AS last_txn_at", "amount AS last_txn_amount"
        ),
    ]
    activity_df = join_as_of(
        loan_days.select(*_USER_DAY_KEY).dropna().distinct(),
        history_dfs,
        *_USER_DAY_KEY
    )
    return join_salted(
        loan_days,
        activity_df,
        _USER_DAY_KEY,
        crowded_keys(loan_days, _USER_DAY_KEY),
        ["loan_id"],
    )
