"""Context features for each loan-day: loan terms, calendar periods and collections calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.categories import category
from duecast.functions.dates import to_day, week_start, year_month
from duecast.functions.numbers import ratio
from duecast.operators.cleaning import coerce_numeric
from duecast.operators.joins import join_as_of

LOAN_ATTRIBUTES = (
    "user_id",
    "amount",
    "total_expected_amount",
    "tenure_days",
    "city",
    "loan_type",
    "user_type",
    "verification_type",
    "risk_bucket",
    "credit_score",
)


def with_calendar(loan_days: DataFrame) -> DataFrame:
    """Add the month and the collections week of each day."""
    calendar_cols = {
        "fd_month_year": year_month("full_date"),
        "collections_week": week_start("full_date"),
    }
    return loan_days.withColumns(calendar_cols)


def with_loan_attributes(loan_days: DataFrame, loans: DataFrame) -> DataFrame:
    """Add the loan's terms and the elapsed fraction of its tenure. All added columns are null for unmatched loans."""
    return loan_days.join(
        coerce_numeric(loans, ["credit_score"]), "loan_id", "left"
    ).select(
        *loan_days.columns,
        *LOAN_ATTRIBUTES,
        year_month("disbursed_on").alias("disbursal_ym"),
        ratio(F.datediff("full_date", "disbursed_on"), "tenure_days").alias(
            "tenure_completed"
        ),
    )


def aggregate_daily_calls(calls: DataFrame, *last_call_cols: str) -> DataFrame:
    """Aggregate calls per loan and day, returning `n_calls` and the given columns from the day's last call."""
    sort_key = F.struct("called_at", "call_id")
    return calls.groupBy("loan_id", to_day("called_at").alias("full_date")).agg(
        F.count("*").alias("n_calls"),
        *[F.max_by(col_name, sort_key).alias(col_name) for col_name in last_call_cols],
    )


def with_contact_features(loan_days: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the day's call count and the timestamp and disposition of the latest call to date, with no lookback limit."""
    joined_df = join_as_of(
        loan_days,
        [aggregate_daily_calls(calls, "called_at", "disposition")],
        "loan_id",
        "full_date",
    )
    return derive_contact_features(joined_df)


def derive_contact_features(joined_df: DataFrame) -> DataFrame:
    """Derive the `with_contact_features` columns from loan-days as-of joined to `aggregate_daily_calls` output."""
    called_today = to_day("called_at").eqNullSafe(F.col("full_date"))
    return joined_df.select(
        *[
            name
            for name in joined_df.columns
            if name not in ("n_calls", "called_at", "disposition")
        ],
        F.when(called_today, F.col("n_calls")).otherwise(0).alias("n_calls"),
        called_today.cast("int").alias("was_called"),
        F.col("called_at").alias("last_called_at"),
        F.when(F.col("called_at").isNotNull(), category("disposition")).alias(
            "disposition"
        ),
    )


def with_previous_call(loan_days: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the raw disposition and remark of the latest call before each day, for collections agents to review."""
    call_notes = aggregate_daily_calls(calls, "disposition", "remark").selectExpr(
        "loan_id",
        "full_date",
        "disposition AS last_disposition",
        "remark AS last_remark",
    )
    return join_as_of(loan_days, [call_notes], "loan_id", "full_date", same_day=False)
