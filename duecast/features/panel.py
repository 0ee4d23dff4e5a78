"""The dense loan-by-day panel on which repayment history is computed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.operators.gathering import Gathering, get_task_count
from duecast.operators.joins import filter_by_keys
from duecast.operators.versions import get_latest_records
from duecast.settings import LOAN_DAY_KEYS
from duecast.sources.scratch import checkpoint_df


def get_distinct_loans(df: DataFrame) -> DataFrame:
    """Return the distinct loan IDs, checkpointed to avoid recomputation."""
    return checkpoint_df(df.select("loan_id").distinct())


def get_latest_loan_days(
    loan_days: DataFrame,
    only: DataFrame | None = None,
    by_loan: Gathering | None = None,
) -> DataFrame:
    """Return the latest version of each loan-day, dropping duplicates and rows superseded by corrections.

    `only` restricts the result to a set of loans from `get_distinct_loans`. With `by_loan`, the single shuffle needed
    for deduplication also partitions the result by loan.
    """

    def deduplicate(df: DataFrame, gathered: bool = False) -> DataFrame:
        return get_latest_records(df, LOAN_DAY_KEYS, "loaded_at", gathered=gathered)

    versions_df = loan_days if only is None else filter_by_keys(loan_days, only)
    return (
        by_loan.apply(
            partial(deduplicate, gathered=True), versions_df, for_heavy=deduplicate
        )
        if by_loan
        else deduplicate(versions_df)
    )


def daily_panel(
    loan_days: DataFrame,
    only: DataFrame | None = None,
    *,
    keep: Sequence[str] = (),
    n_tasks: int | None = None,
    by_loan: Gathering | None = None,
) -> DataFrame:
    """Return one row per loan and day between its first and last loaded dates, optionally limited to the loans in `only`.

    Missing days are marked `is_filled`, with DPD and balance forward-filled and due and paid amounts set to zero.
    Each loaded row is exploded over the gap that follows it, which avoids a calendar join.

    Extra columns listed in `keep` are null on filled days. The panel is split by loan into `n_tasks` partitions, by
    default enough to keep window operations small. With `by_loan`, it uses that partitioning and needs one shuffle
    instead of two.
    """
    next_date = F.lead("full_date").over(
        Window.partitionBy("loan_id").orderBy("full_date")
    )
    gap_days = F.coalesce(F.datediff(next_date, "full_date") - 1, F.lit(0))
    latest_df = get_latest_loan_days(loan_days, only, by_loan)
    if not by_loan:
        latest_df = latest_df.repartition(
            n_tasks or get_task_count(loan_days.sparkSession, loan_days.count()),
            "loan_id",
        )
    gaps_df = latest_df.withColumn("gap", gap_days)
    return gaps_df.withColumn("age", F.explode(F.expr("sequence(0, gap)"))).selectExpr(
        "loan_id",
        "date_add(full_date, age) AS full_date",
        "dpd",
        "coalesce(IF(age = 0, due_amount, NULL), 0) AS due_amount",
        "coalesce(IF(age = 0, paid_amount, NULL), 0) AS paid_amount",
        "total_outstanding",
        "age > 0 AS is_filled",
        *[f"IF(age = 0, {name}, NULL) AS {name}" for name in keep],
    )


def build_date_spine(loan_days: DataFrame) -> DataFrame:
    """Return only the panel's (loan, date) keys, generated from each loan's first and last date."""
    date_ranges_df = loan_days.groupBy("loan_id").agg(
        F.min("full_date").alias("first"), F.max("full_date").alias("last")
    )
    # Repartition before the explode: with only one row per loan, Spark would otherwise run it in just a few tasks.
    date_ranges_df = date_ranges_df.repartition(
        get_task_count(loan_days.sparkSession, loan_days.count()), "loan_id"
    )
    return date_ranges_df.select(
        "loan_id", F.explode(F.sequence("first", "last")).alias("full_date")
    )
