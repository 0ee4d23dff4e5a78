"""Reconstruct each run's date window from the run log, and measure how much data the run had to read."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.dates import to_day, month_start, try_parse_day
from duecast.settings import DEFAULT_START
from duecast.sources.run_log import SUCCESS


def run_start_dates(
    runs_df: DataFrame, default_start: date = DEFAULT_START
) -> DataFrame:
    """Return each run's `start_date`, the rule that determined it (`date_source`) and its run date (`end_date`)."""
    started_at_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', started_at)"
    )
    prior_runs_window = (
        Window.partitionBy("job_name")
        .orderBy(started_at_micros)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    last_success = F.max(
        F.when(F.col("run_state") == SUCCESS, to_day("started_at"))
    ).over(prior_runs_window)
    has_explicit_start = F.col("data_start_date") != ""
    explicit_start = try_parse_day("data_start_date")
    date_source = (
        F.when(explicit_start.isNotNull(), "explicit")
        .when(has_explicit_start, "invalid")
        .when(last_success.isNotNull(), "last_success")
        .otherwise("default")
    )
    return runs_df.select(
        "run_id",
        "job_name",
        date_source.alias("date_source"),
        F.when(has_explicit_start, explicit_start)
        .otherwise(F.coalesce(last_success, F.lit(default_start)))
        .alias("start_date"),
        to_day("started_at").alias("end_date"),
    )


def window_volumes(windows_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Add the snapshot's row and distinct loan counts from `start_date` through `end_date` to each distinct window.

    A loan is counted on its first day in a window, i.e. the day with no previous occurrence inside the window.
    This allows pre-aggregating the snapshot by day and previous day, so individual loans are never joined to windows.
    """
    loan_days_df = (
        snapshot_df.filter("full_date IS NOT NULL")
        .groupBy("loan_id", to_day("full_date").alias("day"))
        .count()
    )
    previous_day = F.lag("day").over(Window.partitionBy("loan_id").orderBy("day"))
    daily_counts_df = (
        loan_days_df.withColumn("seen_before", previous_day)
        .groupBy("day", "seen_before")
        .agg(F.sum("count").alias("rows"), F.count("loan_id").alias("loans"))
    )
    months_sql = "IF(start_date <= end_date, sequence(trunc(start_date, 'month'), end_date, INTERVAL 1 MONTH), NULL)"
    join_condition = (F.col("month") == month_start("day")) & F.expr(
        "day BETWEEN start_date AND end_date"
    )
    return (
        windows_df.withColumn("month", F.explode_outer(F.expr(months_sql)))
        .join(daily_counts_df, join_condition, "left")
        .groupBy(*windows_df.columns)
        .agg(
            F.expr("coalesce(sum(rows), 0) AS n_rows"),
            F.expr(
                "coalesce(sum(IF(seen_before >= start_date, 0, loans)), 0) AS n_loans"
            ),
        )
    )
