"""Monitor published scores for drift and for discrimination between payers and non-payers."""

from datetime import date

from pyspark.sql import DataFrame

from duecast.functions.dates import in_window, monday_of, parse_day, week_start
from duecast.functions.numbers import finite_or_null
from duecast.operators.drift import (
    fit_score_baseline,
    compute_histograms,
    compute_stability_metrics,
)
from duecast.operators.metrics import score_counts, discrimination_metrics
from duecast.operators.outcomes import with_repaid
from duecast.operators.periods import in_baseline
from duecast.operators.sketches import daily_score_summaries
from duecast.session import run_concurrently
from duecast.settings import LABEL_COLUMN, LOAN_DAY_KEYS, SAMPLE_PERIODS, SamplePeriods
from duecast.sources.scratch import checkpoint_df
from duecast.sources.warehouse import DatePartitionedTable, Table, Warehouse


def get_outcomes_table(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the table of current scores and their repayment outcomes, partitioned by week."""
    schema = "week_start date, loan_id bigint, full_date date, score double, repaid int"
    return warehouse.dated_table("score_outcomes", "week_start", schema)


def get_report_table(warehouse: Warehouse) -> Table:
    """Return the weekly metrics table. Metrics that are undefined for a week are null."""
    schema = "week_start date, n_rows bigint, gini double, ks double, psi double, kl double, z_score double"
    return warehouse.table("monitoring_report", schema)


def update_monitoring_report(
    scores: DataFrame,
    repayments: DataFrame,
    warehouse: Warehouse,
    known_until: date,
    start: date | str | None = None,
    periods: SamplePeriods = SAMPLE_PERIODS,
) -> Table:
    """Write the scores with their outcomes, then overwrite the report rows for the weeks from `start` on.

    `scores` is a master table with one `score` per loan and day. The week containing `start` is reported in full,
    and the baseline is always the training period. `known_until` is the last day fully covered by the repayment
    feed. It can't be inferred from the feed, because a single misdated row would shift it.
    """
    start_monday = monday_of(parse_day(start)) if start else None
    scores = scores.select(*LOAN_DAY_KEYS, finite_or_null("score").alias("score"))

    outcomes_table = get_outcomes_table(warehouse)
    labelled_df = with_repaid(
        scores.filter(in_window("full_date", start_monday)),
        repayments.filter(in_window("paid_at", start_monday)),
        known_until,
    )
    baseline_scores = scores.filter(in_baseline(periods=periods)).selectExpr(
        "score AS value"
    )
    baseline, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint_df(fit_score_baseline(checkpoint_df(baseline_scores))),
        lambda: outcomes_table.replace(
            labelled_df.withColumn("week_start", week_start("full_date")),
            start=start_monday,
        ),
    )

    outcomes_df = outcomes_table.read().filter(in_window("week_start", start_monday))
    values_df = outcomes_df.withColumnRenamed("score", "value")
    drift_df, discrimination_df = run_concurrently(
        warehouse.spark,
        lambda: compute_stability_metrics(
            compute_histograms(values_df, baseline, "week_start"),
            baseline,
            "week_start",
        ),
        lambda: discrimination_metrics(
            score_counts(outcomes_df, "score", "repaid", ["week_start"]), ["week_start"]
        ),
    )
    report_table = get_report_table(warehouse)
    is_before_start = ~in_window("week_start", start_monday)
    weekly_df = drift_df.join(
        discrimination_df.select("week_start", "gini", "ks"), "week_start", "left"
    ).select(*report_table.schema.names)
    report_table.merge(
        weekly_df,
        lambda existing_df: existing_df.filter(is_before_start).unionByName(weekly_df),
    )
    return report_table


def write_daily_summaries(scores: DataFrame, warehouse: Warehouse) -> Table:
    """Upsert a fixed-size summary for each day in `scores`, from which the Gini of any period can be estimated."""
    summaries = checkpoint_df(daily_score_summaries(scores, "score", LABEL_COLUMN))
    table = warehouse.table("daily_score_summaries", summaries.schema)
    table.upsert(summaries, ["full_date"])
    return table
