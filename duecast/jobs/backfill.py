"""Backfill the daily scoring job over historical dates."""

import logging
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.dates import to_day, in_window
from duecast.models.scoring import Model
from duecast.operators.thresholds import flag_top_share
from duecast.settings import COVERAGE_TARGET, FLAG_COLUMN, LABEL_COLUMN, SCORE
from duecast.sources.metadata import distinct_days, create_small_df
from duecast.sources.publishing import spelt_like
from duecast.sources.scratch import staging
from duecast.sources.warehouse import DatePartitionedTable, Warehouse

log = logging.getLogger(__name__)

DAYS_PER_BATCH = 60
_SCHEMA = f"""
    score_date date, loan_id bigint, user_id bigint, {SCORE} double, threshold double, {FLAG_COLUMN} bigint, {LABEL_COLUMN} int"""


def backfill(
    snapshot: DataFrame,
    model: Model,
    warehouse: Warehouse,
    output_name: str,
    start: date | str | None = None,
    end: date | str | None = None,
    target: float = COVERAGE_TARGET,
    days_per_step: int = DAYS_PER_BATCH,
    redo: bool = False,
) -> DatePartitionedTable:
    """Score and flag each day of the snapshot with a per-day threshold, skipping days that are already complete.

    Days are batched so that many share one Spark job. They are marked complete only after their results are written,
    and each write overwrites the day's partition, so an interruption loses at most one batch. `redo` reprocesses
    completed days as well.
    """
    snapshot = spelt_like(snapshot, model.manifest.inputs)
    results_table = warehouse.dated_table(
        f"backfill_{output_name.lower()}", "score_date", _SCHEMA
    )
    progress_table = warehouse.table(f"{results_table.name}_days", "score_date date")
    completed_days = set(distinct_days(progress_table.read(), "score_date"))
    requested_days = distinct_days(
        snapshot.filter(in_window("full_date", start, end)), "full_date"
    )

    for days in batched(
        [day for day in requested_days if redo or day not in completed_days],
        days_per_step,
    ):
        batch_df = snapshot.filter(
            in_window("full_date", days[0], days[-1] + timedelta(days=1))
        )
        batch_df = batch_df.withColumn("score_date", to_day("full_date")).filter(
            F.col("score_date").isin(*days)
        )
        with staging(
            model.score(batch_df).select(
                "score_date", "loan_id", "user_id", SCORE, LABEL_COLUMN
            )
        ) as scored_df:
            results_table.replace_days(
                flag_top_share(scored_df, SCORE, target, by=["score_date"])
            )
        progress_table.append(
            create_small_df(
                warehouse.spark,
                [(day,) for day in days if day not in completed_days],
                progress_table.schema,
            )
        )
        log.info("%s: finished %s to %s", results_table.name, days[0], days[-1])
    return results_table
