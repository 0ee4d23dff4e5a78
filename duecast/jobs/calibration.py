"""Calibrate the combined model: fit on the training period, save, apply the saved fit, and evaluate out of time."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.jobs.master import COMBINED, build_combined_inputs, load_combined_model
from duecast.models.calibration import (
    CALIBRATED_COLUMN,
    fit_calibration,
    save_calibration,
    apply_calibration,
)
from duecast.operators.metrics import brier_score
from duecast.operators.periods import in_baseline
from duecast.operators.versions import get_current_labels
from duecast.settings import (
    LABEL_COLUMN,
    LOAN_DAY_KEYS,
    SAMPLE_PERIODS,
    SCORE,
    SamplePeriods,
)
from duecast.sources.lake import Lake
from duecast.sources.scratch import staging
from duecast.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CalibrationRun:
    """The calibrated scores table and the out-of-time Brier scores, which are None if that period has no labels."""

    table: Table
    raw_brier: float | None
    calibrated_brier: float | None


def calibrate(
    scored_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    periods: SamplePeriods = SAMPLE_PERIODS,
    model_id: str = "",
) -> CalibrationRun:
    """Fit and save a calibration from a model's scored, labelled rows, then write all rows with calibrated scores.

    The fit uses only the calendar days of the training period, and the evaluation only later days. For jobs whose
    model can change, `model_id` identifies the model that produced the scores.
    """
    table = warehouse.table(f"calibrated_{job_name.lower()}")
    with staging(scored_df) as staged_df:
        calibration = fit_calibration(
            staged_df.filter(in_baseline(periods=periods)), SCORE, LABEL_COLUMN
        )
        save_calibration(calibration, warehouse, job_name, model_id)
        table.replace(apply_calibration(staged_df, warehouse, job_name, model_id))
    oot_df = table.read().filter(F.to_date("full_date") > periods.train_end)
    run = CalibrationRun(
        table,
        *oot_df.agg(
            brier_score(SCORE, LABEL_COLUMN),
            brier_score(CALIBRATED_COLUMN, LABEL_COLUMN),
        ).first(),
    )
    log.info(
        "Brier score of %s out of time: %s raw, %s calibrated",
        job_name,
        run.raw_brier,
        run.calibrated_brier,
    )
    return run


def calibrate_combined(
    lake: Lake, warehouse: Warehouse, periods: SamplePeriods = SAMPLE_PERIODS
) -> CalibrationRun:
    """Run `calibrate` for the live second-stage model on every loan-day scored by at least one module."""
    live = load_combined_model(lake, warehouse)
    scored_df = live.model.score(build_combined_inputs(lake["model_scores"]))
    labelled_df = scored_df.join(
        get_current_labels(lake["score_history"]), list(LOAN_DAY_KEYS), "left"
    )
    return calibrate(
        labelled_df.select(*LOAN_DAY_KEYS, LABEL_COLUMN, SCORE),
        warehouse,
        COMBINED,
        periods,
        live.identity,
    )
