"""Isotonic calibration: map scores to probabilities that match observed label rates, preserving their order.

A calibration is only valid for the model whose scores it was fitted on, so each job stores one per model. A new model
has none until it is calibrated, and rolling back to an earlier model reuses that model's calibration.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.numbers import finite_or_null
from duecast.operators.isotonic import fit_isotonic_blocks
from duecast.operators.metrics import score_counts
from duecast.settings import SCORE
from duecast.sources.metadata import collect_at_most
from duecast.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

BLOCKS_SCHEMA = "low double, high double, positives bigint, negatives bigint"
CALIBRATED_COLUMN = "calibrated_pd"

# The calibration is shipped with every task. At this limit it is 32 MB, which takes half a billion rows to reach.
MAX_BLOCKS = 1_000_000


def fit_calibration(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Fit an isotonic regression of a 0/1 label on a finite score and return its blocks. Uses all rows with both."""
    return fit_isotonic_blocks(score_counts(df, score_col, label_col))


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing piecewise linear map from score to probability, constant beyond the first and last knots."""

    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def from_blocks(cls, blocks: DataFrame) -> "Calibration":
        """Build a calibration that maps every score within a stored block to that block's positive rate."""
        rows = sorted(
            collect_at_most(blocks, MAX_BLOCKS, "The calibration"),
            key=lambda row: row.low,
        )
        knots = {
            bound: row.positives / (row.positives + row.negatives)
            for row in rows
            for bound in (row.low, row.high)
        }
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def apply(
        self, df: DataFrame, score_col: str, output_col: str = CALIBRATED_COLUMN
    ) -> DataFrame:
        """Add each score's calibrated probability. It is null if the score isn't finite or the calibration is empty."""
        knots, probabilities = self.scores, self.chances
        if not len(knots):
            return df.withColumn(output_col, F.lit(None).cast("double"))

        @F.arrow_udf("double")
        def calibrate(scores: pa.Array) -> pa.Array:
            values = scores.to_numpy(zero_copy_only=False)
            # Cap at the next knot's probability, since rounding could push a value just before that knot above it.
            upper_bounds = probabilities.take(
                np.searchsorted(knots, values), mode="clip"
            )
            return pa.array(
                np.minimum(np.interp(values, knots, probabilities), upper_bounds),
                mask=np.isnan(values),
            )

        return df.withColumn(output_col, calibrate(finite_or_null(score_col)))


def calibration_table(warehouse: Warehouse, job_name: str) -> Table:
    """Return the table of a job's calibration blocks, where the `model` column identifies each block's model."""
    return warehouse.table(
        f"calibration_{job_name.lower()}", f"model string, {BLOCKS_SCHEMA}"
    )


def save_calibration(
    blocks: DataFrame, warehouse: Warehouse, job_name: str, model: str = ""
) -> None:
    """Replace the stored calibration of `model` with `blocks`, leaving those of the job's other models unchanged."""
    new_blocks = blocks.withColumn("model", F.lit(model))
    table = calibration_table(warehouse, job_name)
    table.merge(
        new_blocks,
        lambda existing: existing.filter(F.col("model") != model).unionByName(
            new_blocks
        ),
    )


def apply_calibration(
    scored_df: DataFrame, warehouse: Warehouse, job_name: str, model: str = ""
) -> DataFrame:
    """Add `calibrated_pd` using the model's stored calibration, or null if it has none. No labels are required."""
    table = calibration_table(warehouse, job_name)
    calibration = Calibration.from_blocks(table.read().filter(F.col("model") == model))
    if table.exists() and not len(calibration.scores):
        log.warning(
            "%s has no calibration for its model %s, so %s is null",
            job_name,
            model,
            CALIBRATED_COLUMN,
        )
    return calibration.apply(scored_df, SCORE)
