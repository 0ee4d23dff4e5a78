"""Fit the combiner that blends the three module scores, using observed outcomes as labels."""

import logging

from pyspark.sql import DataFrame

from duecast.models.combiner import COEFFICIENT_SCHEMA, fit_combiner
from duecast.operators.modules import MODULE_COLUMNS, get_module_scores
from duecast.operators.versions import get_current_labels
from duecast.settings import LABEL_COLUMN, LOAN_DAY_KEYS
from duecast.sources.lake import Lake
from duecast.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def build_training_examples(
    model_scores: DataFrame, score_history: DataFrame
) -> DataFrame:
    """Return the loan-days that have a label and a valid probability from each of the three modules."""
    all_scores_valid = " AND ".join(
        f"{column} BETWEEN 0 AND 1" for column in MODULE_COLUMNS.values()
    )
    return (
        get_module_scores(model_scores)
        .filter(all_scores_valid)
        .join(get_current_labels(score_history), list(LOAN_DAY_KEYS))
    )


def train_combiner(lake: Lake, warehouse: Warehouse) -> Table:
    """Fit the combiner and write its coefficients. If either class is missing, the table is left unchanged."""
    table = warehouse.table("module_combiner", COEFFICIENT_SCHEMA)
    training_df = build_training_examples(lake["model_scores"], lake["score_history"])
    combiner = fit_combiner(training_df, list(MODULE_COLUMNS.values()), LABEL_COLUMN)
    if combiner is None:
        log.warning(
            "The examples lack one of the two outcomes, so no combiner was fitted"
        )
        return table
    log.log(
        logging.INFO if combiner.converged else logging.WARNING, "Fitted %s", combiner
    )
    table.replace(combiner.to_frame(lake.spark))
    return table
