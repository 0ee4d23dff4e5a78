"""Pivot scores from several models into one row per loan and day."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.numbers import finite_or_null
from duecast.settings import LOAN_DAY_KEYS

# Maps each module (sub-model) to its input column in the combined model.
MODULE_COLUMNS = {"TXN": "txn_score", "SMS": "sms_score", "BUREAU": "bureau_score"}


def pivot_model_scores(
    model_scores: DataFrame, model_columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per loan and day scored by any of the models, in a single aggregation.

    For each model's column `c`, `c` holds the latest score (null if it isn't finite), and `c_at` and
    `c_first_at` hold the timestamps of the latest and earliest runs.
    """
    agg_exprs = []
    for model_name, column in model_columns.items():
        scored_at = F.when(F.col("model_name") == model_name, F.col("scored_at"))
        agg_exprs += [
            F.max_by(finite_or_null("score"), scored_at).alias(column),
            F.max(scored_at).alias(f"{column}_at"),
            F.min(scored_at).alias(f"{column}_first_at"),
        ]
    return (
        model_scores.filter(F.col("model_name").isin(*model_columns))
        .groupBy(*LOAN_DAY_KEYS)
        .agg(*agg_exprs)
    )


def get_module_scores(model_scores: DataFrame) -> DataFrame:
    """Return the three module scores per loan and day, with the count of valid scores and the latest scoring time."""
    columns = list(MODULE_COLUMNS.values())
    return pivot_model_scores(model_scores, MODULE_COLUMNS).select(
        *LOAN_DAY_KEYS,
        *columns,
        sum(F.col(column).isNotNull().cast("int") for column in columns).alias(
            "n_scores"
        ),
        F.greatest(*[f"{column}_at" for column in columns]).alias("last_scored_at"),
    )
