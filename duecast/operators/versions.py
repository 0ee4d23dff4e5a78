"""Deduplicate corrected, rescored or redelivered records by keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.categories import is_labelled
from duecast.settings import LABEL_COLUMN, LOAN_DAY_KEYS


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *order_cols: str, gathered: bool = False
) -> DataFrame:
    """Return the latest record for each key, ordered by `order_cols`. Tied rows must be exact duplicates.

    By default this uses an aggregation rather than a window, so keys with many versions are reduced before the
    shuffle. Set `gathered` if `df` is already partitioned by one of the keys and needs no shuffle. The rows are then
    sorted instead, and later window functions can reuse that sort.
    """
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    value_cols = [name for name in df.columns if name not in keys]
    if gathered:
        ranked_df = df.withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy(*keys).orderBy(sort_key.desc())),
        )
        # Match `max_by` semantics: a row with a null sort key yields null values.
        value_exprs = [
            F.when(sort_key.isNotNull(), F.col(name)).alias(name) for name in value_cols
        ]
        return ranked_df.filter("_rank = 1").select(*keys, *value_exprs)
    return df.groupBy(*keys).agg(
        *[F.max_by(name, sort_key).alias(name) for name in value_cols]
    )


def get_current_scores(score_history_df: DataFrame) -> DataFrame:
    """Return the latest published score for each loan-day."""
    return get_latest_records(score_history_df, LOAN_DAY_KEYS, "scored_at")


def get_current_labels(score_history_df: DataFrame) -> DataFrame:
    """Return the cure label for each loan-day whose latest published record is labelled."""
    return (
        get_current_scores(score_history_df)
        .filter(is_labelled(LABEL_COLUMN))
        .select(*LOAN_DAY_KEYS, LABEL_COLUMN)
    )


def get_current_model_scores(
    model_scores_df: DataFrame, *model_names: str
) -> DataFrame:
    """Return the latest score for each model and loan-day, optionally filtered to `model_names`."""
    if model_names:
        model_scores_df = model_scores_df.filter(F.col("model_name").isin(*model_names))
    return get_latest_records(
        model_scores_df, ("model_name", *LOAN_DAY_KEYS), "scored_at"
    )
