"""Approximate aggregations based on small mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.categories import is_labelled
from duecast.functions.dates import month_start
from duecast.functions.numbers import finite_or_null, ratio
from duecast.functions.sql import as_column, double_array
from duecast.operators.binning import DECILES
from duecast.operators.reshaping import melt_numbers, name_features
from duecast.settings import COVERAGE_TARGET

# A quantile's rank error is at most the row count divided by this value.
RANK_ACCURACY = 2_000

# Quantiles stored per day and label. Each CDF then has an error of at most 1/(2 * 280) + 1/2000, which
# bounds the KS error at 0.0046 and the Gini error at 0.0092, regardless of the score distribution.
SUMMARY_POINTS = 280

# KLL sketches are cheaper when a task holds many sketches. At this size their rank error is below 0.15% with 99%
# confidence.
KLL_SIZE = 2_000

# At 128 or more sketches, a task falls back from hash-based to sort-based aggregation and sorts all its input.
SKETCHES_PER_TASK = 120

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14


def coverage_quantiles(
    df: DataFrame,
    score_col: str,
    by: Sequence[str] = (),
    target: float = COVERAGE_TARGET,
) -> DataFrame:
    """Return each group's finite score count and a score threshold that approximates the target coverage."""
    scored_df = df.filter(finite_or_null(score_col).isNotNull())
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(score_col, 1 - target, RANK_ACCURACY).alias("threshold"),
    )


def decile_edges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute nine approximate decile edges for each feature with at least one value. Each column is read once."""
    if len(features) > SKETCHES_PER_TASK:
        batch = features[:SKETCHES_PER_TASK]
        remaining = features[SKETCHES_PER_TASK:]
        return decile_edges(df, batch).unionByName(decile_edges(df, remaining))
    probabilities = double_array(str(decile / DECILES) for decile in range(1, DECILES))
    edges_df = (
        melt_numbers(df, features)
        .filter("value IS NOT NULL")
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("n_values"),
            F.kll_sketch_agg_double("value", KLL_SIZE).alias("sketch"),
        )
        .select(
            "*",
            F.posexplode(
                F.kll_sketch_get_quantile_double("sketch", probabilities)
            ).alias("place", "edge"),
        )
    )
    return name_features(
        edges_df.selectExpr("feature_no", "place + 1 AS decile", "n_values", "edge"),
        features,
    )


def daily_score_summaries(
    df: DataFrame, score_col: str, label_col: str, date_col: str = "full_date"
) -> DataFrame:
    """Return one fixed-size row per day with each label's row count and evenly spaced score quantiles."""
    midpoints = double_array(
        f"{(point + 0.5) / SUMMARY_POINTS}D" for point in range(SUMMARY_POINTS)
    )
    agg_exprs = []
    for name, label_value in (("cured", 1), ("not_cured", 0)):
        scores = F.when(as_column(label_col) == label_value, as_column(score_col))
        agg_exprs += [
            F.count(scores).alias(f"n_{name}"),
            F.percentile_approx(scores, midpoints, RANK_ACCURACY).alias(
                f"{name}_scores"
            ),
        ]
    return (
        df.filter(as_column(score_col).between(0, 1) & is_labelled(label_col))
        .groupBy(date_col)
        .agg(*agg_exprs)
    )


def trailing_separation(
    summaries_df: DataFrame, window_days: int = 30, date_col: str = "full_date"
) -> DataFrame:
    """Return label counts and approximate Gini and KS over the `window_days` days ending on each summarised day."""
    # Each quantile represents an equal fraction of its day's rows, so weight it by that day's row count.
    points_df = (
        summaries_df.selectExpr(
            date_col,
            "explode(cured_scores) AS score",
            "n_cured AS cured",
            "0 AS not_cured",
        )
        .union(
            summaries_df.selectExpr(
                date_col, "explode(not_cured_scores)", "0", "n_not_cured"
            )
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add(date_col, "age").alias(date_col), "score")
        .agg(
            F.sum("cured").alias("cured"),
            F.sum("not_cured").alias("not_cured"),
            F.min("age").alias("age"),
        )
    )
    # Each partition has at most 2 * SUMMARY_POINTS * window_days points, regardless of the underlying row count.
    desc_window = Window.partitionBy(date_col).orderBy(F.desc("score"))
    cumulative_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    roc_df = points_df.withColumns(
        {
            "cured_above": F.sum("cured").over(cumulative_window) - F.col("cured") / 2,
            "tpr": ratio(
                F.sum("cured").over(cumulative_window), F.sum("cured").over(full_window)
            ),
            "fpr": ratio(
                F.sum("not_cured").over(cumulative_window),
                F.sum("not_cured").over(full_window),
            ),
        }
    )
    return (
        roc_df.groupBy(date_col)
        .agg(
            F.expr(f"sum(cured) DIV {SUMMARY_POINTS} AS n_cured"),
            F.expr(f"sum(not_cured) DIV {SUMMARY_POINTS} AS n_not_cured"),
            F.expr(
                "2 * try_divide(sum(not_cured * cured_above), double(sum(cured)) * sum(not_cured)) - 1 AS gini"
            ),
            F.expr("max(abs(tpr - fpr)) AS ks"),
            F.min("age").alias("age"),
        )
        .filter("age = 0")
        .drop("age")
    )


def distinct_customers(ledger_df: DataFrame) -> DataFrame:
    """Return the last entry time and approximate monthly and cumulative distinct customers per merchant and month."""
    monthly_df = (
        ledger_df.filter("customer_id IS NOT NULL")
        .groupBy("user_id", month_start("entry_at").alias("month_start"))
        .agg(
            F.max("entry_at").alias("last_entry_at"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
        )
    )
    cumulative_window = (
        Window.partitionBy("user_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly_df.select(
        "user_id",
        "month_start",
        "last_entry_at",
        F.hll_sketch_estimate("sketch").alias("month_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_customers"
        ),
    )
