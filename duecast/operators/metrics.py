"""Exact binary classification metrics for scores and flags.

Rows without a finite score or a 0/1 label are excluded. Rows are first counted per distinct score, and the
counts are accumulated across range partitions, so neither a frequent score nor a large group causes skew.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.categories import is_labelled
from duecast.functions.numbers import finite_or_null, ratio, safe_rate
from duecast.functions.sql import as_column
from duecast.operators.ordering import with_running_totals

ANY_SEGMENT = "*"


def flag_precision_recall(
    df: DataFrame, flag: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, flagged count, precision and recall of a 0/1 flag. Undefined rates are 0."""
    flagged = as_column(flag) == 1
    cured = as_column(label) == 1
    true_positives = F.count_if(flagged & cured)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(flagged).alias("n_flagged"),
        safe_rate(true_positives, F.count_if(flagged & is_labelled(label))).alias(
            "cure_precision"
        ),
        safe_rate(true_positives, F.count_if(cured)).alias("cure_recall"),
    )


def brier_score(probability: str, label: str) -> Column:
    """Build an aggregate for the mean squared error between a probability and a 0/1 label. Lower is better."""
    return F.avg(
        F.when(
            is_labelled(label), (finite_or_null(probability) - as_column(label)) ** 2
        )
    )


def _select_valid_scores(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    valid_df = df.filter(finite_or_null(score).isNotNull() & is_labelled(label))
    return valid_df.select(
        *by, as_column(score).alias("score"), as_column(label).alias("label")
    )


def _label_counts() -> list[Column]:
    return [
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    ]


def score_counts(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct `score`."""
    return (
        _select_valid_scores(df, score, label, by)
        .groupBy(*by, "score")
        .agg(*_label_counts())
    )


def cube_counts(
    df: DataFrame, score: str, label: str, segments: Sequence[str]
) -> DataFrame:
    """Compute `score_counts` for every subset of the segments in a single aggregation.

    Rolled-up segments are set to '*'. `left_out` is the grouping ID: one bit per segment, with the last one lowest.
    """
    subsets = [
        subset
        for size in range(len(segments) + 1)
        for subset in combinations(segments, size)
    ]
    cube = (
        _select_valid_scores(df, score, label, segments)
        .groupingSets([["score", *subset] for subset in subsets], "score", *segments)
        .agg(F.grouping_id().alias("left_out"), *_label_counts())
    )
    bits = {segment: 1 << bit for bit, segment in enumerate(reversed(segments))}
    return cube.withColumns(
        {
            s: F.when(F.col("left_out").bitwiseAND(bit) > 0, ANY_SEGMENT).otherwise(
                F.col(s)
            )
            for s, bit in bits.items()
        }
    )


def _cumulative_counts_desc(
    counts: DataFrame, by: Sequence[str], *extra_cols: str
) -> DataFrame:
    return with_running_totals(
        counts,
        by,
        [F.desc_nulls_first("score")],
        ["positives", "negatives", *extra_cols],
    )


def roc_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve: the origin as point 0, then one point per distinct score in descending order."""
    groups = (
        counts.select(*by).distinct()
        if by
        else counts.sparkSession.range(1, numPartitions=1).drop("id")
    )
    origins = groups.withColumns(
        {name: F.lit(0) for name in ("positives", "negatives", "points")}
    )
    points = counts.withColumn("points", F.lit(1)).unionByName(
        origins, allowMissingColumns=True
    )
    return _cumulative_counts_desc(points, by, "points").select(
        *by,
        F.col("running_points").alias("point_no"),
        F.col("score").alias("threshold"),
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        ratio("running_positives", "total_positives").alias("tpr"),
        ratio("running_negatives", "total_negatives").alias("fpr"),
    )


def discrimination_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute AUC, Gini, the Kolmogorov-Smirnov (KS) statistic and the highest score at which KS is reached.

    Tied pairs count as half. The metrics are null for a group that lacks either class.
    """
    n_pairs = "nullif(double(sum(positives)) * sum(negatives), 0)"
    # |TPR - FPR| scaled by the number of pairs. This is an integer, so ties are detected exactly.
    gap = """abs(CAST(running_positives AS DECIMAL(18)) * CAST(total_negatives AS DECIMAL(18))
               - CAST(running_negatives AS DECIMAL(18)) * CAST(total_positives AS DECIMAL(18)))"""
    rate_gap = ratio("running_positives", "total_positives") - ratio(
        "running_negatives", "total_negatives"
    )
    metrics = (
        _cumulative_counts_desc(counts, by)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(positives + negatives), 0) AS n_rows"),
            F.expr("coalesce(sum(positives), 0) AS n_positives"),
            F.expr(
                f"sum(negatives * (running_positives - positives / 2)) / {n_pairs} AS auc"
            ),
            F.max(F.abs(rate_gap)).alias("ks"),
            F.expr(
                f"IF({n_pairs} > 0, max(struct({gap} AS gap, score)).score, NULL) AS ks_score"
            ),
        )
    )
    return metrics.withColumn("gini", F.expr("2 * auc - 1"))


def gini(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the labelled row count, AUC and Gini for each group."""
    return discrimination_metrics(score_counts(df, score, label, by), by).select(
        *by, "n_rows", "auc", "gini"
    )


def gains(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute predicted and actual cure rates by score decile, highest scores first. Tied scores share a decile."""
    row_counts = counts.select(
        *by, "score", "positives", F.expr("positives + negatives AS n")
    )
    deciles = (
        with_running_totals(row_counts, by, [F.desc("score")], ["n"])
        .groupBy(*by, F.expr("int(10 * (running_n - n) DIV total_n + 1) AS decile"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("positives").alias("n_cured"),
            F.min("score").alias("min_score"),
            F.expr("sum(score * n) / sum(n) AS mean_score"),
        )
    )
    window = Window.partitionBy(*by)
    captured_share = safe_rate(
        F.sum("n_cured").over(window.orderBy("decile")), F.sum("n_cured").over(window)
    )
    return deciles.withColumns(
        {"cure_rate": ratio("n_cured", "n_rows"), "captured_share": captured_share}
    )
