"""Choose the score threshold that meets a target coverage, and flag the rows above it.

Thresholds lie on a grid of 1,000 points, `k * 0.001`. A single aggregation counts the rows between adjacent
points; all later steps process at most 1,001 rows per group.

A row is *selected* by a threshold if its score is at or above it, and *flagged* if it is strictly above.
Coverage is the fraction of rows selected. Unscored rows are never selected or flagged, but count towards the total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.numbers import nan_to_null, safe_rate
from duecast.functions.sql import as_column
from duecast.operators.joins import join_group_summary
from duecast.settings import COVERAGE_TARGET, FLAG_COLUMN

GRID_STEP = 0.001
LAST_GRID_POINT = 999

_BELOW_GRID = -1
_COUNTS = ("rows", "cured", "not_cured")


def floor_grid_point(score: Column | str) -> Column:
    """Return the largest grid index `k` with `score >= k * 0.001`, or -1 if there is none.

    The score is compared with the nearest grid point using the exact double that becomes the threshold.
    `floor(score * 1000)` would put scores such as 0.009, which is just below `9 * 0.001`, in the wrong bin.
    """
    score = nan_to_null(score)
    nearest = F.rint(F.least(score / GRID_STEP, F.lit(LAST_GRID_POINT))).cast("int")
    return F.when(
        score >= 0, nearest - (score < nearest * GRID_STEP).cast("int")
    ).otherwise(_BELOW_GRID)


def is_flagged(
    score: Column | str, threshold: Column | float, inclusive: bool = False
) -> Column:
    """Return 1 if the score is above the threshold (or equal to it, if `inclusive`), otherwise 0."""
    score = nan_to_null(score)
    return (
        F.when(score >= threshold if inclusive else score > threshold, 1)
        .otherwise(0)
        .cast("bigint")
    )


def _grid_histogram(
    df: DataFrame, score_col: str, label_col: str | None, by: Sequence[str]
) -> DataFrame:
    """Count the rows in each grid point's bin, and those whose score is exactly equal to the grid point."""
    label = as_column(label_col) if label_col else F.lit(None).cast("int")
    binned_df = df.select(
        *by,
        as_column(score_col).alias("_score"),
        label.alias("_label"),
        floor_grid_point(score_col).alias("point"),
    )
    conditions = dict(zip(_COUNTS, ("true", "_label = 1", "_label = 0")))
    histogram_df = binned_df.groupBy(*by, "point").agg(
        *[F.expr(f"count_if({cond}) AS n_{name}") for name, cond in conditions.items()],
        *[
            F.expr(f"count_if({cond} AND _score = point * {GRID_STEP}D) AS on_{name}")
            for name, cond in conditions.items()
        ],
    )
    if by:
        return histogram_df
    # Without grouping columns, add a sentinel row so that empty input still produces a grid.
    zero_counts = [
        F.lit(0).alias(name) for name in histogram_df.columns if name != "point"
    ]
    return histogram_df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(
            F.lit(-2).alias("point"), *zero_counts
        )
    )


def _grid_counts(
    df: DataFrame,
    score_col: str,
    label_col: str | None,
    by: Sequence[str],
    every_point: bool,
) -> DataFrame:
    """Compute counts at every grid point, or only at the lowest point of each range with equal coverage."""
    desc_window = Window.partitionBy(*by).orderBy(F.desc("point"))
    cumulative_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each non-empty bin's range includes the empty bins below it. The highest also includes those above it.
    ranges_df = _grid_histogram(df, score_col, label_col, by).select(
        "*",
        *[
            F.sum(f"n_{name}").over(cumulative_window).alias(f"tail_{name}")
            for name in _COUNTS
        ],
        F.sum("n_rows").over(full_window).alias("all_rows"),
        F.sum("n_cured").over(full_window).alias("all_cured"),
        F.greatest(F.lead("point").over(desc_window) + 1, F.lit(0)).alias("first_k"),
        F.when(F.lag("point").over(desc_window).isNull(), LAST_GRID_POINT)
        .otherwise(F.col("point"))
        .alias("last_k"),
    )
    points_sql = (
        "sequence(first_k, last_k)"
        if every_point
        else "array_distinct(array(first_k, point + 1))"
    )
    grid_df = ranges_df.withColumn("k", F.explode(F.expr(points_sql))).filter(
        "k BETWEEN first_k AND last_k"
    )

    def count_selected(name: str) -> Column:
        return F.expr(f"IF(k <= point, tail_{name}, 0)")

    def count_flagged(name: str) -> Column:
        return F.expr(f"IF(k <= point, tail_{name}, 0) - IF(k = point, on_{name}, 0)")

    return grid_df.select(
        *by,
        "k",
        (F.col("k") * GRID_STEP).alias("threshold"),
        F.col("all_rows").alias("n_rows"),
        count_selected("rows").alias("n_selected"),
        safe_rate(count_selected("rows"), "all_rows").alias("coverage"),
        count_selected("cured").alias("n_cured"),
        count_flagged("rows").alias("n_flagged"),
        count_flagged("cured").alias("true_cures"),
        count_flagged("not_cured").alias("false_cures"),
        "all_cured",
    )


def coverage_at(
    df: DataFrame,
    score_col: str,
    label_col: str,
    threshold: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the `sweep_thresholds` metrics for a single threshold, which need not lie on the grid."""
    is_selected = nan_to_null(score_col) >= threshold
    n_selected = F.count_if(is_selected)
    n_cured = F.count_if(is_selected & (as_column(label_col) == 1))
    return df.groupBy(*by).agg(
        F.lit(float(threshold)).alias("threshold"),
        n_selected.alias("n_selected"),
        safe_rate(n_selected, F.count("*")).alias("coverage"),
        n_cured.alias("n_cured"),
        safe_rate(n_cured, n_selected).alias("cure_precision"),
    )


def sweep_thresholds(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute selected counts, coverage and precision at all 1,000 thresholds. Unlabelled rows count as not cured."""
    precision = safe_rate("n_cured", "n_selected").alias("cure_precision")
    grid_df = _grid_counts(df, score_col, label_col, by, every_point=True)
    return grid_df.select(
        *by, "k", "threshold", "n_selected", "coverage", "n_cured", precision
    )


def closest_candidates(
    sweep_df: DataFrame,
    target: float = COVERAGE_TARGET,
    limit: int = 50,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the sweep rows that meet the target by the smallest margin, ranked from 1 in `candidate_no`."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("coverage", "k"))
    eligible_df = sweep_df.filter(F.col("coverage") >= target)
    return eligible_df.select(rank.alias("candidate_no"), "*").filter(
        F.col("candidate_no") <= limit
    )


def choose_thresholds(
    df: DataFrame,
    score_col: str,
    label_col: str | None = None,
    targets: Sequence[float] = (COVERAGE_TARGET,),
    by: Sequence[str] = (),
) -> DataFrame:
    """For each group and target, return the threshold with the smallest coverage that meets the target.

    Ties are broken by the lowest threshold. If no threshold meets the target, `meets_target` is false and the one
    with the smallest coverage overall is used. If `label_col` is given, the flags' precision and recall over the
    labelled rows are computed in the same pass.
    """
    exploded_targets = F.explode(F.lit([float(target) for target in targets]))
    candidates_df = _grid_counts(
        df, score_col, label_col, by, every_point=False
    ).withColumn("target", exploded_targets)
    candidates_df = candidates_df.withColumn(
        "meets_target", F.expr("coverage >= target")
    )
    rank_window = Window.partitionBy(*by, "target").orderBy(
        F.desc("meets_target"), "n_selected", "k"
    )
    return (
        candidates_df.withColumn("_choice", F.row_number().over(rank_window))
        .filter("_choice = 1")
        .withColumn(
            "cure_precision",
            safe_rate("true_cures", F.expr("true_cures + false_cures")),
        )
        .withColumn("cure_recall", safe_rate("true_cures", "all_cured"))
        .drop("_choice", "n_cured", "all_cured")
    )


def flag_top_share(
    df: DataFrame,
    score_col: str,
    target: float = COVERAGE_TARGET,
    by: Sequence[str] = (),
    inclusive: bool = False,
) -> DataFrame:
    """Add each group's `threshold` and each row's flag. `df` is read twice, so materialise it if it is expensive."""
    thresholds_df = choose_thresholds(df, score_col, targets=[target], by=by).select(
        *by, "threshold"
    )
    return join_group_summary(df, thresholds_df, by).withColumn(
        FLAG_COLUMN, is_flagged(score_col, F.col("threshold"), inclusive)
    )
