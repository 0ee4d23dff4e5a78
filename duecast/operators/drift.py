"""Score and feature drift against a baseline: PSI, Kullback-Leibler divergence and z-scores.

Inputs are in long format: a `value` column (null if missing), `group_cols` identifying what is measured (such as a
model or feature) and a `cohort_col` identifying the time period (such as a day or week).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.numbers import ratio
from duecast.operators.binning import DECILES, MISSING_BIN, assign_bin, decile_bins
from duecast.operators.joins import join_group_summary
from duecast.sources.scratch import checkpoint_df

# Minimum share per bin, to avoid log(0) for empty bins.
SHARE_FLOOR = 1e-6

_BINS = range(MISSING_BIN, DECILES)


def floored_share(count: Column | str, total: Column | str) -> Column:
    """Return a bin's share of the rows, floored at `SHARE_FLOOR`, or null if there are no rows."""
    share = ratio(count, total)
    return F.when(share < SHARE_FLOOR, SHARE_FLOOR).otherwise(share)


def _kl_term(actual: Column, expected: Column) -> Column:
    return actual * F.log(actual / expected)


def _bin_counts(weight_sql: str) -> Column:
    """Aggregate the row count of each bin into an array, with the missing-value bin first."""
    return F.expr(
        f"array({', '.join(f'sum(IF(bin = {bin_index}, {weight_sql}, 0))' for bin_index in _BINS)})"
    )


def fit_bins(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the baseline's decile `edges`, bin counts, row count and non-null count."""
    bins_df = decile_bins(df, group_cols)
    return bins_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("upper_edge")).alias("edges"),
        _bin_counts("n").alias("baseline_counts"),
        F.sum("n").alias("baseline_rows"),
        F.expr(f"sum(IF(bin = {MISSING_BIN}, 0, n)) AS baseline_values"),
    )


def fit_score_baseline(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return `fit_bins` plus the mean and sample standard deviation, for groups with any non-null value."""
    # Floating-point error can give constant values a tiny nonzero standard deviation, so check min < max explicitly.
    stats_df = df.groupBy(*group_cols).agg(
        F.avg("value").alias("baseline_mean"),
        F.expr("IF(min(value) < max(value), stddev_samp(value), NULL) AS baseline_sd"),
    )
    return join_group_summary(
        fit_bins(df, group_cols).filter("baseline_values > 0"), stats_df, group_cols
    )


def compute_histograms(
    df: DataFrame,
    baseline_df: DataFrame,
    cohort_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute counts per baseline bin, the row count and the mean for each group and cohort. Supports streaming."""
    binned_df = join_group_summary(
        df, baseline_df.select(*group_cols, "edges"), group_cols
    ).withColumn("bin", assign_bin("value", "edges"))
    return binned_df.groupBy(*group_cols, cohort_col).agg(
        _bin_counts("1").alias("counts"),
        F.count("*").alias("n_rows"),
        F.avg("value").alias("mean_value"),
    )


def compare_bins(
    histogram_df: DataFrame,
    baseline_df: DataFrame,
    cohort_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per cohort and bin, with the cohort and baseline shares and the cohort's PSI and KL divergence.

    Bins that are empty in both the cohort and the baseline are omitted. Metrics are null for groups without a baseline.
    """
    bins_df = (
        join_group_summary(histogram_df, baseline_df, group_cols)
        .select("*", F.posexplode("counts").alias("slot", "bin_rows"))
        .filter("bin_rows > 0 OR baseline_counts[slot] > 0")
        .withColumns(
            {
                "bin": F.col("slot") + MISSING_BIN,
                "share": floored_share("bin_rows", "n_rows"),
                "baseline_share": floored_share(
                    F.expr("baseline_counts[slot]"), "baseline_rows"
                ),
            }
        )
    )
    actual = F.col("share")
    expected = F.col("baseline_share")
    cohort_window = Window.partitionBy(*group_cols, cohort_col)
    metrics = {
        "psi": F.sum((actual - expected) * F.log(actual / expected)).over(
            cohort_window
        ),
        "kl": F.sum(_kl_term(actual, expected)).over(cohort_window),
    }
    return bins_df.withColumns(metrics).drop(
        "slot", "counts", "baseline_counts", "edges"
    )


def compute_stability_metrics(
    histogram_df: DataFrame,
    baseline_df: DataFrame,
    cohort_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return `psi` and `kl` per group and cohort, plus `z_score` if the baseline has a mean and standard deviation."""
    bins_df = compare_bins(histogram_df, baseline_df, cohort_col, group_cols)
    metrics = [
        "psi",
        "kl",
        *([_z_score()] if "baseline_sd" in baseline_df.columns else []),
    ]
    return bins_df.select(*group_cols, cohort_col, "n_rows", *metrics).dropDuplicates(
        [*group_cols, cohort_col]
    )


def _z_score() -> Column:
    return ratio(F.expr("mean_value - baseline_mean"), "baseline_sd").alias("z_score")


def z_scores(
    df: DataFrame, cohort_col: str, is_baseline: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null count, missing rate, mean and z-score of the mean for each group and cohort.

    The baseline consists of the cohorts where `is_baseline` is true. Its moments are pooled from the cohort moments,
    so the input is scanned once. The z-score is null unless the baseline has at least two distinct values.
    """
    moments_df = df.groupBy(*group_cols, cohort_col).agg(
        F.count("value").alias("n_values"),
        F.expr("(count(*) - count(value)) / count(*) AS missing_share"),
        F.avg("value").alias("mean_value"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )

    def agg_baseline(agg_func: Callable[[Column], Column], sql: str) -> Column:
        return agg_func(F.when(is_baseline, F.expr(sql))).over(
            Window.partitionBy(*group_cols)
        )

    count = agg_baseline(F.sum, "n_values")
    sum_of_squares = agg_baseline(
        F.sum, "n_values * (variance + pow(mean_value - baseline_mean, 2))"
    )
    stddev = F.when(
        agg_baseline(F.min, "low") < agg_baseline(F.max, "high"),
        F.sqrt(ratio(sum_of_squares, count - 1)),
    )
    return (
        moments_df.withColumn(
            "baseline_mean", ratio(agg_baseline(F.sum, "n_values * mean_value"), count)
        )
        .withColumn("baseline_sd", stddev)
        .select(
            *group_cols,
            cohort_col,
            "n_values",
            "missing_share",
            "mean_value",
            _z_score(),
        )
    )


def category_divergence(
    df: DataFrame, cohort_col: str, is_baseline: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the number of distinct levels, the number unseen in the baseline, and KL divergence per group and cohort.

    A baseline level contributes the same small term to every cohort it is absent from. That term is summed once
    over all levels and subtracted for the levels present, which avoids a cross join of levels and cohorts.
    """
    counts_df = checkpoint_df(
        df.groupBy(*group_cols, cohort_col, "value").agg(
            F.count("*").alias("n"), F.count_if(is_baseline).alias("n_baseline")
        )
    )
    group_window = Window.partitionBy(*group_cols)
    level_window = Window.partitionBy(*group_cols, "value")
    totals_df = (
        counts_df.groupBy(*group_cols, cohort_col)
        .agg(
            F.sum("n").alias("cohort_rows"), F.sum("n_baseline").alias("baseline_rows")
        )
        .withColumn("baseline_rows", F.sum("baseline_rows").over(group_window))
    )
    levels_df = join_group_summary(
        counts_df, totals_df, [*group_cols, cohort_col]
    ).withColumns(
        {
            "n_baseline": F.sum("n_baseline").over(level_window),
            "is_first": F.row_number().over(level_window.orderBy(cohort_col)) == 1,
        }
    )
    expected = floored_share("n_baseline", "baseline_rows")
    absent_term = _kl_term(F.lit(SHARE_FLOOR), expected)
    return (
        levels_df.groupBy(*group_cols, cohort_col)
        .agg(
            F.count("*").alias("n_levels"),
            F.expr("count_if(n_baseline = 0) AS n_new_levels"),
            F.sum(
                _kl_term(floored_share("n", "cohort_rows"), expected) - absent_term
            ).alias("kl"),
            F.sum(F.when(F.col("is_first"), absent_term)).alias("all_absent"),
        )
        .withColumn("kl", F.col("kl") + F.sum("all_absent").over(group_window))
        .drop("all_absent")
    )
