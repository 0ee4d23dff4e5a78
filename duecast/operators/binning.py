"""Exact decile binning for any number of features at once.

Sorting every value of every feature would shuffle the table several times over. Instead, values are pre-aggregated
into narrow ranges. Nearly every range falls within a single decile, so only the values in the few ranges that span
a decile boundary are re-read and sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.operators.joins import null_safe_join, broadcast_if_small
from duecast.operators.ordering import with_running_totals
from duecast.sources.scratch import checkpoint_df

DECILES = 10
MISSING_BIN = -1

# Values that match to this many significant bits share a range, giving a relative range width of about 0.1%.
RANGE_BITS = 11


def _round_to_range(value_col: str) -> Column:
    """Round a double to `RANGE_BITS` bits using Veltkamp splitting. Very large values overflow to infinity."""
    scaled = f"({value_col} * {2 ** (53 - RANGE_BITS) + 1}D)"
    return F.expr(f"nanvl({scaled} - ({scaled} - {value_col}), {scaled})")


def _decile_index(position_sql: str) -> Column:
    return F.expr(f"IF(value IS NULL, NULL, {DECILES} * ({position_sql}) DIV n_known)")


def _value_positions(
    df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Aggregate values into buckets that each fall within one bin.

    Each bucket has its maximum `value`, its row count `n`, and its offset `n_below` among `n_known` non-null values.
    """
    bucketed_df = df.withColumn("range", _round_to_range("value"))
    range_keys = [*group_cols, "range"]
    aggs = [F.count("*").alias("n"), *[F.sum(name).alias(name) for name in sum_cols]]

    # The range count is bounded by the double format, not by data volume, so one window partition per group is safe.
    non_null_count = F.expr("IF(value IS NULL, 0, n)")
    group_window = Window.partitionBy(*group_cols)
    ranges_df = checkpoint_df(
        bucketed_df.groupBy(*range_keys)
        .agg(F.min("value").alias("low"), F.max("value").alias("value"), *aggs)
        .withColumn(
            "n_below",
            F.sum(non_null_count).over(group_window.orderBy("range")) - non_null_count,
        )
        .withColumn("n_known", F.sum(non_null_count).over(group_window))
    )
    spans_boundary = F.coalesce(
        F.expr("low < value")
        & (_decile_index("n_below") < _decile_index("n_below + n - 1")),
        F.lit(False),
    )
    boundary_df = ranges_df.filter(spans_boundary).select(
        *range_keys, "n_below", "n_known"
    )
    if boundary_df.isEmpty():
        return ranges_df

    matched_df = null_safe_join(
        bucketed_df, broadcast_if_small(boundary_df), range_keys, "inner"
    )
    totals_df = with_running_totals(
        matched_df.groupBy(*boundary_df.columns, "value").agg(*aggs),
        range_keys,
        ["value"],
        ["n"],
    )
    exact_df = totals_df.withColumn("n_below", F.expr("n_below + running_n - n"))
    return ranges_df.filter(~spans_boundary).unionByName(
        exact_df, allowMissingColumns=True
    )


def decile_bins(
    df: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and non-empty `bin` of `value`, with the row count `n` and the sums of `sum_cols`.

    `value` must be finite or null. A group's edges are its values at the ascending positions `ceil(i * n / 10)`,
    deduplicated. A value's bin is the number of edges strictly below it, and nulls go to bin -1. `upper_edge` is
    null for a bin with no upper bound.
    """
    deciles_df = (
        _value_positions(df, group_cols, sum_cols)
        .groupBy(*group_cols, _decile_index("n_below").alias("tenth"))
        .agg(
            F.max("value").alias("upper_edge"),
            *[F.sum(name).alias(name) for name in ("n", *sum_cols)],
        )
    )
    return deciles_df.withColumns(
        {
            "bin": (
                F.count("tenth").over(Window.partitionBy(*group_cols).orderBy("tenth"))
                - 1
            ).cast("int"),
            "upper_edge": F.when(F.col("tenth") < DECILES - 1, F.col("upper_edge")),
        }
    ).drop("tenth")


def assign_bin(value_col: str, edges_col: str) -> Column:
    """Return a value's bin index given an array of edges. The comparisons are unrolled to allow Spark codegen."""
    bin_index_sql = " + ".join(
        f"IF(get({edges_col}, {index}) < {value_col}, 1, 0)"
        for index in range(DECILES - 1)
    )
    return F.expr(f"IF({value_col} IS NULL, {MISSING_BIN}, {bin_index_sql})")
