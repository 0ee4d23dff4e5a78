"""Exact running totals and ranks over groups of any size.

A window function processes a whole group in one task. Here rows are instead range-partitioned into partitions
of similar size, however few or skewed the groups are. Windows run within each partition, and groups that span
partitions are then offset by their totals from the other partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.operators.joins import null_safe_join
from duecast.sources.scratch import checkpoint_df


def _partition_offsets(
    range_df: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, return the group's totals over preceding and all partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        range_df.groupBy(*by, "_slice")
        .agg(*[F.sum(c).alias(c) for c in sum_cols])
        .select(
            *by,
            "_slice",
            F.count("*").over(group_window).alias("_parts"),
            *[F.sum(c).over(preceding_window).alias(f"_earlier_{c}") for c in sum_cols],
            *[F.sum(c).over(group_window).alias(f"_total_{c}") for c in sum_cols],
        )
        .filter("_parts > 1")
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """For each column `x` in `sum_cols`, add `running_x` (including the current row) and `total_x` (the group total).

    `order_by` must be unique within each group, and `sum_cols` must not contain nulls.
    """
    # Range boundaries are sampled. Checkpointing keeps them stable across downstream reads and task retries.
    range_df = checkpoint_df(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    n_partitions = (range_df.agg(F.max("_slice")).first()[0] or 0) + 1

    partition_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Repartition by ID, since hashing the IDs would give some tasks several partitions and others none.
    local_totals = range_df.repartitionById(n_partitions, "_slice").select(
        "*",
        *[F.sum(c).over(running_window).alias(f"running_{c}") for c in sum_cols],
        *[F.sum(c).over(total_window).alias(f"total_{c}") for c in sum_cols],
    )
    if n_partitions == 1:
        return local_totals.drop("_slice")
    return null_safe_join(
        local_totals,
        F.broadcast(_partition_offsets(range_df, by, sum_cols)),
        [*by, "_slice"],
    ).select(
        *df.columns,
        *[
            F.expr(f"running_{c} + coalesce(_earlier_{c}, 0) AS running_{c}")
            for c in sum_cols
        ],
        *[F.expr(f"coalesce(_total_{c}, total_{c}) AS total_{c}") for c in sum_cols],
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `rank`, the 1-based row number within each group, and `group_size`."""
    ranked = with_running_totals(
        df.withColumn("row", F.lit(1)), by, order_by, ["row"]
    ).drop("row")
    return ranked.withColumnsRenamed({"running_row": "rank", "total_row": "group_size"})
