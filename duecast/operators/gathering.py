"""Repartition by key once, into partitions whose size doesn't grow with the table.

Aggregations, windows and joins that include the partition key then need no further shuffle. Partitions are sized by
row count, because adaptive query execution uses compressed bytes, a poor predictor of the size of wide feature rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.duecast.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
# Small tables are still parallelised across cores, as long as each task gets at least this many rows.
_MIN_ROWS_PER_TASK = 5000
# A cluster under-reports its cores while executors are starting.
_MIN_CORES = 8


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of narrow rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks to use for `n_rows` narrow rows."""
    cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    return max(
        ceil(n_rows / rows_per_task(spark)), min(cores, n_rows // _MIN_ROWS_PER_TASK), 2
    )


@dataclass(frozen=True)
class Gathering:
    """A plan for hash-partitioning rows by the `owner` column.

    `heavy` holds the hot keys, which have more rows than fit in one task. There are always fewer than `n_tasks`.
    """

    owner: str
    n_tasks: int
    heavy: frozenset

    @classmethod
    def measured(cls, key: str, *dfs: DataFrame) -> "Gathering":
        """Build a plan by counting rows per key in one pass over the key column. Null is treated as a regular key."""
        key_counts = (
            reduce(DataFrame.union, [df.select(key) for df in dfs]).groupBy(key).count()
        )
        return cls.of_sizes(key, key_counts)

    @classmethod
    def of_sizes(cls, key: str, key_counts: DataFrame) -> "Gathering":
        """Build a plan from precomputed counts: one row per key, with a `count` column."""
        spark = key_counts.sparkSession
        hot_key = F.when(F.col("count") > rows_per_task(spark), F.struct(key))
        n_rows, hot_keys = key_counts.agg(
            F.sum("count"), F.collect_list(hot_key)
        ).first()
        return cls(
            key,
            get_task_count(spark, n_rows or 0),
            frozenset(value for (value,) in hot_keys),
        )

    def apply(
        self,
        transform: Callable[..., DataFrame],
        *dfs: DataFrame,
        for_heavy: Callable[..., DataFrame] | None = None,
    ) -> DataFrame:
        """Return `transform(*dfs)`, partitioned by key.

        `transform` must process each key independently and keep the key column. Hot keys are processed separately,
        by `for_heavy` if given, and stay distributed across tasks. Only their result is repartitioned by key, so it
        should be small.
        """
        regular_df, *hot_dfs = self.computed(transform, *dfs, for_heavy=for_heavy)
        return reduce(DataFrame.union, map(self._gathered, hot_dfs), regular_df)

    def computed(
        self,
        transform: Callable[..., DataFrame],
        *dfs: DataFrame,
        for_heavy: Callable[..., DataFrame] | None = None,
    ) -> list[DataFrame]:
        """Return the results that `apply` unions: one for the regular keys, then one for the hot keys, if any."""
        if not self.heavy:
            return [transform(*map(self._gathered, dfs))]
        key = F.col(self.owner)
        is_hot = F.when(key.isNull(), None in self.heavy).otherwise(
            key.isin(sorted(self.heavy - {None}))
        )
        regular_df = transform(*[self._gathered(df.filter(~is_hot)) for df in dfs])
        return [
            regular_df,
            (for_heavy or transform)(*[df.filter(is_hot) for df in dfs]),
        ]

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_tasks, self.owner)
