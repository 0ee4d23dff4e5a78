"""Loan features stored as separate, co-bucketed tables that can be joined without a shuffle.

Each table is built from one source and can be rebuilt independently when that source changes. All are catalog tables
bucketed identically by `loan_id` and sorted by loan and date. Only the history table has a row for every overdue day.
The others are sparse, with rows only on days with events, and are forward-filled by an as-of join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.features.latest_known import get_daily_bureau_scores
from duecast.features.loan_context import (
    derive_contact_features,
    aggregate_daily_calls,
    with_calendar,
    with_loan_attributes,
)
from duecast.features.loan_history import ALL_HISTORY_FEATURES, with_history_features
from duecast.features.panel import daily_panel
from duecast.features.repayments import (
    REPAYMENT_CHANNEL_FEATURES,
    build_repayment_features,
)
from duecast.functions.dates import to_day, in_window
from duecast.operators.gathering import get_task_count
from duecast.operators.joins import join_as_of
from duecast.operators.outcomes import successful_repayments
from duecast.session import run_concurrently
from duecast.sources.catalog import BucketSpec, Catalog, NamedTable
from duecast.sources.lake import Lake


def _history(lake: Lake) -> DataFrame:
    overdue_df = with_history_features(
        daily_panel(lake["loan_days"]), ALL_HISTORY_FEATURES, "dpd", "total_outstanding"
    ).filter("dpd > 0")
    return with_loan_attributes(with_calendar(overdue_df.drop("dpd")), lake["loans"])


def _build_repayment_table(lake: Lake) -> DataFrame:
    repayment_days_df = successful_repayments(lake["repayments"]).select(
        "loan_id", to_day("paid_at").alias("full_date")
    )
    return build_repayment_features(repayment_days_df, lake["repayments"])


TABLE_BUILDERS: dict[str, Callable[[Lake], DataFrame]] = {
    "history": _history,
    "repayments": _build_repayment_table,
    "calls": lambda lake: aggregate_daily_calls(
        lake["collection_calls"], "called_at", "disposition"
    ),
    "bureau": lambda lake: get_daily_bureau_scores(lake["model_scores"]),
}


@dataclass(frozen=True)
class LoanParts:
    """The loan feature tables in a catalog. Each bucket is read by one task, so aim for about 200 MB per bucket.

    If `n_buckets` is not set, the bucket count of the existing tables is reused. On the first write it is derived from
    the number of loan-days, with the session's shuffle partition count as a minimum.
    """

    catalog: Catalog
    n_buckets: int | None = None

    def table(self, name: str) -> NamedTable:
        """Return the bucketed feature table with the given name."""
        n_buckets = self.n_buckets or self._fewest_buckets
        return self.catalog.bucketed_table(
            f"loan_part_{name}", BucketSpec(n_buckets, "loan_id", ["full_date"])
        )

    def store(
        self, lake: Lake, table_names: Sequence[str] = tuple(TABLE_BUILDERS)
    ) -> None:
        """Rebuild some or all feature tables from their sources. A table whose build fails keeps its existing rows.

        Mismatched bucket counts would force a shuffle in every later build, so the count can only be changed for all
        tables at once.
        """
        stored_counts = {
            name: count
            for name in TABLE_BUILDERS
            if (count := self.table(name).stored_buckets())
        }
        retained_counts = {
            count for name, count in stored_counts.items() if name not in table_names
        }
        n_buckets = (
            self.n_buckets
            or max(retained_counts or stored_counts.values(), default=None)
            or self._buckets_for(lake)
        )
        target = replace(self, n_buckets=n_buckets)
        if retained_counts - {target.n_buckets}:
            raise ValueError(
                f"The stored parts have {stored_counts} buckets. Store all parts to change their number"
            )
        run_concurrently(
            lake.spark,
            *[
                partial(target.table(name).replace, TABLE_BUILDERS[name](lake))
                for name in table_names
            ],
        )

    def assemble(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Join all feature tables for each overdue loan-day in `[start, end)`, using the latest values as of that day."""
        # Spark only preserves bucketing through a union if the bucket key is aliased to a different name.
        table_dfs = (
            self.table(name).read().withColumnRenamed("loan_id", "loan")
            for name in TABLE_BUILDERS
        )
        history_df, *sparse_dfs = (
            df.filter(in_window("full_date", None, end)) for df in table_dfs
        )
        joined_df = join_as_of(
            history_df.filter(in_window("full_date", start)),
            sparse_dfs,
            "loan",
            "full_date",
        )
        features_df = derive_contact_features(
            joined_df.fillna(0, list(REPAYMENT_CHANNEL_FEATURES.features))
        )
        return features_df.withColumnRenamed("loan", "loan_id").withColumn(
            "was_called", F.col("was_called") == 1
        )

    @property
    def _fewest_buckets(self) -> int:
        return int(self.catalog.spark.conf.get("spark.sql.shuffle.partitions"))

    def _buckets_for(self, lake: Lake) -> int:
        n_loan_days = lake["loan_days"].count() if "loan_days" in lake else 0
        return max(get_task_count(lake.spark, n_loan_days), self._fewest_buckets)
