"""Point-in-time feature replay, using only the rows that had been loaded when each loan-day first arrived.

A *case* is a loan-day that was overdue when first loaded, at `known_at`. Rebuilding a loan's history for every case
would be quadratic in its length. Rows that arrive in order do not affect earlier cases, so cases share one snapshot
(`edition`) of the history until a late-arriving or corrected row revises a day that one of them has used. Each snapshot
goes through the standard panel and feature definitions as if it were a separate loan.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.features.loan_context import with_calendar, with_loan_attributes
from duecast.features.loan_history import ALL_HISTORY_FEATURES, with_history_features
from duecast.features.messages import BOUNCE_KINDS
from duecast.features.panel import daily_panel
from duecast.features.timeline import HORIZON_DAYS
from duecast.functions.dates import to_day
from duecast.operators.arrivals import count_arrived_events
from duecast.operators.cleaning import require_columns
from duecast.operators.gathering import Gathering, get_task_count
from duecast.session import run_concurrently
from duecast.settings import LOAN_DAY_KEYS, OUTCOME_COLUMNS
from duecast.sources.lake import Lake
from duecast.sources.scratch import new_scratch_path, staged

_REPLAY_KEY = [*LOAN_DAY_KEYS, "in_hindsight"]


class EventSource(NamedTuple):
    """A table filtered by `condition`, with its event ID (`key`), entity ID (`owner`) and event time (`moment`) columns."""

    table: str
    key: str
    owner: str
    moment: str
    condition: str

    def read(self, lake: Lake) -> DataFrame:
        """Return deduplicated events with their event ID, entity ID, `day` and `loaded_at`."""
        events_df = (
            lake[self.table]
            .filter(self.condition)
            .dropna(subset=[self.owner, self.moment])
        )
        return events_df.select(
            self.key, self.owner, to_day(self.moment).alias("day"), "loaded_at"
        ).distinct()


_REPAYMENT_EVENTS = EventSource(
    "repayments", "repayment_id", "loan_id", "paid_at", "pay_status = 'success'"
)
_TRANSACTION_EVENTS = EventSource(
    "ledger_entries",
    "entry_id",
    "user_id",
    "entry_at",
    "entry_kind IN ('credit', 'debit')",
)
_HORIZONS = {f"last{days}_days": days for days in HORIZON_DAYS} | {"until_now": None}


def _message_event_source(kind: str) -> EventSource:
    return EventSource(
        "bank_messages", "message_id", "user_id", "sent_at", f"adverse_kind = '{kind}'"
    )


# Maps each event count feature to its source and lookback window in days (None for all history).
EVENT_COUNTS = {
    "total_repayments_until_now": (_REPAYMENT_EVENTS, None),
    "d_1_txns": (_TRANSACTION_EVENTS, 1),
    "d_30_txns": (_TRANSACTION_EVENTS, 30),
    "total_trxns": (_TRANSACTION_EVENTS, None),
    **{
        f"num_{kind}_{name}": (_message_event_source(kind), days)
        for kind in BOUNCE_KINDS
        for name, days in _HORIZONS.items()
    },
}


def _get_point_in_time_versions(loan_days: DataFrame, join: str = "merge") -> DataFrame:
    """Return the loan-day versions that cases can distinguish, with `tick` counting the loan's earlier case load times.

    Only the latest version loaded between two consecutive cases is kept, so a loan's row count is bounded by its date
    range rather than by the number of loads.
    """
    first_load_aggs = F.min("loaded_at").alias("known_at"), F.expr(
        "min_by(dpd, loaded_at) > 0 AS came_overdue"
    )
    cases_df = (
        loan_days.groupBy(*LOAN_DAY_KEYS).agg(*first_load_aggs).filter("came_overdue")
    )
    case_times_df = cases_df.groupBy("loan_id").agg(
        F.collect_set("known_at").alias("ticks")
    )
    load_interval = F.size(
        F.filter("ticks", lambda known_at: known_at < F.col("loaded_at"))
    ).alias("tick")
    latest_value_aggs = [
        F.max_by(name, "loaded_at").alias(name)
        for name in loan_days.columns
        if name not in LOAN_DAY_KEYS
    ]
    return (
        loan_days.join(case_times_df.hint(join), "loan_id")
        .groupBy(*LOAN_DAY_KEYS, load_interval)
        .agg(*first_load_aggs, *latest_value_aggs)
    )


def editions(loan_days: DataFrame) -> DataFrame:
    """Return loan-day versions, each with an `editions` array of the snapshots that contain it.

    Only snapshots needed for a case or for the hindsight view are listed. Rows flagged `is_case` carry the case's own
    snapshot (`edition`) and the loan's final snapshot (`last_edition`), which reflects all loaded rows. Every version
    of a case's loan-day carries that case's `known_at`.
    """
    loan_window = Window.partitionBy("loan_id")
    version_window = Window.partitionBy(*LOAN_DAY_KEYS).orderBy("tick")
    preceding_window, cumulative_window = (
        loan_window.orderBy("tick").rangeBetween(Window.unboundedPreceding, end)
        for end in (-1, 0)
    )
    is_revision = F.col("full_date") <= F.expr(
        "max(IF(is_case, full_date, NULL))"
    ).over(preceding_window)
    return (
        Gathering.measured("loan_id", loan_days)
        .apply(
            _get_point_in_time_versions,
            loan_days,
            for_heavy=partial(_get_point_in_time_versions, join="broadcast"),
        )
        .withColumn(
            "is_case",
            F.col("came_overdue") & (F.row_number().over(version_window) == 1),
        )
        .withColumn(
            "known_at",
            F.first(F.when(F.col("is_case"), F.col("known_at"))).over(version_window),
        )
        .withColumn("revision", F.when(is_revision, F.col("tick")).otherwise(0))
        .withColumn("edition", F.max("revision").over(cumulative_window))
        .withColumn("last_edition", F.max("revision").over(loan_window))
        .withColumn(
            "needed",
            F.expr(
                "collect_set(IF(is_case OR edition = last_edition, edition, NULL))"
            ).over(loan_window),
        )
        .withColumn(
            "superseded",
            F.coalesce(
                F.lead("edition").over(version_window), F.col("last_edition") + 1
            ),
        )
        .withColumn(
            "editions",
            F.expr("filter(needed, one -> edition <= one AND one < superseded)"),
        )
        .select(
            *loan_days.columns,
            "editions",
            "is_case",
            "known_at",
            "edition",
            "last_edition",
        )
    )


def _replay_loan_features(versions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return two rows of history features per case: one from its own snapshot, one from the final one (`in_hindsight`)."""
    known_at_cols = {
        "as_known": F.expr("IF(is_case AND book = edition, known_at, NULL)"),
        "with_hindsight": F.expr("IF(book = last_edition, known_at, NULL)"),
    }
    snapshot_key = F.struct(F.col("loan_id").alias("loan"), "book")
    snapshots_df = versions_df.withColumn("book", F.explode("editions")).withColumns(
        known_at_cols | {"loan_id": snapshot_key}
    )
    # A snapshot has one version per day, so a single shuffle by snapshot serves both the panel and its window functions.
    n_tasks = get_task_count(versions_df.sparkSession, snapshots_df.count())
    panel_df = daily_panel(
        snapshots_df.drop("editions").repartition(n_tasks, "loan_id"),
        keep=list(known_at_cols),
        n_tasks=n_tasks,
    )
    history_df = with_history_features(
        panel_df,
        ALL_HISTORY_FEATURES.only(set(columns) - set(OUTCOME_COLUMNS)),
        "total_outstanding",
        *known_at_cols,
    )
    unpivoted_df = history_df.selectExpr(
        "*",
        "stack(2, false, as_known, true, with_hindsight) AS (in_hindsight, known_at)",
    )
    return (
        unpivoted_df.filter("known_at IS NOT NULL")
        .drop(*known_at_cols)
        .withColumn("loan_id", F.col("loan_id.loan"))
    )


def _count_events(lake: Lake, cases_df: DataFrame, name: str) -> DataFrame:
    source, lookback_days = EVENT_COUNTS[name]
    first_day = (
        F.date_sub("full_date", lookback_days - 1)
        if lookback_days
        else F.lit(None).cast("date")
    )
    date_ranges_df = cases_df.withColumns(
        {"first_day": first_day, "last_day": F.col("full_date")}
    )
    counts_df = count_arrived_events(
        date_ranges_df, source.read(lake), source.owner, LOAN_DAY_KEYS
    )
    return counts_df.withColumnsRenamed(
        {"n_known": f"{name}_known", "n_ever": f"{name}_ever"}
    )


def replay_features(
    lake: Lake, columns: Sequence[str], staging_dir: str | None = None
) -> DataFrame:
    """Return two rows per case with `known_at` and the requested features: point-in-time and `in_hindsight`.

    Supports loan history features, loan terms (treated as always known) and `EVENT_COUNTS`. Any other feature raises an
    error. The hindsight row is present even if a later correction made the day no longer overdue. The result reads
    intermediate data from a new `staging_dir`, which the caller may delete once the result has been written.
    """
    staging_dir = staging_dir or new_scratch_path(lake.spark, "replay")
    count_cols = [name for name in columns if name in EVENT_COUNTS]
    versions_df = staged(editions(lake["loan_days"]), f"{staging_dir}/versions")
    history_df = with_calendar(_replay_loan_features(versions_df, columns))
    cases_df = with_loan_attributes(
        versions_df.filter("is_case").select(*LOAN_DAY_KEYS, "known_at"), lake["loans"]
    )
    loan_term_cols = [
        name
        for name in cases_df.columns
        if name in columns and name not in history_df.columns
    ]
    cases_df = staged(
        cases_df.select(
            *dict.fromkeys([*LOAN_DAY_KEYS, "known_at", "user_id", *loan_term_cols])
        ),
        f"{staging_dir}/cases",
    )
    loan_features_df = history_df.join(
        cases_df.select(*LOAN_DAY_KEYS, *loan_term_cols).hint("merge"),
        list(LOAN_DAY_KEYS),
    )
    require_columns(
        loan_features_df,
        [name for name in columns if name not in count_cols],
        "The replay",
    )

    count_dfs = run_concurrently(
        lake.spark,
        *[partial(_count_events, lake, cases_df, name) for name in count_cols],
    )
    joined_df = reduce(
        lambda left, right: left.join(right.hint("merge"), list(LOAN_DAY_KEYS), "left"),
        count_dfs,
        loan_features_df,
    )
    joined_df = joined_df.withColumns(
        {
            name: F.expr(f"IF(in_hindsight, {name}_ever, {name}_known)")
            for name in count_cols
        }
    )
    return joined_df.select(*_REPLAY_KEY, "known_at", *columns)
