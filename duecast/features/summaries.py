"""Incremental borrower features: aggregates are stored so that each run reads only newly loaded messages and entries.

Each refresh aggregates the new rows into daily measures per borrower and appends them as a new *load*. Measures are
additive across loads, so a late-arriving row just adds a summary row for its event date. There are two exceptions: a
late row can change a customer's first-seen date, or the dates on which a credit was settled. For only those customers
and credits, a load retracts and recomputes the earlier values, using narrow logs of first-seen dates and credit payments.

`fold` rolls up the days that are older than every trailing window into one opening-state row per borrower. Features
are then computed from only the opening state and the recent months. Borrowers who later receive a row dated before
their opening state are recomputed from their daily summaries, never from raw events.

`compact` merges the latest loads into one, so that the number of loads to list and read grows logarithmically with
the size of the history rather than with the number of refreshes.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecast.features import ledger, messages, recoveries, running
from duecast.features.timeline import BORROWER, Family
from duecast.functions.dates import moment, month_start
from duecast.functions.sql import named
from duecast.operators.gathering import Gathering
from duecast.operators.joins import broadcast_if_small, filter_by_keys
from duecast.session import run_concurrently
from duecast.sources import files
from duecast.sources.lake import Lake
from duecast.sources.scratch import checkpoint_df, staging
from duecast.sources.warehouse import Table, Warehouse

SOURCE_TABLES = ("bank_messages", "ledger_entries")
TIMELINE_FAMILIES = {
    "messages": messages.ALL_MESSAGE_FEATURES,
    "entries": ledger.ALL_ENTRY_FEATURES,
    "settlements": ledger.ALL_SETTLEMENT_FEATURES,
}
ALL_BORROWER_FEATURES = tuple(
    name for family in TIMELINE_FAMILIES.values() for name in family.features
)

_BORROWER_DAY_KEY = [BORROWER.owner, BORROWER.day]
_CUSTOMER_KEY = ["user_id", "new_customer_id"]
_LOG_TABLES = (*TIMELINE_FAMILIES, "customers", "credits")


class _LoadState(NamedTuple):
    """The number of committed loads, each source's `loaded_at` watermark, and the loads superseded by compaction."""

    n_loads: int
    taken: dict[str, str]
    superseded: Sequence[int] = ()


def _aggregate_daily(
    events: DataFrame, family: Family, retracted: DataFrame | None = None
) -> DataFrame:
    """Aggregate events into daily measures, appending negated measures for any `retracted` events."""
    daily = events.groupBy(*_BORROWER_DAY_KEY).agg(*named(family.daily))
    if retracted is not None:
        retracted_daily = _aggregate_daily(
            retracted.to(events.schema.toNullable()), family
        )
        daily = daily.union(
            retracted_daily.selectExpr(
                *_BORROWER_DAY_KEY, *[f"-{name}" for name in family.daily]
            )
        )
    return daily


def _get_first_seen_dates(customers: DataFrame) -> DataFrame:
    return customers.groupBy(*_CUSTOMER_KEY).agg(F.min("as_of").alias("as_of"))


def _compact_log(log_name: str, df: DataFrame) -> DataFrame:
    """Merge the rows of several loads into the fewest equivalent rows, preserving column types."""
    if log_name == "customers":
        return _get_first_seen_dates(df)
    if log_name == "credits":
        compacted = recoveries.aggregate_credit_movements(df)
    else:
        measures = named(running.from_summaries(TIMELINE_FAMILIES[log_name]).daily)
        compacted = df.groupBy(*_BORROWER_DAY_KEY).agg(
            *measures, F.max("changed_in").alias("changed_in")
        )
    return compacted.to(df.select(*compacted.columns).schema)


def _build_settlement_events(movements: DataFrame) -> DataFrame:
    return recoveries.with_expiry_events(
        recoveries.build_settlement_events(
            recoveries.aggregate_credit_movements(movements)
        )
    )


def _build_credit_movements(entries: DataFrame) -> DataFrame:
    return recoveries.build_credit_movements(ledger.without_copies(entries))


def _aggregate_daily_messages(typed: DataFrame) -> DataFrame:
    return _aggregate_daily(
        messages.without_copies(typed), TIMELINE_FAMILIES["messages"]
    )


def _compute_entry_deltas(
    entries: DataFrame, known: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return daily deltas for new entries, correcting the first-seen dates of `known` customers also in `incoming`."""
    events = ledger.without_copies(entries).unionByName(
        _get_first_seen_dates(known.union(incoming)), allowMissingColumns=True
    )
    return _aggregate_daily(
        events, TIMELINE_FAMILIES["entries"], _get_first_seen_dates(known)
    )


def _compute_settlement_deltas(
    known: DataFrame, incoming: DataFrame, firsts: DataFrame
) -> DataFrame:
    """Return the daily deltas from adding `incoming` credit movements to those already `known` for the same credits."""
    events = _build_settlement_events(known.union(incoming)).unionByName(
        firsts, allowMissingColumns=True
    )
    return _aggregate_daily(
        events, TIMELINE_FAMILIES["settlements"], _build_settlement_events(known)
    )


@dataclass(frozen=True)
class BorrowerSummaries:
    """Borrower aggregates stored in a warehouse. Supports only one writer at a time."""

    warehouse: Warehouse
    name: str = "borrower_summaries"

    def refresh(self, lake: Lake, loaded_before: datetime | None = None) -> None:
        """Ingest the rows loaded since the last refresh, and before `loaded_before` if given.

        A load is committed by the final state write, so an interrupted refresh is safe to rerun. If a source is still
        writing rows with a given `loaded_at`, pass it as `loaded_before`, since each `loaded_at` is ingested only once.
        """
        n_loads, watermarks, superseded = self._progress()
        new_rows = {
            source: self._new_rows(lake[source], watermarks.get(source), loaded_before)
            for source in SOURCE_TABLES
        }
        max_loaded_at = {
            source: df.agg(F.max("loaded_at")).first()[0]
            for source, df in new_rows.items()
        }
        if n_loads and not any(max_loaded_at.values()):
            return
        steps = self._take_in_messages, self._take_in_ledger
        run_concurrently(
            lake.spark,
            *[
                partial(step, new_rows[source])
                for step, source in zip(steps, SOURCE_TABLES)
            ],
        )
        watermarks |= {
            source: loaded_at.isoformat()
            for source, loaded_at in max_loaded_at.items()
            if loaded_at
        }
        self.warehouse.leave_note(
            self.name, json.dumps(_LoadState(n_loads + 1, watermarks, superseded))
        )

    def loads(self) -> list[int]:
        """Return the active load numbers, oldest first."""
        state = self._progress()
        return sorted(set(range(1, state.n_loads + 1)).difference(state.superseded))

    def compact(self, full: bool = False) -> list[str]:
        """Merge the latest loads, or all loads if `full` is set, into a new one. Feature values are unchanged.

        Old loads that are each larger than all later ones combined are skipped, so a daily run rarely rewrites the full
        history. Like a refresh, a compaction is committed by the final state write. Returns the superseded folders,
        which remain available to in-flight reads until the caller expires them.
        """
        spark, loads, (n_loads, watermarks, superseded) = (
            self.warehouse.spark,
            self.loads(),
            self._progress(),
        )
        sizes = [
            sum(
                files.size_under(spark, self._folder(log_name, load_no))
                for log_name in _LOG_TABLES
            )
            for load_no in loads
        ]
        while loads and not full and sizes[0] > sum(sizes[1:]):
            del loads[0], sizes[0]
        if len(loads) < 2:
            return []
        compacted = {
            log_name: _compact_log(log_name, self._read(log_name, loads))
            for log_name in _LOG_TABLES
        }
        run_concurrently(
            spark,
            *[
                partial(self._write, log_name, df, rebalance=True)
                for log_name, df in compacted.items()
            ],
        )
        self.warehouse.leave_note(
            self.name,
            json.dumps(_LoadState(n_loads + 1, watermarks, [*superseded, *loads])),
        )
        return [
            self._folder(log_name, load_no)
            for load_no in loads
            for log_name in _LOG_TABLES
        ]

    def fold(self, first_day: date) -> None:
        """Advance the opening state to the last month end before the lookback window of `first_day`.

        Feature values are unchanged, including for earlier days. Those from `first_day` on become cheaper to compute.
        """
        run_concurrently(
            self.warehouse.spark,
            *[
                partial(self._fold, timeline, first_day)
                for timeline in TIMELINE_FAMILIES
            ],
        )

    def features(
        self,
        borrower_days: DataFrame,
        feature_names: Sequence[str] = ALL_BORROWER_FEATURES,
    ) -> DataFrame:
        """Return message or ledger features per distinct borrower and day, matching a full recompute from raw rows."""
        first_day, last_day = (
            day or date.max
            for day in borrower_days.agg(
                F.min(BORROWER.day), F.max(BORROWER.day)
            ).first()
        )
        feature_groups = []
        for timeline, family in TIMELINE_FAMILIES.items():
            if (requested := family.only(feature_names)).features:
                history, requested = self._history(
                    timeline,
                    requested,
                    first_day - timedelta(days=running.reach(requested)),
                )
                feature_groups.append(
                    BORROWER.features(
                        borrower_days,
                        history.filter(F.col(BORROWER.day) <= last_day),
                        requested,
                    )
                )
        return reduce(
            lambda left, right: left.join(right, _BORROWER_DAY_KEY), feature_groups
        ).select(*_BORROWER_DAY_KEY, *feature_names)

    @staticmethod
    def _new_rows(
        df: DataFrame, watermark: str | None, loaded_before: datetime | None
    ) -> DataFrame:
        if watermark:
            df = df.filter(
                F.col("loaded_at") > moment(datetime.fromisoformat(watermark))
            )
        return (
            df.filter(F.col("loaded_at") < moment(loaded_before))
            if loaded_before
            else df
        )

    def _take_in_messages(self, df: DataFrame) -> None:
        normalized = messages.normalize_messages(df)
        self._write(
            "messages",
            Gathering.measured(BORROWER.owner, normalized).apply(
                _aggregate_daily_messages, normalized
            ),
        )

    def _take_in_ledger(self, df: DataFrame) -> None:
        # Duplicates share the same `loaded_at`, so deduplicating within a load is enough.
        with staging(ledger.normalize_entries(df)) as entries:
            by_merchant = Gathering.measured(BORROWER.owner, entries)
            steps = self._take_in_entries, self._take_in_settlements
            run_concurrently(
                df.sparkSession,
                *[partial(step, entries, by_merchant) for step in steps],
            )

    def _take_in_entries(self, entries: DataFrame, by_merchant: Gathering) -> None:
        known, incoming = self._record(
            "customers", ledger.get_customer_first_seen_dates(entries), _CUSTOMER_KEY
        )
        self._write(
            "entries",
            by_merchant.apply(_compute_entry_deltas, entries, known, incoming),
        )

    def _take_in_settlements(self, entries: DataFrame, by_merchant: Gathering) -> None:
        movements = reduce(
            DataFrame.union,
            by_merchant.computed(
                _build_credit_movements, entries.filter("is_credit OR is_debit")
            ),
        )
        known, incoming = self._record("credits", movements, ["user_id", "credit_id"])
        by_creditor = Gathering.measured(BORROWER.owner, known, incoming)
        first_transactions = recoveries.get_first_transactions(entries)
        self._write(
            "settlements",
            by_creditor.apply(
                _compute_settlement_deltas, known, incoming, first_transactions
            ),
        )

    def _record(
        self, log_name: str, df: DataFrame, key: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Write a load's customer or credit records. Return the existing records with matching keys and the new ones."""
        incoming = self._write(log_name, df)
        if not self._progress().n_loads:
            return incoming.limit(0), incoming
        known = self._read(log_name).join(
            broadcast_if_small(incoming.select(*key).distinct()), key, "left_semi"
        )
        return checkpoint_df(known.select(*incoming.columns)), incoming

    def _history(
        self, timeline: str, family: Family, max_cutoff: date
    ) -> tuple[DataFrame, Family]:
        """Return the minimal stored history needed for days after `max_cutoff`, and the family adapted to read it."""
        summaries = self._read(timeline)
        family = running.from_summaries(family)
        cutoff, n_covered_loads = self._folded(timeline)
        if cutoff is None or cutoff > max_cutoff:
            return summaries, family
        before_cutoff = summaries.filter(F.col("month") <= cutoff)
        history = summaries.filter(F.col("month") > cutoff)
        opening_state = self._openings(timeline).read()
        # The `changed_in` filter implies the `load_no` filter, but only `load_no` prunes the partitions of covered loads.
        late_rows = before_cutoff.filter(
            (F.col("load_no") > n_covered_loads)
            & (F.col("changed_in") > n_covered_loads)
        )
        stale_users = checkpoint_df(late_rows.select("user_id").distinct())
        if not stale_users.isEmpty():
            history = history.unionByName(filter_by_keys(before_cutoff, stale_users))
            opening_state = opening_state.join(stale_users, "user_id", "left_anti")
        return history.unionByName(
            opening_state, allowMissingColumns=True
        ), running.build_incremental_family(family)

    def _fold(self, timeline: str, first_day: date) -> None:
        family = TIMELINE_FAMILIES[timeline]
        n_loads = self._progress().n_loads
        cutoff = (first_day - timedelta(days=running.reach(family) - 1)).replace(
            day=1
        ) - timedelta(days=1)
        if self._folded(timeline) == (cutoff, n_loads):
            return
        history, state_family = self._history(
            timeline, running.build_opening_state_family(family, BORROWER), cutoff
        )
        history = history.filter(F.col("month").isNull() | (F.col("month") <= cutoff))
        closing_state = BORROWER.features(
            history.select("user_id").distinct().withColumn("as_of", F.lit(cutoff)),
            history,
            state_family,
        )
        with staging(
            closing_state.withColumns(
                {running.IS_OPENING_COLUMN: F.lit(True), "load_no": F.lit(n_loads)}
            )
        ) as opening_state:
            self._openings(timeline).replace(opening_state)

    def _openings(self, timeline: str) -> Table:
        return self.warehouse.table(f"{self.name}_{timeline}_openings")

    def _folded(self, timeline: str) -> tuple[date | None, int]:
        """Return the cutoff date of a timeline's opening state and the number of loads it covers."""
        table = self._openings(timeline)
        first_row = (
            table.read().select("as_of", "load_no").first() if table.exists() else None
        )
        return tuple(first_row or (None, 0))

    def _progress(self) -> _LoadState:
        return _LoadState(*json.loads(self.warehouse.note(self.name) or "[0, {}]"))

    def _folder(self, log_name: str, load_no: int) -> str:
        return self.warehouse.folder(self.name, log_name, f"load_no={load_no}")

    def _write(
        self, log_name: str, df: DataFrame, rebalance: bool = False
    ) -> DataFrame:
        """Write rows to the pending load, overwriting any output from an interrupted attempt.

        Summaries are partitioned by month. Each task writes a file per month; `rebalance` trades a shuffle for fewer files.
        """
        spark = df.sparkSession
        path = self._folder(log_name, self._progress().n_loads + 1)
        by_month = log_name in TIMELINE_FAMILIES
        if by_month:
            df = df.withColumn("month", month_start("as_of"))
            df = (
                df.hint("rebalance", "month") if rebalance else df
            ).sortWithinPartitions("month", *_BORROWER_DAY_KEY)
        df.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", ["month"] * by_month
        )
        schema = df.drop("changed_in").schema
        files.write_text_atomic(
            spark,
            self.warehouse.folder(self.name, log_name, "_schema.json"),
            schema.json(),
        )
        return spark.read.schema(schema).parquet(path)

    def _read(self, log_name: str, loads: Sequence[int] = ()) -> DataFrame:
        """Read the given loads, or all active ones. `changed_in` is the load that last changed a row and survives compaction."""
        spark = self.warehouse.spark
        folder = self.warehouse.folder(self.name, log_name)
        if not (loads := loads or self.loads()):
            raise FileNotFoundError(
                f"{self.name} has never been refreshed in {self.warehouse.root}"
            )
        schema = StructType.fromJson(
            json.loads(files.read_text(spark, f"{folder}/_schema.json"))
        )
        reader = spark.read.schema(
            schema.add("changed_in", "integer").add("load_no", "integer")
        )
        df = reader.option("basePath", folder).parquet(
            *[self._folder(log_name, load_no) for load_no in loads]
        )
        return df.withColumn("changed_in", F.coalesce("changed_in", "load_no"))
