"""Build and refresh feature tables, and run the end-to-end pipeline from raw events to published flags."""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.features.loan_history import ALL_HISTORY_FEATURES, with_history_features
from duecast.features.loan_parts import LoanParts
from duecast.features.panel import daily_panel, get_distinct_loans
from duecast.features.replay import replay_features
from duecast.features.snapshot import SNAPSHOT_COLUMNS, build_snapshot
from duecast.features.summaries import BorrowerSummaries
from duecast.features.timeline import Family
from duecast.functions.dates import in_window, moment
from duecast.jobs.scoring import ScoringRun, score_and_publish
from duecast.models.releases import live_model
from duecast.operators.gathering import Gathering
from duecast.operators.joins import filter_by_keys
from duecast.operators.reconciliation import reconcile
from duecast.settings import COVERAGE_TARGET, ID_COLUMNS, LOAN_DAY_KEYS, SCORE
from duecast.sources.lake import Lake
from duecast.sources.publishing import TableStore, lower_case_columns, spelt_like
from duecast.sources.run_log import RunLog
from duecast.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    staged,
    staging,
    temporary_folder,
)
from duecast.sources.warehouse import DatePartitionedTable, Table, Warehouse

# Source tables for features, each with an aggregate that changes when a row is inserted or corrected.
_CHANGE_DETECTION_EXPRS = {
    "loans": "bit_xor(xxhash64(*))",
    "collection_calls": "max(called_at)",
    **dict.fromkeys(
        ["loan_days", "repayments", "bank_messages", "ledger_entries"], "max(loaded_at)"
    ),
}


def write_snapshot(
    lake: Lake,
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
    *,
    name: str = "feature_base",
    columns: Sequence[str] = SNAPSHOT_COLUMNS,
    loan_parts: LoanParts | None = None,
    summaries: BorrowerSummaries | None = None,
) -> DatePartitionedTable:
    """Build the snapshot for `[start, end)` and overwrite those date partitions. Temporary files are removed."""
    table = warehouse.dated_table(name, "full_date")
    with temporary_folder(lake.spark, "snapshot") as temp_dir:
        snapshot = build_snapshot(
            lake,
            columns,
            start,
            end,
            folder=temp_dir,
            loan_parts=loan_parts,
            summaries=summaries,
        )
        table.replace(
            snapshot, start, end, rebalance=False, compression=HIGH_COMPRESSION_CODEC
        )
    return table


def reconcile_snapshot(
    lake: Lake, warehouse: Warehouse, start: date | None = None, end: date | None = None
) -> Table:
    """Build the snapshot, in full or for `[start, end)`, and write a reconciliation report against the lake's copy."""
    snapshots = lake["feature_base"], write_snapshot(lake, warehouse, start, end).read()
    report = reconcile(
        *(
            df.filter(in_window("full_date", start, end)) if start or end else df
            for df in snapshots
        )
    )
    table = warehouse.table("snapshot_reconciliation", report.schema)
    table.replace(report)
    return table


class _Order(NamedTuple):
    """A feature build request, with fingerprints of the source tables taken just before the build."""

    start: str
    columns: list[str]
    run_key: str | None
    sources: dict[str, str]

    def serves(self, other: "_Order") -> bool:
        """Return whether the features built for this request can be reused for `other`."""
        if self.start > other.start or not set(other.columns) <= set(self.columns):
            return False
        if other.run_key is not None:
            return (other.run_key, other.start) == (self.run_key, self.start)
        return other.sources == self.sources


def _get_source_fingerprints(lake: Lake) -> dict[str, str]:
    fingerprint_dfs = [
        lake[name].selectExpr(
            f"'{name}'", f"concat_ws(' ', count(*), string({agg_expr}))"
        )
        for name, agg_expr in _CHANGE_DETECTION_EXPRS.items()
        if name in lake
    ]
    return dict(reduce(DataFrame.union, fingerprint_dfs).collect())


def refresh_and_score(
    lake: Lake,
    warehouse: Warehouse,
    model_name: str,
    start: date | str | None = None,
    target: float = COVERAGE_TARGET,
    run_key: str | None = None,
    store: TableStore | None = None,
) -> ScoringRun:
    """Build and write the live model's features from the raw tables, then score and publish from the start date on.

    Features use the full history, but only partitions from the start date on are built; earlier ones are untouched.
    If scoring fails, the next attempt reuses the stored features, provided that they cover its dates and inputs and
    no raw table has changed since. A retry with the same `run_key` and start date reuses them even after new loads.
    Results are published to `store`, which defaults to the warehouse.
    """
    model = live_model(lake, warehouse, model_name).model
    start = RunLog(lake, warehouse).start_date(model_name, start)
    feature_table = warehouse.dated_table(f"features_{model_name.lower()}", "full_date")
    columns = list(dict.fromkeys([*ID_COLUMNS, *map(str.lower, model.manifest.inputs)]))
    request = _Order(str(start), columns, run_key, _get_source_fingerprints(lake))
    state_key = f"{feature_table.name}_unscored_order"
    if not (pending_json := warehouse.note(state_key)) or not _Order(
        *json.loads(pending_json)
    ).serves(request):
        warehouse.leave_note(state_key, "")
        write_snapshot(lake, warehouse, start, name=feature_table.name, columns=columns)
        warehouse.leave_note(state_key, json.dumps(request))

    recent_df = feature_table.read_days(
        day for day in feature_table.days() if day >= start
    )
    run = score_and_publish(recent_df, model, store or warehouse, model_name, target)
    warehouse.leave_note(state_key, "")
    return run


def replay_scores(lake: Lake, warehouse: Warehouse, model_name: str) -> Table:
    """Write the live model's point-in-time score for every overdue loan-day, as of arrival, with its `hindsight_pd`.

    A backtest on rebuilt history sees late-arriving rows and corrections that are unavailable in production. The
    difference between the two scores measures this look-ahead bias.
    """
    model = live_model(lake, warehouse, model_name).model
    with temporary_folder(lake.spark, "replay") as temp_dir:
        features_df = replay_features(
            lake, [name.lower() for name in model.manifest.distinct_inputs], temp_dir
        )
        scored_df = staged(
            lower_case_columns(
                model.score(spelt_like(features_df, model.manifest.inputs))
            ),
            f"{temp_dir}/scored",
        )
        hindsight_df = scored_df.filter("in_hindsight").selectExpr(
            *LOAN_DAY_KEYS, f"{SCORE} AS hindsight_pd"
        )
        result_df = (
            scored_df.filter("NOT in_hindsight")
            .drop("in_hindsight")
            .join(hindsight_df, list(LOAN_DAY_KEYS))
        )
        table = warehouse.table(f"replay_{model_name.lower()}", result_df.schema)
        table.replace(result_df)
    return table


def _compute_changed_rows(
    loan_days: DataFrame, existing_df: DataFrame, family: Family, since: datetime
) -> DataFrame:
    """Return the rows inserted or updated by data loaded at or after `since`, with the change type in `row_change`."""
    affected_loans = get_distinct_loans(
        loan_days.filter(F.col("loaded_at") >= moment(since))
    )
    panel = daily_panel(
        loan_days, only=affected_loans, by_loan=Gathering.measured("loan_id", loan_days)
    )
    recomputed_df = with_history_features(panel, family)
    feature_struct = F.struct(*family.features)
    previous_df = filter_by_keys(existing_df, affected_loans).select(
        *LOAN_DAY_KEYS, feature_struct.alias("_old")
    )
    changed_df = recomputed_df.join(previous_df, list(LOAN_DAY_KEYS), "left").filter(
        ~feature_struct.eqNullSafe(F.col("_old"))
    )
    return changed_df.withColumn(
        "row_change", F.expr("IF(_old IS NULL, 'inserted', 'updated')")
    ).drop("_old")


def _get_next_watermark(loan_days: DataFrame) -> datetime:
    return (loan_days.agg(F.max("loaded_at")).first()[0] or datetime.min) + timedelta(
        microseconds=1
    )


def refresh_history(
    loan_days: DataFrame,
    warehouse: Warehouse,
    family: Family = ALL_HISTORY_FEATURES,
    loaded_before: datetime | None = None,
    name: str = "loan_history",
) -> DataFrame:
    """Incrementally refresh a history feature table from the rows loaded before `loaded_before` (default: all rows).

    Only loans with a new, late-arriving or corrected row are recomputed, and only partitions with a changed row are
    rewritten. Returns the table with a `row_change` column giving each row's change type in the latest refresh.

    The load-time span covered by a refresh is committed last, so an interrupted refresh can simply be rerun. Rows
    are tagged with the span's start, which is the same on retry and is empty for the initial build.
    """
    table = warehouse.dated_table(name, "full_date")
    state_key = f"{name}_loads"
    span_start, _, span_end = warehouse.note(state_key).partition("/")
    watermark = loaded_before or _get_next_watermark(loan_days)
    loaded_df = loan_days.filter(F.col("loaded_at") < moment(watermark))

    if not span_end:
        features_df = with_history_features(
            daily_panel(loaded_df, by_loan=Gathering.measured("loan_id", loaded_df)),
            family,
        )
        table.replace(
            features_df.withColumns(
                {"row_change": F.lit("inserted"), "span_start": F.lit(span_start)}
            )
        )
        warehouse.leave_note(state_key, f"{span_start}/{watermark.isoformat()}")
    elif watermark > datetime.fromisoformat(span_end):
        table.recover()
        span_start = span_end
        changed_df = _compute_changed_rows(
            loaded_df, table.read(), family, datetime.fromisoformat(span_start)
        )
        with staging(
            changed_df.withColumn("span_start", F.lit(span_start))
        ) as batch_df:
            table.upsert(batch_df, LOAN_DAY_KEYS)
        warehouse.leave_note(state_key, f"{span_start}/{watermark.isoformat()}")

    latest_change = F.when(
        F.col("span_start") == span_start, F.col("row_change")
    ).otherwise("unchanged")
    return table.read().withColumn("row_change", latest_change).drop("span_start")
