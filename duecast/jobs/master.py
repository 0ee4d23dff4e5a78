"""Master tables, which hold one current row per loan and day and are upserted with each run's results."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.dates import to_day, in_window, parse_day
from duecast.functions.numbers import nan_to_null
from duecast.jobs.scoring import score_and_publish
from duecast.models.calibration import apply_calibration
from duecast.models.releases import LiveModel, live_model
from duecast.operators.cleaning import impute_numeric
from duecast.operators.modules import MODULE_COLUMNS, get_module_scores
from duecast.operators.versions import get_current_scores
from duecast.session import run_concurrently
from duecast.settings import COVERAGE_TARGET, FLAG_COLUMN, LOAN_DAY_KEYS, SCORE
from duecast.sources.catalog import NamedTable
from duecast.sources.lake import Lake
from duecast.sources.manifests import Manifest
from duecast.sources.publishing import TableStore
from duecast.sources.run_log import RunLog
from duecast.sources.scratch import checkpoint_df
from duecast.sources.warehouse import DatePartitionedTable, Warehouse

COMBINED = "COMBINED"

MasterTable = DatePartitionedTable | NamedTable


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _get_latest_scores(results: DataFrame) -> DataFrame:
    return get_current_scores(results).withColumn("score", nan_to_null("score"))


def get_history_master(warehouse: Warehouse) -> DatePartitionedTable:
    """Return the master table of published scores. `merge_action` records the last merge action applied to each row."""
    schema = """loan_id bigint, full_date date, user_id bigint, score double, auto_cure_flag int,
        scored_at timestamp_ntz, merge_action string"""
    return warehouse.dated_table("master_history", "full_date", schema)


def initialize_history(
    warehouse: Warehouse, results: DataFrame
) -> DatePartitionedTable:
    """Overwrite the history master with the latest record per loan and day from `results`."""
    master = get_history_master(warehouse)
    master.replace(
        _get_latest_scores(results).withColumn("merge_action", F.lit("kept"))
    )
    return master


def upsert_history(warehouse: Warehouse, results: DataFrame) -> DatePartitionedTable:
    """Upsert the latest record per loan and day from `results`, replacing all columns of matched rows."""
    master = get_history_master(warehouse)
    batch_df = checkpoint_df(_get_latest_scores(results))

    def merge_batch(existing_df: DataFrame) -> DataFrame:
        source_df = batch_df.alias("new")
        target_df = existing_df.alias("old")
        merge_template = "IF(new.scored_at IS NULL, old.{0}, {1}) AS {0}"
        return source_df.join(target_df, list(LOAN_DAY_KEYS), "full").selectExpr(
            *LOAN_DAY_KEYS,
            *[
                merge_template.format(name, f"new.{name}")
                for name in batch_df.columns
                if name not in LOAN_DAY_KEYS
            ],
            merge_template.format(
                "merge_action", "IF(old.scored_at IS NULL, 'inserted', 'updated')"
            ),
        )

    master.merge(batch_df, merge_batch)
    return master


def get_model_master(store: TableStore, model_name: str) -> MasterTable:
    """Return a job's master table, where each score carries the run number, model and threshold of its last write.

    For scores seeded from history that predates the job, these columns are null and `is_new` is false.
    """
    schema = f"""loan_id bigint, full_date date, {SCORE} double, {FLAG_COLUMN} bigint, is_new boolean,
        run_no int, model_name string, model_version string, threshold double"""
    return store.dated_table(f"master_{model_name.lower()}", "full_date", schema)


def _seed_master_from_history(lake: Lake, master: MasterTable) -> None:
    master.recover()
    if not master.exists() and "score_history" in lake:
        seed_df = _get_latest_scores(lake["score_history"]).selectExpr(
            *LOAN_DAY_KEYS, f"score AS {SCORE}", "false AS is_new"
        )
        master.replace(seed_df.to(master.schema))


def score_into_master(
    lake: Lake,
    warehouse: Warehouse,
    model_name: str,
    start: date | str | None = None,
    target: float = COVERAGE_TARGET,
    started_at: datetime | None = None,
    run_date: date | str | None = None,
    store: TableStore | None = None,
) -> MasterTable:
    """Run the scheduled job: score with the live model since the last successful run, publish, upsert, and log success.

    If the scheduler passes a `run_date`, later days are excluded and the run is logged as starting on that date.
    Failures are logged, and the next run catches up on the missed days. A missing master table is seeded from the
    lake's `score_history`. Duplicate loan-days in the snapshot are deduplicated in the master by highest score.

    If `store` is given, the results and the master are written there. The run log and releases stay in the warehouse.
    """
    store = store or warehouse
    run_log = RunLog(lake, warehouse)
    master = get_model_master(store, model_name)
    features_df = lake["feature_base"].filter(
        in_window("full_date", run_log.start_date(model_name, start))
    )
    if run_date:
        features_df = features_df.filter(to_day("full_date") <= parse_day(run_date))
        started_at = datetime.combine(parse_day(run_date), time.min)

    with run_log.run(model_name, started_at or _utc_now()) as run_no:
        live = live_model(lake, warehouse, model_name)
        run, _ = run_concurrently(
            lake.spark,
            lambda: score_and_publish(
                features_df, live.model, store, model_name, target
            ),
            lambda: _seed_master_from_history(lake, master),
        )
        run_metadata = {
            "is_new": True,
            "run_no": run_no,
            "model_name": live.name,
            "model_version": live.version,
            "threshold": run.quality.threshold,
        }
        deduped_df = (
            run.rows()
            .filter("loan_id IS NOT NULL")
            .groupBy("loan_id", to_day("full_date").alias("full_date"))
            .agg(F.max(SCORE).alias(SCORE), F.max(FLAG_COLUMN).alias(FLAG_COLUMN))
        )
        master.upsert(
            checkpoint_df(deduped_df).withColumns(
                {name: F.lit(value) for name, value in run_metadata.items()}
            ),
            LOAN_DAY_KEYS,
        )
    return master


def build_combined_inputs(model_scores: DataFrame) -> DataFrame:
    """Build the second-stage model's inputs for every loan-day present in any module's scores."""
    return impute_numeric(
        get_module_scores(model_scores), list(MODULE_COLUMNS.values())
    )


def load_combined_model(lake: Lake, warehouse: Warehouse) -> LiveModel:
    """Load the live second-stage model."""
    return live_model(
        lake, warehouse, COMBINED, Manifest.numerical(MODULE_COLUMNS.values())
    )


def score_combined(
    lake: Lake,
    warehouse: Warehouse,
    start: date | str | None = None,
    target: float = COVERAGE_TARGET,
    started_at: datetime | None = None,
    store: TableStore | None = None,
) -> MasterTable:
    """Apply the second-stage model to every loan-day present in any module's scores, then publish and upsert.

    The master also stores each score's `calibrated_pd`, which is null unless the live model has been calibrated.
    """
    started_at = started_at or _utc_now()
    run_log = RunLog(lake, warehouse)
    store = store or warehouse
    recent_scores = lake["model_scores"].filter(
        in_window("full_date", run_log.start_date(COMBINED, start))
    )
    live = load_combined_model(lake, warehouse)
    run = score_and_publish(
        build_combined_inputs(recent_scores),
        live.model,
        store,
        COMBINED,
        target,
        keys=LOAN_DAY_KEYS,
    )

    results = run.rows().select(
        *LOAN_DAY_KEYS, *map(str.lower, live.model.manifest.inputs), SCORE, FLAG_COLUMN
    )
    results = apply_calibration(results, warehouse, COMBINED, live.identity)
    master = store.dated_table(
        f"master_{COMBINED.lower()}", "full_date", results.schema
    )
    master.upsert(results, LOAN_DAY_KEYS)
    run_log.log_success(COMBINED, started_at)
    return master
