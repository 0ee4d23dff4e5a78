"""Run a Duecast job. These commands are invoked by a scheduler, and each is safe to retry after a failure."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from duecast.features.loan_parts import TABLE_BUILDERS, LoanParts
from duecast.features.summaries import BorrowerSummaries
from duecast.functions.dates import parse_day
from duecast.jobs import (
    backfill,
    calibration,
    combiner,
    experiment,
    features,
    master,
    monitoring,
    preparation,
    promotion,
    scoring,
    selection,
    training,
)
from duecast.models.releases import ReleaseRegistry, live_model
from duecast.models.scoring import SuppliedModel
from duecast.models.training import DEFAULT_BOOSTING_PARAMS, Boosting
from duecast.models.trees import TreeModel
from duecast.operators.experiments import LISTED_SHARE, COMPARED_MODELS
from duecast.operators.periods import in_baseline, get_training_rows
from duecast.operators.versions import get_current_scores
from duecast.session import build_session
from duecast.settings import (
    COVERAGE_TARGET,
    CURE_MODEL,
    LABEL_COLUMN,
    SAMPLE_PERIODS,
    SCORE,
    SEED,
    SamplePeriods,
)
from duecast.sources.catalog import Catalog
from duecast.sources.lake import Lake
from duecast.sources.manifests import load_manifest, save_manifest
from duecast.sources.publishing import TableStore, truncate_published
from duecast.sources.scratch import set_default_scratch_root
from duecast.sources.warehouse import Warehouse
from duecast.streaming.borrowers import AdverseWindows, LoanState
from duecast.streaming.repayments import DailyRepayments, RepaymentOutcomes
from duecast.streaming.runner import StreamJob, read_file_stream
from duecast.streaming.scores import (
    MasterUpsert,
    ModuleReadiness,
    ScoreAndFlag,
    ScoreDrift,
)

Arguments = argparse.Namespace
Command = Callable[[Lake, Warehouse, Arguments], None]

STREAM_JOBS = {
    job.name: job
    for job in (
        ScoreAndFlag,
        MasterUpsert,
        ModuleReadiness,
        ScoreDrift,
        DailyRepayments,
        RepaymentOutcomes,
        LoanState,
        AdverseWindows,
    )
}


def _sample_periods(text: str) -> SamplePeriods:
    start, train_end, oot_end, validation_end = map(parse_day, text.split(","))
    return SamplePeriods(start, train_end, oot_end, validation_end)


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"duecast.plans.{name}")
    except AttributeError as error:
        raise ValueError(f"There is no query {name}") from error


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


OPTIONS = {
    "--start": {"type": parse_day, "help": "first day, as yyyy-MM-dd"},
    "--end": {"type": parse_day, "help": "first day left out, as yyyy-MM-dd"},
    "--target": {
        "type": float,
        "default": COVERAGE_TARGET,
        "help": "share of loans to flag",
    },
    "--model": {
        "default": CURE_MODEL,
        "help": "a job's name, which is also that of its model in the lake",
    },
    "--models": {
        "nargs": "+",
        "default": COMPARED_MODELS,
        "help": "several such names",
    },
    "--location": {
        "required": True,
        "help": "a model folder, one of its versions, or a model saved elsewhere",
    },
    "--locations": {
        "type": _assignment,
        "nargs": 2,
        "required": True,
        "metavar": "NAME=LOCATION",
    },
    "--name": {
        "help": "what the model's scores are recorded under; by default its folder's name"
    },
    "--version": {"help": "the version to make the model folder's live one first"},
    "--to": {"help": "the name of the release to return to, if not the one before"},
    "--run-date": {
        "type": parse_day,
        "help": "the day that the run is for; later days wait for later runs",
    },
    "--database": {
        "help": "keep the tables by name in this database of the session's catalog"
    },
    "--parts": {
        "nargs": "+",
        "choices": TABLE_BUILDERS,
        "default": tuple(TABLE_BUILDERS),
    },
    "--buckets": {
        "type": int,
        "help": "the same for all parts; by default as stored, or the shuffle partitions",
    },
    "--from-loan-parts": {
        "metavar": "DATABASE",
        "help": "take the loans' features from the parts stored there",
    },
    "--from-summaries": {
        "action": "store_true",
        "help": "take the borrowers' features from their stored summaries",
    },
    "--whole": {"action": "store_true", "help": "take in the large old loads too"},
    "--model-folder": {
        "required": True,
        "help": "folder of a model's versions and of the CSV manifests to train on",
    },
    "--classifier": {
        "type": pkgutil.resolve_name,
        "help": "module:object with predict_proba, to use instead",
    },
    "--known-until": {
        "type": parse_day,
        "required": True,
        "help": "last day that the repayment feed covers in full",
    },
    "--identifier": {
        "default": scoring.RESULTS_NAME,
        "help": "the first part of the table's name",
    },
    "--master-of": {
        "help": "use this model's master table instead of the lake's score history"
    },
    "--output": {"default": CURE_MODEL, "help": "what the result table is named after"},
    "--beyond-chance": {
        "action": "store_true",
        "help": "promote only if the lead's 95%% interval lies above 0",
    },
    "--redo": {"action": "store_true", "help": "replace finished days too"},
    "--run-key": {
        "help": "build anew unless the unscored features were built under this key"
    },
    "--seed": {"type": int, "default": SEED},
    "--share": {
        "type": float,
        "default": LISTED_SHARE,
        "help": "share of each arm to list",
    },
    "--sample": {
        "type": _sample_periods,
        "default": SAMPLE_PERIODS,
        "help": "the sample's start and its training, out-of-time and validation ends, with commas between",
    },
    "--trees": {"type": int, "default": DEFAULT_BOOSTING_PARAMS.trees},
    "--depth": {"type": int, "default": DEFAULT_BOOSTING_PARAMS.depth},
    "--dates": {
        "type": parse_day,
        "nargs": "+",
        "required": True,
        "help": "the refresh dates, as yyyy-MM-dd",
    },
    "query": {
        "type": _query,
        "help": "a query of duecast.plans, such as quality.gini_by_segment",
    },
    "job": {"choices": STREAM_JOBS},
    "--landing": {
        "required": True,
        "help": "folder with one subfolder of arriving files per table",
    },
    "--files-per-batch": {"type": int, "default": 1000},
    "--every": {"help": "keep running with this interval, such as '5 minutes'"},
}

COMMANDS: dict[Command, Sequence[str]] = {}


def register_command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a CLI subcommand that accepts the given `OPTIONS`."""

    def decorator(func: Command) -> Command:
        COMMANDS[func] = options
        return func

    return decorator


def _build_boosting_params(args: Arguments) -> Boosting:
    return Boosting(trees=args.trees, depth=args.depth, seed=args.seed)


def _resolve_store(warehouse: Warehouse, args: Arguments) -> TableStore:
    return Catalog(warehouse.spark, args.database) if args.database else warehouse


@register_command(
    "--model-folder",
    "--classifier",
    "--start",
    "--end",
    "--output",
    "--target",
    "--database",
)
def score_window(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Score a date range with a saved model, or a custom classifier and its manifests, and publish the results."""
    model = args.model_folder
    if args.classifier is not None:
        model = SuppliedModel(
            load_manifest(lake.spark, args.model_folder), args.classifier
        )
    scoring.score_window(
        lake,
        _resolve_store(warehouse, args),
        model,
        args.start,
        args.end,
        args.output,
        args.target,
    )


@register_command("--identifier", "--output", "--database")
def empty_results(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Truncate a published table if it exists, preserving its schema."""
    truncate_published(_resolve_store(warehouse, args), args.identifier, args.output)


@register_command("--models", "--start", "--target", "--database")
def score_models(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Score with each model incrementally from its last successful run, writing one result table per model."""
    scoring.score_models(
        lake,
        warehouse,
        args.models,
        args.start,
        args.target,
        _resolve_store(warehouse, args),
    )


@register_command("--model", "--location", "--name", "--version")
def go_live(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Deploy the model at the given location for a job's scheduled runs. Previous models are retained for rollback."""
    ReleaseRegistry(warehouse, args.model).go_live(
        args.location, args.name, args.version
    )


@register_command("--model", "--to")
def roll_back(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Roll back a job's scheduled runs to an earlier model release."""
    ReleaseRegistry(warehouse, args.model).roll_back(args.to)


@register_command("--model", "--start", "--target", "--run-date", "--database")
def score_into_master(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Score incrementally from the last successful run, upsert into the model's master table, and log the run."""
    store = _resolve_store(warehouse, args)
    master.score_into_master(
        lake,
        warehouse,
        args.model,
        args.start,
        args.target,
        run_date=args.run_date,
        store=store,
    )


@register_command("--start", "--target", "--database")
def score_combined(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Apply the second-stage model to the module scores and upsert the results into its master table."""
    master.score_combined(
        lake, warehouse, args.start, args.target, store=_resolve_store(warehouse, args)
    )


@register_command("--sample")
def calibrate(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Fit, save and apply the second-stage model's calibration, and report out-of-time Brier scores."""
    calibration.calibrate_combined(lake, warehouse, args.sample)


@register_command("--model")
def replay(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Score every overdue loan-day twice: with only the data available at its load time, and with the latest data."""
    features.replay_scores(lake, warehouse, args.model)


@register_command("--model", "--start", "--end", "--target", "--redo")
def score_history(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Backfill the daily scoring run, skipping completed days."""
    model = live_model(lake, warehouse, args.model).model
    snapshot = lake["feature_base"]
    backfill.backfill(
        snapshot,
        model,
        warehouse,
        args.model,
        args.start,
        args.end,
        args.target,
        redo=args.redo,
    )


@register_command("--start", "--end", "--from-loan-parts", "--from-summaries")
def build_snapshot(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Build the full feature snapshot from the raw tables, or from saved loan feature tables and borrower summaries."""
    loan_tables = (
        LoanParts(Catalog(lake.spark, args.from_loan_parts))
        if args.from_loan_parts
        else None
    )
    summaries = BorrowerSummaries(warehouse) if args.from_summaries else None
    features.write_snapshot(
        lake,
        warehouse,
        args.start,
        args.end,
        loan_parts=loan_tables,
        summaries=summaries,
    )


@register_command("--start", "--end")
def reconcile(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Build the snapshot from the raw tables and compare it column by column with the lake's snapshot."""
    features.reconcile_snapshot(lake, warehouse, args.start, args.end)


@register_command("--database", "--parts", "--buckets")
def store_loan_parts(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Write loan history, repayments, calls or bureau scores as bucketed tables that join without a shuffle."""
    LoanParts(Catalog(lake.spark, args.database or "default"), args.buckets).store(
        lake, args.parts
    )


@register_command("--start")
def refresh_borrowers(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Merge new messages and ledger entries into the borrower summaries, and roll up data far older than the start."""
    summaries = BorrowerSummaries(warehouse)
    summaries.refresh(lake)
    if args.start:
        summaries.fold(args.start)


@register_command("--whole")
def compact_borrowers(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Compact the latest loads of the borrower summaries and print the obsolete directories."""
    for folder in BorrowerSummaries(warehouse).compact(args.whole):
        print(folder)


@register_command()
def refresh_history(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Update the loan history features with new, late-arriving and corrected loads."""
    features.refresh_history(lake["loan_days"], warehouse)


@register_command("--model", "--start", "--target", "--run-key", "--database")
def refresh_and_score(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Build a model's input features from the raw tables, then score and publish."""
    store = _resolve_store(warehouse, args)
    features.refresh_and_score(
        lake, warehouse, args.model, args.start, args.target, args.run_key, store
    )


@register_command("--model-folder")
def validate(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Validate a model's manifests against the snapshot and quarantine invalid snapshot rows."""
    preparation.check_manifests(lake["feature_base"], args.model_folder)
    preparation.quarantine_invalid_rows(lake["feature_base"], lake["loans"], warehouse)


@register_command("--known-until", "--start", "--sample", "--master-of", "--database")
def monitor(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Join repayments to the published scores and report weekly Gini, KS, PSI, KL divergence and z-score."""
    if args.master_of:
        scores = (
            master.get_model_master(_resolve_store(warehouse, args), args.master_of)
            .read()
            .withColumnRenamed(SCORE, "score")
        )
    else:
        scores = get_current_scores(lake["score_history"])
    monitoring.update_monitoring_report(
        scores, lake["repayments"], warehouse, args.known_until, args.start, args.sample
    )


@register_command("--seed", "--share", "--models")
def worklist(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Split loans between two models for an A/B test, then publish and export the call list."""
    experiment.publish_worklist(lake, warehouse, args.seed, args.share, args.models)


@register_command("--model")
def export_calls(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Export a model's scores with each loan's previous call as CSV."""
    experiment.export_call_list(lake, warehouse, args.model)


@register_command("--model", "--model-folder")
def export_model(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Export a lake model and its manifests to a model folder, and point the job there if it still uses that model."""
    model = TreeModel.from_lake(lake, args.model)
    registry = ReleaseRegistry(warehouse, args.model)
    model.save(lake.spark, args.model_folder)
    save_manifest(lake.spark, model.manifest, args.model_folder)
    if registry.history()[-1].location is None:
        registry.go_live(args.model_folder)


@register_command("--model-folder", "--sample")
def select_features(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Write a model's manifests, selecting typed features by information value and model inputs by importance."""
    train_df = get_training_rows(lake["feature_base"], LABEL_COLUMN, args.sample)
    _, informative = selection.select_by_information_value(
        train_df, lake.manifest(), args.model_folder
    )
    selection.select_by_feature_importance(train_df, informative, args.model_folder)


@register_command("--sample")
def monotone_bins(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Write monotonic bins and their weight of evidence (WoE) for each numerical feature."""
    train_df = get_training_rows(lake["feature_base"], LABEL_COLUMN, args.sample)
    selection.write_monotonic_woe(train_df, lake.manifest(), warehouse)


@register_command("--model-folder", "--sample", "--trees", "--depth", "--seed")
def train_cure_model(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Train the cure model using the manifests in a model folder, and save it there."""
    manifest = load_manifest(lake.spark, args.model_folder)
    training.train_cure_model(
        lake["feature_base"],
        manifest,
        args.model_folder,
        args.sample,
        _build_boosting_params(args),
    )


@register_command(
    "--model-folder",
    "--sample",
    "--trees",
    "--depth",
    "--seed",
    "--output",
    "--target",
    "--database",
)
def train_categorical_model(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Train and save a cure model on a folder's manifests plus categorical features, and publish its holdout scores."""
    manifest = load_manifest(lake.spark, args.model_folder)
    store = _resolve_store(warehouse, args)
    training.train_categorical_model(
        lake["feature_base"],
        manifest,
        args.model_folder,
        store,
        args.output,
        args.sample,
        _build_boosting_params(args),
        args.target,
    )


@register_command("--locations", "--sample")
def compare_models(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Test whether one of two models ranks significantly better on the rows after the training period."""
    report = training.compare_models(
        lake["feature_base"], dict(args.locations), args.sample
    )
    warehouse.table("model_comparison").replace(report)


@register_command("--model-folder", "--sample", "--trees", "--depth", "--seed")
def train_roll_model(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Train the roll model using the manifests in a model folder, and save it to the `roll` subfolder."""
    manifest = load_manifest(lake.spark, args.model_folder)
    folder = f"{args.model_folder}/roll"
    training.train_roll_model(
        lake["feature_base"],
        manifest,
        folder,
        periods=args.sample,
        boosting=_build_boosting_params(args),
    )


@register_command(
    "--model-folder", "--sample", "--trees", "--depth", "--seed", "--beyond-chance"
)
def promote_model(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Train a challenger and promote it if it outperforms the folder's live model on the validation period."""
    snapshot = lake["feature_base"]
    promotion.run_champion_challenger(
        snapshot,
        warehouse,
        args.model_folder,
        args.sample,
        _build_boosting_params(args),
        args.beyond_chance,
    )


@register_command("--model-folder", "--sample")
def train_reduced_model(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Train a cure model on the principal components of the informative features, and save it to a model folder."""
    training.train_reduced_model(
        lake["feature_base"], lake.manifest(), args.model_folder, args.sample
    )


@register_command("--model-folder", "--dates", "--trees", "--depth", "--seed")
def backtest(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Retrain at each date using a model folder's manifests, save each model to a subfolder, and report its Gini."""
    manifest = load_manifest(lake.spark, args.model_folder)
    training.backtest_refreshes(
        lake["feature_base"],
        manifest,
        args.model_folder,
        args.dates,
        _build_boosting_params(args),
    )


@register_command()
def train_combiner(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Fit and save the logistic regression that combines the module scores."""
    combiner.train_combiner(lake, warehouse)


@register_command("query")
def report(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Run a predefined query on the lake's own tables and write the result to a table named after the query."""
    warehouse.table(args.query.__name__).replace(args.query(lake.spark, lake.folder))


def _create_stream_job(lake: Lake, warehouse: Warehouse, args: Arguments) -> StreamJob:
    if args.job == ScoreAndFlag.name:
        return ScoreAndFlag(
            warehouse, live_model(lake, warehouse, args.model).model, args.target
        )
    if args.job == ScoreDrift.name:
        return ScoreDrift(
            warehouse, lake["score_history"].filter(in_baseline(periods=args.sample))
        )
    return STREAM_JOBS[args.job](warehouse)


@register_command(
    "job",
    "--landing",
    "--files-per-batch",
    "--every",
    "--model",
    "--target",
    "--sample",
)
def stream(lake: Lake, warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job on incoming files, using the schema of the lake table with the same name."""
    job = _create_stream_job(lake, warehouse, args)
    input_streams = {
        name: read_file_stream(
            lake.spark,
            f"{args.landing}/{name}",
            lake[name].select(*columns).schema,
            args.files_per_batch,
        )
        for name, columns in job.feeds.items()
    }
    job.start(input_streams, args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, options in COMMANDS.items():
        name = func.__name__.replace("_", "-")
        help_text = func.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=func)
        subparser.add_argument(
            "--lake", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--snapshot", help="path of the feature snapshot, if it isn't the lake's"
        )
        subparser.add_argument(
            "--table",
            type=_assignment,
            action="append",
            default=[],
            metavar="INPUT=NAME",
            help="read an input table by its name in the catalog, as in feature_base=risk.snapshot",
        )
        subparser.add_argument(
            "--warehouse", required=True, help="folder for the results"
        )
        subparser.add_argument(
            "--master",
            help="Spark master, such as 'local[*]', unless spark-submit gives it",
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duecast").setLevel(logging.INFO)
    spark = build_session(args.master)
    lake = Lake(
        spark,
        args.lake,
        {"feature_base": args.snapshot} if args.snapshot else {},
        dict(args.table),
    )
    warehouse = Warehouse(spark, args.warehouse)
    set_default_scratch_root(spark, warehouse.folder("scratch"))
    args.run(lake, warehouse, args)
