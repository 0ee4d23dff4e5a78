"""Score overdue loans, flag those most likely to self-cure, compute metrics, and publish the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.dates import in_window
from duecast.functions.sql import quoted
from duecast.models.loading import load_model
from duecast.models.releases import live_model
from duecast.models.scoring import Model
from duecast.operators.cleaning import require_columns
from duecast.operators.metrics import gini
from duecast.operators.thresholds import choose_thresholds, is_flagged
from duecast.session import run_concurrently
from duecast.settings import (
    COVERAGE_TARGET,
    FLAG_COLUMN,
    ID_COLUMNS,
    LABEL_COLUMN,
    SCORE,
)
from duecast.sources.lake import Lake
from duecast.sources.metadata import create_small_df
from duecast.sources.publishing import (
    PublishedTable,
    TableStore,
    lower_case_columns,
    publish,
    spelt_like,
)
from duecast.sources.run_log import RunLog
from duecast.sources.scratch import staging
from duecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULTS_NAME = "results"


class ScoringMetrics(NamedTuple):
    """A run's threshold and evaluation metrics. AUC and Gini are None unless both classes are present."""

    n_rows: int
    threshold: float
    coverage: float
    n_flagged: int
    precision_pct: float
    recall_pct: float
    auc: float | None
    gini: float | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the metrics as a single-row DataFrame."""
        columns = [
            f"{name} {'bigint' if name.startswith('n_') else 'double'}"
            for name in self._fields
        ]
        return create_small_df(spark, [self], ", ".join(columns))


@dataclass(frozen=True)
class ScoringRun:
    """The result table and metrics of a scoring run."""

    table: PublishedTable
    quality: ScoringMetrics

    def rows(self) -> DataFrame:
        """Read the result table with lower-case column names."""
        return lower_case_columns(self.table.read())


def evaluate_scores(
    scored_df: DataFrame, target: float = COVERAGE_TARGET, label: str = LABEL_COLUMN
) -> ScoringMetrics:
    """Choose the threshold that meets the coverage target, and evaluate it on the labelled rows, if any."""
    label = label if label in scored_df.columns else None
    threshold_row, auc_and_gini = run_concurrently(
        scored_df.sparkSession,
        lambda: choose_thresholds(scored_df, SCORE, label, [target]).first(),
        lambda: (
            gini(scored_df, SCORE, label).select("auc", "gini").first()
            if label
            else (None, None)
        ),
    )
    precision_recall_pct = (
        100 * threshold_row.cure_precision,
        100 * threshold_row.cure_recall,
    )
    return ScoringMetrics(
        threshold_row.n_rows,
        threshold_row.threshold,
        threshold_row.coverage,
        threshold_row.n_flagged,
        *precision_recall_pct,
        *auc_and_gini,
    )


def score_and_publish(
    df: DataFrame,
    model: Model,
    store: TableStore,
    output_name: str,
    target: float = COVERAGE_TARGET,
    keys: Sequence[str] = ID_COLUMNS,
) -> ScoringRun:
    """Score and flag `df`, evaluate the flags against the model's label, and overwrite the result table `output_name`.

    The table contains the unmodified model inputs, then the keys, score, flag and label. Column names are matched
    case-insensitively, and a missing input or key raises an error before any work is done. The model runs once: its
    output is staged and reused for the threshold, metrics and table.
    """
    inputs = model.manifest.inputs
    required_columns = [
        *inputs,
        *(key for key in keys if key not in map(str.lower, inputs)),
    ]
    df = spelt_like(df, [model.label, *required_columns])
    require_columns(df, required_columns, "The scoring run")
    label_columns = [model.label] if model.label in df.columns else []
    output_columns = [
        quoted(name)
        for name in dict.fromkeys(
            [*required_columns, SCORE, FLAG_COLUMN, *label_columns]
        )
    ]

    with staging(
        model.score(df).selectExpr(
            *[name for name in output_columns if name != quoted(FLAG_COLUMN)]
        )
    ) as scored_df:
        metrics = evaluate_scores(scored_df, target, model.label)
        flagged_df = scored_df.withColumn(
            FLAG_COLUMN, is_flagged(SCORE, metrics.threshold)
        )
        table = publish(
            flagged_df.selectExpr(*output_columns), store, RESULTS_NAME, output_name
        )
    log.info(
        "%s: threshold %.3f, precision %.4f%%, recall %.4f%%, Gini %s",
        table.name,
        metrics.threshold,
        metrics.precision_pct,
        metrics.recall_pct,
        metrics.gini,
    )
    return ScoringRun(table, metrics)


def score_window(
    lake: Lake,
    store: TableStore,
    model: Model | str,
    start: date | str | None,
    end: date | str | None,
    output_name: str,
    target: float = COVERAGE_TARGET,
) -> ScoringRun:
    """Score the snapshot for the dates in `[start, end)`. `model` is a model instance or a path to load one from."""
    features_df = lake["feature_base"].filter(in_window("full_date", start, end))
    model = load_model(lake.spark, model) if isinstance(model, str) else model
    return score_and_publish(features_df, model, store, output_name, target)


def score_since_last_run(
    lake: Lake,
    warehouse: Warehouse,
    model_name: str,
    start: date | str | None = None,
    target: float = COVERAGE_TARGET,
    store: TableStore | None = None,
) -> tuple[date, ScoringRun]:
    """Score with a job's live model from the job's start date on, and return that date and the run.

    The result table is written to `store`, which defaults to the warehouse.
    """
    start = RunLog(lake, warehouse).start_date(model_name, start)
    features_df = lake["feature_base"].filter(in_window("full_date", start))
    live = live_model(lake, warehouse, model_name)
    return start, score_and_publish(
        features_df, live.model, store or warehouse, model_name, target
    )


def score_models(
    lake: Lake,
    warehouse: Warehouse,
    model_names: Sequence[str],
    start: date | str | None = None,
    target: float = COVERAGE_TARGET,
    store: TableStore | None = None,
) -> dict[str, tuple[date, ScoringRun]]:
    """Run `score_since_last_run` for several models concurrently. One model's failure doesn't stop the others."""
    tasks = [
        partial(score_since_last_run, lake, warehouse, name, start, target, store)
        for name in model_names
    ]
    return dict(zip(model_names, run_concurrently(lake.spark, *tasks)))
