"""Snapshot preparation jobs: row and manifest validation, train/out-of-time splitting, and category encoding."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from duecast.features.snapshot import SNAPSHOT_COLUMNS
from duecast.operators.cleaning import require_columns
from duecast.operators.encoding import LEVELS_SCHEMA, fit_levels
from duecast.operators.periods import split_out_of_time
from duecast.operators.validation import (
    audit_manifest,
    find_input_problems,
    split_valid_invalid,
)
from duecast.session import run_concurrently
from duecast.settings import CATEGORY_COLUMNS, SAMPLE_PERIODS
from duecast.sources.manifests import load_manifest
from duecast.sources.scratch import checkpoint_df
from duecast.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineResult:
    """The tables of accepted and rejected snapshot rows, and the rejected row count per reason."""

    accepted: Table
    rejected: Table
    reasons: dict[str, int]


def quarantine_invalid_rows(
    snapshot: DataFrame,
    loans: DataFrame,
    warehouse: Warehouse,
    required_columns: Sequence[str] = SNAPSHOT_COLUMNS,
) -> QuarantineResult:
    """Write the rows that are valid for a master table, and quarantine the rest intact with a rejection reason."""
    require_columns(snapshot, required_columns, "The snapshot")
    valid_df, invalid_df = split_valid_invalid(snapshot, loans)
    accepted_table = warehouse.table("snapshot_accepted")
    rejected_table = warehouse.table("snapshot_quarantine")
    run_concurrently(
        warehouse.spark,
        lambda: accepted_table.replace(valid_df),
        lambda: rejected_table.replace(invalid_df),
    )
    reason_counts = dict(rejected_table.read().groupBy("reason").count().collect())
    log.info("Rejected snapshot rows: %s", reason_counts)
    return QuarantineResult(accepted_table, rejected_table, reason_counts)


def check_manifests(
    snapshot: DataFrame, model_folder: str
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Audit a model's CSV manifests against the snapshot. Return the audit and the affected inputs by problem type."""
    audit_df = checkpoint_df(
        audit_manifest(snapshot, load_manifest(snapshot.sparkSession, model_folder))
    )
    features_by_problem: dict[str, list[str]] = {}
    for row in sorted(
        find_input_problems(audit_df).collect(), key=lambda row: row.model_position
    ):
        features_by_problem.setdefault(row.problem, []).append(row.feature)
    for problem, features in features_by_problem.items():
        log.warning(
            "Model inputs that are %s: %s",
            problem.replace("_", " "),
            ", ".join(features),
        )
    return audit_df, features_by_problem


def write_train_oot_split(
    snapshot: DataFrame,
    warehouse: Warehouse,
    cutoff_date: date | str = SAMPLE_PERIODS.train_end,
) -> tuple[Table, Table]:
    """Write the training and out-of-time rows to separate tables, keeping all columns."""
    train_df, oot_df = split_out_of_time(snapshot, cutoff_date)
    train_table = warehouse.table("sample_train")
    oot_table = warehouse.table("sample_oot")
    run_concurrently(
        warehouse.spark,
        lambda: train_table.replace(train_df),
        lambda: oot_table.replace(oot_df),
    )
    return train_table, oot_table


def write_category_levels(
    train_df: DataFrame,
    warehouse: Warehouse,
    features: Sequence[str] = CATEGORY_COLUMNS,
) -> Table:
    """Fit the levels and codes of each categorical feature on the training data and write them to a table."""
    table = warehouse.table("category_levels", LEVELS_SCHEMA)
    table.replace(fit_levels(train_df, features))
    return table
