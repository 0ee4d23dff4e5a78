"""Feature selection on the training sample. Results are written as the CSV manifests that models use."""

from pyspark.sql import DataFrame

from duecast.models.training import FORBIDDEN_INPUTS, forest_importances
from duecast.operators.evidence import (
    compute_information_values,
    compute_monotonic_woe,
    compute_woe,
)
from duecast.settings import IV_THRESHOLD, LABEL_COLUMN
from duecast.sources.manifests import (
    CATEGORICAL,
    NUMERICAL,
    Manifest,
    write_input_list,
    write_feature_types,
)
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import checkpoint_df
from duecast.sources.warehouse import Table, Warehouse

NUM_TOP_FEATURES = 100


def _compute_woe(train_df: DataFrame, manifest: Manifest, label: str) -> DataFrame:
    numerical_cols, categorical_cols = (
        manifest.having_role(role, train_df.columns)
        for role in (NUMERICAL, CATEGORICAL)
    )
    return compute_woe(train_df, label, numerical_cols, categorical_cols)


def write_woe(
    train_df: DataFrame,
    manifest: Manifest,
    warehouse: Warehouse,
    label: str = LABEL_COLUMN,
) -> Table:
    """Write the bins, bin edges and weight of evidence (WoE) of every numerical and categorical feature."""
    woe_df = _compute_woe(train_df, manifest, label)
    table = warehouse.table("weights_of_evidence", woe_df.schema)
    table.replace(woe_df)
    return table


def write_monotonic_woe(
    train_df: DataFrame,
    manifest: Manifest,
    warehouse: Warehouse,
    label: str = LABEL_COLUMN,
) -> Table:
    """Write the bins, bin edges and WoE of each numerical feature, merging bins until the cure rate is monotonic."""
    woe_df = compute_monotonic_woe(
        compute_woe(train_df, label, manifest.having_role(NUMERICAL, train_df.columns))
    )
    table = warehouse.table("monotone_weights_of_evidence", woe_df.schema)
    table.replace(woe_df)
    return table


def write_selected_woe(
    train_df: DataFrame,
    manifest: Manifest,
    warehouse: Warehouse,
    label: str = LABEL_COLUMN,
    threshold: float = IV_THRESHOLD,
) -> Table:
    """Write the bins, bin edges and WoE of only the features whose information value meets the threshold."""
    woe_df = checkpoint_df(_compute_woe(train_df, manifest, label))
    selected = [
        row.feature
        for row in compute_information_values(woe_df, threshold)
        .filter("is_selected")
        .collect()
    ]
    table = warehouse.table("selected_weights_of_evidence", woe_df.schema)
    table.replace(woe_df.filter(woe_df["feature"].isin(selected)))
    return table


def select_by_information_value(
    train_df: DataFrame,
    manifest: Manifest,
    model_folder: str,
    label: str = LABEL_COLUMN,
    threshold: float = IV_THRESHOLD,
) -> tuple[DataFrame, Manifest]:
    """Compute each typed feature's information value and write the features that meet the threshold, highest first."""
    iv_df = checkpoint_df(
        compute_information_values(_compute_woe(train_df, manifest, label), threshold)
    )
    selected = sorted(
        iv_df.filter("is_selected").collect(), key=lambda row: (-row.iv, row.feature)
    )
    selected_manifest = Manifest(
        tuple(row.feature for row in selected),
        tuple((row.feature, row.feature_role) for row in selected),
    )
    write_feature_types(
        train_df.sparkSession, selected_manifest.type_lines, model_folder
    )
    return iv_df, selected_manifest


def select_by_feature_importance(
    train_df: DataFrame,
    manifest: Manifest,
    model_folder: str,
    label: str = LABEL_COLUMN,
    top_n: int = NUM_TOP_FEATURES,
) -> DataFrame:
    """Rank numerical features by random forest importance and write the top `top_n` as an ordered input list."""
    candidates = manifest.having_role(
        NUMERICAL, sorted(set(train_df.columns) - FORBIDDEN_INPUTS)
    )
    importances = forest_importances(train_df, tuple(candidates), label)
    ranking = sorted(candidates, key=lambda name: (-importances[name], name))
    write_input_list(train_df.sparkSession, ranking[:top_n], model_folder)
    return create_small_df(
        train_df.sparkSession,
        [
            (name, importances[name], rank, rank <= top_n)
            for rank, name in enumerate(ranking, start=1)
        ],
        "feature string, importance double, importance_rank int, is_selected boolean",
    )
