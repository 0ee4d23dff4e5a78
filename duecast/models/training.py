"""Train tree models with MLlib and convert boosted trees to the node table that jobs use for scoring."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from duecast.functions.categories import is_labelled
from duecast.models.trees import MAX_NODES, Node, TreeModel
from duecast.operators.cleaning import input_vector
from duecast.settings import ID_COLUMNS, MISSING_NUMBER, OUTCOME_COLUMNS, SEED
from duecast.sources.manifests import Manifest
from duecast.sources.metadata import collect_at_most
from duecast.sources.scratch import checkpoint_df, temporary_folder

FORBIDDEN_INPUTS = frozenset(ID_COLUMNS + OUTCOME_COLUMNS)


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. The defaults suit a noisy label; larger samples support more and deeper trees."""

    trees: int = 30
    depth: int = 2
    learning_rate: float = 0.1
    min_leaf_rows: int = 30
    seed: int = SEED

    def trainer(self) -> GBTClassifier:
        """Return an MLlib estimator configured with these hyperparameters."""
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )


DEFAULT_BOOSTING_PARAMS = Boosting()


def check_no_leakage(input_cols: Iterable[str]) -> None:
    """Raise ValueError if the model inputs include an ID, a label or next-day DPD."""
    leaking_cols = sorted(
        name for name in input_cols if name.lower() in FORBIDDEN_INPUTS
    )
    if leaking_cols:
        raise ValueError(
            f"Ids, labels and future data cannot be model inputs: {leaking_cols}"
        )


def shuffle_labelled_examples(df: DataFrame, inputs: Column, label: str) -> DataFrame:
    """Return the `inputs` and `label` of rows labelled 0 or 1, shuffled deterministically.

    Partitioning and sorting by a hash distributes rows evenly, regardless of the snapshot's storage layout or
    its other rows. The hash includes the ID columns, so loans with identical inputs are distributed too.
    """
    id_cols = [name for name in ID_COLUMNS if name in df.columns]
    target = F.col(label).cast("double").alias("label")
    labelled_df = df.filter(is_labelled(label)).select(
        *id_cols, inputs.alias("inputs"), target
    )
    hashed_df = labelled_df.select(
        "inputs", "label", F.xxhash64(*labelled_df.columns).alias("digest")
    )
    return hashed_df.repartition("digest").sortWithinPartitions("digest").drop("digest")


def materialize_examples(examples_df: DataFrame, label: str) -> DataFrame:
    """Checkpoint `features` and `label`, which MLlib reads repeatedly. Raise ValueError if there are no rows."""
    examples_df = checkpoint_df(examples_df.select("features", "label"))
    if examples_df.isEmpty():
        raise ValueError(f"There are no training rows with {label} 0 or 1")
    return examples_df


def _prepare_examples(
    df: DataFrame, input_cols: tuple[str, ...], label: str
) -> DataFrame:
    """Convert labelled rows to MLlib's input format, imputing missing inputs with the sentinel value."""
    check_no_leakage(input_cols)
    examples_df = shuffle_labelled_examples(
        df, input_vector(df, Manifest.numerical(input_cols)), label
    )
    return materialize_examples(
        examples_df.withColumn("features", array_to_vector("inputs")), label
    )


def _extract_nodes(
    spark: SparkSession, model: GBTClassificationModel, input_cols: tuple[str, ...]
) -> list[Node]:
    """Extract tree nodes by saving the model and reading it back, since MLlib exposes them only in saved files."""
    with temporary_folder(spark, "boosted") as temp_dir:
        model.save(temp_dir)
        node_rows = collect_at_most(
            spark.read.parquet(f"{temp_dir}/data"), MAX_NODES, "The trained model"
        )
    node_ids = {
        key: index
        for index, key in enumerate(sorted((tree, node.id) for tree, node in node_rows))
    }
    weights = model.treeWeights

    def convert_node(tree: int, node: Row) -> Node:
        node_id = node_ids[tree, node.id]
        is_root = node.id == 0
        if node.leftChild < 0:
            # MLlib's margin is half the log-odds.
            return Node(
                node_id,
                tree,
                is_root,
                True,
                "",
                0.0,
                node_id,
                node_id,
                node_id,
                2 * weights[tree] * node.prediction,
            )
        # MLlib branches left on <=, the node table on <. Missing values were imputed with the sentinel for training.
        split = math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf)
        yes_id = node_ids[tree, node.leftChild]
        no_id = node_ids[tree, node.rightChild]
        missing_id = yes_id if MISSING_NUMBER < split else no_id
        return Node(
            node_id,
            tree,
            is_root,
            False,
            input_cols[node.split.featureIndex],
            split,
            yes_id,
            no_id,
            missing_id,
            0.0,
        )

    return sorted(convert_node(tree, node) for tree, node in node_rows)


def train_boosted_trees(
    df: DataFrame,
    manifest: Manifest,
    label: str,
    params: Boosting = DEFAULT_BOOSTING_PARAMS,
) -> TreeModel:
    """Fit gradient-boosted trees to the rows labelled 0 or 1."""
    model = params.trainer().fit(_prepare_examples(df, manifest.inputs, label))
    return TreeModel(
        manifest, _extract_nodes(df.sparkSession, model, manifest.inputs), label
    )


def forest_importances(
    df: DataFrame, features: tuple[str, ...], label: str, seed: int = SEED
) -> dict[str, float]:
    """Return normalized feature importances from a random forest fitted to the label.

    A random forest samples feature subsets, so a feature does not mask another that is correlated with it.
    """
    forest = RandomForestClassifier(
        numTrees=60, maxDepth=6, minInstancesPerNode=10, seed=seed
    )
    importances = forest.fit(
        _prepare_examples(df, features, label)
    ).featureImportances.toArray()
    return dict(zip(features, importances.tolist(), strict=True))
