"""Boosted-tree models, stored as a table with one row per node.

An internal node branches to `yes_id` if its feature is less than `split_value`, to `missing_id` if the feature is
missing, and to `no_id` otherwise. A row's score is the logistic function of the sum of the leaf values it reaches.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.models.scoring import Predictor, with_prediction
from duecast.models.versions import StoredModel
from duecast.operators.cleaning import require_columns
from duecast.session import run_concurrently
from duecast.settings import LABEL_COLUMN, SCORE
from duecast.sources.lake import Lake
from duecast.sources.manifests import Manifest, load_manifest, save_manifest
from duecast.sources.metadata import collect_at_most, create_small_df

NODE_SCHEMA = """
    node_id bigint, tree_no int, is_root boolean, is_leaf boolean, feature string, split_value double,
    yes_id bigint, no_id bigint, missing_id bigint, leaf_value double"""

# The model is copied to every task, and is about 50 MB at this limit.
MAX_NODES = 1_000_000


class Node(NamedTuple):
    """One row of the node table. A leaf has an empty feature name and points to itself."""

    node_id: int
    tree_no: int
    is_root: bool
    is_leaf: bool
    feature: str
    split_value: float
    yes_id: int
    no_id: int
    missing_id: int
    leaf_value: float


@dataclass(frozen=True)
class TreeModel(StoredModel):
    """A tree ensemble and the manifest that defines its input preprocessing.

    Feature names are matched case-insensitively across the input list, type entries and nodes, and are
    normalized to the casing in the input list.
    """

    kind = "trees"

    manifest: Manifest
    nodes: Sequence[Node]
    label: str = LABEL_COLUMN

    def __post_init__(self) -> None:
        canonical_names = {name.lower(): name for name in self.manifest.inputs}
        nodes = tuple(
            node._replace(
                feature=canonical_names.get(node.feature.lower(), node.feature)
            )
            for node in self.nodes
        )
        object.__setattr__(self, "nodes", nodes)
        object.__setattr__(self, "manifest", self.manifest.ignoring_case())
        if not any(node.is_root for node in self.nodes):
            raise ValueError("The model has no trees")
        unknown_features = self.split_features - set(self.manifest.inputs)
        if unknown_features:
            raise ValueError(
                f"The model uses features that are not on its input list: {sorted(unknown_features)}"
            )

    @property
    def split_features(self) -> set[str]:
        """The features used in at least one split."""
        return {node.feature for node in self.nodes if not node.is_leaf}

    @classmethod
    def from_table(
        cls, manifest: Manifest, nodes: DataFrame, label: str = LABEL_COLUMN
    ) -> "TreeModel":
        """Build a model from a DataFrame with one row per node."""
        rows = collect_at_most(nodes.select(*Node._fields), MAX_NODES, "The model")
        return cls(manifest, tuple(sorted(Node(*row) for row in rows)), label)

    @classmethod
    def from_lake(
        cls, lake: Lake, name: str, manifest: Manifest | None = None
    ) -> "TreeModel":
        """Load a model from `model_trees`. The default manifest comes from `feature_manifest` and is case-sensitive."""
        manifest = manifest or lake.manifest(name).minding_case()
        return cls.from_table(
            manifest, lake["model_trees"].filter(F.col("model_name") == name)
        )

    @classmethod
    def read(cls, spark: SparkSession, place: str, label: str) -> "TreeModel":
        """Read a model from the two CSV manifests and the node table in the directory `place`."""
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{place}/trees")
        return cls.from_table(load_manifest(spark, place), nodes, label)

    def write(self, spark: SparkSession, place: str) -> None:
        """Write the two CSV manifests and the node table to the directory `place`."""
        writer = create_small_df(spark, self.nodes, NODE_SCHEMA).coalesce(1).write
        run_concurrently(
            spark,
            lambda: save_manifest(spark, self.manifest, place),
            lambda: writer.parquet(f"{place}/trees"),
        )

    def score(self, rows: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Add the predicted probability of label 1 to each row. Fail fast if an input column is missing.

        Inputs that are not used in any split are never read.
        """
        require_columns(rows, self.manifest.inputs, "The model")
        pruned_manifest = replace(
            self.manifest, inputs=tuple(sorted(self.split_features))
        )
        return with_prediction(
            rows, pruned_manifest, self._predictor(pruned_manifest.inputs), output_col
        )

    def _depth(self, root: Node, nodes_by_id: dict[int, Node]) -> int:
        level = [root]
        for depth in range(len(self.nodes)):
            child_ids = {
                i
                for node in level
                if not node.is_leaf
                for i in (node.yes_id, node.no_id, node.missing_id)
            }
            if not child_ids:
                return depth
            if not child_ids <= nodes_by_id.keys():
                break
            level = [nodes_by_id[child_id] for child_id in child_ids]
        raise ValueError(f"Tree {root.tree_no} has a path that doesn't end in a leaf")

    def walker(
        self, inputs: Sequence[str]
    ) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
        """Return a function that yields, per tree, each matrix row's decision path as indices into `nodes` by depth.

        The closure captures only plain arrays, so executors need only NumPy to run it. Expressed as nested SQL
        conditions, a typical model would exceed the JVM's 64 KB limit on a generated method.
        """
        nodes_by_id = {node.node_id: node for node in self.nodes}
        node_index = {node.node_id: index for index, node in enumerate(self.nodes)}
        trees = [
            (node_index[node.node_id], self._depth(node, nodes_by_id))
            for node in self.nodes
            if node.is_root
        ]
        column_index = {name: index for index, name in enumerate(inputs)}

        feature_indices = np.array(
            [0 if node.is_leaf else column_index[node.feature] for node in self.nodes]
        )
        thresholds = np.array([node.split_value for node in self.nodes])
        branches = (
            [n.node_id] * 3 if n.is_leaf else [n.no_id, n.yes_id, n.missing_id]
            for n in self.nodes
        )
        children = np.array(
            [node_index[node_id] for child_ids in branches for node_id in child_ids]
        )

        def traverse(matrix: np.ndarray) -> Iterator[np.ndarray]:
            flat_values = matrix.ravel()
            row_offsets = np.arange(len(matrix)) * matrix.shape[1]
            for root, depth in trees:
                path = np.full((depth + 1, len(matrix)), root)
                for step, current in enumerate(path[:-1], start=1):
                    value = flat_values[row_offsets + feature_indices[current]]
                    path[step] = children[
                        3 * current
                        + (value < thresholds[current])
                        + 2 * np.isnan(value)
                    ]
                yield path

        return traverse

    def _predictor(self, inputs: Sequence[str]) -> Predictor:
        traverse = self.walker(inputs)
        leaf_values = np.array([node.leaf_value for node in self.nodes])

        def predict(matrix: np.ndarray) -> np.ndarray:
            margin = sum(leaf_values[path[-1]] for path in traverse(matrix))
            with np.errstate(over="ignore"):
                return 1 / (1 + np.exp(-margin))

        return predict
