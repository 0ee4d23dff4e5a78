"""Decompose a tree model's predictions into per-feature contributions.

A node's value is the mean leaf value of the rows that pass through it. Each step on a row's decision path changes that
value, and the change is attributed to the split feature. The contributions and the root values sum to the margin.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.numbers import logistic
from duecast.functions.sql import string_array
from duecast.models.trees import TreeModel
from duecast.operators.cleaning import input_vector
from duecast.settings import SCORE


def compute_node_values(model: TreeModel, df: DataFrame) -> np.ndarray:
    """Compute each node's mean leaf value over `df`. Nodes that no row reaches keep their own `leaf_value`."""
    traverse = model.walker(model.manifest.inputs)
    n_inputs = len(model.manifest.inputs)
    leaf_values = np.array([node.leaf_value for node in model.nodes])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        visits, totals = np.zeros((2, len(leaf_values)))
        for batch in batches:
            for path in traverse(
                batch.column(0)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), n_inputs)
            ):
                is_new_node = np.diff(path, axis=0, prepend=-1) != 0
                np.add.at(visits, path[is_new_node], 1.0)
                np.add.at(
                    totals,
                    path[is_new_node],
                    np.broadcast_to(leaf_values[path[-1]], path.shape)[is_new_node],
                )
        yield pa.record_batch(
            {"place": np.arange(len(leaf_values)), "visits": visits, "total": totals}
        )

    means = (
        df.select(input_vector(df, model.manifest).alias("inputs"))
        .mapInArrow(aggregate_partition, "place bigint, visits double, total double")
        .filter("visits > 0")
        .groupBy("place")
        .agg(F.expr("sum(total) / sum(visits) AS mean"))
        .toArrow()
    )
    node_values = leaf_values.copy()
    node_values[means["place"].to_numpy()] = means["mean"].to_numpy()
    return node_values


def explain_predictions(
    model: TreeModel, df: DataFrame, node_values: np.ndarray
) -> DataFrame:
    """Add the score, `base_margin`, `contributions` (in input order) and `main_reason`, without a shuffle.

    `main_reason` is the input with the most negative contribution (the first on ties), or null if none is negative.
    """
    inputs = model.manifest.inputs
    traverse = model.walker(inputs)
    n_inputs = len(inputs)
    leaf_values = np.array([node.leaf_value for node in model.nodes])
    split_features = np.array(
        [0 if node.is_leaf else inputs.index(node.feature) for node in model.nodes]
    )

    @F.arrow_udf("margin double, credits array<double>")
    def explain_batch(batch: pa.Array) -> pa.Array:
        margin = np.zeros(len(batch))
        contribs = np.zeros(len(batch) * n_inputs)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_inputs
        for path in traverse(
            batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), n_inputs)
        ):
            margin += leaf_values[path[-1]]
            for parent, child in zip(path, path[1:]):
                contribs[offsets[:-1] + split_features[parent]] += (
                    node_values[child] - node_values[parent]
                )
        return pa.StructArray.from_arrays(
            [margin, pa.ListArray.from_arrays(offsets, contribs)], ["margin", "credits"]
        )

    contribs = F.col("_split.credits")
    min_contrib = F.array_min(contribs)
    min_contrib_input = F.get(
        string_array(inputs), (F.array_position(contribs, min_contrib) - 1).cast("int")
    )
    new_cols = {
        SCORE: logistic(F.col("_split.margin")),
        "base_margin": F.lit(
            float(node_values[[node.is_root for node in model.nodes]].sum())
        ),
        "contributions": contribs,
        "main_reason": F.when(min_contrib < 0, min_contrib_input),
    }
    return (
        df.withColumn("_split", explain_batch(input_vector(df, model.manifest)))
        .withColumns(new_cols)
        .drop("_split")
    )
