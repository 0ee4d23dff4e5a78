"""Connected components: a distributed algorithm for edge DataFrames, and union-find for small graphs within a task."""

from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.operators.joins import fits_broadcast, salted_join
from duecast.sources.scratch import checkpoint_df, staged, temporary_folder

PASSES_PER_ORDER = 3


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each `left` node with its `right` node and return the updated roots (each component's smallest node)."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _relabel_nodes(
    df: DataFrame, column: str, labels_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Replace each node in `column` with its label, if it has one."""
    labels_df = labels_df.toDF(column, "_next")
    joined_df = (
        df.join(F.broadcast(labels_df), column, "left")
        if can_broadcast
        else salted_join(df, labels_df, column)
    )
    return joined_df.withColumn(column, F.coalesce("_next", column)).select(*df.columns)


def _iter_contractions(
    edges_df: DataFrame, staging_dir: str
) -> Iterator[tuple[DataFrame, bool]]:
    """For each contraction pass, yield the node-to-label mapping and whether it is small enough to broadcast."""
    can_broadcast = False
    for iteration in count():
        if not edges_df.count():
            return
        seed = iteration // PASSES_PER_ORDER
        sort_key = F.xxhash64(F.lit(seed), "near") if seed else "near"
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        mapping_df = checkpoint_df(
            neighbours_df.groupBy("node").agg(F.min_by("near", sort_key).alias("label"))
        )
        # The graph only shrinks, so skip the size check once it fits in a broadcast.
        can_broadcast = can_broadcast or fits_broadcast(mapping_df)
        yield mapping_df, can_broadcast
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", mapping_df, can_broadcast),
            "b",
            mapping_df,
            can_broadcast,
        ).filter("a != b")
        # Stage to disk: a checkpoint would keep Spark's join size estimate, whose digit count triples with every pass.
        edges_df = staged(
            contracted_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct(),
            f"{staging_dir}/{iteration}",
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with a `label` that identifies its connected component.

    Each pass labels every node with the minimum of itself and its neighbours, and the edges between the resulting
    groups form the next graph. A few passes with one node ordering collapse stars and other compact components. The
    ordering is then randomized, so that even a long chain shrinks by a constant factor. A node's adjacency list is
    never collected in one place.
    """
    edges_df = checkpoint_df(edges_df.filter("a != b").select("a", "b"))
    with temporary_folder(edges_df.sparkSession, "components") as staging_dir:
        contractions = list(_iter_contractions(edges_df, staging_dir))
    labels_df, can_broadcast = (
        contractions.pop() if contractions else (edges_df.toDF("node", "label"), True)
    )
    for mapping_df, can_broadcast_mapping in reversed(contractions):
        labels_df = checkpoint_df(
            _relabel_nodes(mapping_df, "label", labels_df, can_broadcast)
        )
        can_broadcast = can_broadcast_mapping
    return labels_df
