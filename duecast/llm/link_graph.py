"""Score host trust and distrust with personalised PageRank on the link graph, using only DataFrame operations.

Good sites rarely link to bad ones, so trust propagates forward along links from trusted seeds, and distrust propagates
backward from blocked seeds to the hosts that link to them. Both share one arc table and one join per round.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.operators.joins import fits_broadcast, join_group_summary
from duecast.sources.scratch import checkpoint_df, staged, temporary_folder

ARCS_PER_LIST = 1000

_NODE_KEY = ["is_trust", "host"]
_ADJACENCY_KEY = [*_NODE_KEY, "list_no"]


def _build_adjacency_lists(arcs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Group each node's `next` hosts into lists of up to about `ARCS_PER_LIST`, partitioned and sorted by join key."""
    hubs = degrees.filter("n_lists > 1").select(*_NODE_KEY, "n_lists")
    salted = join_group_summary(arcs, hubs, _NODE_KEY).withColumn(
        "list_no", F.expr("pmod(xxhash64(next), coalesce(n_lists, 1))")
    )
    partitioned = salted.repartition(
        int(arcs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_ADJACENCY_KEY
    )
    return (
        partitioned.groupBy(*_ADJACENCY_KEY)
        .agg(F.collect_list("next").alias("next"))
        .sortWithinPartitions(*_ADJACENCY_KEY)
    )


@contextmanager
def _prepare_neighbour_join(
    arcs: DataFrame, degrees: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins each node's row to all its `next` hosts without shuffling the arcs.

    For a small graph, the node rows are broadcast. A larger graph is partitioned once and cached, and only the node
    rows are shuffled to their adjacency lists. Hubs are salted into many lists, in different tasks, to avoid skew.
    Partitions lost with an executor are recomputed from the checkpointed links.
    """
    # Only nodes with outgoing arcs send messages, so this one size check bounds every round's broadcast.
    if fits_broadcast(degrees):
        yield lambda messages: arcs.join(F.broadcast(messages), _NODE_KEY)
        return
    adjacency_lists = _build_adjacency_lists(arcs, degrees).persist()

    def join_neighbours(messages: DataFrame) -> DataFrame:
        replicated = messages.withColumn(
            "list_no", F.expr("explode(sequence(0L, n_lists - 1))")
        )
        return (
            adjacency_lists.hint("merge")
            .join(replicated, _ADJACENCY_KEY)
            .withColumn("next", F.explode("next"))
        )

    try:
        # Spark only knows a cache's partitioning once it is materialised.
        adjacency_lists.count()
        yield join_neighbours
    finally:
        adjacency_lists.unpersist()


def _propagate_mass(
    links: DataFrame, seeds: DataFrame, damping: float, rounds: int, folder: str
) -> list[DataFrame]:
    """Return the `mass` that reaches each node in exactly 0, 1, ... hops. Each round is staged in `folder`."""
    arcs = links.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (is_trust, host, next)"
    )
    degree_aggs = F.count("*").alias("degree"), F.ceil(
        F.count("*") / ARCS_PER_LIST
    ).alias("n_lists")
    degrees = checkpoint_df(arcs.groupBy(*_NODE_KEY).agg(*degree_aggs))
    frontiers = [seeds]
    with _prepare_neighbour_join(arcs, degrees) as join_neighbours:
        for round_index in range(rounds):
            messages = (
                frontiers[-1]
                .join(degrees, _NODE_KEY)
                .withColumn("share", damping * F.col("mass") / F.col("degree"))
            )
            by_recipient = join_neighbours(messages).groupBy(
                "is_trust", F.col("next").alias("host")
            )
            frontier = staged(
                by_recipient.agg(F.sum("share").alias("mass")),
                f"{folder}/{round_index}",
            )
            if frontier.isEmpty():
                break
            frontiers.append(frontier)
    return frontiers


def propagate_trust(
    links: DataFrame,
    trusted: DataFrame,
    blocked: DataFrame,
    *,
    damping: float = 0.85,
    rounds: int = 20,
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for the seeds and every host within `rounds` hops of a seed.

    `links` has `source` and `target` columns, and the seed tables have a `host` column. A random walk starts at a seed
    and follows one of the current host's links with probability `damping`. Otherwise, or at a dangling node, it
    restarts. A score is the fraction of time spent on the host, times the number of seeds, so 1 equals one seed's mass
    regardless of graph size. Walks longer than `rounds` hops are excluded; they make up at most
    `damping ** (rounds + 1)` of all walks.

    Links and seeds are deduplicated, self-loops and null hosts are ignored, and a host may be both trusted and blocked.
    Each round shuffles only masses, never links, and splits hubs across tasks. With no seeds, the result is empty.
    """
    if not 0 < damping < 1 or rounds < 0:
        raise ValueError(
            "damping must lie strictly between 0 and 1, and rounds must not be negative"
        )
    links = checkpoint_df(
        links.select("source", "target").filter("source != target").distinct()
    )
    seeds = trusted.selectExpr("true AS is_trust", "host").union(
        blocked.selectExpr("false", "host")
    )
    seeds = checkpoint_df(seeds.dropna().distinct().withColumn("mass", F.lit(1.0)))
    with temporary_folder(links.sparkSession, "waves") as folder:
        frontiers = reduce(
            DataFrame.unionByName,
            _propagate_mass(links, seeds, damping, rounds, folder),
        )
        visits = checkpoint_df(
            frontiers.groupBy(*_NODE_KEY).agg(F.sum("mass").alias("mass"))
        )

    # Restarting at dangling nodes scales every host's visits by the same factor, so normalising accounts for it.
    seed_totals, visit_totals = (
        dict(df.groupBy("is_trust").sum("mass").collect()) for df in (seeds, visits)
    )
    scores = []
    for name, is_trust in (("trust", True), ("distrust", False)):
        mass = F.sum(
            F.when(F.col("is_trust") == is_trust, F.col("mass")).otherwise(0.0)
        )
        # Round away floating-point noise, which depends on the order in which partial sums are merged.
        scores.append(
            F.round(
                mass * seed_totals.get(is_trust, 0) / visit_totals.get(is_trust, 1), 10
            ).alias(name)
        )
    return visits.groupBy("host").agg(*scores)
