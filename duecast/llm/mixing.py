"""Mix sources to target weights with Pareto order sampling, using only DataFrame operations.

If a source has a sampling rate of 2.4, every document gets two guaranteed copies. For the remaining 0.4, each document
has an inclusion probability and a uniform random number, and is ranked by the odds of the number divided by the odds of
the probability. The lowest ranks are sampled, up to a predetermined size. Only each source's plan and rank cutoff are
joined back to the documents, so their texts are never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.llm.texts import temp_column_name
from duecast.operators.joins import join_group_summary
from duecast.sources.scratch import checkpoint_df

MAX_SOURCES = 250_000


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, without building an array of them. Null counts as 0."""
    # The prepended dummy word absorbs any leading whitespace.
    one_char_per_word = F.regexp_replace(
        F.concat(F.lit("first "), text), r"\S+\s*", "x"
    )
    return F.coalesce(F.octet_length(one_char_per_word) - 1, F.lit(0)).cast("bigint")


def _document_stats(
    size: Column, preference: Column | None, key_hash: Column
) -> Column:
    """Build a struct of a document's sampling inputs: `size`, `preference`, and a uniform `draw` in (0, 1)."""
    raw_preference = (
        size / (size + 100)
        if preference is None
        else F.nanvl(preference.cast("double"), F.lit(0.0))
    )
    return F.struct(
        size.alias("size"),
        F.least(F.greatest(raw_preference, F.lit(0.0)), F.lit(1.0)).alias("preference"),
        ((F.shiftrightunsigned(key_hash, 12) + 0.5) / 2.0**52).alias("draw"),
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    """Look up the weight for each row of the sources table, by name or by position."""
    if isinstance(weights, Mapping):
        map_entries = [
            F.lit(x)
            for name, weight in weights.items()
            if name is not None
            for x in (name, float(weight))
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*map_entries).cast("map<string, double>"), F.col("source")
        )
        return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
            F.coalesce(mapped_weight, F.lit(0.0))
        )
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[position % len(weights)]


def _compute_source_targets(
    doc_stats: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target and mean preference.

    Targets are allocated by water-filling: `weight * level`, limited to the source's cap. Sources are ordered by the
    level at which they reach their cap, and each gives a candidate level that assumes only the preceding sources are
    capped. The true level is the maximum candidate.
    """
    weighted_preference_sum = F.sum(
        (F.col("preference") * F.col("size")).cast("decimal(28, 6)")
    ).cast("double")
    totals = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count("*").alias("n_docs"),
        F.coalesce(
            F.try_divide(weighted_preference_sum, F.sum("size")), F.lit(0.0)
        ).alias("mean_preference"),
    )
    sources = checkpoint_df(totals)
    if sources.count() > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES} sources; group them more coarsely"
        )
    cap_level = F.try_divide("cap", "weight")
    preceding_window = Window.orderBy(cap_level.asc_nulls_last(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    capped_size = F.coalesce(F.sum("cap").over(preceding_window), F.lit(0))
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(cap_level.desc_nulls_first(), F.desc("source"))
    )
    global_window = Window.partitionBy()
    return (
        sources.withColumns(
            {"weight": weight, "cap": F.col("source_size") * max_copies}
        )
        .withColumn(
            "level",
            F.try_divide(
                F.sum("source_size").over(global_window) * float(share) - capped_size,
                uncapped_weight,
            ),
        )
        .withColumn("level", F.coalesce(F.max("level").over(global_window), F.lit(0.0)))
        .withColumn(
            "target",
            F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")),
        )
        .withColumn(
            "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        )
        .selectExpr(
            "source",
            "struct(source_size, target, rate, mean_preference, n_docs) AS plan",
        )
    )


def _odds(probability: Column) -> Column:
    return F.try_divide(probability, 1 - probability)


def _inclusion_probability(doc: Column, plan: Column) -> Column:
    """Compute the probability of an extra copy.

    This is the fractional part of the source's rate, adjusted by preference in a way that preserves the expected size.
    """
    fraction = plan["rate"] % 1
    return fraction * (
        1 + (1 - fraction) * (doc["preference"] - plan["mean_preference"])
    )


def _pareto_rank(doc: Column, plan: Column) -> Column:
    """Compute the Pareto ranking variable. It is null if whole copies meet the target, leaving nothing to sample."""
    return F.try_divide(
        _odds(doc["draw"]),
        _odds(F.least(_inclusion_probability(doc, plan), F.lit(1 - 1e-12))),
    )


def _compute_rank_cutoffs(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's rank cutoff, where the cumulative size is closest to the target remaining after whole copies.

    A source of n documents is aggregated into about sqrt(n) rank buckets, and only the bucket containing the cutoff is
    sorted. No window partition holds much more than sqrt(n) rows, however large the source is.
    """
    plan = F.col("plan")
    rank_quantile = 1 - 1 / (1 + F.col("rank") * _odds(plan["rate"] % 1))
    ranked = (
        join_group_summary(doc_stats, targets, ["source"])
        .withColumn("rank", _pareto_rank(F.struct("draw", "preference"), plan))
        .filter("rank IS NOT NULL")
        .withColumn("range", F.floor(rank_quantile * F.sqrt(plan["n_docs"])))
        .selectExpr(
            "source",
            "range",
            "rank",
            "size",
            "plan.rate % 1 * plan.source_size AS wanted",
        )
    )
    buckets = checkpoint_df(
        ranked.groupBy("source", "range", "wanted")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("rank"))
        .withColumn(
            "through", F.sum("size").over(Window.partitionBy("source").orderBy("range"))
        )
        .selectExpr(
            "source",
            "range",
            "rank",
            "through <= wanted AS whole",
            "wanted - (through - size) AS room",
        )
    )
    cutoff_bucket = buckets.filter("NOT whole AND room >= 0").select(
        "source", "range", "room"
    )
    cutoff_bucket_sample = (
        join_group_summary(ranked, cutoff_bucket, ["source", "range"])
        .filter("room IS NOT NULL")
        .groupBy("source", "rank", "room")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "through", F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
        )
        .filter("through - size / 2 <= room")
    )
    sampled = (
        buckets.filter("whole")
        .select("source", "rank")
        .union(cutoff_bucket_sample.select("source", "rank"))
    )
    return sampled.groupBy("source").agg(F.max("rank").alias("last_rank"))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `inclusion`, `copies` and `taken` (`copies * size`) to each document.

    A budget of `share` times the total size is split among the sources by `weights`. This is either a mapping by name,
    where unlisted sources get nothing, or a sequence assigned round-robin in source name order, nulls last. Each target
    is capped at `max_copies` times its source's size, and the excess is redistributed. A source's total `taken` differs
    from its target by at most half a document. Up to `MAX_SOURCES` sources are supported.

    `size` sets the unit of sample size: the word count of `text` by default, or `lit(1)` for a fixed number of
    documents. `preference`, from 0 to 1, raises a document's probability of an extra copy (`inclusion`) relative to
    others in its source. It defaults to `size / (size + 100)`, which favours full texts over stubs.

    Random numbers are hashes of `key` and `seed`, so results are deterministic across reruns and task retries.
    Duplicate rows all count and get the same number of copies, as do any rows that tie in rank. Null is a valid source
    or key, and a null size or preference is treated as 0. The new columns overwrite existing columns of the same names,
    and empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_copies < 1:
        raise ValueError(
            "Give at least one weight, no negative weight or share, and max_copies of at least 1"
        )
    stats_col = temp_column_name()
    source_col = temp_column_name()
    plan_col = temp_column_name()
    doc_size = (
        word_count("text")
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    with_size = docs.withColumns(
        {stats_col: doc_size, source_col: F.col(source).cast("string")}
    )
    with_stats = with_size.withColumn(
        stats_col,
        _document_stats(F.col(stats_col), preference, F.xxhash64(key, F.lit(seed))),
    )

    doc_stats = checkpoint_df(
        with_stats.select(F.col(source_col).alias("source"), f"{stats_col}.*")
    )
    targets = checkpoint_df(
        _compute_source_targets(doc_stats, _source_weight(weights), share, max_copies)
    )
    source_plans = join_group_summary(
        targets, _compute_rank_cutoffs(doc_stats, targets), ["source"]
    )
    source_plans = source_plans.select(
        F.col("source").alias(source_col),
        F.struct("plan.*", "last_rank").alias(plan_col),
    )

    doc, plan = F.col(stats_col), F.col(plan_col)
    copies = (
        F.floor(plan["rate"])
        + F.when(_pareto_rank(doc, plan) <= plan["last_rank"], 1).otherwise(0)
    ).cast("int")
    output_columns = {
        "size": doc["size"],
        "source_size": plan["source_size"],
        "target": plan["target"],
        "inclusion": _inclusion_probability(doc, plan),
        "copies": copies,
        "taken": copies * doc["size"],
    }
    return (
        join_group_summary(with_stats, source_plans, [source_col])
        .withColumns(output_columns)
        .drop(stats_col, source_col, plan_col)
    )


def explode_copies(planned: DataFrame) -> DataFrame:
    """Repeat each row from `plan_mix` once per copy, numbered from 1 in `copy`. Rows with no copies are dropped."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    return planned.withColumn("copy", F.explode(copy_numbers))
