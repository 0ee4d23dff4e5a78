"""Point-in-time event counts: how many events in a date range had been loaded by a given time, for many queries at once.

The count depends on both event time and load time, so a single running total is not enough, and a range join of
queries to events would be quadratic for a skewed entity. Instead, days are grouped into aligned blocks of 1, 2, 4, ...
days. Any date range decomposes into at most two blocks of each size. Within a block only load time matters, so one
running total is sufficient.

This replicates each event once per block size. Entities with few events use the range join instead, since their work
per query is bounded and each row is shuffled only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.operators.gathering import rows_per_task
from duecast.operators.joins import broadcast_if_small
from duecast.operators.ordering import with_running_totals

MAX_PAIRED_EVENTS = 512


def _covering_blocks(n_levels: int) -> Column:
    """Return the minimal set of aligned blocks that covers the day offsets `[since, until)`."""
    candidates = []
    for level in range(n_levels):
        start = f"shiftright(since + {(1 << level) - 1}, {level})"
        end = f"shiftright(until, {level})"
        for boundary, block in ((start, start), (end, f"{end} - 1")):
            is_needed = f"{start} < {end} AND {boundary} % 2 = 1"
            candidates.append(
                f"IF({is_needed}, struct({level} AS level, {block} AS block), NULL)"
            )
    return F.array_compact(F.expr(f"array({', '.join(candidates)})"))


def _count_by_pairs(
    queries_df: DataFrame, events_df: DataFrame, entity_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return partial counts per query from a range join: one row per matching event, or one row of zeros if none."""
    join_condition = (F.col(entity_col) == F.col("_owner")) & F.expr(
        "since <= number AND number < until"
    )
    joined_df = queries_df.join(
        events_df.withColumnRenamed(entity_col, "_owner").hint("merge"),
        join_condition,
        "left",
    )
    is_loaded = "number IS NOT NULL AND (moment IS NULL OR moment <= known_at)"
    return joined_df.select(
        *keys,
        F.expr(f"IF({is_loaded}, 1L, 0L) AS known"),
        F.expr("bigint(number IS NOT NULL) AS ever"),
    )


def _count_by_blocks(
    queries_df: DataFrame,
    events_df: DataFrame,
    entity_col: str,
    keys: Sequence[str],
    n_levels: int,
) -> DataFrame:
    """Return partial counts per query from running totals: one row per block in its date range."""
    blocks = [
        F.struct(F.lit(n).alias("level"), F.shiftright("number", n).alias("block"))
        for n in range(n_levels)
    ]
    arrivals_df = (
        events_df.groupBy(entity_col, "number", "moment")
        .agg(F.count("*").alias("n"))
        .select(entity_col, "moment", "n", F.inline(F.array(*blocks)))
    )
    queries_df = queries_df.select(
        entity_col,
        F.col("known_at").alias("moment"),
        F.struct(*keys).alias("question"),
        F.lit(0).alias("n"),
        F.inline(_covering_blocks(n_levels)),
    )
    timeline_df = arrivals_df.unionByName(queries_df, allowMissingColumns=True)
    totals_df = with_running_totals(
        timeline_df,
        [entity_col, "level", "block"],
        ["moment", F.asc_nulls_first("question")],
        ["n"],
    )
    return totals_df.filter("question IS NOT NULL").selectExpr(
        "question.*", "running_n AS known", "total_n AS ever"
    )


def _find_skewed_owners(
    queries_df: DataFrame, events_df: DataFrame, entity_col: str
) -> DataFrame:
    """Return entities with too many events for a range join, or more query and event rows than fit in one task."""
    combined_df = events_df.select(entity_col, F.lit(True).alias("is_event")).union(
        queries_df.select(entity_col, F.lit(False))
    )
    counts_df = combined_df.groupBy(entity_col).agg(
        F.count_if("is_event").alias("n_events"), F.count("*").alias("n_rows")
    )
    is_skewed = (F.col("n_events") > MAX_PAIRED_EVENTS) | (
        F.col("n_rows") > rows_per_task(queries_df.sparkSession)
    )
    return counts_df.filter(is_skewed & F.col(entity_col).isNotNull()).select(
        entity_col
    )


def count_arrived_events(
    queries_df: DataFrame, events_df: DataFrame, entity_col: str, keys: Sequence[str]
) -> DataFrame:
    """Count events per query `keys`: `n_known` for those loaded at or before `known_at`, and `n_ever` for all.

    A query matches its entity's events from `first_day` through `last_day`; a null `first_day` means no lower bound.
    `events_df` must have `entity_col`, `day` and `loaded_at`. `queries_df` is read several times and should be
    materialized. Queries with a null entity are dropped.
    """
    queries_df = queries_df.filter(F.col(entity_col).isNotNull())
    bounds_sql = "date_sub(min(coalesce(first_day, last_day)), 1)", "max(last_day)"
    max_span_sql = (
        "IF(count(*) = count(first_day), max(datediff(last_day, first_day)), NULL)"
    )
    origin, end_date, max_span = queries_df.selectExpr(
        *bounds_sql, max_span_sql
    ).first()
    if origin is None:
        return queries_df.selectExpr(*keys, "0L AS n_known", "0L AS n_ever")
    n_levels = (
        1 + ((end_date - origin).days if max_span is None else max_span)
    ).bit_length()

    # No query distinguishes dates up to the origin, so clamp them to offset 0, which only unbounded ranges include.
    day_offset = F.greatest(F.datediff("day", F.lit(origin)), F.lit(0)).alias("number")
    events_df = events_df.filter(
        (F.col("day") <= end_date) & (F.lit(max_span is None) | (F.col("day") > origin))
    )
    events_df = events_df.select(
        entity_col, day_offset, F.col("loaded_at").alias("moment")
    )
    range_offsets = {
        "since": F.datediff("first_day", F.lit(origin)),
        "until": F.datediff("last_day", F.lit(origin)) + 1,
    }
    input_dfs = queries_df.withColumns(range_offsets).fillna({"since": 0}), events_df

    skewed_df = broadcast_if_small(_find_skewed_owners(*input_dfs, entity_col))
    partials_df = _count_by_pairs(
        *[df.join(skewed_df, entity_col, "left_anti") for df in input_dfs],
        entity_col,
        keys,
    )
    if not skewed_df.isEmpty():
        partials_df = partials_df.union(
            _count_by_blocks(
                *[df.join(skewed_df, entity_col, "left_semi") for df in input_dfs],
                entity_col,
                keys,
                n_levels,
            )
        )
    return partials_df.groupBy(*keys).agg(
        F.sum("known").alias("n_known"), F.sum("ever").alias("n_ever")
    )
