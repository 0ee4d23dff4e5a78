"""Audit the overlap of up to five filters, and what each removes in every ordering, in a single pass over the data.

Five filters have 32 subsets, each identified by a bitmask. Each document is encoded as a 32-bit word with one bit per
subset, set if the document passes that subset. A positional popcount, implemented with carry-save adders, gives the
survivor count of every subset per part and label. The effect of any step in any filter ordering is a difference of two
such counts, so no ordering has to be executed.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.sql import as_column
from duecast.llm.texts import temp_column_name
from duecast.operators.joins import join_group_summary

MAX_FILTERS = 5
N_SUBSETS = 1 << MAX_FILTERS

_ALL_SUBSETS_MASK = (1 << N_SUBSETS) - 1
_STEPS_TYPE = "array<struct<filter_order: string, step: int, filter: string, own: int, earlier: int>>"


def survival_bitmask(fail_conditions: Sequence[Column]) -> Column:
    """Return a bitmask with bit `s` set if the row passes every filter in subset `s`. Null counts as a pass."""
    if not 1 <= len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, got {len(fail_conditions)}"
        )
    fail_masks = [
        sum(1 << s for s in range(N_SUBSETS) if not s >> i & 1)
        for i in range(len(fail_conditions))
    ]
    mask_cols = [
        F.when(fails, mask).otherwise(_ALL_SUBSETS_MASK)
        for fails, mask in zip(fail_conditions, fail_masks)
    ]
    return reduce(lambda left, right: left.bitwiseAND(right), mask_cols)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count how many words have a set bit at each of the 32 positions.

    A carry-save adder reduces three words to a sum word and a carry word of twice the weight, across all positions at
    once. At most two words remain per weight, and only those are unpacked into bits.
    """
    counts, weight = np.zeros(N_SUBSETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while n_triples := len(words) // 3:
            a, b, c, remainder = np.split(
                words, [n_triples, 2 * n_triples, 3 * n_triples]
            )
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & c)
            words = np.concatenate([partial_sum ^ c, remainder])
        counts += weight * (words[:, None] >> np.arange(N_SUBSETS) & 1).sum(axis=0)
        words = np.concatenate(carries)
        weight = 2 * weight
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part_ids = batch["part"].dictionary_encode().indices.to_numpy()
        label_masks = batch["marks"].to_numpy()
        order = np.lexsort([label_masks, part_ids])
        starts = np.flatnonzero(
            np.diff(part_ids[order], prepend=-1)
            | np.diff(label_masks[order], prepend=-1)
        )
        groups = np.split(batch["word"].to_numpy().astype(np.uint32)[order], starts)[1:]
        counts = pa.array(list(map(positional_popcount, groups)), pa.list_(pa.int64()))
        yield batch.select(["part", "marks"]).take(order[starts]).append_column(
            "counts", counts
        )


def count_survivors_by_subset(
    docs: DataFrame,
    fail_conditions: Sequence[Column],
    part: Column | str,
    labels: Sequence[Column] = (),
) -> DataFrame:
    """Count `survivors` per `part` and filter `subset`, as an array of the total followed by one count per label.

    Each batch is pre-aggregated map-side, so only counts are shuffled, regardless of the size of a part.
    """
    label_mask = sum(
        (F.when(label, 2 << i).otherwise(0) for i, label in enumerate(labels)),
        F.lit(1).cast("bigint"),
    )
    bitmasks_df = docs.select(
        F.coalesce(as_column(part).cast("string"), F.lit("")).alias("part"),
        label_mask.alias("marks"),
        survival_bitmask(fail_conditions).alias("word"),
    )
    totals = [
        F.expr(f"sum(n * getbit(marks, {bit}))") for bit in range(len(labels) + 1)
    ]
    return (
        bitmasks_df.mapInArrow(
            _count_batches, "part string, marks bigint, counts array<bigint>"
        )
        .select(
            "part",
            "marks",
            F.posexplode(F.slice("counts", 1, 1 << len(fail_conditions))).alias(
                "subset", "n"
            ),
        )
        .groupBy("part", "subset")
        .agg(F.array(*totals).alias("survivors"))
    )


def _build_filter_steps(filter_names: Sequence[str], separator: str) -> Column:
    """Build an array of all steps of all orderings, with bitmasks for each step's `own` and `earlier` filters."""
    filter_bits = {name: 1 << i for i, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": separator.join(order),
            "step": position + 1,
            "filter": name,
            "own": filter_bits[name],
            "earlier": sum(map(filter_bits.get, order[:position])),
        }
        for order in permutations(filter_names)
        for position, name in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), _STEPS_TYPE)


def audit_filters(
    docs: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column | str,
    labels: Mapping[str, Column] | None = None,
    *,
    separator: str = "",
) -> DataFrame:
    """Return filter statistics for each `part`, `filter_order` and 1-based `step`, including zero counts.

    `fail_conditions` maps each filter name to a condition that is true when a row fails it. `filter_order` is the
    filter names joined by `separator`. The following columns count rows within the part:

    - `kept` and `removed`: rows remaining after the step, and rows removed by its `filter`;
    - `redundant`: rows that fail the filter but were removed by an earlier step;
    - `unique_fails`: rows that fail only this filter;
    - `<label>_lost`, for each of `labels`: rows with that label removed by the step;
    - `shapley`: rows removed by the filter, summed over all orderings. Divide by the number of orderings to get the
      filter's Shapley value.

    Null failure and label conditions are treated as false, and a null part as the empty string. Duplicate rows are
    counted separately, other columns are ignored regardless of their names, and empty input returns no rows.
    """
    labels, all_filters_mask = labels or {}, (1 << len(fail_conditions)) - 1
    survivors_df = count_survivors_by_subset(
        docs, list(fail_conditions.values()), part, list(labels.values())
    )

    def count_removed_after(earlier_mask: str, label_idx: int = 0) -> Column:
        return F.expr(
            f"alive[{earlier_mask}][{label_idx}] - alive[({earlier_mask}) | own][{label_idx}]"
        )

    return (
        survivors_df.groupBy("part")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("subset", "survivors"))).alias(
                "alive"
            )
        )
        .select("*", F.inline(_build_filter_steps(list(fail_conditions), separator)))
        .select(
            "part",
            "filter_order",
            "step",
            F.expr("alive[earlier | own][0] AS kept"),
            count_removed_after("earlier").alias("removed"),
            (count_removed_after("0") - count_removed_after("earlier")).alias(
                "redundant"
            ),
            count_removed_after(f"{all_filters_mask} ^ own").alias("unique_fails"),
            *[
                count_removed_after("earlier", i).alias(f"{name}_lost")
                for i, name in enumerate(labels, 1)
            ],
            F.sum(count_removed_after("earlier"))
            .over(Window.partitionBy("part", "filter"))
            .alias("shapley"),
            "filter",
        )
    )


def compute_text_stats(
    docs: DataFrame, *keep_cols: str, text: str = "text"
) -> DataFrame:
    """Return `keep_cols` and the document statistics used by common filters, without the text itself.

    The statistics are `n_words`, `n_distinct` (distinct words), `n_chars`, `n_capitals` (A to Z), `has_symbol` (any of
    `#$%&*|`) and the SHA-256 `digest`. Words are split on ASCII whitespace and are case-sensitive. Null text is
    treated as empty.
    """
    text_col = temp_column_name()
    words_col = temp_column_name()
    return (
        docs.select(
            *map(as_column, keep_cols),
            F.coalesce(as_column(text).cast("string"), F.lit("")).alias(text_col),
        )
        .withColumn(words_col, F.regexp_extract_all(text_col, F.lit(r"\S+"), 0))
        .withColumns(
            {
                "n_words": F.size(words_col).cast("bigint"),
                "n_distinct": F.size(F.array_distinct(words_col)).cast("bigint"),
                "n_chars": F.length(text_col).cast("bigint"),
                "n_capitals": F.regexp_count(text_col, F.lit("[A-Z]")).cast("bigint"),
                "has_symbol": F.col(text_col).rlike("[#$%&*|]"),
                "digest": F.unhex(F.sha2(text_col, 256)),
            }
        )
        .drop(text_col, words_col)
    )


def flag_duplicates(stats_df: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Add `is_copy` to a materialized DataFrame, true if a row with a smaller key has the same `digest`.

    Rows tied for the smallest key are all treated as originals. A null key is neither smaller nor larger than any key.
    """
    min_key = temp_column_name()
    ranges_df = stats_df.groupBy("digest").agg(
        F.min(as_column(key)).alias(min_key), F.max(as_column(key)).alias("last")
    )
    joined_df = join_group_summary(
        stats_df,
        ranges_df.filter(F.col(min_key) < F.col("last")).drop("last"),
        ["digest"],
    )
    return joined_df.withColumn(
        "is_copy", F.coalesce(as_column(key) > F.col(min_key), F.lit(False))
    ).drop(min_key)
