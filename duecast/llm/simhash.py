"""Near-duplicate detection with SimHash, using bit slicing to compare 64 fingerprints at a time.

Two fingerprints within Hamming distance `radius` match on at least one of `radius + 1` disjoint bit sets, so only
fingerprints that share a bucket are compared. Oversized buckets are split recursively on their remaining bits without
losing any edge. Fingerprints are deduplicated first, and each task emits a spanning forest instead of all its pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.llm.components import connected_components, union_components
from duecast.llm.texts import map_texts, concat_ranges, temp_column_name
from duecast.operators.joins import join_dimension
from duecast.sources.scratch import checkpoint_df

HASH_SEED = 42
MAX_RADIUS = 7

_SHINGLE_BATCH_SIZE = 65_535
_PROBE_BATCH_SIZE = 4096
_ALL_LANES_MASK = np.uint64((1 << 64) - 1)


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def compute_simhash(text: str, shingle_words: int) -> int:
    """Return the bitwise strict majority of the XXH64 hashes of a text's word shingles, as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms one shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*[islice(words, n, None) for n in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little")
        .view(np.int64)
        .item()
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit `lane` of `planes[p, block]` is bit `p` of fingerprint `64 * block + lane`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    return np.stack(
        [
            np.packbits(padded >> p & 1, bitorder="little").view(np.uint64)
            for p in range(64)
        ]
    )


def find_close_pairs(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    probes: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs `(probe, other)` within Hamming distance `radius`, where `probe < other < end`.

    Each machine word compares one probe with a block of 64 fingerprints. Distances accumulate in bit-sliced counters,
    which consume two planes per carry-save addition and are initialized to overflow once the radius is exceeded.
    A block is pruned as soon as all its lanes have overflowed.
    """
    first_block = (probes + 1) // 64
    n_blocks = np.where(probes + 1 < ends, (ends - 1) // 64 - first_block + 1, 0)
    block, probe, end = (
        concat_ranges(first_block, n_blocks),
        np.repeat(probes, n_blocks),
        np.repeat(ends, n_blocks),
    )
    skip_low, skip_high = np.maximum(
        [probe + 1 - 64 * block, 64 * (block + 1) - end], 0
    ).astype(np.uint64)
    active_lanes = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)

    counter_width = max(radius.bit_length(), 1)
    initial_count = (1 << counter_width) - 1 - radius
    counters = np.array(
        [
            np.full(len(block), _ALL_LANES_MASK * (initial_count >> n & 1))
            for n in range(counter_width)
        ],
        np.uint64,
    )
    for p in range(0, 64, 2):
        probe_bits = fingerprints[probe]
        x, y = (
            planes[plane, block] ^ (-(probe_bits >> plane & 1)).view(np.uint64)
            for plane in (p, p + 1)
        )
        counters[0], carry = counters[0] ^ x ^ y, x & y | counters[0] & (x ^ y)
        for n in range(1, counter_width):
            counters[n], carry = counters[n] ^ carry, counters[n] & carry
        active_lanes &= ~carry
        if not active_lanes.all():
            remaining = np.flatnonzero(active_lanes)
            block, probe, active_lanes, counters = (
                block[remaining],
                probe[remaining],
                active_lanes[remaining],
                counters[:, remaining],
            )
    word_index, lane = _unpack_bits(active_lanes).nonzero()
    return probe[word_index], 64 * block[word_index] + lane


def _spanning_forest_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, with the same connectivity as the close pairs within each bucket."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    planes = to_bit_planes(fingerprints)
    ends = np.repeat(np.cumsum(sizes), sizes)
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for start in range(0, len(ends), _PROBE_BATCH_SIZE):
        probes = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(ends)))
        left, right = find_close_pairs(
            fingerprints, planes, probes, ends[probes], radius
        )
        roots = union_components(roots, node_ids[left], node_ids[right])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": distinct[roots[non_roots]], "b": distinct[non_roots]})


def _refine_masks(mask: int, radius: int) -> Column:
    """Split the bits outside `mask` into `radius + 1` disjoint sets, and return the union of `mask` with each."""
    free_bits = [
        bit for bit in (np.int64(1) << np.arange(64)).tolist() if not mask & bit
    ]
    return F.array(
        *[
            F.lit(mask | sum(free_bits[n :: radius + 1])).cast("bigint")
            for n in range(radius + 1)
        ]
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Build buckets of 2 to `max_bucket` distinct fingerprints, such that every close pair shares at least one.

    Splitting always terminates, since a bucket with f free bits holds at most 2 ** f fingerprints.
    """
    pending_df, masks, finished_dfs = (
        fingerprints.select("bits", F.lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.create_map(
            *[
                x
                for mask in masks
                for x in (F.lit(mask).cast("bigint"), _refine_masks(mask, radius))
            ]
        )
        pending_df = pending_df.select(
            "bits", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        pending_df = pending_df.withColumn(
            "bucket", F.expr("xxhash64(mask, bits & mask)")
        )
        oversized_df = pending_df.groupBy("bucket").agg(
            F.min("mask").alias("crowded_mask"), F.count("*").alias("size")
        )
        oversized_df = checkpoint_df(oversized_df.filter(F.col("size") > max_bucket))
        masks = [
            row.crowded_mask
            for row in oversized_df.select("crowded_mask").distinct().collect()
        ]
        if masks:
            flagged_df = checkpoint_df(
                join_dimension(pending_df, oversized_df, "bucket")
            )
            finished_dfs.append(
                flagged_df.filter("size IS NULL").select("bucket", "bits")
            )
            pending_df = flagged_df.filter("size IS NOT NULL")
        else:
            finished_dfs.append(pending_df.select("bucket", "bits"))
    buckets_df = (
        reduce(DataFrame.union, finished_dfs)
        .groupBy("bucket")
        .agg(F.collect_list("bits").alias("members"))
    )
    return buckets_df.filter(F.size("members") > 1).select("members")


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 2, max_bucket: int = 16_384
) -> DataFrame:
    """Label the distinct, materialized fingerprints in `bits` by connected component. Singletons are omitted."""
    if not 0 <= radius <= MAX_RADIUS or max_bucket < 2 << radius:
        raise ValueError(
            f"radius must be from 0 to {MAX_RADIUS}, and max_bucket at least 2 ** (radius + 1)"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _spanning_forest_edges(batch["members"], radius)

    edges = _build_candidate_buckets(fingerprints, radius, max_bucket).mapInArrow(
        find_edges, "a bigint, b bigint"
    )
    return connected_components(edges).toDF("bits", "label")


def _simhash_column(text: str, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    return map_texts(
        text,
        lambda texts: [[compute_simhash(x, shingle_words) for x in texts]],
        "bits bigint",
    )["bits"]


def _with_representatives(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Add `leader`, the minimum member of each row's component, to a materialized DataFrame of `member` and `bits`."""
    distinct_df = checkpoint_df(
        fingerprints.groupBy("bits").agg(
            F.min("member").alias("first"), F.count("*").alias("n_rows")
        )
    )
    labeled_df = join_dimension(
        distinct_df, cluster_fingerprints(distinct_df, radius, max_bucket), "bits"
    )
    # Most documents are singletons and need no entry in the lookup table that is joined back.
    duplicates_df = checkpoint_df(labeled_df.filter("label IS NOT NULL OR n_rows > 1"))
    min_members = checkpoint_df(
        duplicates_df.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min("first").alias("least"))
    )
    representatives = checkpoint_df(
        join_dimension(duplicates_df, min_members, "label").selectExpr(
            "bits", "coalesce(least, first) AS leader"
        )
    )
    return join_dimension(fingerprints, representatives, "bits").withColumn(
        "leader", F.coalesce("leader", "member")
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = 16_384,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `key`, `fingerprint` (16 hex digits) and `component_id`.

    Fingerprints within Hamming distance `radius` are connected, and `component_id` is the smallest key in the row's
    connected component. `max_bucket` limits how many fingerprints a task compares at once and never affects the result.

    Null, empty and blank texts have fingerprint zero and are clustered like any other. Duplicate input rows produce
    duplicate output rows. `component_id` is null only if every key in the component is null. Other columns are ignored.
    """
    fingerprints = checkpoint_df(
        docs.select(
            F.col(key).alias("member"),
            _simhash_column(text, shingle_words).alias("bits"),
        )
    )
    return _with_representatives(fingerprints, radius, max_bucket).select(
        F.col("member").alias(key),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket: int = 16_384,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component, with all columns unchanged.

    The row with the smallest key is kept, with nulls ordered last. Ties on the key are broken by the smallest text
    hash, and arbitrarily if the text is also identical.
    """
    row_key_col = temp_column_name()
    keep_col = temp_column_name()
    keyed_df = docs.withColumn(
        row_key_col, F.concat_ws(":", F.xxhash64(text), F.col(key))
    )
    member = F.struct(
        F.col(key).isNull().alias("last"),
        F.col(key).alias("key"),
        F.col(row_key_col).alias("name"),
    )
    fingerprints = checkpoint_df(
        keyed_df.select(
            member.alias("member"), _simhash_column(text, shingle_words).alias("bits")
        )
    )
    duplicate_keys = checkpoint_df(
        _with_representatives(fingerprints, radius, max_bucket)
        .groupBy(
            F.col("member.name").alias(row_key_col),
            F.expr("member.name = leader.name").alias(keep_col),
        )
        .count()
        .filter(~F.col(keep_col) | (F.col("count") > 1))
        .drop("count")
    )
    flagged_df = join_dimension(keyed_df, duplicate_keys, row_key_col)
    deduplicated_df = flagged_df.filter(F.col(keep_col).isNull())
    if not duplicate_keys.filter(F.col(keep_col)).isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter(F.col(keep_col)).dropDuplicates([row_key_col])
        )
    return deduplicated_df.drop(row_key_col, keep_col)
