"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile, which one task
scores by matrix multiplication, keeping `k` candidates per query. The per-tile results are then merged by tree
aggregation. Neither side is broadcast or collected, so both can be arbitrarily large.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from duecast.llm.texts import to_list_array, concat_ranges

_CELLS_AT_ONCE = 1 << 21
_INT64_MAX = np.iinfo(np.int64).max


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to the integer `floor(scale * x)`. Invalid vectors become null."""
    return F.when(
        is_valid_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to `width`."""
    vectors = pc.list_slice(vectors.combine_chunks(), 0, width)
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros(len(vectors) * width, values.dtype)
    matrix[concat_ranges(np.arange(len(vectors)) * width, lengths)] = values
    return matrix.reshape(len(vectors), width)


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to float64, or to arbitrary-precision integers if integer sums could lose precision."""
    as_doubles = left.astype(np.float64), right.astype(np.float64)
    upper_bound = np.abs(as_doubles[0]).max() * np.abs(as_doubles[1]).sum(axis=1).max()
    return (
        (left.astype(object), right.astype(object))
        if left.dtype.kind == "i" and upper_bound >= 2**52
        else as_doubles
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores in each row, without sorting. Ties go to the lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = scores == kth_score
    return above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    )


def search_tile(
    queries: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> tuple[np.ndarray, ...]:
    """Find each query's top `k` candidates in a shard. Return per-query hit counts and the flattened ids and scores."""
    shard = shard.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    width = max(
        1,
        min(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, shard)
        ),
    )
    query_matrix = _to_padded_matrix(queries["vector"], width)
    candidate_matrix = _to_padded_matrix(shard["vector"], width)
    is_integral = query_matrix.dtype.kind == "i"
    query_matrix, candidate_matrix = _cast_for_exact_matmul(
        query_matrix, candidate_matrix
    )
    batch_results = []
    batch_size = max(1, _CELLS_AT_ONCE // len(candidate_ids))
    for start in range(0, len(query_ids), batch_size):
        scores = query_matrix[start : start + batch_size] @ candidate_matrix.T
        scores = (
            scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
            if is_integral
            else np.nan_to_num(scores)
        )
        self_match_mask = (
            query_ids[start : start + batch_size, None] == candidate_ids
        ) & skip_own
        scores[self_match_mask] = -_INT64_MAX - 1 if is_integral else -np.inf
        hit_mask = _top_k_mask(scores, min(k, len(candidate_ids))) & ~self_match_mask
        batch_results.append(
            (
                hit_mask.sum(axis=1),
                candidate_ids[hit_mask.nonzero()[1]],
                scores[hit_mask],
            )
        )
    return tuple(map(np.concatenate, zip(*batch_results)))


def _prepare_vectors(
    df: DataFrame, key: str, vector: str, element_type: str
) -> tuple[DataFrame, int]:
    """Return one valid `vector` per `id`, and the distinct id count. Vectors are shuffled only if ids have duplicates."""
    typed_df = df.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector).cast(f"array<{element_type}>").alias("vector"),
    )
    n_rows, n_ids = typed_df.agg(F.count("id"), F.count_distinct("id")).first()
    valid_df = typed_df.filter(
        F.col("id").isNotNull() & is_valid_vector(F.col("vector"))
    )
    return (
        valid_df
        if n_rows == n_ids
        else valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    ), n_ids


def _dealt(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition rows along one axis of the tile grid and replicate them along the other."""
    replica_index = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    return df.select(
        "*",
        F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int").alias(partition_col),
        replica_index.alias(replica_col),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    tile_rows: int = 32_768,
    fan_in: int = 64,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Ties go to the smaller id, and `skip_own` excludes the candidate with the query's own id. If both inputs hold
    integers, scores are exact longs that saturate on overflow; otherwise they are doubles. A tile holds up to roughly
    `tile_rows` rows from each side, and each merge combines at most `fan_in` partial results.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors are zero-padded.
    Duplicate ids are deduplicated by keeping the minimum vector. Other columns are ignored, and the result is empty
    if either input is.
    """
    if k < 1 or tile_rows < 1 or fan_in < 2:
        raise ValueError("k and tile_rows must be at least 1, and fan_in at least 2")
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    element_type = "bigint" if is_integral else "double"
    queries, n_queries = _prepare_vectors(queries, key, vector, element_type)
    candidates, n_candidates = _prepare_vectors(candidates, key, vector, element_type)
    n_blocks = max(1, math.ceil(n_queries / tile_rows))
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_candidates / tile_rows), math.ceil(2 * n_cores / n_blocks)
    )

    def process_tile(tile_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        if block.num_rows and shard.num_rows:
            counts, ids, scores = search_tile(block, shard, k, skip_own)
        else:
            counts = np.zeros(block.num_rows)
            ids = np.empty(0, np.int64)
            scores = np.empty(0, int if is_integral else float)
        # Negate the score so that an ascending sort puts the highest score first and breaks ties by id.
        top_hits = to_list_array(
            pa.StructArray.from_arrays([-scores, ids], ["cost", "id"]), counts
        )
        return pa.table(
            {
                "query_id": block["id"],
                "shard": pa.repeat(tile_key[1], block.num_rows),
                "best": top_hits,
            }
        )

    blocks = _dealt(queries, "block", n_blocks, "shard", n_shards)
    shards = _dealt(candidates, "shard", n_shards, "block", n_blocks)
    tiles = blocks.groupBy("block", "shard").cogroup(shards.groupBy("block", "shard"))
    hits_df = tiles.applyInArrow(
        process_tile,
        f"query_id bigint, shard int, best array<struct<cost: {element_type}, id: bigint>>",
    )

    merged_hits = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while n_shards > 1:
        hits_df = hits_df.groupBy(
            "query_id", F.expr(f"shard div {fan_in}").alias("shard")
        ).agg(merged_hits)
        n_shards = math.ceil(n_shards / fan_in)
    return hits_df.select(
        "query_id", F.posexplode("best").alias("place", "hit")
    ).selectExpr(
        "query_id", "place + 1 AS rank", "hit.id AS vec_id", "-hit.cost AS score"
    )
