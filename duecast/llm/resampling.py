"""Select documents similar to a target dataset by importance resampling on hashed word n-grams.

A single pass counts corpus and target features per hash bucket. A bucket's gain is its target-to-corpus log probability
ratio, and a document's weight is the mean gain of its features. Gumbel top-k then samples without replacement. Gains,
weights and scores are fixed-point integers (thousandths), so sums are exact regardless of order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.sql import as_column
from duecast.llm.checksums import Crc32
from duecast.llm.texts import temp_column_name, with_struct_fields
from duecast.operators.joins import join_group_summary
from duecast.operators.ordering import with_rank
from duecast.sources.scratch import checkpoint_df

SCALE = 1000
# Counts and gains are dense arrays with one entry per bucket, taking 8 MB each at this size.
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Features:
    """Hashed n-gram features of 1 to `longest` words, including repeats, bucketed by CRC-32 modulo `n_buckets`.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
    """

    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need runs of at least 1 word, and 1 to {MAX_BUCKETS:,} buckets"
            )

    def of(
        self, texts: pa.Array, crc: Crc32
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (n-gram length, row indices, buckets) in chunks, for a batch of texts from `_append_separator`."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        stream = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        for n_words, row_indices, checksums in crc.grams(
            stream, bounds[1:] - bounds[0], self.longest
        ):
            yield n_words, row_indices, checksums % np.uint32(self.n_buckets)


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-corpus log probability ratio for each bucket of `features`, in thousandths."""

    features: Features
    gains: np.ndarray


def _append_separator(text: str) -> Column:
    """Return the text as bytes with a trailing separator, so a batch can be scanned in place as one buffer."""
    return F.concat(
        F.coalesce(as_column(text).cast("string"), F.lit("")), F.lit(" ")
    ).cast("binary")


def count_hashed_features(
    docs: DataFrame, features: Features = Features(), *, text: str = "text"
) -> np.ndarray:
    """Count features per bucket over the full text of all documents. Each task emits only its partial counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc = Crc32()
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for _, _, buckets in features.of(batch["text"], crc):
                np.add.at(counts, buckets, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(_append_separator(text).alias("text")).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.n_buckets, int)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    *,
    text: str = "text",
) -> ImportanceModel:
    """Fit per-bucket log ratios from all target and corpus features, with add-one smoothing.

    Null and empty texts contribute nothing, duplicate rows each count, and an input with no features is uniform.
    """
    corpus_counts, target_counts = (
        count_hashed_features(df, features, text=text) + 1.0 for df in (docs, target)
    )
    return ImportanceModel(
        features,
        np.floor(
            SCALE
            * np.log(
                target_counts
                * corpus_counts.sum()
                / (corpus_counts * target_counts.sum())
            )
        ).astype(np.int64),
    )


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, *, text: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` (mean gain, rounded down) for each full text, without a shuffle.

    All three are 0 for null texts and texts with no words. All rows are preserved, including duplicates, and existing
    columns with the same names are overwritten.
    """

    @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        crc = Crc32()
        for texts in batches:
            n_words, n_features, total_gain = np.zeros((3, len(texts)), np.int64)
            for ngram_length, row_indices, buckets in model.features.of(texts, crc):
                run_starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
                run_lengths = np.diff(run_starts, append=len(row_indices))
                n_words[row_indices[run_starts]] += run_lengths * (ngram_length == 1)
                n_features[row_indices[run_starts]] += run_lengths
                total_gain[row_indices[run_starts]] += np.add.reduceat(
                    model.gains.take(buckets), run_starts
                )
            columns = [n_words, n_features, total_gain // np.maximum(n_features, 1)]
            yield pa.StructArray.from_arrays(
                columns, ["n_words", "n_features", "weight"]
            )

    # The UDF is deterministic. asNondeterministic() only stops the optimizer re-evaluating it for a downstream filter.
    return with_struct_fields(
        docs, compute_weights.asNondeterministic()(_append_separator(text))
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Return standard Gumbel noise in thousandths, from the SHA-256 of `<seed>:<key>` so task retries reproduce it."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))


def importance_resample(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `key`, `n_features`, `weight`, `score`, `rank` and `n_words`. `rank` is null unless sampled.

    Samples the top `percent` percent (rounded down) of rows with at least `min_words` words, by weight plus noise.
    Ties go to the smaller key. The ranking is exact, uses range partitions, and does not shuffle the text.

    A null key gets the same noise as an empty string and loses ties. Duplicate rows each count and get consecutive
    ranks. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    weighted_df = add_importance_weights(
        docs.select(as_column(key).alias("key"), as_column(text).alias("text")), model
    ).drop("text")
    columns = {
        "score": F.col("weight") + gumbel_noise(F.col("key"), seed),
        "eligible": F.col("n_words") >= min_words,
        # Only breaks ties between identical rows, so that many duplicates can be ranked across range partitions.
        "place": F.monotonically_increasing_id(),
    }
    order_by = [F.desc("score"), F.asc_nulls_last("key"), "n_words", "place"]
    ranked_df = with_rank(
        checkpoint_df(weighted_df.withColumns(columns)), ["eligible"], order_by
    )
    rank = F.when(
        F.col("eligible") & (100 * F.col("rank") <= percent * F.col("group_size")),
        F.col("rank"),
    )
    return ranked_df.select(
        F.col("key").alias(key),
        "n_features",
        "weight",
        "score",
        rank.alias("rank"),
        "n_words",
    )


def filter_sampled(
    docs: DataFrame, ranks: DataFrame, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows sampled by `importance_resample`, unchanged. Rows sharing a key are kept or dropped together."""
    sampled_col = temp_column_name()
    sampled_keys = (
        ranks.filter("rank IS NOT NULL")
        .select(as_column(key), F.lit(True).alias(sampled_col))
        .distinct()
    )
    return (
        join_group_summary(docs, sampled_keys, [key])
        .filter(F.col(sampled_col))
        .drop(sampled_col)
    )
