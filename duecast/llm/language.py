"""Language identification using hyperdimensional computing.

Each letter is assigned a random bipolar vector. An n-gram is encoded by binding its letter vectors, each rotated by
its position in the n-gram. A text vector bundles (sums) its n-gram vectors, and a language prototype bundles its text
vectors. A text is classified as the language whose prototype has the highest cosine similarity.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from duecast.llm.texts import (
    CHUNK_BYTES,
    MARK,
    UPPER,
    get_char_classes,
    to_lowercase_code_points,
    map_texts,
    repartition_small_input,
    count_unique_values,
    iter_text_chunks,
    with_struct_fields,
)
from duecast.operators.joins import broadcast_if_small
from duecast.sources.metadata import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 4000
NGRAM_LENGTH = 3

_CODE_BITS = 18
_LOW_BITS = 9
_TEXTS_PER_BATCH = 48
_NGRAMS_PER_BATCH = 256
_FIXED_POINT_SCALE = 1 << 20
_N_SIZE_BUCKETS = 32
# Weight of the prior in threshold shrinkage, as a number of pseudo-examples.
_PRIOR_EXAMPLES = 5


class HypervectorEncoder:
    """Encodes texts as hypervectors. Signs are stored as bits, so binding is an XOR."""

    def __init__(self, dimensions: int, seed: int):
        if dimensions < 256 or dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64, and at least 256")
        self.dimensions = dimensions
        # A letter vector is the product of two random vectors, indexed by the high and low bits of its code point.
        shape = (2, 1 << _LOW_BITS, dimensions // 64)
        self._halves = np.random.default_rng(seed).integers(
            0, 1 << 64, shape, np.uint64
        )

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return the random vector for each letter, bit-packed with 64 signs per integer."""
        return (
            self._halves[0, code_points >> _LOW_BITS]
            ^ self._halves[1, code_points & ((1 << _LOW_BITS) - 1)]
        )

    def _gram_bits(self, ngrams: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(ngrams), self.dimensions // 64), np.uint64)
        for pos in range(NGRAM_LENGTH):
            letters, inverse = np.unique(
                ngrams >> (pos * _CODE_BITS) & ((1 << _CODE_BITS) - 1),
                return_inverse=True,
            )
            bits ^= np.roll(self.letter_bits(letters), pos, axis=1)[inverse]
        return bits.view(np.uint8)

    def _bundle(
        self, ngram_counts: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return each text's weighted sum of n-gram vectors. Integer weights keep the sums exact in any order."""
        vocab = count_unique_values(
            [np.concatenate([ngrams for ngrams, _ in ngram_counts])]
        )[0]
        weights = np.zeros((len(ngram_counts), len(vocab)), np.float32)
        for row, (ngrams, counts) in zip(weights, ngram_counts):
            row[np.searchsorted(vocab, ngrams)] = np.rint(4 * np.sqrt(counts))
        bit_sums = np.zeros((len(ngram_counts), self.dimensions))
        bits = self._gram_bits(vocab)
        for start in range(0, len(vocab), _NGRAMS_PER_BATCH):
            batch_slice = slice(start, start + _NGRAMS_PER_BATCH)
            bit_sums += weights[:, batch_slice] @ np.unpackbits(
                bits[batch_slice], axis=1
            ).astype(np.float32)
        return 2 * bit_sums - weights.sum(axis=1, keepdims=True, dtype=np.float64)

    def encode(self, texts: list[str]) -> np.ndarray:
        """Encode each text as a unit vector, or as a zero vector if it has no letters.

        N-grams are weighted by the square root of their count, so that a repeated word doesn't dominate the vector.
        """
        return self.encode_counted(map(_count_ngrams, texts))

    def encode_counted(
        self, ngram_counts: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Like `encode`, but take each text as a precomputed pair of distinct n-grams and their counts."""
        return np.vstack(
            [
                _l2_normalize(self._bundle(batch))
                for batch in batched(ngram_counts, _TEXTS_PER_BATCH)
            ]
        )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text and their counts. Runs of non-letters are collapsed to a single space."""
    code_points = to_lowercase_code_points(f" {text} ")
    char_classes = get_char_classes(code_points)
    in_word = (char_classes <= MARK) & (char_classes.min() <= UPPER)
    letters = np.where(in_word, code_points, ord(" "))[
        in_word | np.append(True, in_word[:-1])
    ]

    def extract_ngrams(start: int) -> np.ndarray:
        chunk = letters[start : start + CHUNK_BYTES + NGRAM_LENGTH - 1].astype(np.int64)
        n_ngrams = max(len(chunk) - NGRAM_LENGTH + 1, 0)
        return sum(
            chunk[pos:][:n_ngrams] << (pos * _CODE_BITS) for pos in range(NGRAM_LENGTH)
        )

    return count_unique_values(map(extract_ngrams, range(0, len(letters), CHUNK_BYTES)))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, sorted by language name."""

    encoder: HypervectorEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Return the predicted language of each text and its cosine similarity to that language's prototype."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        vectors = self.encoder.encode(texts)
        similarities = (vectors @ self.prototypes.T).round(9)
        best_matches = zip(similarities.argmax(axis=1), vectors.any(axis=1))
        predictions = [
            self.languages[idx] if has_letters else UNDETERMINED
            for idx, has_letters in best_matches
        ]
        return predictions, similarities.max(axis=1).clip(0, 1)


def _prepare_training_examples(
    docs: DataFrame, language: str, text: str, texts_per_language: int | None = None
) -> tuple[list[Row], DataFrame]:
    """Return the sorted languages with approximate text counts, and the deduplicated texts of each language.

    The `number` column is the 1-based language index. Only texts with a repeated hash can be duplicates, so only those
    are shuffled for comparison.
    """
    labelled_df = docs.select(
        F.col(language).cast("string").alias("lang"),
        F.col(text).cast("string").alias("text"),
    )
    lang_counts = (
        labelled_df.dropna().groupBy("lang").agg(F.approx_count_distinct("text"))
    )
    lang_counts = sorted(
        collect_at_most(lang_counts, MAX_LANGUAGES, "The list of languages")
    )
    lang_names = F.lit([name for name, _ in lang_counts]).cast("array<string>")
    lang_id = F.array_position(lang_names, F.col("lang")).cast("int").alias("number")
    texts_df = labelled_df.dropna().select(
        lang_id, F.col("text").cast("binary"), F.xxhash64("text").alias("digest")
    )
    if texts_per_language is not None:
        counts = F.lit([count for _, count in lang_counts]).cast("array<bigint>")
        texts_df = texts_df.filter(
            F.pmod("digest", F.get(counts, F.col("number") - 1)) < texts_per_language
        )
    dup_hashes_df = broadcast_if_small(
        texts_df.groupBy("digest").count().filter("count > 1").select("digest")
    )
    unique_df = repartition_small_input(texts_df, "digest").join(
        dup_hashes_df, "digest", "left_anti"
    )
    return lang_counts, unique_df.union(
        texts_df.join(dup_hashes_df, "digest", "left_semi").distinct()
    ).drop("digest")


def fit_profiles(
    docs: DataFrame,
    *,
    texts_per_language: int | None = None,
    dimensions: int = 2048,
    seed: int = 0,
    language: str = "lang",
    text: str = "text",
) -> LanguageProfiles:
    """Fit a prototype for each non-null language. At most `MAX_LANGUAGES` languages are supported.

    All distinct texts are used unless `texts_per_language` is set, in which case roughly that many are sampled per
    language by text hash. Duplicates count once. Tasks sum their vectors as fixed-point integers, so the result is
    independent of partitioning.
    """
    encoder = HypervectorEncoder(dimensions, seed)
    lang_counts, examples_df = _prepare_training_examples(
        docs, language, text, texts_per_language
    )

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = (
                vector
                for texts in iter_text_chunks(batch["text"])
                for vector in encoder.encode(texts)
            )
            for lang_id, vector in zip(batch["number"].to_pylist(), vectors):
                totals[lang_id] = totals.get(lang_id, 0) + np.rint(
                    vector * _FIXED_POINT_SCALE
                ).astype(np.int64)
        for lang_id, total in totals.items():
            yield pa.record_batch({"number": [lang_id], "total": [total]})

    sums = (
        examples_df.mapInArrow(sum_vectors, "number bigint, total array<bigint>")
        .select("number", F.posexplode("total").alias("dimension", "part"))
        .groupBy("number", "dimension")
        .agg(F.sum("part").alias("total"))
        .toArrow()
    )
    prototypes = np.zeros((len(lang_counts), dimensions))
    prototypes[sums["number"].to_numpy() - 1, sums["dimension"].to_numpy()] = sums[
        "total"
    ].to_numpy()
    fitted_idx = np.flatnonzero(prototypes.any(axis=1))
    return LanguageProfiles(
        encoder,
        tuple(lang_counts[i].lang for i in fitted_idx),
        _l2_normalize(prototypes[fitted_idx]),
    )


def _get_size_bucket(text: str) -> int:
    """Return the size bucket of a text: the bit length of its distinct n-gram count, which ignores repetition."""
    return len(_count_ngrams(text)[0]).bit_length()


def fit_thresholds(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    share: float = 0.6,
    language: str = "lang",
    text: str = "text",
) -> dict[str, np.ndarray]:
    """Fit a minimum score for each language and size bucket from the scores of labelled texts.

    The threshold is `share` times the mean score, which allows for foreign passages in a text, or three standard
    deviations below the mean if that is lower. Text prefixes serve as short examples. Buckets with few examples are
    shrunk towards the next smaller bucket, and languages with few examples towards the threshold pooled over all
    languages. A rare language therefore has thresholds too, and accepts no more foreign text than a common one.

    All distinct labelled texts are used. Only a count and two sums per language and bucket are collected to the driver.
    """
    lang_counts, examples_df = _prepare_training_examples(docs, language, text)
    prototypes = dict(zip(profiles.languages, profiles.prototypes))
    lang_by_id = {
        lang_id: name
        for lang_id, (name, _) in enumerate(lang_counts, 1)
        if name in prototypes
    }

    def score_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                doc_text
                for chunk in iter_text_chunks(batch["text"])
                for doc_text in chunk
            )
            rows = []
            for lang_id, doc_text in zip(batch["number"].to_pylist(), texts):
                prefixes = (
                    doc_text[: 1 << exponent]
                    for exponent in range(len(doc_text).bit_length() + 1)
                )
                by_bucket = {
                    len(ngram_counts[0]).bit_length(): ngram_counts
                    for ngram_counts in map(_count_ngrams, prefixes)
                }
                scores = (
                    profiles.encoder.encode_counted(by_bucket.values())
                    @ prototypes[lang_by_id[lang_id]]
                )
                rows += [
                    (lang_id, bucket, round(score * _FIXED_POINT_SCALE))
                    for bucket, score in zip(by_bucket, scores.tolist())
                ]
            yield pa.record_batch(
                list(np.array(rows, np.int64).reshape(-1, 3).T),
                names=["number", "size", "score"],
            )

    # Sum the squares as decimals, because a few million squared scores would overflow a bigint.
    bucket_stats_df = (
        examples_df.filter(F.col("number").isin(list(lang_by_id)))
        .mapInArrow(score_prefixes, "number bigint, size bigint, score bigint")
        .groupBy("number", "size")
        .agg(
            F.count("*").alias("n"),
            F.sum("score"),
            F.expr("sum(CAST(score * score AS DECIMAL(20)))"),
        )
    )
    counts, raw_thresholds = np.zeros((2, len(profiles.languages), _N_SIZE_BUCKETS))
    for lang_id, bucket, n, total, sum_squares in bucket_stats_df.collect():
        mean = total / n
        std = (n * int(sum_squares) - total**2) ** 0.5 / n
        idx = profiles.languages.index(lang_by_id[lang_id]), bucket
        counts[idx], raw_thresholds[idx] = (
            n,
            min(share * mean, mean - 3 * std) / _FIXED_POINT_SCALE,
        )
    return dict(zip(profiles.languages, _shrunk(raw_thresholds, counts)))


def _shrunk(raw_thresholds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shrink each language and bucket's threshold towards a prior, more strongly when it has few examples.

    The prior combines the threshold of the next smaller bucket with the threshold pooled over all languages.
    """

    def smoothed_mean(
        total: np.ndarray, n: np.ndarray, prior: np.ndarray
    ) -> np.ndarray:
        return (total + _PRIOR_EXAMPLES * prior) / (n + _PRIOR_EXAMPLES)

    thresholds = np.zeros_like(raw_thresholds)
    totals = raw_thresholds * counts
    n_texts = counts.max(axis=1)
    pooled = 0.0
    for bucket in range(1, _N_SIZE_BUCKETS):
        pooled = smoothed_mean(totals[:, bucket].sum(), counts[:, bucket].sum(), pooled)
        previous = thresholds[:, bucket - 1]
        prior = (
            smoothed_mean(n_texts * previous, n_texts, pooled)
            if counts[:, bucket].any()
            else previous
        )
        thresholds[:, bucket] = smoothed_mean(
            totals[:, bucket], counts[:, bucket], prior
        )
    return thresholds


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the full text's cosine similarity to that language (0 to 1), without a shuffle.

    Null texts and texts without letters get `und` with score 0, as do all texts if the profiles are empty. Ties resolve
    to the first language by name. All rows are preserved, including duplicates, and existing columns with the same
    names are overwritten.
    """
    return with_struct_fields(
        docs, map_texts(text, profiles.identify, "lang_pred string, score double")
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    *,
    min_score: float = 0.07,
    cutoffs: dict[str, np.ndarray] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows in one of `languages` (by default, any fitted language), leaving all columns unchanged.

    Texts without letters or scoring below `min_score` are dropped. The default is three standard deviations of the
    cosine similarity of random 2,048-dimensional vectors. An unseen language in a known script scores higher than that,
    and is dropped only if `cutoffs` from `fit_thresholds` are provided. Empty profiles can't classify anything, so
    every text containing a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    allowed_langs = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }

    def is_accepted(doc_text: str, lang: str, score: float) -> bool:
        if lang not in allowed_langs or score < min_score:
            return False
        # Most texts meet the thresholds of every bucket, which avoids computing their size bucket.
        return cutoffs is None or bool(
            score >= cutoffs[lang].max()
            or score >= cutoffs[lang][_get_size_bucket(doc_text)]
        )

    def evaluate_batch(texts: list[str]) -> list:
        return [list(map(is_accepted, texts, *profiles.identify(texts)))]

    return docs.filter(map_texts(text, evaluate_batch, "accepted boolean")["accepted"])
