"""Toxicity severity scoring using cumulative-link ordinal regression on sparse word features.

A single weight vector maps each text to a latent score, and ordered thresholds divide that score into grades:
`P(grade > g) = sigmoid(weights . features - thresholds[g])`. Grade 0 means clean.
"""

import logging
import re
from dataclasses import dataclass
from itertools import batched, starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.llm.fitting import sample_labelled_texts, minimize_lbfgs, sigmoid
from duecast.llm.texts import (
    DIGIT,
    RollingHash,
    get_char_classes,
    to_list_array,
    to_lowercase_code_points,
    map_texts,
    find_runs,
    iter_text_slices,
    count_unique_values,
    with_struct_fields,
)

log = logging.getLogger(__name__)

# Word prefixes are also features, so that the model generalises across inflections.
STEM_LENGTHS = (4, 5, 7)
# Lower bound on the word count used for term frequencies, which are noisy in very short texts.
MIN_WORDS = 50
# Minimum z-score of a feature's toxic rate against the base rate for the feature to be selected.
MIN_EVIDENCE = 3.0

# A passage is two consecutive matches, about a hundred words. Adjacent passages overlap by one match.
_HALF_PASSAGE_PATTERN = re.compile(r".{1,300}\w*", re.DOTALL)
_PASSAGE_BATCH_SIZE = 512


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def among(self, vocabulary: np.ndarray) -> "Features":
        """Keep only the columns in a sorted vocabulary, reindexed by their position in it."""
        indices = np.searchsorted(vocabulary, self.columns)
        in_vocabulary = np.append(vocabulary, -1)[indices] == self.columns
        return Features(
            self.rows[in_vocabulary], indices[in_vocabulary], self.values[in_vocabulary]
        )

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Multiply the matrix by a vector of column weights."""
        return np.bincount(self.rows, self.values * weights[self.columns], n_rows)


def word_features(texts: list[str]) -> Features:
    """Extract word and stem features, hashed to 40 bits. Each value is the square root of the term frequency."""
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    n_words = np.zeros(len(texts))

    def extract_feature_keys(offset: int, chunk: str) -> np.ndarray:
        code_points = to_lowercase_code_points(chunk)
        starts, ends = find_runs(get_char_classes(code_points) <= DIGIT)
        words_per_text = np.diff(np.searchsorted(starts, text_ends - offset), prepend=0)
        n_words[:] += words_per_text
        row_bits = np.repeat(
            np.arange(len(texts), dtype=np.uint64) << 40, words_per_text
        )
        hasher = RollingHash(code_points)
        key_arrays = [row_bits | hasher(starts, ends) >> 24]
        for length in STEM_LENGTHS:
            long_words = np.flatnonzero(ends - starts >= length)
            key_arrays.append(
                row_bits[long_words]
                | ~hasher(starts[long_words], starts[long_words] + length) >> 24
            )
        return np.concatenate(key_arrays).view(np.int64)

    keys, counts = count_unique_values(
        starmap(extract_feature_keys, iter_text_slices(" ".join(texts) + " ", " "))
    )
    rows = keys >> 40
    return Features(
        rows,
        keys & ((1 << 40) - 1),
        np.sqrt(counts / np.maximum(n_words, MIN_WORDS)[rows]),
    )


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression model with one weight per `vocabulary` feature and thresholds between adjacent `grades`."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def grade_probabilities(self, texts: list[str]) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        scores = (
            word_features(texts).among(self.vocabulary).times(self.weights, len(texts))
        )
        return np.diff(sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)

    def worst_passages(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the expected severity, start and end of each text's most severe passage. Ties go to the first."""
        max_severities = np.full(len(texts), -1.0)
        spans = np.zeros((len(texts), 2), np.int64)
        passages = (
            (row, *span)
            for row, text in enumerate(texts)
            for span in _passage_spans(text)
        )
        for batch in batched(passages, _PASSAGE_BATCH_SIZE):
            probabilities = self.grade_probabilities(
                [texts[row][start:end] for row, start, end in batch]
            )
            for (row, *span), severity in zip(
                batch, (probabilities * self.grades).sum(axis=1)
            ):
                if severity > max_severities[row]:
                    max_severities[row], spans[row] = severity, span
        return max_severities, *spans.T


def _passage_spans(text: str) -> list[tuple[int, int]]:
    boundaries = [0, *(match.end() for match in _HALF_PASSAGE_PATTERN.finditer(text))]
    return list(zip(boundaries, boundaries[2:])) or [(0, len(text))]


def _select_toxic_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most over-represented in toxic texts, sorted by hash, and their purity scores from 0 to 1."""

    def extract_feature_ids(texts: list[str]) -> list:
        features = word_features(texts)
        return [
            to_list_array(
                features.columns, np.bincount(features.rows, minlength=len(texts))
            )
        ]

    is_toxic = (F.col("label") > 0).cast("int")
    base_rate = sample.agg(
        (F.count_if(is_toxic == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    excess_toxic = F.sum("toxic") - base_rate * F.count("*")
    top_features = (
        sample.select(
            is_toxic.alias("toxic"),
            map_texts("text", extract_feature_ids, "features array<bigint>").alias(
                "found"
            ),
        )
        .select("toxic", F.explode("found.features").alias("feature"))
        .groupBy("feature")
        .agg(
            (
                excess_toxic / F.sqrt((F.count("*") + 2) * base_rate * (1 - base_rate))
            ).alias("evidence"),
            (excess_toxic / ((F.count("*") + 2) * (1 - base_rate))).alias("purity"),
        )
        .filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    if top_features.num_rows == max_features:
        log.warning(
            "The model keeps only the %d most telling features; raise max_features to keep all",
            max_features,
        )
    return top_features["feature"].to_numpy(), top_features["purity"].to_numpy()


def _build_training_matrix(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[Features, np.ndarray]:
    """Collect the sample's feature matrix, restricted to `vocabulary`, and its labels."""

    def vectorize(texts: list[str]) -> list:
        features = word_features(texts).among(vocabulary)
        lengths = np.bincount(features.rows, minlength=len(texts))
        return [
            to_list_array(features.columns, lengths),
            to_list_array(features.values, lengths),
        ]

    sparse_vector = map_texts(
        "text", vectorize, "columns array<int>, values array<float>"
    )
    table = (
        with_struct_fields(sample, sparse_vector)
        .drop("text")
        .toArrow()
        .sort_by("digest")
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    return (
        Features(*[array.to_numpy() for array in coo_arrays]),
        table["label"].to_numpy(),
    )


def fit_cumulative_link(
    features: Features, ranks: np.ndarray, prior_stds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit MAP weights and thresholds for ranks 0, 1, ..., given each weight's prior standard deviation."""
    n_weights = len(prior_stds)
    n_thresholds = ranks.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Gaps between thresholds are parameterised in log space, which keeps the thresholds ordered.
        return params[:n_weights] * prior_stds, np.cumsum(
            np.append(params[n_weights], np.exp(params[n_weights + 1 :]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        bounds = np.r_[-np.inf, thresholds, np.inf]
        scores = features.times(weights, len(ranks))
        upper = bounds[ranks + 1] - scores
        lower = bounds[ranks] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product so that its logarithm is numerically stable.
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()
        grad_upper = sigmoid(upper) - 1 / gap_factor
        grad_lower = 1 / gap_factor - sigmoid(-lower)
        grad_weights = np.bincount(
            features.columns,
            features.values * -(grad_upper + grad_lower)[features.rows],
            n_weights,
        )
        grad_thresholds = (
            np.bincount(ranks, grad_upper)[:-1] + np.bincount(ranks, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        grad_penalty = params * np.append(
            np.ones(n_weights), np.full(n_thresholds, 0.01)
        )
        return (
            loss + grad_penalty @ params / 2,
            np.append(grad_weights * prior_stds, grad_gaps) + grad_penalty,
        )

    return unpack(minimize_lbfgs(objective, np.zeros(n_weights + n_thresholds)))


def _grade_by_density(
    flags: np.ndarray, density: np.ndarray, n_grades: int
) -> np.ndarray:
    """Bucket flagged texts into grades 1 to `n_grades` by density quantile, with the densest in the highest grade."""
    quantiles = np.quantile(density[flags == 1], np.arange(1, n_grades) / n_grades)
    return flags * (1 + np.searchsorted(quantiles, density))


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    flag_grades: int = 1,
    max_rows: int = 20_000,
    max_bytes: int = 48 << 20,
    max_features: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> SeverityModel:
    """Fit a severity model to the grades in `labels`, which are integers from 0 (clean) upwards.

    Binary labels produce a single threshold. If `flag_grades` is greater than 1, the flagged texts are first
    ranked by their density of toxic features and bucketed into that many grades.

    Training uses at most `max_rows` distinct texts totalling at most `max_bytes`, and collects the values of at
    most `max_features` features to the driver. With no labels the model predicts every text as clean, and with a
    single grade it always predicts that grade.
    """
    sample = sample_labelled_texts(docs, labels, label, max_rows, max_bytes, key, text)
    vocabulary, purity = _select_toxic_features(sample, max_features)
    features, targets = _build_training_matrix(sample, vocabulary)
    if targets.max(initial=0) == 1:
        targets = _grade_by_density(
            targets, features.times(purity**4, len(targets)), flag_grades
        )
    grades, ranks = np.unique(targets, return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            vocabulary,
            np.zeros(len(vocabulary)),
            np.empty(0),
            np.array([targets.max(initial=0)]),
        )
    return SeverityModel(
        vocabulary, *fit_cumulative_link(features, ranks, 30 * purity**2), grades
    )


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, *, cut_off: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add toxicity severity columns for each text, without a shuffle.

    The new columns are `expected_severity`, `grade` (the median), `grade_probabilities` (in the order of
    `model.grades`), `toxic_probability` (of a grade above 0) and `toxic` (whether that is at least `cut_off`).
    These measure the density of toxic language, so surrounding clean text dilutes them. It doesn't dilute
    `worst_severity`, the highest expected severity of any passage, which spans `[worst_start, worst_end)`.

    The new columns overwrite existing columns with the same names. All rows are preserved, including duplicates, and
    identical texts get identical results. Null or empty text is scored like a text with no in-vocabulary features.
    """

    def score_batch(texts: list[str]) -> list:
        probabilities = model.grade_probabilities(texts)
        median_grade = model.grades[
            (probabilities.cumsum(axis=1) >= 0.5).argmax(axis=1)
        ]
        toxic_probability = probabilities[:, model.grades > 0].sum(axis=1).clip(0, 1)
        expected_severity = (probabilities * model.grades).sum(axis=1)
        return [
            expected_severity,
            median_grade,
            probabilities.tolist(),
            toxic_probability,
            toxic_probability >= cut_off,
            *model.worst_passages(texts),
        ]

    schema = """
        expected_severity double, grade int, grade_probabilities array<double>, toxic_probability double,
        toxic boolean, worst_severity double, worst_start bigint, worst_end bigint"""
    return with_struct_fields(docs, map_texts(text, score_batch, schema))
