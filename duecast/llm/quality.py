"""Score document quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's emission score depends on its own shape features and those of the previous and next lines, and transition
weights link adjacent labels. A document's score is the length-weighted mean of its lines' marginal probabilities.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from duecast.llm.fitting import sample_labelled_texts, minimize_lbfgs, sigmoid
from duecast.llm.texts import (
    N_CHAR_CLASSES,
    SPACE,
    STOP,
    UPPER,
    RollingHash,
    to_code_points,
    get_char_classes,
    to_list_array,
    map_texts,
    find_runs,
    iter_text_slices,
    with_struct_fields,
)

N_SHAPES = 2 * (N_CHAR_CLASSES + 3) + 4
DOCUMENTS_PER_CHAIN = 3


class LineBatch(NamedTuple):
    """Shape features and lengths (0 if blank) of the lines in a batch of texts, and the line count of each text."""

    shapes: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def _measure(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the shape features and lengths of newline-terminated lines."""
    char_classes = get_char_classes(code_points)
    newlines = np.flatnonzero(code_points == ord("\n"))
    n_lines = len(newlines)
    lengths = np.diff(newlines, prepend=-1) - 1
    char_line = np.repeat(np.arange(n_lines), lengths + 1)
    class_counts = np.bincount(
        char_line * N_CHAR_CLASSES + char_classes, minlength=n_lines * N_CHAR_CLASSES
    ).reshape(n_lines, N_CHAR_CLASSES)
    class_counts[:, SPACE] -= 1

    starts, ends = find_runs(char_classes != SPACE)
    word_line = char_line[starts]
    word_keys = word_line << 32 | (RollingHash(code_points)(starts, ends) >> 32).view(
        np.int64
    )
    n_words = np.bincount(word_line, minlength=n_lines)
    sorted_keys = np.sort(word_keys)
    repeats_previous = np.diff(word_keys, prepend=-1) == 0
    is_duplicate = np.diff(sorted_keys, prepend=-1) == 0
    is_short = ends - starts <= 3
    word_counts = np.column_stack(
        [
            np.bincount(word_line[mask], minlength=n_lines)
            for mask in (repeats_previous, is_duplicate, is_short)
        ]
    )

    # Smooth the denominators so that lines of one or two words don't produce extreme ratios.
    ratios = np.hstack(
        [class_counts / (lengths[:, None] + 8), word_counts / (n_words[:, None] + 2)]
    )
    is_first_word = np.diff(word_line, prepend=-1) > 0
    is_last_word = np.diff(word_line, append=n_lines) > 0
    structure_features = [
        np.log1p(lengths) / 8,
        np.log1p((lengths - class_counts[:, SPACE]) / np.maximum(n_words, 1)) / 3,
        np.bincount(
            word_line[is_first_word],
            char_classes[starts[is_first_word]] == UPPER,
            n_lines,
        ),
        np.bincount(
            word_line[is_last_word],
            char_classes[ends[is_last_word] - 1] == STOP,
            n_lines,
        ),
    ]
    features = np.column_stack([ratios, np.sqrt(ratios), *structure_features]).astype(
        np.float32
    )
    return features, lengths * (n_words > 0)


def describe_lines(texts: list[str]) -> LineBatch:
    """Extract each line's shape features: character class ratios, repetition, length, and first and last character."""
    parts = [
        _measure(to_code_points(part))
        for _, part in iter_text_slices("\n".join(texts) + "\n", "\n")
    ]
    return LineBatch(
        *map(np.concatenate, zip(*parts)),
        np.array([text.count("\n") + 1 for text in texts]),
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute all prefix products of 2 x 2 matrices stacked along the last axis, each normalised to sum to 1."""

    def normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        result = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        return result / result.sum(axis=(0, 1))

    products = matrices.copy()
    if matrices.shape[-1] > 1:
        products[..., 1::2] = _prefix_products(
            normalized_matmul(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 2::2] = normalized_matmul(
            products[..., 1:-1:2], matrices[..., 2::2]
        )
    return products


def _forward_pass(
    potentials: np.ndarray, transition_potentials: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each label's probability given the lines so far. No transition applies to a sequence's first line."""
    beliefs = _prefix_products(
        np.where(is_start, 1.0, transition_potentials[..., None]) * potentials
    ).sum(axis=0)
    return beliefs / beliefs.sum(axis=0)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each line's marginal for label 1, the expected transition counts, and the log partition function.

    `emissions` is the score of label 1 relative to label 0. Sequences are concatenated, and `is_start` marks the first
    line of each.
    """
    clipped = emissions.clip(-200, 200)
    potentials = sigmoid(np.stack([-clipped, clipped]))
    transition_potentials = np.exp(transitions)
    forward = _forward_pass(potentials, transition_potentials, is_start)
    backward = _forward_pass(
        potentials[:, ::-1], transition_potentials.T, np.roll(is_start, -1)[::-1]
    )[:, ::-1]
    prev_forward = np.roll(forward, 1, axis=1)
    incoming = np.where(is_start, 1.0, transition_potentials.T @ prev_forward)
    normalizer = (incoming * backward).sum(axis=0)
    expected_transitions = transition_potentials * (
        (prev_forward * ~is_start / normalizer) @ backward.T
    )
    log_partition = (
        np.log((incoming * potentials).sum(axis=0)) + np.logaddexp(0, emissions)
    ).sum()
    return incoming[1] * backward[1] / normalizer, expected_transitions, log_partition


def _sequence_start_mask(sequence_lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first line of each sequence."""
    is_start = np.zeros(sequence_lengths.sum(), bool)
    is_start[np.cumsum(sequence_lengths) - sequence_lengths] = True
    return is_start


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature weights for the current, previous and next lines, transition weights, and a bias."""

    weights: np.ndarray
    transitions: np.ndarray
    bias: float

    @classmethod
    def from_vector(cls, params: np.ndarray) -> "LineModel":
        """Build a model from a flat parameter vector in field order."""
        return cls(
            params[:-5].reshape(3, N_SHAPES), params[-5:-1].reshape(2, 2), params[-1]
        )

    def evidence(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compute each line's emission score for the good label, from its own and its two neighbours' features."""
        for_current, for_next, for_previous = self.weights @ features.T
        return (
            self.bias
            + for_current
            + np.roll(for_next, 1) * ~is_start
            + np.roll(for_previous * ~is_start, -1)
        )

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score of each text, the marginal of each line, and the number of lines in each text."""
        lines = describe_lines(texts)
        is_start = _sequence_start_mask(lines.per_text)
        marginals = forward_backward(
            self.evidence(lines.shapes, is_start), self.transitions, is_start
        )[0]
        good_length, total_length = np.add.reduceat(
            [marginals * lines.lengths, lines.lengths], np.flatnonzero(is_start), axis=1
        )
        # Round away floating-point noise, which depends on a text's position in the batch.
        return (
            (good_length / np.maximum(total_length, 1)).round(9),
            marginals.round(6),
            lines.per_text,
        )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, is_start: np.ndarray, penalty: float
) -> LineModel:
    """Fit the CRF by maximising the conditional log-likelihood of the line labels, with L2 regularisation."""

    def sufficient_statistics(
        label_probs: np.ndarray, transition_counts: np.ndarray
    ) -> np.ndarray:
        by_offset = np.stack(
            [
                label_probs,
                np.roll(label_probs * ~is_start, -1),
                np.roll(label_probs, 1) * ~is_start,
            ]
        )
        return np.concatenate(
            [
                (by_offset @ features).ravel(),
                transition_counts.ravel(),
                [label_probs.sum()],
            ]
        )

    observed = sufficient_statistics(
        labels, np.bincount((2 * np.roll(labels, 1) + labels)[~is_start], minlength=4)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = LineModel.from_vector(params)
        marginals, transition_counts, log_partition = forward_backward(
            model.evidence(features, is_start), model.transitions, is_start
        )
        loss = log_partition - observed @ params + penalty * (params @ params) / 2
        return (
            loss,
            sufficient_statistics(marginals, transition_counts)
            - observed
            + penalty * params,
        )

    initial_params = np.zeros(len(observed))
    return LineModel.from_vector(
        minimize_lbfgs(objective, initial_params, max_steps=80)
        if len(labels)
        else initial_params
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_rows: int = 4000,
    max_bytes: int = 12 << 20,
    max_lines: int = 200_000,
    penalty: float = 0.05,
    key: str = "doc_id",
    text: str = "text",
) -> LineModel:
    """Fit the CRF to documents labelled 1 (good) or 0 (bad). Each line inherits its document's label.

    Labels never change within a document, so several documents are concatenated into each training sequence. The
    document boundaries provide examples of transitions between good and bad passages.

    Training uses at most `max_rows` distinct texts, totalling at most `max_bytes` and `max_lines`, and each text is
    limited to a small share of that budget. With no labels, the model gives every line a probability of 0.5.
    """

    def extract_flat_features(texts: list[str]) -> list:
        lines = describe_lines(texts)
        return [to_list_array(lines.shapes.ravel(), lines.per_text * N_SHAPES)]

    sample = sample_labelled_texts(
        docs, labels, label, max_rows, max_bytes, key, text, max_lines
    )
    sample = sample.selectExpr("*", r"regexp_count(text, '\n') + 1 AS n_lines")
    table = (
        with_struct_fields(
            sample, map_texts("text", extract_flat_features, "shapes array<float>")
        )
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("digest")
    features = (
        table["shapes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_SHAPES)
        .astype(np.float64)
    )
    line_counts = table["n_lines"].to_numpy()
    line_labels = np.repeat(np.minimum(table["label"].to_numpy(), 1), line_counts)
    sequence_lengths = np.add.reduceat(
        line_counts, np.arange(0, len(line_counts), DOCUMENTS_PER_CHAIN)
    )
    return fit_crf(
        features, line_labels, _sequence_start_mask(sequence_lengths), penalty
    )


def _quality_score_struct(model: LineModel, cut_off: float, text: str) -> Column:
    def score_batch(texts: list[str]) -> list:
        scores, marginals, line_counts = model.judge(texts)
        return [
            scores,
            (scores >= cut_off).astype(np.int32),
            to_list_array(marginals, line_counts),
        ]

    return map_texts(
        text, score_batch, "score double, predicted int, line_scores array<double>"
    )


def score_quality(
    docs: DataFrame, model: LineModel, *, cut_off: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score >= cut_off`) and `line_scores`, without a shuffle.

    `line_scores` holds every line's probability of being good, regardless of text length. Null, empty and blank texts
    score 0. All rows are kept, including duplicates, and the new columns overwrite existing columns of the same names.
    """
    return with_struct_fields(docs, _quality_score_struct(model, cut_off, text))


def filter_by_quality(
    docs: DataFrame, model: LineModel, *, cut_off: float = 0.3, text: str = "text"
) -> DataFrame:
    """Return the rows that `score_quality` predicts to be good, with their columns unchanged."""
    return docs.filter(_quality_score_struct(model, cut_off, text)["predicted"] == 1)
