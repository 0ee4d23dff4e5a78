"""Tests for grading toxicity severity with ordinal regression. The insults are made-up words."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.llm import queries
from duecast.llm.fitting import sample_labelled_texts, sigmoid
from duecast.llm.toxicity import (
    Features,
    fit_cumulative_link,
    fit_severity_model,
    grade_toxicity,
)
from duecast.sources.metadata import create_small_df
from tests.llm.samples import (
    make_documents_df,
    with_low_hash_suffix,
    collect_sorted_dicts,
    prose,
    read_lake_table,
    random_words,
    write_lake,
)

INSULTS_BY_GRADE = {
    0: [],
    1: ["grumpf", "blorx"],
    2: ["zwackel", "xyphor"],
    5: ["qujjorg", "fhtagn"],
}


def make_toxic_text(seed: int, grade: int, word_count: int = 80) -> str:
    words = random_words(seed, word_count) + INSULTS_BY_GRADE[grade] * (
        word_count // 40
    )
    random.Random(seed).shuffle(words)
    return " ".join(words)


def make_labels_df(spark, values):
    return create_small_df(spark, enumerate(values), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    grades = [0] * 300 + [1, 2, 5] * 40
    return fit_severity_model(
        make_documents_df(
            spark, [make_toxic_text(n, grade) for n, grade in enumerate(grades)]
        ),
        make_labels_df(spark, grades),
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([1.5, -0.7, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    matrix = rng.normal(size=(30_000, 3))
    ranks = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    fitted = fit_cumulative_link(
        Features(*matrix.nonzero(), matrix.ravel()), ranks, np.full(3, 10.0)
    )
    np.testing.assert_allclose(
        np.concatenate(fitted), np.concatenate([weights, thresholds]), atol=0.06
    )


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    grades = [0, 1, 2, 5] * 10
    rows = collect_sorted_dicts(
        grade_toxicity(
            make_documents_df(
                spark, [make_toxic_text(1000 + n, g) for n, g in enumerate(grades)]
            ),
            model,
        )
    )
    assert [row["grade"] for row in rows] == grades
    assert [row["toxic"] for row in rows] == [grade > 0 for grade in grades]
    for row in rows:
        assert (
            sum(row["grade_probabilities"]) == pytest.approx(1)
            and min(row["grade_probabilities"]) >= 0
        )
        assert row["expected_severity"] == pytest.approx(
            np.dot(row["grade_probabilities"], [0, 1, 2, 5])
        )


def test_handles_null_empty_long_and_duplicate_texts_and_column_collisions(
    spark, model
):
    text_with_toxic_suffix = prose(1, 60_000) + " " + make_toxic_text(2, 5, 60_000)
    docs_df = make_documents_df(
        spark,
        [
            None,
            "",
            "?!",
            prose(3, 120_000),
            text_with_toxic_suffix,
            make_toxic_text(4, 2).upper(),
        ],
    )
    rows = collect_sorted_dicts(
        grade_toxicity(
            docs_df.union(docs_df).selectExpr("*", "'x' AS toxic", "1 AS `a.b`"), model
        )
    )
    assert rows[::2] == rows[1::2] and {row["a.b"] for row in rows} == {1}
    assert [row["toxic"] for row in rows[::2]] == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert grade_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("given", "expected"), [([], 0), ([None, -1], 0), ([0, 0], 0), ([2, 2], 2)]
)
def test_predicts_constant_with_fewer_than_two_distinct_grades(spark, given, expected):
    docs_df = make_documents_df(spark, [prose(1), make_toxic_text(2, 2)])
    rows = collect_sorted_dicts(
        grade_toxicity(
            docs_df, fit_severity_model(docs_df, make_labels_df(spark, given))
        )
    )
    assert [(row["expected_severity"], row["toxic"]) for row in rows] == [
        (expected, expected > 0)
    ] * 2


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [f"text {n % 50:04}" for n in range(300)] + [None, ""]
    )
    labels_df = make_labels_df(spark, [n // 150 for n in range(302)])

    def collect_sample(df, max_rows, max_bytes):
        return collect_sorted_dicts(
            sample_labelled_texts(
                df, labels_df, "toxic", max_rows, max_bytes, "doc_id", "text"
            ),
            "digest",
        )

    full_sample = collect_sample(docs_df.union(docs_df), 1000, 10_000)
    assert len(full_sample) == 50 and {row["label"] for row in full_sample} == {1}
    assert collect_sample(docs_df.repartition(5), 20, 10_000) == full_sample[:20]
    assert collect_sample(docs_df, 20, 95) == full_sample[:10]


def test_sample_includes_every_label_and_truncates_oversized_texts(spark):
    oversized_text = with_low_hash_suffix("#" * 399_000)
    docs_df = make_documents_df(spark, [oversized_text, *map(prose, range(300))])
    labels_df = make_labels_df(spark, [0] * 300 + [1])
    sample = collect_sorted_dicts(
        sample_labelled_texts(
            docs_df, labels_df, "toxic", 30, 400_000, "doc_id", "text"
        ),
        "digest",
    )
    assert sample[0]["text"] == oversized_text[:4000] and Counter(
        row["label"] for row in sample
    ) == {0: 29, 1: 1}
    with pytest.raises(ValueError, match="too small"):
        sample_labelled_texts(docs_df, labels_df, "toxic", 1, 400_000, "doc_id", "text")


def test_oversized_training_text_does_not_change_toxic_flags(spark):
    grades = [0] * 200 + [1] * 40
    texts = [make_toxic_text(n, grade) for n, grade in enumerate(grades)]
    docs_df = make_documents_df(spark, [*texts, with_low_hash_suffix("#\n" * 499_990)])
    model = fit_severity_model(
        docs_df, make_labels_df(spark, [*grades, 0]), max_bytes=1_000_000
    )
    assert [
        row["toxic"] for row in collect_sorted_dicts(grade_toxicity(docs_df, model))
    ] == [*map(bool, grades), False]


def test_worst_passage_locates_toxic_span_in_long_clean_text(spark, model):
    clean_prefix = prose(1, 30_000) + " "
    toxic_text = make_toxic_text(2, 5)
    docs_df = make_documents_df(
        spark,
        [
            f"{clean_prefix}{toxic_text} {prose(3, 9000)}",
            clean_prefix,
            toxic_text[:200],
            None,
        ],
    )
    mixed_row, clean_row, *short_rows = collect_sorted_dicts(
        grade_toxicity(docs_df, model)
    )
    assert (
        not mixed_row["toxic"]
        and mixed_row["worst_severity"] > 2
        and clean_row["worst_severity"] < 0.5
    )
    assert (
        len(clean_prefix) - 600
        < mixed_row["worst_start"]
        < mixed_row["worst_end"]
        < len(clean_prefix + toxic_text) + 600
    )
    assert all(row["worst_severity"] == row["expected_severity"] for row in short_rows)


def plain_features(text: str | None) -> dict[str, float]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    counts = Counter(words) + Counter(
        f"{word[:n]}-" for word in words for n in (4, 5, 7) if len(word) >= n
    )
    return {
        feature: math.sqrt(count / max(len(words), 50))
        for feature, count in counts.items()
    }


def test_query_matches_dense_reference_fit_on_unhashed_features(spark, tmp_path):
    grades = np.array([0] * 150 + [1, 2] * 25)
    texts = [make_toxic_text(n, grade, 40 + n) for n, grade in enumerate(grades)] + [
        None,
        "",
        "Grumpf!",
        make_toxic_text(999, 2).upper(),
    ]
    features = list(map(plain_features, texts))
    is_toxic = grades > 0
    base_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    purity = {}
    for feature in {
        feature for doc_features in features[: len(grades)] for feature in doc_features
    }:
        has_feature = np.array(
            [feature in doc_features for doc_features in features[: len(grades)]]
        )
        excess, n = (
            has_feature & is_toxic
        ).sum() - base_rate * has_feature.sum(), has_feature.sum() + 2
        if excess / math.sqrt(n * base_rate * (1 - base_rate)) >= 3:
            purity[feature] = excess / n / (1 - base_rate)
    matrix = np.array(
        [
            [doc_features.get(feature, 0) for feature in purity]
            for doc_features in features
        ]
    )
    train_matrix = matrix[: len(grades)]
    prior_scales = 30 * np.array(list(purity.values())) ** 2
    weights, thresholds = fit_cumulative_link(
        Features(*train_matrix.nonzero(), train_matrix[train_matrix > 0]),
        grades,
        prior_scales,
    )
    expected = sigmoid((matrix @ weights)[:, None] - thresholds).sum(axis=1)

    lake_dir = write_lake(
        tmp_path,
        documents=make_documents_df(spark, texts),
        labels=make_labels_df(spark, grades.tolist()),
    )
    rows = collect_sorted_dicts(queries.toxicity_grades(spark, lake_dir))
    np.testing.assert_allclose(
        [row["expected_severity"] for row in rows], expected, atol=0.01
    )


def test_query_flags_labelled_toxic_documents_with_multiple_grades(spark, medium_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_dicts(queries.toxicity_grades(spark, medium_dir))
    }
    assert len(rows_by_id) == len(read_lake_table(medium_dir, "documents"))
    flags = [
        (label["toxic"], rows_by_id[label["doc_id"]]["toxic"])
        for label in read_lake_table(medium_dir, "labels")
    ]
    assert np.mean([predicted for is_toxic, predicted in flags if is_toxic]) > 0.7
    assert np.mean([predicted for is_toxic, predicted in flags if not is_toxic]) < 0.01
    assert {row["grade"] for row in rows_by_id.values()} == {0, 1, 2, 3}


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = queries.in_fold(0, 4)
    graded_df = grade_toxicity(
        docs_df.where(is_held_out),
        fit_severity_model(docs_df, labels_df.where(~is_held_out), flag_grades=3),
    )
    results_pdf = graded_df.join(
        labels_df.select("doc_id", (F.col("toxic") == 1).alias("truth")), "doc_id"
    ).toPandas()
    assert (results_pdf.toxic == results_pdf.truth).mean() > 0.92 and not (
        results_pdf.toxic & ~results_pdf.truth
    ).any()
