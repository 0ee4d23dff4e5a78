"""Tests for language identification with hyperdimensional profiles."""

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.llm import language, queries
from duecast.llm.language import (
    HypervectorEncoder,
    fit_thresholds,
    fit_profiles,
    identify_language,
    filter_by_language,
)
from duecast.sources.metadata import create_small_df
from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    collect_sorted_dicts,
    prose,
    read_lake_table,
    write_lake,
)


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [(None, "aa"), ("123", "digits"), (prose(1), None)]
    return make_labelled_df(
        spark,
        [(prose(n, 60, lang), lang) for lang in SYLLABLES for n in range(30)]
        + edge_cases,
    )


@pytest.fixture(scope="module")
def profiles(training):
    return fit_profiles(training)


@cache
def gram_vector(encoder: HypervectorEncoder, gram: str) -> np.ndarray:
    bits = np.unpackbits(
        encoder.letter_bits(np.array(list(map(ord, gram)))).view(np.uint8), axis=1
    )
    return math.prod(
        np.roll(2.0 * letter_bits - 1, 64 * position)
        for position, letter_bits in enumerate(bits)
    )


def reference_text_vector(encoder: HypervectorEncoder, text: str | None) -> np.ndarray:
    normalized = (
        " "
        + " ".join(
            "".join(x if x.isalpha() else " " for x in (text or "").lower()).split()
        )
        + " "
    )
    trigram_counts = Counter(normalized[n : n + 3] for n in range(len(normalized) - 2))
    weighted_vectors = (
        round(4 * math.sqrt(count)) * gram_vector(encoder, gram)
        for gram, count in trigram_counts.items()
    )
    bundle = sum(weighted_vectors, np.zeros(encoder.dimensions))
    return bundle / (np.linalg.norm(bundle) or 1)


def test_encoder_bundles_bound_and_rotated_letter_vectors():
    encoder = HypervectorEncoder(512, seed=3)
    expected = reference_text_vector(encoder, "abab ça 中文 abab")
    np.testing.assert_allclose(
        encoder.encode(["x", "ABab, 12 Ça\n中文 abab"])[1], expected
    )


def test_query_matches_reference_implementation(spark, tmp_path):
    rows = [(prose(n, 1 + n, lang), lang) for lang in SYLLABLES for n in range(20)] * 2
    rows += [
        (None, "aa"),
        ("42", "bb"),
        (prose(99), None),
        (prose(1, 9, "cc") + prose(2, 9), "cc"),
    ]
    docs_df = create_small_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id bigint, text string, lang string",
    )
    encoder = HypervectorEncoder(2048, 0)
    train_rows = {
        row for n, row in enumerate(rows) if zlib.crc32(str(n).encode()) % 4 != 2
    }
    bundles = {
        lang: sum(
            reference_text_vector(encoder, text)
            for text, label in train_rows
            if label == lang
        )
        for lang in SYLLABLES
    }
    for (text, _), row in zip(
        rows,
        collect_sorted_dicts(
            queries.document_languages(spark, write_lake(tmp_path, documents=docs_df))
        ),
    ):
        similarities = {
            lang: reference_text_vector(encoder, text) @ bundle / np.linalg.norm(bundle)
            for lang, bundle in bundles.items()
        }
        expected_lang = (
            max(similarities, key=similarities.get)
            if any(similarities.values())
            else "und"
        )
        assert (row["lang_pred"], row["score"]) == (
            expected_lang,
            pytest.approx(max(similarities.values()), abs=1e-5),
        )


@pytest.mark.parametrize("n_examples", [1, 5, 19, 40])
def test_rare_language_threshold_rejects_unseen_language(spark, medium_dir, n_examples):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    train_df = docs_df.filter("lang IN ('en', 'de')").union(
        docs_df.filter("lang = 'fr'").orderBy("doc_id").limit(n_examples)
    )
    profiles = fit_profiles(train_df)
    filtered_df = filter_by_language(
        docs_df, profiles, cutoffs=fit_thresholds(train_df, profiles)
    )
    before, after = (
        Counter(lang for (lang,) in df.select("lang").collect())
        for df in (docs_df, filtered_df)
    )
    assert after["es"] <= 0.05 * before["es"] and after["en"] + after["de"] >= 0.99 * (
        before["en"] + before["de"]
    )
    assert n_examples < 5 or after["fr"] >= 0.9 * before["fr"]


def test_identifies_language_of_short_unseen_texts(spark, profiles):
    expected_langs = list(SYLLABLES) * 20
    docs_df = make_documents_df(
        spark, [prose(500 + n, 5, lang) for n, lang in enumerate(expected_langs)]
    )
    assert profiles.languages == tuple(SYLLABLES)
    assert [
        row["lang_pred"]
        for row in collect_sorted_dicts(identify_language(docs_df, profiles))
    ] == expected_langs


def test_handles_non_alphabetic_long_and_duplicate_texts_and_column_collisions(
    spark, profiles
):
    docs_df = make_documents_df(
        spark,
        [None, "", "12 ?! 🙂 ́", prose(1, 600, "aa") + prose(2, 150_000, "bb"), "k"],
    )
    rows = collect_sorted_dicts(
        identify_language(
            docs_df.union(docs_df).selectExpr("*", "'x' AS score", "1 AS lang_pred"),
            profiles,
        )
    )
    assert rows[::2] == rows[1::2] and all(0 <= row["score"] <= 1 for row in rows)
    assert [(row["lang_pred"], row["score"]) for row in rows[:6:2]] == [("und", 0)] * 3
    assert rows[6]["lang_pred"] == "bb" and rows[8]["lang_pred"] in SYLLABLES
    assert identify_language(docs_df.limit(0), profiles).count() == 0


def test_invalid_utf8_is_classified_as_undetermined(spark, profiles):
    invalid_utf8_df = spark.sql("SELECT 0 AS doc_id, string(X'FFFE80') AS text")
    [row] = collect_sorted_dicts(
        identify_language(invalid_utf8_df, profiles).drop("text")
    )
    assert row["lang_pred"] == "und"


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, profiles):
    texts = [
        prose(1, 30, "aa"),
        prose(2, 30, "cc"),
        "ζωη φως νερο ξυλο ψαρι δρομος βουνο",
        None,
    ]
    docs_df = make_documents_df(spark, texts).selectExpr("*", "'x' AS accepted")
    assert collect_sorted_dicts(
        filter_by_language(docs_df, profiles)
    ) == collect_sorted_dicts(docs_df.filter("doc_id < 2"))
    assert [
        row["doc_id"]
        for row in collect_sorted_dicts(filter_by_language(docs_df, profiles, ["cc"]))
    ] == [1]


def test_profiles_are_invariant_to_partitioning_and_duplicates(
    spark, training, profiles
):
    duplicates_df = make_labelled_df(spark, [(prose(0, 60, "aa"), "aa")] * 500)
    np.testing.assert_array_equal(
        fit_profiles(training.union(duplicates_df).repartition(5)).prototypes,
        profiles.prototypes,
    )


def test_heavy_duplication_does_not_displace_sampled_texts(spark, training, profiles):
    duplicates_df = spark.range(200_000).select(F.lit(prose(0, 60, "cc")), F.lit("cc"))
    sampled_profiles = fit_profiles(
        training.union(duplicates_df), texts_per_language=100
    )
    assert sampled_profiles.languages == profiles.languages
    np.testing.assert_array_equal(sampled_profiles.prototypes, profiles.prototypes)


def test_fit_skips_language_with_only_null_texts(spark):
    assert fit_profiles(
        make_labelled_df(spark, [(None, "blank"), (prose(1), "aa")])
    ).languages == ("aa",)


def test_downsampling_preserves_rare_language(spark, training):
    profiles = fit_profiles(
        training.union(make_labelled_df(spark, [("ζωη φως νερο", "rare")])),
        texts_per_language=10,
    )
    assert profiles.languages == (*SYLLABLES, "rare")


def test_ties_break_alphabetically_and_empty_profiles_predict_undetermined(spark):
    docs_df = make_documents_df(spark, [prose(1), "42"])
    tied_profiles = fit_profiles(
        make_labelled_df(spark, [(prose(2), "z"), (prose(2), "y")])
    )
    assert [
        row["lang_pred"]
        for row in collect_sorted_dicts(identify_language(docs_df, tied_profiles))
    ] == ["y", "und"]
    empty_profiles = fit_profiles(make_labelled_df(spark, []))
    assert [
        row["lang_pred"]
        for row in collect_sorted_dicts(identify_language(docs_df, empty_profiles))
    ] == ["und", "und"]
    assert [
        row["doc_id"]
        for row in collect_sorted_dicts(filter_by_language(docs_df, empty_profiles))
    ] == [0]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = collect_sorted_dicts(queries.document_languages(spark, medium_dir))
    expected_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_lake_table(medium_dir, "documents")
    }
    is_correct = [
        row["lang_pred"] == expected_langs[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert (
        len(rows) == len(expected_langs)
        and len(is_correct) > 200
        and np.mean(is_correct) >= 0.99
    )

    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    masked_df = docs_df.withColumn(
        "lang", F.when(queries.in_fold(2, 4), "xx").otherwise(docs_df.lang)
    )
    assert (
        collect_sorted_dicts(
            queries.document_languages(spark, write_lake(tmp_path, documents=masked_df))
        )
        == rows
    )


def test_profiles_and_thresholds_use_all_distinct_texts(spark, monkeypatch):
    texts = sorted({prose(n, 4, "aa") for n in range(5000)})
    docs_df = make_labelled_df(spark, [(text, "aa") for text in texts + texts[:100]])
    profiles = fit_profiles(docs_df, dimensions=256)
    bundle = profiles.encoder.encode(texts).sum(axis=0)
    np.testing.assert_allclose(
        profiles.prototypes[0], bundle / np.linalg.norm(bundle), atol=1e-6
    )

    monkeypatch.setattr(language, "_shrunk", lambda measured, n_examples: n_examples)
    assert fit_thresholds(docs_df, profiles)["aa"].max() == len(texts) > 4500
