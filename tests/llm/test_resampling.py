"""Tests prefix-based CRC32 and importance resampling against reference implementations. All texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duecast.llm import checksums, queries
from duecast.llm.checksums import Crc32
from duecast.llm.resampling import (
    Features,
    ImportanceModel,
    count_hashed_features,
    importance_resample,
    fit_importance_model,
    filter_sampled,
    add_importance_weights,
)
from duecast.sources.metadata import create_small_df
from tests.helpers import get_physical_plan, collect_sorted, settings
from tests.llm.samples import (
    LARGE_DATA_CONF,
    make_documents_df,
    collect_sorted_dicts,
    prose,
    read_lake_table,
    write_lake,
)

CRC = Crc32()
TEXTS_STRATEGY = st.lists(st.text("aZ09 _-\0\n`{@É中🙂", max_size=90), max_size=6)


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ngram_checksums(text: str | None, max_n: int = 2) -> list[int]:
    tokens = reference_tokenize(text)
    return [
        zlib.crc32(b" ".join(tokens[i : i + n]))
        for n in range(1, max_n + 1)
        for i in range(len(tokens) - n + 1)
    ]


def reference_gumbel_noise(doc_id: int | None) -> int:
    h = int(
        hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
            :8
        ],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def reference_sample(docs: list[tuple], target: list[str | None]) -> Counter:
    """Return the expected (doc_id, n_features, weight, score, rank, n_words) rows, hashing each n-gram separately."""
    buckets = [
        [crc % 10_000 for crc in reference_ngram_checksums(text)] for _, text in docs
    ]
    source_counts = Counter(bucket for doc_buckets in buckets for bucket in doc_buckets)
    target_counts = Counter(
        crc % 10_000 for text in target for crc in reference_ngram_checksums(text)
    )
    totals = source_counts.total() + 10_000, target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * totals[0]
                / ((source_counts[b] + 1) * totals[1])
            )
        )
        for b in source_counts
    }
    rows = []
    for (doc_id, text), doc_buckets in zip(docs, buckets):
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        rows.append(
            [
                doc_id,
                len(doc_buckets),
                weight,
                weight + reference_gumbel_noise(doc_id),
                None,
                len(reference_tokenize(text)),
            ]
        )
    eligible = sorted(
        (row for row in rows if row[5] >= 20),
        key=lambda row: (-row[3], row[0] is None, row[0], row[5]),
    )
    for rank, row in enumerate(eligible[: 25 * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def scan_ngram_checksums(texts: list[str], max_n: int) -> list[list[int]]:
    encoded = [f"{text} ".encode() for text in texts]
    crcs_by_text = [[] for _ in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    end_offsets = np.cumsum([len(text) for text in encoded])
    for _, text_indices, crcs in CRC.grams(data, end_offsets, max_n):
        for text_index, crc in zip(text_indices.tolist(), crcs.tolist()):
            crcs_by_text[text_index].append(crc)
    return list(map(sorted, crcs_by_text))


@examples(deadline=None, max_examples=150)
@given(TEXTS_STRATEGY, st.integers(1, 4), st.sampled_from([3, 64, 200]))
def test_prefix_based_ngram_checksums_match_reference_across_chunks(
    texts, max_n, chunk_bytes
):
    with patch.object(checksums, "CHUNK_BYTES", chunk_bytes):
        assert scan_ngram_checksums(texts, max_n) == [
            sorted(reference_ngram_checksums(text, max_n)) for text in texts
        ]


def test_handles_words_and_separators_longer_than_chunk():
    sizes = [63, 64, 65, 4095, 4096, 4097, 1 << 18, (1 << 24) + 77]
    texts = [
        " ".join("x" * size for size in sizes),
        "a" + "." * 700_000 + "b",
        "中" * 200_000,
    ]
    assert scan_ngram_checksums(texts, 3) == [
        sorted(reference_ngram_checksums(text, 3)) for text in texts
    ]


@pytest.mark.parametrize("binary", [pa.binary(), pa.large_binary()])
def test_handles_sliced_arrow_array(binary):
    texts = pa.array([b"one two ", b"three ", b"four five "], binary).slice(1, 1)
    actual = [
        (rows.tolist(), buckets.tolist())
        for _, rows, buckets in Features().of(texts, CRC)
    ]
    assert actual == [([0], [zlib.crc32(b"three") % 10_000]), ([], [])]


def test_query_matches_reference_on_sample_data(spark, medium_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_lake_table(medium_dir, "documents")
    ]
    expected = reference_sample(
        docs, [row["text"] for row in read_lake_table(medium_dir, "benchmark")]
    )
    assert (
        Counter(collect_sorted(queries.importance_sample(spark, medium_dir)))
        == expected
    )


@pytest.mark.parametrize(
    "target", [[None, "", prose(1), prose(1), prose(2, language="bb")], []]
)
def test_query_matches_reference_on_edge_cases(spark, tmp_path, target):
    texts = [
        None,
        "",
        "...",
        "One",
        "İß ÄÖ_x",
        prose(3, 19),
        prose(3, 20),
        prose(4, 90_000),
        *[prose(5)] * 40,
    ]
    docs = [
        *enumerate(texts + [prose(n, 30, "bb") for n in range(30)], -5),
        (None, prose(6)),
        *[(99, prose(1))] * 30,
    ]
    lake = write_lake(
        tmp_path,
        documents=create_small_df(spark, docs, "doc_id bigint, text string"),
        benchmark=make_documents_df(spark, target),
    )
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert Counter(
            collect_sorted(queries.importance_sample(spark, lake))
        ) == reference_sample(docs, target)


def test_score_ties_are_broken_by_id(spark):
    docs = make_documents_df(spark, ["word"] * 600)
    with settings(spark, LARGE_DATA_CONF):
        rows = collect_sorted_dicts(
            importance_resample(
                docs,
                ImportanceModel(Features(), np.zeros(10_000, int)),
                percent=100,
                min_words=1,
            ),
            "rank",
        )
    assert len({row["score"] for row in rows}) < len(rows)
    assert [row["doc_id"] for row in rows] == sorted(
        range(600), key=lambda n: (-reference_gumbel_noise(n), n)
    )


def test_sample_favors_target_distribution_and_preserves_columns(spark):
    rows = [(n, prose(n, 80, "bb" if n % 5 == 0 else "aa"), "own") for n in range(600)]
    docs = create_small_df(spark, rows, "doc_id bigint, text string, rank string")
    target_df = make_documents_df(
        spark, [prose(1000 + n, 400, "bb") for n in range(200)]
    )
    sampled = filter_sampled(
        docs,
        importance_resample(docs, fit_importance_model(docs, target_df), percent=10),
    ).collect()
    assert len(sampled) == 60 and set(map(tuple, sampled)) <= set(rows)
    assert sum(row.doc_id % 5 == 0 for row in sampled) > 30


def test_weighting_supports_custom_features_and_overwrites_conflicting_columns_without_shuffle(
    spark,
):
    docs = make_documents_df(spark, ["A b, c", None]).withColumn("weight", F.lit("x"))
    features = Features(3, 5)
    buckets = [crc % 5 for crc in reference_ngram_checksums("a b c", 3)]
    assert (
        count_hashed_features(docs, features).tolist()
        == np.bincount(buckets, minlength=5).tolist()
    )
    weighted_df = add_importance_weights(docs, ImportanceModel(features, -np.arange(5)))
    assert collect_sorted(weighted_df, "n_words", "n_features", "weight") == [
        (0, 0, 0),
        (3, 6, -sum(buckets) // 6),
    ]
    assert "Exchange" not in get_physical_plan(weighted_df)
