"""Tests that chunking long texts and repartitioning small tables across cores do not change results."""

import numpy as np
import pytest

from duecast.llm import language, texts
from duecast.llm.quality import describe_lines
from duecast.llm.toxicity import word_features
from tests.llm.samples import make_documents_df, make_junk_text, prose, write_lake

SAMPLE_TEXTS = [
    prose(1, 300),
    "",
    "x" * 500,
    make_junk_text(2, 200),
    "\n\n",
    "İstanbul ΟΔΟΣ",
    prose(3, 5, "cc"),
]


@pytest.mark.parametrize(
    "compute",
    [word_features, describe_lines, language.HypervectorEncoder(256, seed=0).encode],
)
def test_results_are_independent_of_chunk_size(compute, monkeypatch):
    baseline = compute(SAMPLE_TEXTS)
    for module in (texts, language):
        monkeypatch.setattr(module, "CHUNK_BYTES", 17)
    for actual, expected in zip(compute(SAMPLE_TEXTS), baseline, strict=True):
        np.testing.assert_array_equal(actual, expected)


def test_substring_hash_is_independent_of_position():
    hashes = texts.RollingHash(texts.to_code_points("abc cab abc"))(
        np.array([0, 4, 8]), np.array([3, 7, 11])
    )
    assert hashes[0] == hashes[2] != hashes[1]


def test_lowercasing_preserves_code_point_count():
    all_chars = "".join(
        chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000
    )
    assert len(texts.to_lowercase_code_points(all_chars)) == len(all_chars)


def test_repartitions_only_small_single_file_tables(spark, tmp_path):
    docs = make_documents_df(spark, SAMPLE_TEXTS)
    lake = write_lake(tmp_path / "a folder", one=docs, other=docs)
    single_file_df, multi_file_df = (
        spark.read.parquet(f"{lake}/{name}.parquet") for name in ("one", "*")
    )
    assert (
        texts.repartition_small_input(single_file_df) is not single_file_df
        and texts.repartition_small_input(multi_file_df) is multi_file_df
    )
    assert sorted(texts.repartition_small_input(single_file_df).collect()) == sorted(
        single_file_df.collect()
    )
