"""Tests that prefix token counts match the tokenizer library encoding each prefix independently."""

import json
import os
import random
from functools import cache

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duecast.llm import queries
from duecast.llm.tokens import (
    BpeMerges,
    PrefixTokenCounter,
    count_tokens,
    longest_prefix_length,
    tokens_in_prefix,
)
from tests.helpers import get_physical_plan
from tests.llm.samples import (
    make_documents_df,
    collect_sorted_dicts,
    prose,
    read_lake_table,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

# Contractions, special tokens, combining marks, letters that expand when lowercased, and unusual whitespace.
FRAGMENTS = [
    "a",
    " the",
    "ing",
    " straße",
    "R",
    "E",
    "'",
    "'s",
    "'re",
    "'ll",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "1",
    "23",
    "!",
    "...",
    "=",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "</w>",
    "\0",
    "é",
    "İ",
    "Σ",
    "中",
    "😀",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING DOT BELOW}",
    "\N{COMBINING LONG SOLIDUS OVERLAY}",
    "\N{ANGSTROM SIGN}",
    "\N{HANGUL CHOSEONG KIYEOK}",
    "\N{HANGUL JUNGSEONG A}",
    "\N{HANGUL JONGSEONG KIYEOK}",
    "\N{DEVANAGARI LETTER QA}",
    "\N{EN QUAD}",
]

# Marks from many Unicode combining classes. Some compose with base letters, and two decompose into two marks each.
COMBINING_MARKS = "\u0301\u0302\u0308\u0313\u031b\u0323\u0327\u0338\u0344\u0345\u064e\u0650\u0651\u094d\u0e38\u0e48\u0f73"

get_prefix_counter = cache(PrefixTokenCounter)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_count(text: str, name: str = WORDS) -> int:
    return len(library(name).encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=10
    ).map("".join)
)
@example("we're\N{COMBINING DOT BELOW}")
@example("a!  \xa0<|endoftext|>b")
@example("ab" * 60 + "e\N{COMBINING ACUTE ACCENT}" + "!" * 90 + "'ll")
def test_prefix_counts_match_reference(name, text):
    assert get_prefix_counter(name).prefix_counts(text).tolist() == [
        reference_token_count(text[:n], name) for n in range(len(text) + 1)
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "中文。",
        "e\u0301",
        " ",
        "it's,",
        "<|endoftext|>",
        "\u0301\u0323",
        COMBINING_MARKS,
    ],
)
def test_prefix_counting_scales_linearly_with_word_length(unit, monkeypatch):
    input_lengths = []
    original_normal = PrefixTokenCounter._normal
    original_extend = BpeMerges.extend
    monkeypatch.setattr(
        PrefixTokenCounter,
        "_normal",
        lambda self, text: input_lengths.append(len(text))
        or original_normal(self, text),
    )
    monkeypatch.setattr(
        BpeMerges,
        "extend",
        lambda *args: input_lengths.append(len(args[1].symbols + args[2]))
        or original_extend(*args),
    )
    totals, counter = [], get_prefix_counter(WORDS)
    for size in 7_500, 30_000:
        input_lengths.clear()
        text = "e" + unit * (size // len(unit))
        counts = counter.prefix_counts(text)
        totals.append(sum(input_lengths))
    assert [counts[n] for n in (12_345, len(text))] == [
        reference_token_count(text[:12_345]),
        reference_token_count(text),
    ]
    assert totals[1] <= 5 * totals[0]


@pytest.mark.parametrize("seed", range(40))
def test_prefix_counts_match_reference_for_combining_mark_sequences(seed):
    rng = random.Random(seed)
    mark_sequences = [
        "".join(
            rng.choices(rng.sample(COMBINING_MARKS, n_distinct), k=rng.randint(10, 90))
        )
        for n_distinct in (2, 3, 6)
    ]
    text = "".join(
        rng.choice([*FRAGMENTS, "", "α", "o", "ب", "ก"]) + marks
        for marks in mark_sequences
    )
    for name in WORDS, BYTES:
        assert get_prefix_counter(name).prefix_counts(text).tolist() == [
            reference_token_count(text[:n], name) for n in range(len(text) + 1)
        ]


def test_handles_null_empty_long_and_duplicate_texts_and_column_collisions(spark):
    texts = [None, "", " \n", prose(1, 50_000), "one two three"]
    docs_df = make_documents_df(spark, texts)
    counts_df = count_tokens(
        docs_df.union(docs_df).selectExpr("*", "'x' AS n_tokens"), WORDS, limit=3
    )
    rows = collect_sorted_dicts(counts_df)
    assert rows[::2] == rows[1::2] and "Exchange" not in get_physical_plan(counts_df)
    assert [row["n_tokens"] for row in rows[::2]] == [
        reference_token_count(text or "") for text in texts
    ]
    assert [row["over_limit"] for row in rows[::2]] == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert count_tokens(docs_df.limit(0), WORDS).count() == 0


def test_token_budget_lookups_use_stored_prefix_table(spark):
    text = "An unbelievable internationalisation of understanding"
    counts = [reference_token_count(text[:n], BYTES) for n in range(len(text) + 1)]
    prefix_col = F.col("prefix_tokens")
    assert counts != sorted(counts)
    [row] = collect_sorted_dicts(
        count_tokens(
            make_documents_df(spark, [text]), BYTES, limit=3, keep_table=True
        ).withColumns(
            {
                "fits": F.array(
                    *[longest_prefix_length(prefix_col, budget) for budget in range(9)]
                ),
                "costs": F.array(
                    *[
                        tokens_in_prefix(prefix_col, n_chars)
                        for n_chars in (0, 7, 10_000)
                    ]
                ),
            }
        )
    )
    assert row["fits"] == [
        max(n for n, count in enumerate(counts) if count <= budget)
        for budget in range(9)
    ]
    assert row["costs"] == [0, counts[7], counts[-1]]
    assert (row["fit_chars"], row["fit_tokens"]) == (row["fits"][3], 3)


def test_rejects_non_bpe_tokenizer(tmp_path):
    definition = {
        "model": {"type": "WordPiece"},
        "pre_tokenizer": None,
        "added_tokens": [],
    }
    (tmp_path / "pieces.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte-level BPE"):
        PrefixTokenCounter(str(tmp_path / "pieces.json"))


def test_rejects_tokenizer_with_cross_word_dependencies(tmp_path):
    definition = json.loads(library(BYTES).to_str())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="from one word into the next"):
        PrefixTokenCounter(str(tmp_path / "spaced.json"))


def test_token_counts_query_matches_reference(spark, medium_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_lake_table(medium_dir, "documents")
    }
    rows = collect_sorted_dicts(queries.token_counts(spark, medium_dir))
    assert [row["doc_id"] for row in rows] == sorted(texts) and any(
        row["over_limit"] for row in rows
    )
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["n_bytes"], row["n_tokens"]) == (
            len(text.encode()),
            reference_token_count(text),
        )
        assert (
            row["over_limit"]
            == (row["n_tokens"] > 2048)
            == (row["fit_chars"] < len(text))
        )
        assert (
            not row["over_limit"]
            or reference_token_count(text[: row["fit_chars"]])
            == row["fit_tokens"]
            <= 2048
        )
