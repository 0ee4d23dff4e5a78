"""Tests that the q-gram filter misses no matches and keeps clean text. Leaks are synthetic and deliberately corrupted."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.llm import decontamination, queries
from duecast.llm.decontamination import (
    MatchRule,
    QGramIndex,
    compute_match_masks,
    compute_banded_edit_distances,
    drop_contaminated,
    find_contamination,
    normalize_text,
)
from duecast.operators.joins import join_salted
from duecast.sources import files
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import scratch_root
from tests.helpers import get_physical_plan, collect_sorted, settings
from tests.llm.samples import (
    LARGE_DATA_CONF,
    make_documents_df,
    collect_sorted_dicts,
    prose,
    read_lake_table,
    random_words,
)


def make_benchmark_df(spark, *items):
    return create_small_df(spark, items, "item_id bigint, text string")


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "b", text[position] + "a"])
            + text[position + 1 :]
        )
    return text


def reference_edit_distances(patterns: list[str], codes: np.ndarray) -> np.ndarray:
    """Compute each pattern's minimum edit distance to any substring of a text, using the full DP matrix."""
    pattern_codes = np.array(patterns).view(np.uint32).reshape(len(patterns), -1)
    lengths = np.char.str_len(patterns)
    costs = np.zeros((len(patterns), len(codes) + 1), np.int16)
    offsets = np.arange(len(codes) + 1, dtype=np.int16)
    for row, row_codes in enumerate(pattern_codes.T):
        best = np.hstack(
            [
                costs[:, :1] + 1,
                np.minimum(
                    costs[:, :-1] + (codes != row_codes[:, None]), costs[:, 1:] + 1
                ),
            ]
        )
        costs[lengths > row] = (
            np.minimum.accumulate(best - offsets, axis=1) + offsets
        )[lengths > row]
    return costs.min(axis=1)


@pytest.mark.parametrize("width", [1, 4, 8, 16, 25, 32, 64, 70])
def test_bit_parallel_banded_edit_distance_matches_naive_dp(width):
    rng = np.random.default_rng(width)
    patterns = rng.integers(3, size=(30, 60))
    regions = rng.integers(3, size=(29 + width, 60))
    expected = []
    for pattern, region in zip(patterns.T.tolist(), regions.T.tolist()):
        costs = [0] * width + [np.inf]
        for (row, code), diagonal in product(enumerate(pattern), range(width)):
            substitution_cost = costs[diagonal] + (region[row + diagonal] != code)
            costs[diagonal] = min(
                substitution_cost, costs[diagonal + 1] + 1, costs[diagonal - 1] + 1
            )
        expected.append((min(costs), costs.index(min(costs))))
    assert (
        list(
            zip(
                *compute_banded_edit_distances(
                    compute_match_masks(patterns, regions), width
                )
            )
        )
        == expected
    )


def test_band_wider_than_machine_word_matches_full_dp():
    rule = MatchRule(window=300)
    rng = random.Random(1)
    window = "".join(rng.choices("abcdef", k=300))
    texts = [apply_random_edits(window, n_edits, rng) for n_edits in range(0, 60, 4)]
    distances = [
        (t, reference_edit_distances([window], normalize_text(text)[0])[0])
        for t, text in enumerate(texts)
    ]
    text_indices, _, edits, *_ = QGramIndex([window], rule).scan(texts)
    assert list(zip(text_indices, edits)) == [
        (t, n) for t, n in distances if n <= 30
    ] and 5 < len(text_indices) < len(texts)


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(30, 0.2, 3, 10), MatchRule(40, 0, 8, 8)], ids=str
)
def test_qgram_scan_matches_full_dp(rule, sliced, monkeypatch):
    if sliced:
        monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 0)
    rng = random.Random(rule.window)

    def random_text(length):
        return "".join(rng.choices("abc ", [4, 4, 2, 1], k=length))

    windows = [
        window
        for length in (28, 41, 60, 130, 200)
        for window in rule.windows(random_text(length))
    ]
    leaks = [
        apply_random_edits(rng.choice(windows), rng.randint(0, 12), rng)
        for _ in range(120)
    ]
    texts = [
        random_text(rng.choice([0, 3, 300])) + leak + random_text(rng.choice([0, 50]))
        for leak in leaks
    ]
    normalized = [normalize_text(text)[0] for text in texts]
    distances = [
        (t, w, n)
        for t, codes in enumerate(normalized)
        for w, n in enumerate(reference_edit_distances(windows, codes))
    ]
    expected = [
        (t, w, edits)
        for t, w, edits in distances
        if edits <= rule.edit_budget(np.array(len(windows[w])))
    ]
    assert (
        list(zip(*QGramIndex(windows, rule).scan(texts)[:3])) == expected
        and len(expected) > 5
    )


def test_detects_single_window_excerpt_at_any_item_offset(spark):
    item = " ".join(random_words(1, 50))
    excerpts = [item[start : start + 75] for start in range(len(item) - 74)]
    docs_df = make_documents_df(
        spark,
        [
            f"{prose(2, 20, 'cc')} {excerpt} {prose(3, 20, 'cc')}"
            for excerpt in excerpts
        ],
    )
    benchmark_df = make_benchmark_df(spark, (1, item))
    assert collect_sorted(
        find_contamination(docs_df, benchmark_df), "doc_id", "edits"
    ) == [(n, 0) for n in range(len(excerpts))]
    assert drop_contaminated(docs_df, benchmark_df).count() == 0


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(30, 0.2, 3, 10), MatchRule(40, 0, 8, 8)], ids=str
)
def test_passage_window_bitmask_matches_full_dp(rule, monkeypatch):
    monkeypatch.setattr(decontamination, "_CELLS_AT_ONCE", 10_000)
    rng = random.Random(rule.window)
    item = "".join(rng.choices("abcd", k=rule.window + 80))
    passages, expected = rule.passages(item), []
    excerpts = [
        item[start : start + rule.window + rng.randint(-5, 20)]
        for start in range(0, 80, 4)
    ]
    texts = [
        apply_random_edits(excerpt, rng.choice([0, 3, 7, 9]), rng)
        for excerpt in excerpts
    ]
    for (t, text), (p, passage) in product(enumerate(texts), enumerate(passages)):
        windows = [
            passage[start : start + rule.window]
            for start in range(len(passage) - rule.window + 1)
        ]
        distances = reference_edit_distances(windows, normalize_text(text)[0])
        if bitmask := sum(
            1 << n
            for n, edits in enumerate(distances)
            if edits <= rule.edit_budget(np.array(rule.window))
        ):
            expected.append((t, p, min(distances), bitmask))
    text_indices, passage, edits, _, _, windows = QGramIndex(passages, rule).scan(texts)
    assert (
        list(zip(text_indices, passage, edits, windows.astype(np.uint64).tolist()))
        == expected
        and len(expected) > 3
    )


def test_counts_duplicate_windows_once(spark):
    item = " ".join(random_words(1, 20) * 3)
    docs_df = create_small_df(
        spark, [(1, item[:140]), (1, item[40:])], "doc_id bigint, text string"
    )
    leaks_df = find_contamination(
        docs_df, make_benchmark_df(spark, (1, item), (1, item[10:]))
    )
    assert collect_sorted(leaks_df, "n_windows") == [
        (len({item[n : n + 75] for n in range(len(item) - 74)}),)
    ]


def test_detects_and_locates_exact_edited_reformatted_and_partial_leaks(spark):
    item, prefix = prose(1, 60), prose(2) + "\n"
    texts = [
        prefix + item + " " + prose(3),
        prefix + apply_random_edits(item, 15, random.Random(1)),
        item.upper().replace(" ", " --\n "),
        prefix + item[90:220] + prose(4),
        prefix + item[100:140] + prose(5),
        prose(6, 2000),
    ]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, (7, item), (8, prose(9)))
    leaks = collect_sorted_dicts(find_contamination(docs_df, benchmark_df))
    assert [(leak["doc_id"], leak["item_id"]) for leak in leaks] == [
        (0, 7),
        (1, 7),
        (2, 7),
        (3, 7),
    ]
    assert (
        texts[0][leaks[0]["start"] : leaks[0]["end"]] == item.removesuffix(".")
        and leaks[0]["edits"] == 0
    )
    assert (
        leaks[0]["n_windows"]
        == leaks[2]["n_windows"]
        == len(MatchRule().windows(item))
        > leaks[3]["n_windows"]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted(clean_df, "doc_id") == [
        (4,),
        (5,),
    ] and "Exchange" not in get_physical_plan(clean_df)


@pytest.mark.parametrize("windows_per_pass", [50_000, 8])
def test_handles_null_short_long_and_duplicate_rows_and_column_collisions(
    spark, windows_per_pass
):
    item = prose(1, 40)
    short_item = "What colour is the made-up moon?"
    benchmark_df = make_benchmark_df(
        spark,
        (1, item),
        (1, item),
        (None, item),
        (3, None),
        (4, "qu zo"),
        (5, short_item),
    )
    records = [
        (1, None),
        (2, ""),
        (3, prose(2, 150_000) + item),
        (None, short_item),
        (5, "Qu, zo!"),
        *[(6, item)] * 2,
    ]
    docs_df = create_small_df(spark, records, "doc_id bigint, text string").selectExpr(
        "*", "1 AS matches", "2 AS item_id"
    )
    leaks_df = find_contamination(
        docs_df, benchmark_df, windows_per_pass=windows_per_pass
    )
    assert collect_sorted(leaks_df, "doc_id", "item_id") == [
        (None, 5),
        (3, None),
        (3, 1),
        (5, 4),
        (6, None),
        (6, 1),
    ]
    scratch_dirs_before = files.list_dir(spark, scratch_root(spark))
    clean_df = drop_contaminated(
        docs_df, benchmark_df, windows_per_pass=windows_per_pass
    )
    assert collect_sorted(clean_df) == [(*records[n], 1, 2) for n in (0, 1)]
    assert files.list_dir(spark, scratch_root(spark)) == scratch_dirs_before


def test_short_items_require_exact_match(spark):
    rng = random.Random(1)
    items = ["".join(rng.choices("abc", k=length)) for length in range(1, 25)]
    texts = [
        apply_random_edits(item, edits, rng) + "".join(rng.choices("abc", k=9))
        for item in items
        for edits in (0, 1)
    ]
    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (t, i, text.find(item), len(item))
        for (t, text), (i, item) in pairs
        if item in text
    ]
    leaks_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, *enumerate(items), (99, "?!")),
    )
    assert (
        collect_sorted(leaks_df, "doc_id", "item_id", "start", "item_chars") == expected
    )


def test_skips_and_logs_only_items_below_min_item_bytes(spark, caplog):
    question = "这个虚构的月亮在冬天的夜晚究竟是什么颜色呢？"
    docs_df = make_documents_df(spark, [f"他问：{question}", "Yes, it is.", "No."])
    benchmark_df = make_benchmark_df(spark, (1, question), (2, "yes"))
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df), "doc_id") == [(2,)]
    assert collect_sorted(
        drop_contaminated(docs_df, benchmark_df, min_item_bytes=16), "doc_id"
    ) == [(1,), (2,)]
    assert "1 benchmark items have fewer than 16 bytes" in caplog.text


def test_salted_join_spreads_skewed_passage_across_tasks_for_large_benchmark(
    spark, monkeypatch
):
    common_text = "What colour is the made-up moon?"
    rare_text = prose(1, 30)
    join_results = []
    docs_df = make_documents_df(spark, [common_text] * 3000 + [rare_text, prose(2)])
    benchmark_df = make_benchmark_df(
        spark, (1, common_text), (2, common_text), (3, rare_text)
    )
    expected = collect_sorted(find_contamination(docs_df, benchmark_df))

    def spy_join_salted(*args):
        join_results.append(join_salted(*args))
        return join_results[-1]

    monkeypatch.setattr(decontamination, "join_salted", spy_join_salted)
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        assert (
            collect_sorted(find_contamination(docs_df, benchmark_df)) == expected
            and len(expected) == 6001
        )
        (joined_df,) = join_results
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_empty_documents_or_benchmark_yield_no_leaks(spark):
    docs_df = make_documents_df(spark, [prose(1)])
    benchmark_df = make_benchmark_df(spark, (1, prose(1)))
    assert (
        find_contamination(docs_df, benchmark_df.limit(0)).count()
        == find_contamination(docs_df.limit(0), benchmark_df).count()
        == 0
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="error_rate"):
        MatchRule(error_rate=0.2, q=8)


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    items = {
        item["item_id"]: item["text"].lower()
        for item in read_lake_table(medium_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: doc["text"].lower()
        for doc in read_lake_table(medium_dir, "documents")
    }
    expected = {
        doc_id: {item_id for item_id, item in items.items() if item in text}
        for doc_id, text in texts.items()
    }
    rows = collect_sorted_dicts(queries.benchmark_leaks(spark, medium_dir))
    assert {
        row["doc_id"]: {leak["item_id"] for leak in row["leaks"]} for row in rows
    } == expected
    assert all(row["contaminated"] == bool(row["leaks"]) for row in rows) and any(
        expected.values()
    )
