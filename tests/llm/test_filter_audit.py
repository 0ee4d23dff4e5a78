"""Tests that the filter audit matches applying the filters in every order. All text is synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.llm import queries, queries_sql
from duecast.llm.filter_audit import (
    audit_filters,
    flag_duplicates,
    compute_text_stats,
    positional_popcount,
    survival_bitmask,
)
from duecast.sources.metadata import create_small_df
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import collect_sorted, settings
from tests.llm.samples import (
    LARGE_DATA_CONF,
    make_documents_df,
    collect_sorted_dicts,
    prose,
    random_words,
    write_lake,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 8, 9, 100, 4097])
def test_positional_popcount_matches_naive_count(size):
    for values in np.random.default_rng(size).integers(
        0, 1 << 32, size, np.uint32
    ), np.full(size, ~np.uint32(0)):
        expected = [
            sum(value >> bit & 1 for value in values.tolist()) for bit in range(32)
        ]
        assert positional_popcount(values).tolist() == expected


def test_survival_bitmask_sets_bit_for_each_subset_with_no_failed_filter(spark):
    bitmask_col = survival_bitmask([F.expr(f"getbit(id, {n}) = 1") for n in range(5)])
    for failed_mask, actual in spark.range(32).select("id", bitmask_col).collect():
        assert actual == sum(
            1 << subset for subset in range(32) if not subset & failed_mask
        )


def apply_filters_in_all_orders(rows: list[tuple], names: list[str]) -> list[tuple]:
    """Build the expected audit by applying every filter permutation to rows of (group, label, *failure flags)."""
    report = []
    for group in {row[0] or "" for row in rows}:
        docs = [
            ({n for n, f in zip(names, fails) if f}, label)
            for row_group, label, *fails in rows
            if (row_group or "") == group
        ]
        steps, shapley = [], Counter()
        for order in permutations(names):
            remaining, already_removed = docs, []
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[0]], [
                    doc for doc in remaining if name not in doc[0]
                ]
                n_redundant = sum(name in fails for fails, _ in already_removed)
                n_unique = sum(fails == {name} for fails, _ in docs)
                n_good_removed = sum(bool(label) for _, label in removed)
                steps.append(
                    (
                        name,
                        (
                            group,
                            ">".join(order),
                            step,
                            len(remaining),
                            len(removed),
                            n_redundant,
                            n_unique,
                            n_good_removed,
                        ),
                    )
                )
                already_removed, shapley[name] = already_removed + removed, shapley[
                    name
                ] + len(removed)
        report += [(*counts, shapley[name], name) for name, counts in steps]
    return sorted(report)


@pytest.mark.parametrize(
    "names", [["word"], ["step", "marks", "own"], ["a", "b", "c", "d", "e"]]
)
def test_audit_matches_brute_force_with_nulls_and_column_collisions(spark, names):
    rng = random.Random(len(names))
    flags = [
        rng.choices([True, False, None], [3, 6, 1], k=len(names) + 1)
        for _ in range(900)
    ]
    rows = [(rng.choice(["hot"] * 3 + ["", None, "ü"]), *row) for row in flags] + [
        ("lone", *flags[0])
    ]
    docs_df = create_small_df(
        spark,
        rows,
        "kept string, part boolean, " + ", ".join(f"{name} boolean" for name in names),
    )
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        failures = {name: F.col(name) for name in names}
        audit_df = audit_filters(
            docs_df.repartition(4),
            failures,
            "kept",
            {"good": F.col("part")},
            separator=">",
        )
        assert collect_sorted(audit_df) == apply_filters_in_all_orders(rows, names)


@pytest.mark.parametrize("count", [0, 6])
def test_rejects_unsupported_filter_count(spark, count):
    with pytest.raises(ValueError, match="1 to 5 filters"):
        audit_filters(spark.range(1), {str(n): F.lit(True) for n in range(count)}, "id")


def test_text_stats_split_on_ascii_whitespace_and_count_code_points(spark):
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "a A a\u00a0a\x1ca",
        "ÄB🙂|",
        " ".join(["Ab", "ab"] * 150_000),
    ]
    stats = collect_sorted_dicts(
        compute_text_stats(
            make_documents_df(spark, texts).withColumn("n_words", F.lit("x")),
            "doc_id",
            "n_words",
        )
    )
    stat_cols = "n_words", "n_distinct", "n_chars", "n_capitals", "has_symbol"
    assert [tuple(map(row.get, stat_cols)) for row in stats] == [
        (0, 0, 0, 0, False),
        (0, 0, 0, 0, False),
        (0, 0, 6, 0, False),
        (3, 3, 9, 1, False),
        (1, 1, 4, 1, True),
        (300_000, 2, 899_999, 150_000, False),
    ]
    assert stats[0]["digest"] == stats[1]["digest"] != stats[2]["digest"]


@pytest.mark.parametrize("options", [{}, LARGE_DATA_CONF])
def test_flags_duplicate_only_when_smaller_doc_id_shares_digest(spark, options):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (0, "b"),
        *[(n, "a") for n in range(2, 400)],
    ]
    with settings(spark, options):
        flagged_df = flag_duplicates(
            create_small_df(spark, rows, "doc_id bigint, digest string")
        )
        assert collect_sorted(flagged_df.filter("is_copy"), "doc_id") == [
            (n,) for n in range(2, 400)
        ]
        assert flagged_df.filter("NOT is_copy").count() == 5


def test_query_matches_sql_on_sample_data(spark, medium_dir):
    expected = run_sql(queries_sql.FILTER_INTERACTIONS, medium_dir)
    assert_same_rows(queries.filter_interactions(spark, medium_dir), expected)


def test_query_matches_sql_at_filter_boundaries(spark, tmp_path):
    distinct_words, repeated_words = (
        [f"w{n % vocab_size}" for n in range(200)] for vocab_size in (200, 100)
    )
    boundary_cases = [
        distinct_words,
        distinct_words[1:],
        repeated_words,
        repeated_words + ["w0"],
        distinct_words + ["$"],
        random_words(1, 50_000),
    ]
    texts = [
        None,
        "",
        "AAA" + "🙂" * 97,
        "AAA" + "🙂" * 96,
        *map(" ".join, boundary_cases),
        *[prose(2, 300)] * 30,
    ]
    docs = [
        (n, text, [None, "", "aa", "bb"][n % 4]) for n, text in enumerate(texts * 2)
    ]
    labels = [(n, [None, 0, 1][n % 3], n % 2) for n in range(0, 200, 5)] * 2 + [
        (5, 0, 0),
        (None, 1, 1),
    ]
    lake_dir = write_lake(
        tmp_path,
        documents=create_small_df(
            spark,
            [*docs, *docs[:12], (None, "", "cc")],
            "doc_id bigint, text string, lang string",
        ),
        labels=create_small_df(spark, labels, "doc_id bigint, quality int, toxic int"),
    )
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            queries.filter_interactions(spark, lake_dir),
            run_sql(queries_sql.FILTER_INTERACTIONS, lake_dir),
        )
