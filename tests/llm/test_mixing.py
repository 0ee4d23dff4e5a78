"""Tests for data mixture targets and per-source Pareto sampling."""

import re
from itertools import accumulate, cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.llm import queries
from duecast.llm.mixing import plan_mix, explode_copies
from duecast.sources.metadata import create_small_df
from tests.helpers import get_physical_plan, recorded_plans, collect_sorted, settings
from tests.llm.samples import LARGE_DATA_CONF, collect_sorted_dicts, read_lake_table


def reference_mixture_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        scale = remaining / sum(
            weight for name, weight in weights.items() if name not in capped
        )
        over_cap = {
            name
            for name in sizes.keys() - capped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return {
                name: 3 * sizes[name] if name in capped else scale * weights[name]
                for name in sizes
            }
        capped |= over_cap


def assert_meets_targets(rows: list[dict]) -> None:
    sources = sorted(
        {row["source"] for row in rows}, key=lambda name: (name is None, name)
    )
    sizes = {
        name: sum(row["size"] for row in rows if row["source"] == name)
        for name in sources
    }
    for name, target in reference_mixture_targets(
        sizes, dict(zip(sources, cycle([5, 2, 1])))
    ).items():
        source_rows = [row for row in rows if row["source"] == name]
        assert all(
            row["target"] == pytest.approx(target) and row["source_size"] == sizes[name]
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        assert all(
            0 <= row["copies"] - target // max(sizes[name], 1) <= 1
            and row["copies"] <= 3
            for row in source_rows
        )


@pytest.fixture
def sized(spark):
    """Return skewed data: one source has a third of the rows, and some are small enough to hit the upsampling cap."""
    source_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 9 THEN 'Rare' WHEN id < 400 THEN NULL
        ELSE concat('é', id % 4) END AS source"""
    return spark.range(3000, numPartitions=4).selectExpr(
        "id AS doc_id", source_expr, "pmod(hash(id), 500) AS words"
    )


def test_targets_are_capped_and_met_regardless_of_size_or_partitioning(spark, sized):
    rows = collect_sorted_dicts(plan_mix(sized, [5, 2, 1], size=F.col("words")))
    assert_meets_targets(rows)
    assert {row["copies"] for row in rows if row["source"] == "Rare"} == {3}
    with settings(spark, LARGE_DATA_CONF):
        assert (
            collect_sorted_dicts(
                plan_mix(sized.repartition(7), [5, 2, 1], size=F.col("words"))
            )
            == rows
        )


def test_fixed_size_sample_follows_pareto_ranking_and_inclusion_probabilities(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'only' AS source", "id % 2 AS liked"
    )
    mix_df = plan_mix(
        docs, {"only": 1}, share=1.3, size=F.lit(1), preference=F.col("liked"), seed=7
    )
    pdf = mix_df.withColumn("hash", F.xxhash64("doc_id", F.lit(7))).toPandas()
    uniform = ((pdf["hash"].to_numpy().view(np.uint64) >> 12) + 0.5) / 2**52
    rank_key = (uniform / (1 - uniform)) / (pdf.inclusion / (1 - pdf.inclusion))
    assert set(pdf.doc_id[pdf.copies == 2]) == set(
        pdf.doc_id[rank_key.nsmallest(6000).index]
    )
    by_preference = pdf.groupby("liked")[["inclusion", "copies"]].mean()
    np.testing.assert_allclose(by_preference.inclusion, [0.195, 0.405])
    np.testing.assert_allclose(
        by_preference.copies - 1, by_preference.inclusion, atol=0.015
    )


def test_handles_null_empty_long_and_duplicate_rows_and_conflicting_columns(spark):
    records = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x y", None),
        (4, "w\xa0w " * 100_000, "b"),
    ]
    docs = create_small_df(
        spark,
        records + [(5, "p\vq\fr", "c")] * 2,
        "doc_id bigint, text string, source string",
    )
    conflicting_df = docs.selectExpr("*", "'x' AS size", "'y' AS plan", "'z' AS copy")
    mix_df = plan_mix(conflicting_df, {"a": 1, "b": 1, "c": 1, None: 1})
    expected = [
        (None, 2, 3, "y"),
        (1, 0, 0, "y"),
        (2, 0, 0, "y"),
        (4, 100_000, 1, "y"),
        *[(5, 3, 3, "y")] * 2,
    ]
    assert collect_sorted(mix_df, "doc_id", "size", "copies", "plan") == expected
    assert collect_sorted(explode_copies(mix_df).where("doc_id = 5"), "copy") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
        (3,),
    ]
    assert plan_mix(docs.limit(0), [1]).count() == 0


def test_excludes_unlisted_sources_and_rejects_negative_weights(sized):
    mix_df = plan_mix(sized, {"Rare": 1}, size=F.col("words"))
    assert collect_sorted(
        mix_df.where("copies > 0").select("source", "copies").distinct()
    ) == [("Rare", 3)]
    with pytest.raises(ValueError, match="negative"):
        plan_mix(sized, [1, -1])


def test_query_counts_words_and_meets_targets_without_shuffling_text(spark, medium_dir):
    with recorded_plans() as plans:
        mix_df = queries.source_mix(spark, medium_dir)
    rows = collect_sorted_dicts(mix_df)
    sizes = {
        doc["doc_id"]: len(re.findall(r"[^ \t-\r]+", doc["text"]))
        for doc in read_lake_table(medium_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    assert_meets_targets(rows)
    assert "hashpartitioning(text" not in get_physical_plan(
        mix_df
    ) and "SortMergeJoin" not in get_physical_plan(mix_df)
    assert not re.search(
        "Python|Arrow|Pandas", " ".join([*plans, get_physical_plan(mix_df)])
    )


def test_query_matches_reference_per_source_ranking(spark, medium_dir):
    rows = collect_sorted_dicts(
        queries.source_mix(spark, medium_dir).withColumn(
            "hash", F.xxhash64("doc_id", F.lit(0))
        )
    )
    sources = sorted({row["source"] for row in rows})
    sizes = {
        name: sum(row["size"] for row in rows if row["source"] == name)
        for name in sources
    }
    for name, target in reference_mixture_targets(
        sizes, dict(zip(sources, cycle([5, 2, 1])))
    ).items():
        source_rows = [row for row in rows if row["source"] == name]
        size, hashes, copies = (
            np.array([row[column] for row in source_rows])
            for column in ("size", "hash", "copies")
        )
        base_copies, fraction = divmod(target / sizes[name], 1)
        preference = size / (size + 100)
        uniform = ((hashes.view(np.uint64) >> 12) + 0.5) / 2**52
        inclusion = fraction * (
            1 + (1 - fraction) * (preference - np.average(preference, weights=size))
        )
        ranking = np.argsort(-inclusion / (1 - inclusion) * (1 - uniform) / uniform)
        errors = [
            abs(cum_size - fraction * sizes[name])
            for cum_size in accumulate(size[ranking], initial=0)
        ]
        assert (
            copies.tolist()
            == (
                base_copies
                + np.isin(range(len(source_rows)), ranking[: np.argmin(errors)])
            ).tolist()
        )
