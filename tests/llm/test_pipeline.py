"""Tests that each corpus pipeline stage drops only the rows it is meant to filter out."""

from collections import Counter

import pytest

import corpus_pipeline
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import staged
from tests.llm.samples import (
    make_documents_df,
    collect_sorted_dicts,
    make_junk_text,
    prose,
    read_lake_table,
    write_lake,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string"
BENCHMARK_ITEM = prose(5000, 36)


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n < 60)) for n in range(90)] + [(None, 0), (3, None)]
    return write_lake(
        tmp_path,
        labels=create_small_df(spark, labels, "doc_id bigint, quality int"),
        benchmark=create_small_df(
            spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
        ),
    )


def test_each_stage_drops_expected_rows_from_dirty_input(spark, folder):
    texts = [(n, prose(n, 120, "aa" if n % 2 else "bb")) for n in range(60)] + [
        (n, make_junk_text(n)) for n in range(60, 90)
    ]
    texts += [
        (100, None),
        (101, ""),
        (102, "12345 ?"),
        (103, make_junk_text(777)),
        (104, prose(1, 120)),
        texts[3],
    ]
    texts += [
        (105, f"{prose(105)}\n{BENCHMARK_ITEM}"),
        (106, prose(106, 40_000)),
        (None, prose(107)),
    ]
    languages = {n: "aa" if n % 2 else "bb" for n in range(60)}
    records = [
        (n, text, languages.get(n), ["a", "b", None][(n or 0) % 3], None, "kept", "x")
        for n, text in texts
    ]
    docs, dropped_ids = create_small_df(spark, records, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs = Counter(docs.collect()), staged(stage(spark, docs, folder))
        assert not Counter(docs.collect()) - input_rows
        dropped_ids.append(
            sorted(
                row.doc_id for row in (input_rows - Counter(docs.collect())).elements()
            )
        )
    assert dropped_ids == [[100, 101, 102], [*range(60, 90), 103], [3, 104], [105]]

    mix_pdf = corpus_pipeline.weighted_mix(spark, docs, folder).toPandas()
    assert (
        set(mix_pdf["copy"]) == {1, 2, 3}
        and set(mix_pdf.score) == {"kept"}
        and (mix_pdf["size"] > 0).all()
    )


def test_drops_unknown_language_in_known_script_and_keeps_short_texts(spark, folder):
    known_rows = [
        (prose(n, 120, lang), lang) for lang in ("aa", "bb") for n in range(40)
    ]
    short_rows = [
        (prose(500 + n, 2 + n % 6, lang), None)
        for lang in ("aa", "bb")
        for n in range(30)
    ]
    # A synthetic language that shares some syllables with a language in the training data.
    unknown_rows = [
        (prose(900 + n, 80).lower().translate(str.maketrans("aie", "iea")), None)
        for n in range(20)
    ]
    docs = create_small_df(
        spark, known_rows + short_rows + unknown_rows, "text string, lang string"
    )
    filtered_df = corpus_pipeline.known_languages(spark, docs, folder)
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        text for text, _ in known_rows + short_rows
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, folder, stage):
    assert staged(stage(spark, create_small_df(spark, [], SCHEMA), folder)).count() == 0


def test_intermediate_output_is_deleted_after_next_stage_completes(
    spark, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    staged_counts = []

    def drop_first_doc(spark, docs, sf_dir):
        staged_counts.append(len(list(scratch_dir.glob("duecast-*"))))
        return docs.where(docs.doc_id >= len(staged_counts))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_first_doc) for name in "abcd"]
    )
    lake = write_lake(tmp_path / "lake", documents=make_documents_df(spark, "uvwxyz"))
    monkeypatch.setattr(
        "duecast.sources.scratch.scratch_root", lambda _: str(scratch_dir)
    )
    mix_df = corpus_pipeline.write_training_mix(
        spark, lake, str(tmp_path / "mix.parquet")
    )
    assert staged_counts == [0, 1, 1, 1] and not list(scratch_dir.glob("duecast-*"))
    assert [row["text"] for row in collect_sorted_dicts(mix_df)] == ["y", "z"]
    assert (
        len(read_lake_table(str(tmp_path), "mix")) == 2
        and len(read_lake_table(lake, "documents")) == 6
    )


def test_pipeline_removes_low_quality_duplicate_and_contaminated_docs_and_meets_targets(
    spark, medium_dir
):
    rows = collect_sorted_dicts(corpus_pipeline.run(spark, medium_dir))
    texts = {row["doc_id"]: row["text"] for row in rows}
    assert len(set(texts.values())) == len(texts) > 400
    assert not texts.keys() & {
        label["doc_id"]
        for label in read_lake_table(medium_dir, "labels")
        if label["quality"] == 0
    }
    assert not any(
        item["text"] in text
        for item in read_lake_table(medium_dir, "benchmark")
        for text in texts.values()
    )
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(row["size"] for row in rows) == pytest.approx(
        sum(targets.values()), rel=0.02
    )
