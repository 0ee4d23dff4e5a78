"""Tests for model loading, deployment and rollback, and for the scheduled jobs that use the live model."""

import os
import pickle
import shutil
import uuid
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest

from duecast.jobs import master, scoring
from duecast.models.classes import positive_class_index
from duecast.models.components import ReducedModel
from duecast.models.external import CLASSIFIER_FILE, save_classifier
from duecast.models.releases import ReleaseRegistry, live_model
from duecast.models.trees import TreeModel
from duecast.models.versions import resolve_version, live_version
from duecast.plans.scoring import example_scorecard
from duecast.settings import LABEL_COLUMN, LOAN_DAY_KEYS, SCORE
from duecast.sources import files
from duecast.sources.manifests import Manifest, save_manifest
from duecast.sources.publishing import spelt_like
from duecast.sources.run_log import RunLog
from tests.helpers import list_parquet_files, day, collect_sorted, stop


def score_rows(model, df):
    return model.score(spelt_like(df, model.manifest.inputs)).select(
        *LOAN_DAY_KEYS, SCORE
    )


@pytest.fixture
def saved_scorecard(spark, tmp_path):
    scorecard = example_scorecard()
    location = str(tmp_path / "hand over" / "card")
    save_classifier(spark, scorecard.classifier, scorecard.manifest, location)
    return location


# Synthetic, deliberately invalid classifier pickles, keyed by the expected error message.
INVALID_PICKLES_BY_ERROR = {
    "UnpicklingError": pickle.dumps(SimpleNamespace(predict_proba=len))[:-9],
    "No module named 'absent_library'": b"cabsent_library\nForest\n.",
    "has no predict_proba": pickle.dumps({"weights": [1.0]}),
    "fitted on 99 inputs": pickle.dumps(
        SimpleNamespace(predict_proba=len, n_features_in_=99)
    ),
    "don't include the label 1": pickle.dumps(
        SimpleNamespace(predict_proba=len, classes_=["no", "yes"])
    ),
}


@pytest.mark.parametrize("fault", INVALID_PICKLES_BY_ERROR)
def test_go_live_rejects_invalid_classifier(spark, warehouse, saved_scorecard, fault):
    files.write_bytes(
        spark, f"{saved_scorecard}/{CLASSIFIER_FILE}", INVALID_PICKLES_BY_ERROR[fault]
    )
    registry = ReleaseRegistry(warehouse, "DS")
    with pytest.raises(ValueError, match=fault):
        registry.go_live(saved_scorecard)
    assert registry.history() == [("DS", None)]


def test_go_live_with_corrupt_version_keeps_current_live_version(lake, run, tmp_path):
    spark = lake.spark
    model_dir = str(tmp_path / "model")
    model = TreeModel.from_lake(lake, "ANL")
    valid_version = model.store(spark, model_dir)
    corrupt_version = model.store(spark, model_dir)
    save_manifest(
        spark,
        Manifest.numerical(["unrelated"]),
        resolve_version(spark, model_dir, corrupt_version)[0],
    )
    run(f"go-live --location {model_dir} --version {valid_version}")
    with pytest.raises(ValueError, match="not on its input list"):
        run(f"go-live --location {model_dir} --version {corrupt_version}")
    assert live_version(spark, model_dir) == valid_version


def test_positive_class_index_raises_without_label_one():
    with pytest.raises(ValueError, match="don't include the label 1"):
        positive_class_index(["cured", "overdue"])


def test_history_tracks_releases_and_is_unchanged_when_model_load_fails(
    lake, warehouse, saved_scorecard, run
):
    registry = ReleaseRegistry(warehouse, "ANL")
    model_dir = warehouse.folder("reduced")
    ReducedModel.train(
        lake["feature_base"], ["asondate_dpd", "tenure_days"], LABEL_COLUMN
    ).save(lake.spark, model_dir)
    for _ in range(2):
        registry.go_live(saved_scorecard)
    run(f"go-live --model ANL --location {model_dir} --name small")
    assert [release.name for release in registry.history()] == ["ANL", "card", "small"]
    version = live_version(lake.spark, model_dir)
    assert live_model(lake, warehouse, "ANL")[1:] == (
        "small",
        version,
        f"{model_dir}/versions/{version}",
    )
    assert live_model(lake, warehouse, "DS")[:3] == (
        TreeModel.from_lake(lake, "DS"),
        "DS",
        None,
    )

    os.remove(f"{saved_scorecard}/{CLASSIFIER_FILE}")
    for operation in registry.roll_back, lambda: registry.go_live(
        warehouse.folder("nothing")
    ):
        with pytest.raises(FileNotFoundError):
            operation()
    assert len(registry.history()) == 3
    run("roll-back --model ANL --to ANL")
    assert live_model(lake, warehouse, "ANL").model == TreeModel.from_lake(lake, "ANL")
    with pytest.raises(ValueError, match="no earlier release"):
        registry.roll_back()


def test_missing_live_model_fails_run_and_leaves_scores_unchanged(
    lake, warehouse, saved_scorecard
):
    lake = lake.without("job_runs", "score_history")
    ReleaseRegistry(warehouse, "DS").go_live(saved_scorecard)
    master_table = master.score_into_master(
        lake, warehouse, "DS", day(1), run_date=day(3)
    )
    files_before = list_parquet_files(master_table.path)
    run_log = RunLog(lake, warehouse)
    os.remove(f"{saved_scorecard}/{CLASSIFIER_FILE}")
    with pytest.raises(FileNotFoundError):
        master.score_into_master(lake, warehouse, "DS", run_date=day(9))
    assert list_parquet_files(master_table.path) == files_before and max(
        master_table.days()
    ) <= run_log.start_date("DS") == day(3)
    assert [state for (state,) in collect_sorted(run_log.runs(), "run_state")] == [
        "failed",
        "running",
        "running",
        "success",
    ]


def test_all_scheduled_jobs_score_with_promoted_model(lake, warehouse, run, tmp_path):
    spark = lake.spark
    model_dir = str(tmp_path / "model")
    snapshot_df = lake["feature_base"]
    run("export-model --model ANL --model-folder {model}")
    champion = TreeModel.load(spark, model_dir)
    replace(
        champion,
        nodes=[node._replace(leaf_value=-node.leaf_value) for node in champion.nodes],
    ).save(spark, model_dir)
    run(
        "promote-model --model-folder {model} --trees 3 --sample 2023-04-01,2023-05-15,2023-05-15,2023-06-30"
    )
    assert collect_sorted(warehouse.table("model_contests").read(), "live_model") == [
        ("challenger",)
    ]
    promoted_model = TreeModel.load(spark, model_dir)
    recent_df = snapshot_df.filter("full_date >= '2023-06-25'")
    expected = collect_sorted(promoted_model.score(recent_df), SCORE)

    assert (
        collect_sorted(
            scoring.score_models(lake, warehouse, ["ANL"], day(25))["ANL"][1].rows(),
            SCORE,
        )
        == expected
        != []
    )
    run("score-history --model ANL --start 2023-06-25")
    assert collect_sorted(warehouse.table("backfill_anl").read(), SCORE) == expected
    run("score-into-master --model ANL --start 2023-06-25")
    assert (
        collect_sorted(warehouse.table("results_anl_duecast_v1").read(), SCORE)
        == expected
    )
    new_rows_df = master.get_model_master(warehouse, "ANL").read().filter("is_new")
    assert set(collect_sorted(new_rows_df, "model_version")) == {
        (live_version(spark, model_dir),)
    }
    recent_df.write.parquet(str(tmp_path / "landing" / "feature_base"))
    run("stream score_and_flag --model ANL --landing {landing}")
    assert collect_sorted(warehouse.table("live_flags").read(), SCORE) == expected
    run("refresh-and-score --model ANL --start 2023-06-25")
    features_df, published_df = (
        warehouse.table(name).read()
        for name in ("features_anl", "results_anl_duecast_v1")
    )
    assert collect_sorted(published_df, SCORE) == collect_sorted(
        promoted_model.score(features_df), SCORE
    )


def test_model_in_default_folder_is_live_and_backfill_and_stream_support_uppercase_inputs(
    lake, warehouse, saved_scorecard, run, tmp_path
):
    registry = ReleaseRegistry(warehouse, "DS")
    model = TreeModel.from_lake(lake, "ANL")
    model.save(lake.spark, registry.home)
    assert live_model(lake, warehouse, "DS").model == model

    registry.go_live(saved_scorecard)
    (tmp_path / "landing" / "feature_base").mkdir(parents=True)
    shutil.copy(lake.path("feature_base"), tmp_path / "landing" / "feature_base")
    run("score-history --start 2023-06-25")
    run("stream score_and_flag --landing {landing}")
    expected = collect_sorted(
        score_rows(example_scorecard(), lake["feature_base"]).filter(
            "full_date >= '2023-06-25'"
        ),
        SCORE,
    )
    for table_name in "backfill_ds", "live_flags":
        assert (
            collect_sorted(
                warehouse.table(table_name).read().filter("score_date >= '2023-06-25'"),
                SCORE,
            )
            == expected
        )
