"""Tests for batch job outputs and for job behaviour on failure, interruption and rerun."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from duecast.features.loan_history import ALL_HISTORY_FEATURES
from duecast.features.panel import daily_panel
from duecast.jobs import features, master, monitoring, preparation, scoring
from duecast.jobs.backfill import backfill
from duecast.models.trees import TreeModel
from duecast.operators.versions import get_current_scores
from duecast.plans import monitoring_sql, scoring_sql
from duecast.plans.experiments import experiment_worklist_job
from duecast.plans.monitoring import OUTCOME_CUTOFF_DATE, monitoring_job
from duecast.settings import FLAG_COLUMN, ID_COLUMNS, LABEL_COLUMN, LOAN_DAY_KEYS, SCORE
from duecast.sources import files
from duecast.sources.manifests import Manifest, save_manifest
from duecast.sources.publishing import upper_case_columns
from duecast.sources.run_log import RunLog
from duecast.sources.scratch import scratch_root
from duecast.sources.warehouse import DatePartitionedTable, Table, Warehouse
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    Stopped,
    at,
    list_parquet_files,
    day,
    override_lake_tables,
    collect_sorted,
    settings,
    stop,
    table,
)


@pytest.fixture
def model(lake):
    return TreeModel.from_lake(lake, "ANL")


def test_results_table_has_raw_inputs_then_ids_score_flag_and_label(
    lake, warehouse, model, tmp_path, caplog
):
    model.save(lake.spark, str(tmp_path / "model"))
    with caplog.at_level(logging.INFO, "duecast"):
        run = scoring.score_window(
            lake,
            warehouse,
            str(tmp_path / "model"),
            "2023-06-02",
            "2023-06-03",
            "Daily",
        )
    results_df = warehouse.table("results_daily_duecast_v1").read()
    expected_columns = [
        *model.manifest.inputs,
        "loan_id",
        "user_id",
        "full_date",
        SCORE,
        FLAG_COLUMN,
        LABEL_COLUMN,
    ]
    assert results_df.columns == [name.upper() for name in expected_columns]
    window_df = lake["feature_base"].filter("date(full_date) = '2023-06-02'")
    assert collect_sorted(results_df, "days_since_last_payment") == collect_sorted(
        window_df, "days_since_last_payment"
    )
    assert run.quality.n_flagged == results_df.filter(F.col(FLAG_COLUMN) == 1).count()
    assert (
        f"precision {run.quality.precision_pct:.4f}%" in caplog.text
        and "Gini" in caplog.text
    )


def test_labels_are_optional_and_do_not_affect_scores_or_flags(lake, warehouse, model):
    labelled_run = scoring.score_and_publish(
        lake["feature_base"], model, warehouse, "labelled"
    )
    unlabelled_run = scoring.score_and_publish(
        lake["feature_base"].drop(LABEL_COLUMN), model, warehouse, "unlabelled"
    )
    assert_same_rows(unlabelled_run.rows(), labelled_run.rows().drop(LABEL_COLUMN))
    assert unlabelled_run.quality.gini is None


def test_missing_input_preserves_results_and_empty_window_clears_them(
    lake, warehouse, model
):
    snapshot_df = lake["feature_base"]
    results_table = scoring.score_and_publish(
        snapshot_df, model, warehouse, "daily"
    ).table
    with pytest.raises(ValueError, match="tenure_days"):
        scoring.score_and_publish(
            snapshot_df.drop("tenure_days"), model, warehouse, "daily"
        )
    assert results_table.read().count() == snapshot_df.count()
    assert (
        scoring.score_and_publish(
            snapshot_df.filter("false"), model, warehouse, "daily"
        ).quality.n_rows
        == 0
    )
    assert results_table.read().count() == 0


@pytest.mark.parametrize(
    ("upper_snapshot", "upper_model"), [(True, True), (True, False), (False, True)]
)
def test_column_name_case_does_not_affect_results_or_quality_report(
    lake, warehouse, model, upper_snapshot, upper_model
):
    snapshot_df = lake["feature_base"]
    baseline_run = scoring.score_and_publish(snapshot_df, model, warehouse, "plain")
    if upper_model:
        inputs = model.manifest.inputs
        types = model.manifest.type_lines
        manifest = Manifest(
            tuple(map(str.upper, inputs)),
            tuple((name.upper(), role) for name, role in types),
        )
        model = TreeModel(
            manifest,
            [node._replace(feature=node.feature.upper()) for node in model.nodes],
        )
    upper_run = scoring.score_and_publish(
        upper_case_columns(snapshot_df) if upper_snapshot else snapshot_df,
        model,
        warehouse,
        "x",
    )
    assert_same_rows(upper_run.table.read(), baseline_run.table.read())
    assert upper_run.quality == pytest.approx(baseline_run.quality)


@pytest.mark.parametrize("key", ["loan_id", "user_id", "full_date"])
def test_missing_key_column_fails_before_scoring_or_writing(
    lake, warehouse, model, monkeypatch, key
):
    monkeypatch.setattr(TreeModel, "score", stop)
    with pytest.raises(ValueError, match=key):
        scoring.score_and_publish(
            lake["feature_base"].drop(key), model, warehouse, "daily"
        )
    assert list_parquet_files(warehouse.root) == set()


def test_failing_model_does_not_block_other_models(lake, warehouse):
    with pytest.raises(ValueError, match="no trees"):
        scoring.score_models(lake, warehouse, ["UNKNOWN", "ANL"])
    assert warehouse.table("results_anl_duecast_v1").read().count() > 0


def test_incremental_run_is_logged_only_after_upsert_and_can_be_retried(
    lake, warehouse, monkeypatch
):
    run_log = RunLog(lake, warehouse)
    initial_start_date = run_log.start_date("DS")
    for target_class, method_name in (
        (DatePartitionedTable, "upsert"),
        (RunLog, "log_success"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(target_class, method_name, stop)
            master.score_into_master(lake, warehouse, "DS")
        assert run_log.start_date("DS") == initial_start_date
    master_table = master.score_into_master(lake, warehouse, "DS", started_at=at(31, 6))
    expected = run_sql(scoring_sql.MASTER_AFTER_RUN, lake.folder)
    assert_same_rows(master_table.read().select(*expected.column_names), expected)
    assert set(
        collect_sorted(master_table.read(), "is_new", "run_no", "model_name")
    ) == {(False, None, None), (True, 3, "DS")}
    assert run_log.start_date("DS") == day(31)


def test_invalid_start_date_fails_before_writing(lake, warehouse):
    with pytest.raises(ValueError, match="not a real date"):
        master.score_into_master(lake, warehouse, "DS", start="2023-02-30")
    assert list_parquet_files(warehouse.root) == set()


def test_combined_run_is_idempotent(lake, warehouse):
    first_run_rows = collect_sorted(
        master.score_combined(lake, warehouse, start="2023-06-01").read()
    )
    assert min(full_date for _, full_date, *_ in first_run_rows) >= day(1)
    assert (
        collect_sorted(
            master.score_combined(lake, warehouse, start="2023-06-01").read()
        )
        == first_run_rows
    )
    assert (
        collect_sorted(master.score_combined(lake, warehouse).read()) == first_run_rows
    )


def test_upsert_overwrites_master_row_even_with_nulls(spark, warehouse):
    def make_results_df(*rows):
        columns = ("loan_id", "score", "scored_at")
        return table(
            spark,
            "score_history",
            *[dict(zip(columns, row)) | {"full_date": day(1)} for row in rows],
        )

    master.initialize_history(
        warehouse, make_results_df((1, 0.1, at(1)), (2, 0.2, at(1)))
    )
    batch_df = make_results_df(
        (1, 0.9, at(2)), (1, float("nan"), at(3)), (3, 0.3, at(2)), (3, 0.3, at(2))
    )
    merged_df = master.upsert_history(warehouse, batch_df).read()
    expected = [(1, None, "updated"), (2, 0.2, "kept"), (3, 0.3, "inserted")]
    assert collect_sorted(merged_df, "loan_id", "score", "merge_action") == expected
    assert collect_sorted(
        master.upsert_history(warehouse, batch_df).read(), "loan_id", "score"
    ) == [(1, None), (2, 0.2), (3, 0.3)]


def test_interrupted_backfill_resumes_without_reprocessing_or_duplicating_days(
    lake, warehouse, monkeypatch
):
    snapshot_df = lake["feature_base"]
    cure_model = TreeModel.from_lake(lake, "DS")
    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            Table,
            "append",
            lambda log_table, days: (stop if log_table.exists() else original_append)(
                log_table, days
            ),
        )
        backfill(snapshot_df, cure_model, warehouse, "DS", days_per_step=30)
    completed_partitions = {
        f"score_date={score_date}"
        for (score_date,) in collect_sorted(warehouse.table("backfill_ds_days").read())
    }
    files_before = list_parquet_files(f"{warehouse.root}/table=backfill_ds")

    results_table = backfill(snapshot_df, cure_model, warehouse, "DS")
    assert {
        file.split("/")[0]
        for file in files_before & list_parquet_files(results_table.path)
    } == completed_partitions and len(completed_partitions) == 30
    assert_same_rows(
        results_table.read(), run_sql(scoring_sql.DAILY_FLAGS, lake.folder)
    )

    files_before = list_parquet_files(results_table.path)
    backfill(snapshot_df, cure_model, warehouse, "DS", day(2), day(3), redo=True)
    assert {
        file.split("/")[0]
        for file in files_before - list_parquet_files(results_table.path)
    } == {"score_date=2023-06-02"}


def test_incremental_monitoring_run_overwrites_only_weeks_in_range(lake, warehouse):
    scores_df = get_current_scores(lake["score_history"])
    repayments_df = lake["repayments"]
    initial_report = collect_sorted(
        monitoring.update_monitoring_report(
            scores_df, repayments_df, warehouse, OUTCOME_CUTOFF_DATE
        ).read()
    )
    inverted_df = scores_df.withColumn(
        "score", F.expr("IF(full_date > '2023-05-15', 1 - score, score)")
    )
    full_report = collect_sorted(
        monitoring.update_monitoring_report(
            inverted_df,
            repayments_df,
            Warehouse.scratch(lake.spark),
            OUTCOME_CUTOFF_DATE,
        ).read()
    )
    incremental_report = collect_sorted(
        monitoring.update_monitoring_report(
            inverted_df, repayments_df, warehouse, OUTCOME_CUTOFF_DATE, "2023-06-02"
        ).read()
    )

    week_start = date(2023, 5, 29)
    unchanged_rows = [row for row in initial_report if row[0] < week_start]
    replaced_rows = [row for row in full_report if row[0] >= week_start]
    assert incremental_report == unchanged_rows + [
        pytest.approx(row) for row in replaced_rows
    ]
    assert monitoring.get_outcomes_table(warehouse).read().count() == sum(
        n_rows for _, n_rows, *_ in initial_report
    )


def test_monitoring_drops_weeks_without_scores_and_outlier_repayment_leaves_labels_pending(
    lake, warehouse
):
    scores_df = get_current_scores(lake["score_history"])
    repayments_df = lake["repayments"]
    initial_report = collect_sorted(
        monitoring.update_monitoring_report(
            scores_df, repayments_df, warehouse, OUTCOME_CUTOFF_DATE
        ).read()
    )
    outlier_df = table(
        lake.spark,
        "repayments",
        {"repayment_id": -1, "paid_at": at(400), "pay_status": "failed"},
    )
    rerun_table = monitoring.update_monitoring_report(
        scores_df,
        repayments_df.union(outlier_df),
        warehouse,
        OUTCOME_CUTOFF_DATE,
        day(19),
    )
    assert collect_sorted(rerun_table.read()) == [
        pytest.approx(row) for row in initial_report
    ]
    assert (
        monitoring.get_outcomes_table(warehouse).read().filter("repaid IS NULL").count()
        > 0
    )

    reduced_table = monitoring.update_monitoring_report(
        scores_df.filter(F.col("full_date") < day(26)),
        repayments_df,
        warehouse,
        OUTCOME_CUTOFF_DATE,
        day(19),
    )
    assert initial_report[-1][0] == day(26) and collect_sorted(
        reduced_table.read()
    ) == [pytest.approx(row) for row in initial_report[:-1]]


def test_monitoring_runs_with_aqe_disabled(spark, small_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(
            monitoring_job(spark, small_dir),
            run_sql(monitoring_sql.WEEKLY_REPORT, small_dir),
        )


@pytest.mark.parametrize(
    ("first_key", "retry_key"), [("monday", "monday"), ("monday", None), (None, None)]
)
def test_retry_after_scoring_failure_reuses_stored_features(
    lake, warehouse, monkeypatch, first_key, retry_key
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(features, "score_and_publish", stop)
        features.refresh_and_score(lake, warehouse, "ANL", day(20), run_key=first_key)
    monkeypatch.setattr(features, "build_snapshot", stop)
    for start, key in ((day(20), "tuesday"), (day(19), retry_key)):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(Warehouse, "leave_note", lambda *_: None)
            features.refresh_and_score(lake, warehouse, "ANL", start, run_key=key)
    assert (
        features.refresh_and_score(lake, warehouse, "ANL", day(20), run_key=retry_key)
        .rows()
        .count()
        > 0
    )
    with pytest.raises(Stopped):
        features.refresh_and_score(lake, warehouse, "ANL", day(20), run_key=retry_key)


def test_run_after_failure_rebuilds_features_when_new_data_is_loaded(
    lake, warehouse, tmp_path, monkeypatch
):
    stale_lake = override_lake_tables(
        lake,
        tmp_path / "behind",
        loan_days=lake["loan_days"].filter("loaded_at < '2023-06-21'"),
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(features, "score_and_publish", stop)
        features.refresh_and_score(stale_lake, warehouse, "ANL", day(15))
    published_df = features.refresh_and_score(lake, warehouse, "ANL", day(25)).rows()
    overdue_df = daily_panel(lake["loan_days"]).filter(
        "dpd > 0 AND full_date >= '2023-06-25'"
    )
    assert (
        collect_sorted(published_df, *LOAN_DAY_KEYS)
        == collect_sorted(overdue_df, *LOAN_DAY_KEYS)
        != []
    )


def test_write_snapshot_cleans_up_staging_directories(lake, warehouse):
    def list_staging_dirs():
        return {
            name
            for name in files.list_dir(lake.spark, scratch_root(lake.spark))
            if name.startswith("duecast-")
        }

    dirs_before = list_staging_dirs()
    columns = [*ID_COLUMNS, "was_called", "d_30_txns", "unsettled_trxns"]
    assert (
        features.write_snapshot(lake, warehouse, day(25), columns=columns)
        .read()
        .count()
        > 0
    )
    assert list_staging_dirs() == dirs_before


def test_incremental_run_rewrites_only_partitions_in_range(lake, warehouse):
    features.refresh_and_score(lake, warehouse, "ANL", day(15))
    features_table = warehouse.dated_table("features_anl", "full_date")
    rows_before = features_table.read().toArrow()
    files_before = list_parquet_files(features_table.path)
    features.refresh_and_score(lake, warehouse, "ANL", day(25))
    assert files_before & list_parquet_files(features_table.path) == {
        file for file in files_before if file < "full_date=2023-06-25"
    }
    assert min(features_table.days()) == day(15)
    assert_same_rows(features_table.read(), rows_before)


def test_refresh_rewrites_only_changed_partitions_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    loads = [
        (1, 1, 0, 1),
        (1, 2, 1, 2),
        (1, 3, 0, 3),
        (2, 1, 0, 1),
        (1, 2, 4, 6),
        (1, 4, 0, 6),
        (2, 2, 1, 8),
    ]
    records = [
        {"loan_id": loan_id, "full_date": day(n), "dpd": dpd, "loaded_at": at(t)}
        for loan_id, n, dpd, t in loads
    ]
    loan_days_df = table(spark, "loan_days", *records)
    feature_family = ALL_HISTORY_FEATURES.only(["max_ever_dpd"])

    def refresh(loaded_before=None):
        return [
            row[2:]
            for row in collect_sorted(
                features.refresh_history(
                    loan_days_df, warehouse, feature_family, loaded_before
                )
            )
        ]

    refresh(at(5))
    first_partition_files = list_parquet_files(
        f"{warehouse.root}/table=loan_history/full_date=2023-06-01"
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, "leave_note", stop)
        refresh(at(7))
    corrected_rows = [
        (0, "unchanged"),
        (4, "updated"),
        (4, "updated"),
        (4, "inserted"),
        (0, "unchanged"),
    ]
    assert refresh(at(7)) == refresh(at(7)) == corrected_rows
    assert (
        refresh()
        == refresh()
        == [(dpd, "unchanged") for dpd, _ in corrected_rows] + [(1, "inserted")]
    )
    assert (
        list_parquet_files(f"{warehouse.root}/table=loan_history/full_date=2023-06-01")
        == first_partition_files
    )


def test_quarantine_splits_snapshot_without_modifying_rows(lake, warehouse):
    snapshot_df = lake["feature_base"]
    result = preparation.quarantine_invalid_rows(snapshot_df, lake["loans"], warehouse)
    accepted_df = result.accepted.read()
    rejected_df = result.rejected.read()
    assert_same_rows(accepted_df.unionByName(rejected_df.drop("reason")), snapshot_df)
    assert (
        accepted_df.selectExpr("loan_id", "date(full_date)").distinct().count()
        == accepted_df.count()
    )
    assert sum(result.reasons.values()) == rejected_df.count() > 0
    with pytest.raises(ValueError, match="app_age"):
        preparation.quarantine_invalid_rows(
            snapshot_df.drop("app_age"), lake["loans"], warehouse
        )


def test_manifest_check_reports_missing_untyped_and_all_null_inputs(spark, tmp_path):
    manifest = Manifest(
        ("fine", "gone", "blank", "plain"),
        Manifest.numerical(["fine", "blank"]).type_lines,
    )
    save_manifest(spark, manifest, str(tmp_path))
    snapshot_df = spark.sql("SELECT 1 AS fine, int(NULL) AS blank, 2 AS plain")
    _, problems = preparation.check_manifests(snapshot_df, str(tmp_path))
    assert problems == {
        "absent": ["gone"],
        "untyped": ["gone", "plain"],
        "never_filled": ["blank"],
    }


def test_train_oot_split_preserves_all_dated_rows(lake, warehouse):
    train_df, oot_df = (
        split_table.read()
        for split_table in preparation.write_train_oot_split(
            lake["feature_base"], warehouse
        )
    )
    assert_same_rows(train_df, lake["feature_base"].filter("full_date <= '2023-05-15'"))
    assert_same_rows(oot_df, lake["feature_base"].filter("full_date > '2023-05-15'"))
