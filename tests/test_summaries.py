"""Tests that borrower features computed from stored aggregates match a full rebuild from raw rows."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from duecast.features.ledger import ALL_LEDGER_FEATURES, build_ledger_features
from duecast.features.messages import ALL_MESSAGE_FEATURES, build_message_features
from duecast.features.summaries import ALL_BORROWER_FEATURES, BorrowerSummaries
from duecast.features.timeline import select_borrower_days
from duecast.plans.borrower_features import refresh_borrower_features
from duecast.sources import files
from duecast.sources.lake import Lake
from duecast.sources.metadata import create_small_df
from duecast.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.helpers import (
    Stopped,
    at,
    day,
    override_lake_tables,
    collect_sorted,
    stop,
    table,
)

SAMPLE_FEATURES = [
    "max_available_balance",
    "num_nach_bounce_last30_days",
    "total_txn_months",
    "total_customers",
    "days_since_first_txn",
    "avg_credit_trxns_cnt_l3month_daily",
    "unsettled_trxns",
    "credit_recovered_3_by_12",
]


def compute_features_from_raw(lake, days_df, feature_names=ALL_BORROWER_FEATURES):
    message_features_df = build_message_features(
        days_df, lake["bank_messages"], ALL_MESSAGE_FEATURES.only(feature_names)
    )
    ledger_features_df = build_ledger_features(
        days_df, lake["ledger_entries"], ALL_LEDGER_FEATURES.only(feature_names)
    )
    return (
        message_features_df.join(ledger_features_df, ["user_id", "as_of"])
        .select("user_id", "as_of", *feature_names)
        .toArrow()
    )


def test_all_features_match_full_rebuild_with_late_arriving_data(spark, awkward_dir):
    lake = Lake(spark, awkward_dir)
    expected = compute_features_from_raw(
        lake, select_borrower_days(lake["feature_base"])
    )
    assert_same_rows(refresh_borrower_features(spark, awkward_dir), expected)


def test_refresh_is_incremental_atomic_and_idempotent_across_rollups(
    lake, warehouse, tmp_path, monkeypatch
):
    summaries = BorrowerSummaries(warehouse)
    days_df = select_borrower_days(lake["feature_base"])
    with pytest.raises(FileNotFoundError, match="never been refreshed"):
        summaries.features(days_df)
    summaries.refresh(lake, loaded_before=datetime(2023, 5, 1))
    summaries.fold(day(-60))
    features_before = summaries.features(days_df, SAMPLE_FEATURES).toArrow()

    incremental_dfs = {
        name: lake[name].filter("loaded_at >= '2023-05-01'")
        for name in ("bank_messages", "ledger_entries")
    }
    incremental_lake = override_lake_tables(lake, tmp_path / "new", **incremental_dfs)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, "leave_note", stop)
        summaries.refresh(incremental_lake)
    assert_same_rows(summaries.features(days_df, SAMPLE_FEATURES), features_before)
    for _ in range(2):
        summaries.refresh(incremental_lake)
        summaries.fold(day(1))
    for requested_df in days_df.filter("as_of >= '2023-06-01'"), days_df:
        assert_same_rows(
            summaries.features(requested_df, SAMPLE_FEATURES),
            compute_features_from_raw(lake, requested_df, SAMPLE_FEATURES),
        )


def test_late_credit_corrects_merchant_features_and_rolled_up_months_are_otherwise_skipped(
    spark, lake, warehouse, tmp_path
):
    def make_entry(entry_id, user_id, entry_kind, entry_day, load_day, **extra_fields):
        base_fields = {
            "entry_id": entry_id,
            "user_id": user_id,
            "entry_kind": entry_kind,
            "customer_id": 1,
            "amount": Decimal(10),
        }
        return base_fields | {
            "entry_at": at(entry_day),
            "loaded_at": at(load_day),
            **extra_fields,
        }

    # The debit is loaded first. Its credit arrives late, dated before both the debit and the opening aggregates.
    entries = [
        make_entry(1, 1, "debit", -450, 1, credit_entry_id=3),
        make_entry(2, 2, "credit", -500, 1),
    ]
    entries += [make_entry(3, 1, "credit", -480, 3)] * 2
    ledger_lake = override_lake_tables(
        lake,
        tmp_path / "books",
        ledger_entries=table(spark, "ledger_entries", *entries),
    )
    summaries = BorrowerSummaries(warehouse)
    feature_names = ["total_customers", "active_days", "full_settled_trxns"]
    days_df = create_small_df(
        spark, [(1, day(5)), (2, day(5))], "user_id bigint, as_of date"
    )

    summaries.refresh(ledger_lake, loaded_before=at(2))
    summaries.fold(day(5))
    assert collect_sorted(summaries.features(days_df, feature_names)) == [
        (1, day(5), 1, 1, 0),
        (2, day(5), 1, 1, 0),
    ]
    summaries.refresh(ledger_lake)
    expected = [(1, day(5), 1, 2, 1), (2, day(5), 1, 1, 0)]
    assert collect_sorted(summaries.features(days_df, feature_names)) == expected

    summaries.fold(day(5))
    rolled_up_files = list(
        Path(warehouse.folder(summaries.name)).glob(
            "*/*/month=2022-0[1-4]-01/*.parquet"
        )
    )
    for file in rolled_up_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not parquet")
    assert (
        rolled_up_files
        and collect_sorted(summaries.features(days_df, feature_names)) == expected
    )


def test_compaction_preserves_features_and_supports_later_refreshes(
    spark, awkward_dir, warehouse, run, capsys
):
    lake = Lake(spark, awkward_dir)
    summaries = BorrowerSummaries(warehouse)
    assert summaries.compact() == []
    for cutoff in datetime(2023, 5, 1), datetime(2023, 6, 10):
        summaries.refresh(lake, loaded_before=cutoff)
    run("compact-borrowers --whole")
    superseded_files = [
        file
        for folder in capsys.readouterr().out.splitlines()
        for file in Path(folder).rglob("*.parquet")
    ]
    for file in superseded_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not parquet")
    summaries.refresh(lake)
    days_df = select_borrower_days(lake["feature_base"])
    assert superseded_files and summaries.loads() == [3, 4]
    assert_same_rows(
        summaries.features(days_df), compute_features_from_raw(lake, days_df)
    )


def test_compaction_skips_large_old_load_and_preserves_late_arriving_rows(
    spark, lake, warehouse, tmp_path, monkeypatch
):
    def make_credit(entry_id, user_id, entry_day, load_day):
        base_fields = {
            "entry_id": entry_id,
            "user_id": user_id,
            "entry_kind": "credit",
            "customer_id": entry_id,
        }
        return base_fields | {
            "amount": Decimal(10),
            "entry_at": at(entry_day),
            "loaded_at": at(load_day),
        }

    # The second load is rolled up into the opening aggregates. The third arrives afterwards but is dated before them.
    entries_df = table(
        spark,
        "ledger_entries",
        make_credit(1, 1, -500, 1),
        make_credit(2, 2, -490, 2),
        make_credit(3, 1, -480, 3),
    )
    ledger_lake = override_lake_tables(
        lake, tmp_path / "books", ledger_entries=entries_df
    )
    summaries = BorrowerSummaries(warehouse)
    for cutoff in at(2), at(3):
        summaries.refresh(ledger_lake, loaded_before=cutoff)
    summaries.fold(day(5))
    summaries.refresh(ledger_lake)

    monkeypatch.setattr(
        files, "size_under", lambda _, folder: 100 if folder.endswith("=1") else 10
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, "leave_note", stop)
        summaries.compact()
    assert summaries.loads() == [1, 2, 3]
    assert (
        summaries.compact()
        and summaries.loads() == [1, 4]
        and summaries.compact() == []
    )
    days_df = create_small_df(
        spark, [(1, day(5)), (2, day(5))], "user_id bigint, as_of date"
    )
    features_df = summaries.features(days_df, ["total_customers", "unsettled_trxns"])
    assert collect_sorted(features_df) == [(1, day(5), 2, 2), (2, day(5), 1, 1)]
