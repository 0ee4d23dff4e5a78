"""Tests that a history refresh shuffles loaded and stored rows once each by loan, regardless of data skew."""

import re

import pytest

from duecast.features.loan_history import ALL_HISTORY_FEATURES
from duecast.jobs import features
from duecast.operators.versions import get_latest_records
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import staged, staging
from duecast.sources.warehouse import DatePartitionedTable
from tests.comparison import assert_same_rows
from tests.helpers import at, day, get_physical_plan, collect_sorted, settings, table

FEATURE_FAMILY = ALL_HISTORY_FEATURES.only(["max_ever_dpd", "next_day_dpd"])


@pytest.fixture
def loan_days(spark):
    """Return loads with duplicates, a date gap, a correction, a late-arriving first day, null loan IDs and a day with many versions."""
    initial_loads = [
        (1, 1, 0, 1),
        (1, 2, 1, 2),
        (1, 2, 1, 2),
        (1, 4, 0, 4),
        (2, 2, 0, 2),
        (3, 1, 2, 1),
        (None, 1, 5, 1),
    ]
    initial_loads += [(4, 1, n, -n) for n in range(50)]
    incremental_loads = [
        (1, 2, 3, 6),
        (1, 2, 3, 6),
        (2, 1, 0, 6),
        (None, 2, 6, 6),
        (4, 1, 0, 6),
        (4, 2, 1, 6),
        (5, 6, 0, 6),
    ]
    rows = [
        {"loan_id": loan_id, "full_date": day(n), "dpd": dpd, "loaded_at": at(t)}
        for loan_id, n, dpd, t in initial_loads + incremental_loads
    ]
    return staged(table(spark, "loan_days", *rows))


def get_shuffle_keys(df) -> list[str]:
    return re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        re.sub(r"#\d+L?", "", get_physical_plan(df)),
    )


def test_loaded_and_stored_rows_are_each_shuffled_once(
    loan_days, warehouse, monkeypatch
):
    shuffle_keys = []
    original_replace = DatePartitionedTable.replace
    monkeypatch.setattr(
        DatePartitionedTable,
        "replace",
        lambda self, df: shuffle_keys.append(get_shuffle_keys(df))
        or original_replace(self, df),
    )
    monkeypatch.setattr(
        features,
        "staging",
        lambda df: shuffle_keys.append(get_shuffle_keys(df)) or staging(df),
    )
    features.refresh_history(loan_days, warehouse, FEATURE_FAMILY, at(5))
    features.refresh_history(loan_days, warehouse, FEATURE_FAMILY)
    assert shuffle_keys == [["loan_id"], ["loan_id", "loan_id"]]


def test_change_detection_uses_left_join_instead_of_union(loan_days):
    stored_df = loan_days.selectExpr(
        "loan_id", "full_date", "dpd AS max_ever_dpd", "dpd AS next_day_dpd"
    )
    plan = get_physical_plan(
        features._compute_changed_rows(loan_days, stored_df, FEATURE_FAMILY, at(5))
    )
    assert "LeftOuter" in plan and "Union" not in plan


@pytest.mark.parametrize(
    "rows_per_task", ["20", "1000"], ids=["heavy loan", "ordinary loans"]
)
def test_edge_case_loads_update_only_affected_rows(
    spark, loan_days, warehouse, rows_per_task
):
    with settings(spark, {"spark.duecast.rowsPerTask": rows_per_task}):
        features.refresh_history(loan_days, warehouse, FEATURE_FAMILY, at(5))
        refreshed_df = features.refresh_history(loan_days, warehouse, FEATURE_FAMILY)
    assert collect_sorted(
        refreshed_df,
        "loan_id",
        "full_date",
        "max_ever_dpd",
        "next_day_dpd",
        "row_change",
    ) == [
        (None, day(1), 5, None, "unchanged"),
        (1, day(1), 0, 3, "updated"),
        (1, day(2), 3, 3, "updated"),
        (1, day(3), 3, 0, "updated"),
        (1, day(4), 3, None, "updated"),
        (2, day(1), 0, 0, "inserted"),
        (2, day(2), 0, None, "unchanged"),
        (3, day(1), 2, None, "unchanged"),
        (4, day(1), 0, 1, "updated"),
        (4, day(2), 1, None, "inserted"),
        (5, day(6), 0, None, "inserted"),
    ]


def test_latest_records_match_in_prepartitioned_and_default_modes(spark):
    rows = [
        (1, 1, "a"),
        (1, 2, None),
        (1, None, "b"),
        (2, None, "c"),
        (None, 1, "d"),
        (None, 2, "e"),
        (None, 2, "e"),
    ]
    versions_df = create_small_df(spark, rows, "key int, version int, value string")
    for df in (versions_df, versions_df.limit(0)):
        assert_same_rows(
            get_latest_records(df, ["key"], "version", gathered=True),
            get_latest_records(df, ["key"], "version"),
        )
