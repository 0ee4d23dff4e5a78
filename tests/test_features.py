"""Tests for features against hand-computed values, and for the snapshot built from those features."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import cache

import pandas as pd
import pytest
from pyspark.sql import functions as F

from duecast.cli import main
from duecast.features import ledger, loan_history, recoveries
from duecast.features.panel import daily_panel
from duecast.features.snapshot import SNAPSHOT_COLUMNS, build_snapshot
from duecast.features.timeline import Family
from duecast.functions.dates import in_window
from duecast.plans import borrower_features, borrower_features_sql, loan_features_sql
from duecast.settings import OUTCOME_COLUMNS
from duecast.sources.catalog import Catalog
from duecast.sources.lake import Lake
from duecast.sources.metadata import create_small_df
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    at,
    day,
    override_lake_tables,
    get_physical_plan,
    collect_sorted,
    table,
)


def loan_days(spark, *rows):
    """Build loan_days rows for one loan from (day, dpd, load day) tuples."""
    records = [
        {"full_date": day(n), "dpd": dpd, "loaded_at": at(load_day)}
        for n, dpd, load_day in rows
    ]
    return table(
        spark,
        "loan_days",
        *[record | {"loan_id": 1, "due_amount": Decimal(10)} for record in records],
    )


def make_ledger_df(spark, *rows):
    """Build one merchant's ledger from (kind, date, amount, credit entry ID) tuples, with entry IDs starting at 0."""
    return table(
        spark,
        "ledger_entries",
        *[
            {
                "entry_id": n,
                "user_id": 1,
                "entry_kind": kind,
                "entry_at": datetime.fromisoformat(iso_date),
            }
            | {"amount": Decimal(amount), "credit_entry_id": credit_id}
            for n, (kind, iso_date, amount, credit_id) in enumerate(rows)
        ],
    )


def days(spark, *dates):
    return create_small_df(
        spark,
        [(1, date.fromisoformat(iso_date)) for iso_date in dates],
        "user_id bigint, as_of date",
    )


def test_history_features_match_hand_computed_values(spark):
    rows = [
        (n, dpd, n) for n, dpd in enumerate([0, 1, 2, 3, 0, 1, 0, 1, 2, 0], start=1)
    ]
    history_df = loan_history.with_history_features(
        daily_panel(loan_days(spark, *rows)), loan_history.ALL_HISTORY_FEATURES
    )
    actual = history_df.orderBy("full_date").toArrow().to_pydict()
    expected = {
        "went_into_dpd1_until_now": [0, 1, 1, 1, 1, 2, 2, 3, 3, 3],
        "went_into_dpd1_last7_days": [0, 1, 1, 1, 1, 2, 2, 3, 2, 2],
        "went_into_dpd1_previously_last7_days": [0, 0, 1, 1, 1, 1, 2, 2, 3, 2],
        "days_ago_indpd1": [None, None, 1, 2, 3, 4, 1, 2, 1, 2],
        "consecutively_moved_to_dpd2from1_until_now": [0, 0, 1, 1, 1, 1, 1, 1, 2, 2],
        "max_ever_dpd": [0, 1, 2, 3, 3, 3, 3, 3, 3, 3],
        "auto_cure_flag": [None, 0, 0, 1, None, 1, None, 0, 1, None],
    }
    assert {name: actual[name] for name in expected} == expected


def test_panel_forward_fills_gaps_from_latest_correction(spark):
    panel_df = daily_panel(loan_days(spark, (1, 2, 9), (1, 5, 1), (1, 2, 9), (4, 0, 4)))
    assert collect_sorted(panel_df, "full_date", "dpd", "due_amount", "is_filled") == [
        (day(1), 2, 10, False),
        (day(2), 2, 0, True),
        (day(3), 2, 0, True),
        (day(4), 0, 10, False),
    ]


def test_all_history_features_share_two_shuffles(lake):
    plan = get_physical_plan(
        loan_history.with_history_features(
            daily_panel(lake["loan_days"]), loan_history.ALL_HISTORY_FEATURES
        )
    )
    assert plan.count("Exchange ") == 2


def test_combining_families_with_conflicting_measures_raises():
    with pytest.raises(ValueError, match="two ways"):
        Family({"n": "count(a)"}, {}) + Family({"n": "count(b)"}, {})


def test_one_month_lookback_is_clamped_to_month_end(spark):
    credits = [
        ("credit", iso_date, 10**n, None)
        for n, iso_date in enumerate(["2024-01-31", "2024-02-29", "2024-03-01"])
    ]
    as_of_df = days(
        spark,
        "2024-02-29",
        "2024-03-01",
        "2024-03-28",
        "2024-03-29",
        "2024-03-31",
        "2024-04-01",
    )
    features_df = ledger.build_ledger_features(
        as_of_df, make_ledger_df(spark, *credits), ledger.AVERAGE_FEATURES
    )
    last_month_values = [
        value
        for _, value in collect_sorted(
            features_df, "as_of", "credit_extended_last_month_value"
        )
    ]
    assert last_month_values == [11, 110, 110, 100, 100, 0]


def test_credit_settlement_state_tracks_payments_and_reversals(spark):
    ledger_df = make_ledger_df(
        spark,
        ("credit", "2023-01-10", 100, None),
        ("debit", "2023-01-09", 100, 0),
        ("debit", "2023-02-09", 40, 0),
        ("debit", "2023-02-10", 70, 0),
        ("debit", "2023-04-01", -20, 0),
        ("debit", "2023-01-10", 500, 1),
    )
    as_of_df = days(
        spark, "2023-01-09", "2023-01-10", "2023-02-09", "2023-02-10", "2023-04-01"
    )
    assert [
        row[2:]
        for row in collect_sorted(
            ledger.build_ledger_features(
                as_of_df, ledger_df, recoveries.AGEING_FEATURES
            )
        )
    ] == [
        (0, 0, 0, 0, 0, 0, 0, None),
        (0, 0, 1, 100, 0, 0, 0, 0),
        (0, 1, 0, 100, 40, 40, 0, 0.4),
        (1, 0, 0, 100, 110, 40, 70, 1.1),
        (0, 1, 0, 100, 90, 40, 70, 0.9),
    ]


def test_snapshot_columns_match_stored_feature_base(lake):
    assert list(SNAPSHOT_COLUMNS) == lake["feature_base"].columns


@pytest.fixture(scope="module")
def built(spark, awkward_dir):
    return borrower_features.build_feature_base_job(spark, awkward_dir)


def test_snapshot_matches_reference_sql_for_each_family(
    spark, built, awkward_dir, tmp_path
):
    snapshot = built.toArrow()
    assert tuple(snapshot.column_names) == SNAPSHOT_COLUMNS
    lake = override_lake_tables(
        Lake(spark, awkward_dir), tmp_path / "lake", feature_base=snapshot
    )
    # The attributes query covers only loaded days, while the snapshot also includes forward-filled days.
    filled_days = run_sql(
        f"SELECT *, 0 AS loaded_at FROM ({loan_features_sql.DAILY_PANEL})", awkward_dir
    )
    filled_lake = override_lake_tables(
        lake, tmp_path / "gapless", loan_days=filled_days
    )
    loan_query_names = """DAILY_PANEL DPD_OUTCOMES EPISODE_HISTORY ON_TIME_COUNTS COLLECTION_EFFICIENCY DPD_ENTRIES RECENCY
        CONSECUTIVE_MOVES REPAYMENTS_BY_CHANNEL LOAN_ATTRIBUTES CONTACT_OUTCOMES"""
    borrower_query_names = """TRANSACTION_SUMMARY CHANNEL_TOTALS ADVERSE_EVENTS COMPOSITE_FLAGS RECOVERY_AGEING
        PERIOD_AVERAGES TREND_RATIOS SETTLEMENT_TRENDS LEDGER_ACTIVITY"""
    overdue_sql = f"""(SELECT loan_id, full_date, user_id, full_date AS as_of
                   FROM ({loan_features_sql.DAILY_PANEL}) LEFT JOIN loans USING (loan_id) WHERE dpd > 0)"""
    for module, query_names, join_keys in (
        (loan_features_sql, loan_query_names, "loan_id, full_date"),
        (borrower_features_sql, borrower_query_names, "user_id, as_of"),
    ):
        for name in query_names.split():
            join_sql = f"{overdue_sql} LEFT JOIN ({getattr(module, name)}) family USING ({join_keys})"
            lake_dir = filled_lake.folder if name == "LOAN_ATTRIBUTES" else lake.folder
            expected = run_sql(
                f"SELECT loan_id, full_date, family.* EXCLUDE ({join_keys}) FROM {join_sql}",
                lake_dir,
            )
            actual = snapshot.select(
                [
                    column
                    for column in expected.column_names
                    if column in SNAPSHOT_COLUMNS
                ]
            )
            assert_same_rows(
                actual, expected.select(actual.column_names).cast(actual.schema)
            )


def reference_ledger_features(entries: list[dict], as_of: date) -> dict:
    """Compute the snapshot's settlement and adoption columns in plain Python from one merchant's ledger entries."""
    entries = [entry for entry in entries if entry["dated"] <= as_of]
    credits = {
        entry["entry_id"]: entry for entry in entries if entry["entry_kind"] == "credit"
    }
    linked_debits = [
        entry
        for entry in entries
        if entry["entry_kind"] == "debit" and entry["credit_entry_id"] in credits
    ]
    debits_with_age = [
        (debit, (debit["dated"] - credits[debit["credit_entry_id"]]["dated"]).days)
        for debit in linked_debits
    ]
    paid_by_credit = defaultdict(Decimal)
    for debit, age in debits_with_age:
        paid_by_credit[debit["credit_entry_id"]] += debit["amount"] * (age >= 0)

    @cache
    def months_ago(months):
        return (pd.Timestamp(as_of) - pd.DateOffset(months=months)).date()

    def safe_divide(a, b):
        return float(a) / float(b) if b and a is not None else None

    def count_in_state(state, months=600):
        recent = [
            (paid_by_credit[key], credit["amount"])
            for key, credit in credits.items()
            if credit["dated"] > months_ago(months)
        ]
        return [
            "full" if paid >= owed else "partial" if paid > 0 else "none"
            for paid, owed in recent
        ].count(state)

    def daily_average(state, months):
        return count_in_state(state, months) / (as_of - months_ago(months)).days

    def sum_recovered(months=600, ages=range(10**6)):
        return sum(
            debit["amount"]
            for debit, age in debits_with_age
            if age in ages and debit["dated"] > months_ago(months)
        )

    def recovery_ratio(months):
        return safe_divide(
            sum_recovered(months),
            sum(
                c["amount"] for c in credits.values() if c["dated"] > months_ago(months)
            ),
        )

    first_date = min(
        (
            entry["dated"]
            for entry in entries
            if entry["entry_kind"] in ("credit", "debit")
        ),
        default=None,
    )
    n_days = first_date and (as_of - first_date).days + 1
    n_months = (
        first_date
        and (as_of.year - first_date.year) * 12 + as_of.month - first_date.month + 1
    )
    activity_dates = [
        entry["dated"]
        for entry in entries
        if entry["entry_kind"] in ("credit", "debit", "customer_added")
    ]
    return {
        "unsettled_trxns_3_by_6": safe_divide(
            daily_average("none", 3), daily_average("none", 6)
        ),
        "unsettled_trxns_3_by_12": safe_divide(
            daily_average("none", 3), daily_average("none", 12)
        ),
        "full_settled_trxns_3mnth_avg_daily": daily_average("full", 3),
        "partial_settled_trxns_3mnth_avg_daily": daily_average("partial", 3),
        "full_settled_trxns_overall_avg_daily": safe_divide(
            count_in_state("full"), n_days
        ),
        "partial_settled_trxns_overall_avg_daily": safe_divide(
            count_in_state("partial"), n_days
        ),
        "unsettled_trxns_overall_avg_daily": safe_divide(
            count_in_state("none"), n_days
        ),
        "unsettled_trxns_overall_avg_monthly": safe_divide(
            count_in_state("none"), n_months
        ),
        "credit_recovered_overall_avg_daily": safe_divide(sum_recovered(), n_days),
        "amt_recovered_31to60_overall_avg_daily": safe_divide(
            sum_recovered(ages=range(31, 61)), n_days
        ),
        "amt_recovered_31to60_overall_avg_monthly": safe_divide(
            sum_recovered(ages=range(31, 61)), n_months
        ),
        "credit_recovery_ratio_3_mnth_avg_daily": recovery_ratio(3),
        "credit_recovery_ratio_3_by_6": safe_divide(
            recovery_ratio(3), recovery_ratio(6)
        ),
        "credit_recovery_ratio_overall_mnth_avg_monthly": recovery_ratio(600),
        "activation_age": (
            (as_of - min(activity_dates)).days if activity_dates else None
        ),
        "no_app_customers": sum(
            entry["entry_kind"] == "customer_added" for entry in entries
        ),
    }


def test_snapshot_only_columns_match_reference_implementation(built, awkward_dir):
    entries_by_user = defaultdict(list)
    dedup_sql = "SELECT DISTINCT * REPLACE (coalesce(amount, 0) AS amount), entry_at::DATE AS dated FROM ledger_entries"
    for entry in run_sql(dedup_sql, awkward_dir).to_pylist():
        entries_by_user[entry["user_id"]].append(entry)
    rows = {
        (row["user_id"], row["full_date"]): row
        for row in built.where("user_id IS NOT NULL").toArrow().to_pylist()
    }
    for (user_id, as_of), row in rows.items():
        expected = reference_ledger_features(entries_by_user[user_id], as_of)
        assert {name: row[name] for name in expected} == pytest.approx(expected), (
            user_id,
            as_of,
        )
        assert row["num_nach_bounces"] == row["num_nach_bounce_until_now"]
        assert row["loan_default_flag"] == row["loan_default_flag_until_now"]


def test_future_events_do_not_leak_into_features(spark, built, awkward_dir, tmp_path):
    lake = Lake(spark, awkward_dir)
    start = date(2023, 5, 14)
    end = date(2023, 5, 17)
    timestamp_cols = {
        "repayments": "paid_at",
        "collection_calls": "called_at",
        "bank_messages": "sent_at",
    }
    overrides = {
        name: lake[name].where(in_window(timestamp_col, None, end))
        for name, timestamp_col in timestamp_cols.items()
    }
    overrides["ledger_entries"] = lake["ledger_entries"].where(
        in_window("entry_at", None, end)
    )
    overrides["loan_days"] = lake["loan_days"].withColumn(
        "dpd", F.expr(f"IF(full_date < '{end}', dpd, 99)")
    )
    non_outcome_cols = [
        name for name in SNAPSHOT_COLUMNS if name not in OUTCOME_COLUMNS
    ]
    rebuilt_df = build_snapshot(
        override_lake_tables(lake, tmp_path / "lake", **overrides),
        non_outcome_cols,
        start,
        end,
    )
    assert_same_rows(
        rebuilt_df,
        built.where(in_window("full_date", start, end)).selectExpr(*non_outcome_cols),
    )


def test_snapshot_from_precomputed_tables_matches_without_reading_raw_tables(
    built, awkward_dir, warehouse
):
    database = Catalog.scratch(built.sparkSession).database
    for command, lake_dir in (
        (f"store-loan-parts --database {database}", awkward_dir),
        ("refresh-borrowers --start 2023-06-01", awkward_dir),
        (
            f"build-snapshot --start 2023-06-01 --from-summaries --from-loan-parts {database}",
            f"{awkward_dir}/nothing",
        ),
    ):
        main([*command.split(), "--lake", lake_dir, "--warehouse", warehouse.root])
    stored_df = warehouse.dated_table("feature_base", "full_date").read()
    assert_same_rows(stored_df, built.where("full_date >= '2023-06-01'"))


def test_reconciliation_of_all_columns_matches_reference_sql(
    spark, built, awkward_dir, tmp_path
):
    lake_dir = override_lake_tables(Lake(spark, awkward_dir), tmp_path / "lake").folder
    built.write.parquet(f"{lake_dir}/built.parquet")
    expected = run_sql(borrower_features_sql.SNAPSHOT_RECONCILIATION, lake_dir)
    assert_same_rows(
        borrower_features.reconcile_snapshot_job(spark, awkward_dir), expected
    )
    assert expected.num_rows == 276
