"""Tests that feature jobs bound their task sizes, use few shuffles and stay correct on skewed keys."""

import re

from duecast.features import ledger
from duecast.features.loan_parts import TABLE_BUILDERS, LoanParts
from duecast.features.panel import daily_panel
from duecast.features.replay import replay_features
from duecast.features.snapshot import build_snapshot
from duecast.features.summaries import BorrowerSummaries
from duecast.features.timeline import select_borrower_days
from duecast.jobs.features import write_snapshot
from duecast.plans import (
    borrower_features,
    borrower_features_sql,
    loan_features,
    loan_features_sql,
)
from duecast.settings import ID_COLUMNS
from duecast.sources.catalog import Catalog
from duecast.sources.metadata import create_small_df
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    at,
    list_parquet_files,
    day,
    override_lake_tables,
    get_physical_plan,
    recorded_plans,
    settings,
    table,
)

# The largest merchant in the sample data has about twice this many entries.
SMALL_TASKS_CONF = {"spark.duecast.rowsPerTask": "150"}


def get_shuffle_keys(plan: str) -> set[str]:
    """Return the distinct hash-partitioning key lists used by the shuffles in a physical plan."""
    return {
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    }


def test_repayment_counts_use_small_tasks_with_skewed_and_null_loan_ids(
    spark, lake, tmp_path
):
    base_record = {
        "paid_at": at(-200),
        "channel": "NACH",
        "pay_status": "success",
        "loaded_at": at(1),
    }
    loan_ids = [lake["loan_days"].first().loan_id, None] * 200
    extra_df = table(
        spark,
        "repayments",
        *[
            base_record | {"repayment_id": n, "loan_id": loan_id}
            for n, loan_id in enumerate(loan_ids)
        ]
    )
    skewed_lake = override_lake_tables(
        lake,
        tmp_path / "busy",
        repayments=lake["repayments"].union(extra_df).union(extra_df),
    )
    with settings(spark, SMALL_TASKS_CONF):
        counts_df = loan_features.feat_repayments_by_channel(spark, skewed_lake.folder)
    assert get_shuffle_keys(
        get_physical_plan(loan_features.feat_repayments_by_channel(spark, lake.folder))
    ) == {"loan_id"}
    assert counts_df.rdd.getNumPartitions() > 20
    assert_same_rows(
        counts_df, run_sql(loan_features_sql.REPAYMENTS_BY_CHANNEL, skewed_lake.folder)
    )


def test_period_averages_are_shuffled_only_by_merchant_into_small_tasks(
    spark, small_dir
):
    assert get_shuffle_keys(
        get_physical_plan(borrower_features.feat_period_averages(spark, small_dir))
    ) == {"user_id"}
    with settings(spark, SMALL_TASKS_CONF):
        features_df = borrower_features.feat_period_averages(spark, small_dir)
    assert features_df.rdd.getNumPartitions() > 15
    assert_same_rows(
        features_df, run_sql(borrower_features_sql.PERIOD_AVERAGES, small_dir)
    )


def test_settlement_trends_are_shuffled_only_by_merchant_into_small_tasks(
    spark, small_dir
):
    assert get_shuffle_keys(
        get_physical_plan(borrower_features.feat_settlement_trends(spark, small_dir))
    ) == {"user_id"}
    with settings(spark, SMALL_TASKS_CONF):
        features_df = borrower_features.feat_settlement_trends(spark, small_dir)
    assert features_df.rdd.getNumPartitions() > 15
    assert_same_rows(
        features_df, run_sql(borrower_features_sql.SETTLEMENT_TRENDS, small_dir)
    )


def test_panel_partitions_and_feature_table_buckets_scale_with_loan_days(spark, lake):
    feature_tables = LoanParts(Catalog.scratch(spark))
    min_partitions = lake["loan_days"].count() / 150
    with settings(spark, SMALL_TASKS_CONF):
        assert (
            daily_panel(lake["loan_days"]).rdd.getNumPartitions() >= min_partitions > 8
        )
        feature_tables.store(lake, ["calls"])
    assert feature_tables.table("calls").stored_buckets() >= min_partitions
    assert_same_rows(
        feature_tables.table("calls").read(), TABLE_BUILDERS["calls"](lake)
    )


def test_snapshot_write_joins_and_partitions_by_date_in_one_shuffle(
    spark, lake, warehouse
):
    columns = [
        *ID_COLUMNS,
        "max_ever_dpd",
        "total_repayments_until_now",
        "disposition",
        "no_of_total_sms",
    ]
    columns += ["total_customers", "unsettled_trxns"]
    with settings(spark, SMALL_TASKS_CONF), recorded_plans() as plans:
        snapshot_table = write_snapshot(lake, warehouse, columns=columns)
    assert (
        len(re.findall(r"\bExchange ", plans[-1])) == 1 and "REBALANCE" not in plans[-1]
    )
    assert len(list_parquet_files(snapshot_table.path)) < 1.2 * len(
        snapshot_table.days()
    )
    assert_same_rows(snapshot_table.read(), build_snapshot(lake, columns))


def test_summary_refresh_avoids_rebalance_and_handles_skewed_merchant(
    spark, lake, warehouse
):
    summaries = BorrowerSummaries(warehouse)
    days_df = select_borrower_days(lake["feature_base"])
    with settings(spark, SMALL_TASKS_CONF), recorded_plans() as plans:
        summaries.refresh(lake, loaded_before=at(20))
        summaries.refresh(lake)
    assert not any("REBALANCE" in plan for plan in plans)
    for sql in (
        borrower_features_sql.SETTLEMENT_TRENDS,
        borrower_features_sql.LEDGER_ACTIVITY,
    ):
        expected = run_sql(sql, lake.folder)
        feature_names = [
            name for name in expected.column_names if name not in days_df.columns
        ]
        assert_same_rows(summaries.features(days_df, feature_names), expected)


def test_replay_avoids_range_partitioning_for_few_events_and_handles_many_corrections(
    spark, lake, tmp_path
):
    versions = [
        {"loan_id": 1, "full_date": day(n % 9), "dpd": n % 4, "loaded_at": at(1, n)}
        for n in range(400)
    ]
    versions += [
        {"loan_id": 2, "full_date": day(n), "dpd": n, "loaded_at": at(n + n % 3)}
        for n in range(9)
    ]
    repayments = [
        {
            "repayment_id": n,
            "loan_id": 1 + n % 2,
            "paid_at": at(n),
            "loaded_at": at(2 * n),
        }
        for n in range(9)
    ]
    rows_by_table = {
        "loan_days": versions,
        "repayments": [row | {"pay_status": "success"} for row in repayments],
    }
    skewed_lake = override_lake_tables(
        lake,
        tmp_path / "books",
        **{name: table(spark, name, *rows) for name, rows in rows_by_table.items()}
    )
    feature_names = ["last_day_dpd", "max_ever_dpd", "total_repayments_until_now"]
    with settings(spark, SMALL_TASKS_CONF), recorded_plans() as plans:
        replayed_df = replay_features(skewed_lake, feature_names)
    assert not any("rangepartitioning" in plan for plan in plans)
    assert_same_rows(replayed_df, replay_features(skewed_lake, feature_names))


def test_ledger_timelines_share_one_scan_for_first_dates_and_row_counts(
    spark, tmp_path
):
    skewed_rows = [
        (1, n % 3 or None, ledger.ENTRY_KINDS[n % 4], at(1 + n % 9)) for n in range(200)
    ]
    edge_cases = [
        (2, 5, "debit", at(1)),
        (2, 5, "credit", at(3)),
        (3, 6, "customer_added", at(1)),
        (3, 6, "credit", at(4)),
    ]
    edge_cases += [
        (3, 7, None, at(2)),
        (3, 8, "credit", None),
        (None, 9, "credit", at(1)),
    ]
    columns = "user_id", "customer_id", "entry_kind", "entry_at"
    records = [
        dict(zip(columns, row), entry_id=n)
        for n, row in enumerate(skewed_rows + edge_cases)
    ]
    # A record with a duplicate entry_id still contributes its customer_id.
    duplicate_record = records[200] | {"customer_id": 4}
    ledger_df = table(
        spark, "ledger_entries", *records, *records[::2], duplicate_record
    )
    borrower_days = [(user_id, day(n)) for user_id in (1, 2, 3, 4) for n in (1, 3, 9)]
    days_df = create_small_df(spark, borrower_days, "user_id bigint, as_of date")
    families = [
        ledger.ALL_LEDGER_FEATURES.only([name])
        for name in ("total_customers", "unsettled_trxns_overall_avg_daily")
    ]

    with settings(
        spark, SMALL_TASKS_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        timelines = ledger.build_ledger_timelines(
            days_df, ledger_df, families[0] + families[1], str(tmp_path / "ledger")
        )
        for timeline_df, family in zip(timelines, families, strict=True):
            scans = [
                line
                for line in get_physical_plan(timeline_df).splitlines()
                if "FileScan" in line
            ]
            # One scan for the non-skewed merchants and one for the skewed merchant.
            assert len([scan for scan in scans if "/ledger/earliest" not in scan]) == 2
            assert_same_rows(
                timeline_df, ledger.build_ledger_features(days_df, ledger_df, family)
            )
