"""Tests for data skew handling: partitioned ordering, size-aware and salted joins, and the jobs that use them."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duecast.features.snapshot import build_snapshot
from duecast.operators.encoding import fit_levels, with_codes
from duecast.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_as_of,
    null_safe_join,
    salted_join,
    join_group_summary,
    broadcast_if_small,
    filter_by_keys,
)
from duecast.operators.ordering import with_running_totals, with_rank
from duecast.operators.validation import split_valid_invalid
from duecast.operators.versions import get_latest_records
from duecast.settings import CATEGORY_COLUMNS, ID_COLUMNS
from duecast.sources.metadata import collect_at_most, create_small_df
from duecast.sources.scratch import checkpoint_df, staged
from tests.comparison import assert_same_rows
from tests.helpers import (
    at,
    day,
    override_lake_tables,
    get_physical_plan,
    recorded_plans,
    collect_sorted,
    settings,
    table,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

# Disable Spark's automatic broadcast joins and AQE skew join handling.
NO_JOIN_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def largest_task_share(df) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    return (
        df.select(F.spark_partition_id().alias("task"))
        .toPandas()["task"]
        .value_counts(normalize=True)
        .max()
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, a sixth on a null key and the rest in small groups."""
    group_expr = "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 3 > 0 THEN id % 101 END AS g"
    return spark.range(24_000, numPartitions=8).selectExpr(
        "id", group_expr, "id % 7 AS x"
    )


def test_running_totals_match_window_function(skewed):
    order_by = [F.desc("x"), "id"]
    window = Window.partitionBy("g")
    running_total = F.sum("x").over(window.orderBy(*order_by))
    group_total = F.sum("x").over(window)
    expected_df = skewed.withColumns(
        {"running_x": running_total, "total_x": group_total}
    )
    assert_same_rows(with_running_totals(skewed, ["g"], order_by, ["x"]), expected_df)


def test_global_rank_is_distributed_across_tasks(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        ranked_pdf = (
            with_rank(skewed, (), ["id"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert (ranked_pdf["rank"] == ranked_pdf["id"] + 1).all() and (
        ranked_pdf["group_size"] == len(ranked_pdf)
    ).all()
    assert ranked_pdf["task"].value_counts().max() < len(ranked_pdf) / 5


def test_get_latest_records_keeps_entire_row_and_uses_partial_aggregation(spark):
    df = create_small_df(
        spark,
        [(1, 5.0, 1), (1, None, 2), (1, None, 2), (2, 7.0, 1)],
        "k int, v double, version int",
    )
    latest_df = get_latest_records(df, ["k"], "version")
    assert collect_sorted(latest_df) == [(1, None, 2), (2, 7, 1)]
    assert "partial_max_by" in get_physical_plan(latest_df)


def test_join_group_summary_broadcasts_small_summary(skewed):
    joined_df = join_group_summary(skewed, skewed.groupBy("g").count(), ["g"])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert collect_sorted(joined_df.where("id IN (0, 3)"), "g", "count") == [
        (None, 4000),
        (50, 12_080),
    ]


def test_join_above_broadcast_limit_uses_aqe_skew_join(spark, skewed):
    large_table_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, large_table_conf):
        joined_df = null_safe_join(
            skewed, broadcast_if_small(skewed.groupBy("g").count()), ["g"]
        )
        assert len(joined_df.collect()) == 24_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


@pytest.mark.parametrize("keys", [["g"], ["g", "h"]])
def test_large_summary_join_avoids_skew_on_hot_and_null_keys(spark, keys):
    group_expr = "CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN id % 5000 END AS g"
    df = spark.range(24_000, numPartitions=8).selectExpr(
        "id", group_expr, "IF(id % 2 = 0, 'even', NULL) AS h"
    )
    summary_df = (
        df.where("g IS NULL OR g < 4000")
        .withColumn("g", F.col("g").cast("int"))
        .groupBy(*keys)
        .count()
    )
    expected_df = null_safe_join(df, summary_df, keys)
    with settings(spark, NO_JOIN_OPTIMIZATIONS_CONF | {BROADCAST_LIMIT_SETTING: "0"}):
        joined_df = join_group_summary(df, summary_df, keys)
        assert largest_task_share(joined_df) < 0.12 < largest_task_share(expected_df)
        assert_same_rows(joined_df, expected_df)
        assert join_group_summary(df.limit(0), summary_df, keys).count() == 0


def test_salted_join_avoids_skew_on_hot_and_null_keys(spark, skewed):
    dimension_df = spark.range(20, 200).selectExpr("id AS g", "-id AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact_df = skewed.union(spark.range(100, 5000).selectExpr("-id", "id", "0"))
        joined_df = salted_join(fact_df, dimension_df, "g")
        assert_same_rows(joined_df, fact_df.join(dimension_df, "g", "left"))
        rows_per_task = (
            joined_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        )
    assert rows_per_task.max() < rows_per_task.sum() / 8


def test_filter_by_keys_returns_same_rows_and_avoids_skew_without_broadcast(
    spark, skewed
):
    keys_df = spark.range(40, 60).toDF("g")
    expected_df = skewed.where("g BETWEEN 40 AND 59").select("g", "id", "x")
    assert_same_rows(filter_by_keys(skewed, keys_df), expected_df)
    with settings(spark, NO_JOIN_OPTIMIZATIONS_CONF | {BROADCAST_LIMIT_SETTING: "0"}):
        assert_same_rows(filter_by_keys(skewed, keys_df), expected_df)
        assert largest_task_share(filter_by_keys(skewed, keys_df)) < 0.2


def test_build_snapshot_avoids_skew_on_hot_and_null_borrower_keys(lake, tmp_path):
    spark = lake.spark
    user_by_loan = {
        loan_id: loan_id if loan_id % 3 else 0
        for loan_id in range(15_000)
        if loan_id % 3 < 2
    }
    overdue_fields = {"full_date": day(2), "dpd": 1, "loaded_at": at(3)}
    records_by_table = {
        "loans": [
            {"loan_id": loan_id, "user_id": user_id}
            for loan_id, user_id in user_by_loan.items()
        ],
        "loan_days": [
            {"loan_id": loan_id} | overdue_fields for loan_id in range(15_000)
        ],
        "bank_messages": [
            {"message_id": n, "user_id": 0, "sent_at": at(1)} for n in range(7)
        ],
        "ledger_entries": [
            {"entry_id": n, "user_id": 0, "entry_kind": "debit", "entry_at": at(1)}
            for n in range(4)
        ],
    }
    skewed_lake = override_lake_tables(
        lake,
        tmp_path / "lake",
        **{
            name: table(spark, name, *records)
            for name, records in records_by_table.items()
        },
    )
    with settings(spark, NO_JOIN_OPTIMIZATIONS_CONF), recorded_plans() as plans:
        snapshot_df = build_snapshot(
            skewed_lake,
            [*ID_COLUMNS, "no_of_total_sms", "d_30_txns", "unsettled_trxns"],
        )
        assert largest_task_share(snapshot_df) < 0.2
    counts = collect_sorted(snapshot_df.groupBy("no_of_total_sms", "d_30_txns").count())
    assert counts == [(None, None, 5000), (0, 0, 5000), (7, 4, 5000)]
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert (
        sum("dpd#" in scan for scan in scans)
        == sum("entry_kind#" in scan for scan in scans)
        == 1
    )


def test_encoding_shuffles_only_high_cardinality_column_and_avoids_skew(spark):
    low_cardinality_exprs = [
        f"string(id % 4) AS {name}" for name in CATEGORY_COLUMNS if name != "city"
    ]
    city_expr = "IF(id % 3 = 0, 'big', string(id % 2000)) AS city"
    df = spark.range(24_000, numPartitions=8).selectExpr(
        "id AS loan_id", city_expr, *low_cardinality_exprs
    )
    levels_df = checkpoint_df(fit_levels(df.where("loan_id < 1500"), CATEGORY_COLUMNS))
    expected_df = with_codes(df, levels_df, CATEGORY_COLUMNS)
    with settings(
        spark, NO_JOIN_OPTIMIZATIONS_CONF | {BROADCAST_LIMIT_SETTING: "2000"}
    ):
        encoded_df = with_codes(df, levels_df, CATEGORY_COLUMNS)
        assert (
            get_physical_plan(encoded_df).count("SortMergeJoin") == 1
            and largest_task_share(encoded_df) < 0.2
        )
        assert_same_rows(encoded_df, expected_df)


def test_recorded_plans_captures_writes_and_checkpoints(spark):
    with recorded_plans() as plans:
        checkpoint_df(staged(spark.range(2).crossJoin(spark.range(2).toDF("other"))))
    assert len(plans) == 2 and "BroadcastNestedLoopJoin" in plans[0]


def test_fits_broadcast_accounts_for_string_and_array_sizes(spark):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert fits_broadcast(spark.range(10).selectExpr("repeat('x', 10) AS v"))
        assert not fits_broadcast(spark.range(10).selectExpr("repeat('x', 2000) AS v"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("array_repeat(0D, 200) AS v")
        )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "It")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "It")


@pytest.mark.parametrize(
    ("same_day", "expected"),
    [(True, [None, "a", None, None]), (False, [None, None, "a", None])],
)
def test_as_of_join_uses_entire_latest_row_and_ignores_future_rows(
    spark, same_day, expected
):
    days_df = create_small_df(spark, [(1, 1), (1, 2), (1, 5), (2, 5)], "k int, day int")
    history_df = create_small_df(
        spark,
        [(1, 2, "a"), (1, 5, None), (1, 6, "c"), (3, 1, "d")],
        "k int, day int, v string",
    )
    assert [
        v
        for *_, v in collect_sorted(
            join_as_of(days_df, [history_df], "k", "day", same_day)
        )
    ] == expected


def test_duplicate_and_null_keys_are_quarantined_without_skew(spark, skewed):
    key_exprs = "g AS loan_id", "1L AS user_id", "date'2023-06-02' AS full_date"
    snapshot_df = skewed.union(spark.sql("SELECT -1, 200, 0")).selectExpr(
        "id", *key_exprs, "0 AS auto_cure_flag"
    )
    loans_df = spark.range(201).selectExpr("id AS loan_id", "1L AS user_id")
    expected = [df.toArrow() for df in split_valid_invalid(snapshot_df, loans_df)]
    with settings(spark, NO_JOIN_OPTIMIZATIONS_CONF | {BROADCAST_LIMIT_SETTING: "0"}):
        valid_df, invalid_df = split_valid_invalid(snapshot_df, loans_df)
    assert_same_rows(invalid_df, expected[1])
    assert (
        collect_sorted(valid_df, "id") == [(-1,)]
        and valid_df.columns == expected[0].column_names
    )
    row_share_per_file = (
        invalid_df.select(F.input_file_name().alias("file"))
        .toPandas()["file"]
        .value_counts(normalize=True)
    )
    assert row_share_per_file.max() < 0.2
