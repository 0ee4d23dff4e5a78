"""Tests for arm assignment, ranking and worklists in the two-model A/B experiment."""

import math

import pytest
from pyspark.sql import functions as F

from duecast.jobs.experiment import (
    WORKLIST_SCHEMA,
    read_arm_assignments,
    assign_loans_to_arms,
    publish_worklist,
)
from duecast.operators import experiments
from duecast.sources.csv_files import read_csv
from duecast.sources.warehouse import Table
from tests.comparison import assert_same_rows
from tests.helpers import Stopped, get_physical_plan, collect_sorted, settings, stop


def loans(spark, count):
    return spark.range(count).selectExpr("id AS loan_id")


@pytest.mark.parametrize("count", [0, 1, 2, 1001])
def test_arms_are_split_evenly(spark, many_partitions, count):
    arms = [
        arm for _, arm in collect_sorted(experiments.assign_arms(loans(spark, count)))
    ]
    assert (arms.count("A"), len(arms)) == (count // 2, count)


def test_arm_assignment_is_deterministic_per_seed(spark, many_partitions):
    arms = collect_sorted(experiments.assign_arms(loans(spark, 1000)))
    shuffled_df = (
        loans(spark, 1000)
        .union(loans(spark, 300))
        .union(spark.sql("SELECT NULL"))
        .repartition(5)
    )
    assert collect_sorted(experiments.assign_arms(shuffled_df)) == arms
    assert collect_sorted(experiments.assign_arms(shuffled_df, seed=1)) != arms
    assert abs(sum(arm == "A" for _, arm in arms[:500]) / 500 - 0.5) < 2.5 / math.sqrt(
        1000
    )


def test_rerun_adds_new_loans_and_preserves_existing_assignments(spark, warehouse):
    initial = collect_sorted(assign_loans_to_arms(loans(spark, 50), warehouse))
    assert collect_sorted(assign_loans_to_arms(loans(spark, 50), warehouse)) == initial
    updated = collect_sorted(assign_loans_to_arms(loans(spark, 80), warehouse, seed=5))
    assert updated[:50] == initial and [loan_id for loan_id, _ in updated] == list(
        range(80)
    )


def test_retry_completes_assignment_interrupted_between_arm_writes(
    spark, warehouse, monkeypatch
):
    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            Table,
            "append",
            lambda table, df: (stop if table.name == "arm_b" else original_append)(
                table, df
            ),
        )
        assign_loans_to_arms(loans(spark, 50), warehouse)
    assert_same_rows(
        assign_loans_to_arms(loans(spark, 50), warehouse),
        experiments.assign_arms(loans(spark, 50)),
    )


@pytest.mark.parametrize("percent", [0, 7, 55, 65, 100])
def test_top_share_rounds_up_without_floating_point_error(spark, percent):
    ranked_df = spark.range(1, 201).selectExpr(
        "id AS group_size", "explode(sequence(1, id)) AS rank"
    )
    counts_df = ranked_df.groupBy("group_size").agg(
        F.count_if(experiments.is_in_top_share(percent / 100))
    )
    assert collect_sorted(counts_df) == [
        (size, -(-percent * size // 100)) for size in range(1, 201)
    ]


def test_top_n_matches_above_and_below_window_group_limit_threshold(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id", "id % 3 AS g")
    group_limit_df = experiments.top_n_per_group(df, ["g"], [F.desc("id")], 5)
    assert "row_number(), 5, Partial" in get_physical_plan(group_limit_df)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "4"}):
        assert_same_rows(
            experiments.top_n_per_group(df, ["g"], [F.desc("id")], 5), group_limit_df
        )


def test_republishing_worklist_overwrites_arms_table_and_export(lake, warehouse):
    initial_count = publish_worklist(lake, warehouse, seed=1, share=1).read().count()
    worklist_df = publish_worklist(lake, warehouse, seed=2, share=0.2).read()
    assert 0 < worklist_df.count() < initial_count
    assert set(collect_sorted(worklist_df, "loan_id", "model_type")) <= set(
        collect_sorted(read_arm_assignments(warehouse, experiments.COMPARED_MODELS))
    )
    assert_same_rows(
        read_csv(lake.spark, warehouse.folder("exports", "worklist"), WORKLIST_SCHEMA),
        worklist_df,
    )
