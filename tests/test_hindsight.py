"""Tests for point-in-time feature replay and snapshot reconciliation."""

import math
import random
from collections import Counter

import pytest

from duecast.features.replay import editions, replay_features
from duecast.operators.arrivals import count_arrived_events
from duecast.operators.reconciliation import reconcile
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import staged
from tests.helpers import (
    at,
    day,
    override_lake_tables,
    get_physical_plan,
    collect_sorted,
    settings,
    table,
)


def loads(spark, *rows):
    """Build loan_days rows for one loan from (day, dpd, load day) tuples."""
    records = [
        {"loan_id": 1, "full_date": day(n), "dpd": dpd, "loaded_at": at(load_day)}
        for n, dpd, load_day in rows
    ]
    return table(spark, "loan_days", *records)


@pytest.mark.parametrize(
    "lengths", [[1], [16], [1, 2, 7, 30, 31, 32], [None], [None, 5]], ids=str
)
def test_arrived_event_counts_match_brute_force(spark, many_partitions, lengths):
    rng, keys = random.Random(5), [1, 1, 1, 2, 3]
    events = [
        (rng.choice(keys), day(rng.randint(-60, 70)), at(rng.randint(0, 9)))
        for _ in range(1500)
    ]
    queries = []
    for n in range(200):
        last_day, length = rng.randint(1, 63), rng.choice(lengths)
        date_range = length and day(last_day - length + 1), day(last_day)
        queries.append(
            (n, rng.choice([*keys, 4, None]), *date_range, at(rng.randint(-1, 10)))
        )
    counts_df = count_arrived_events(
        create_small_df(
            spark,
            queries,
            "n int, owner int, first_day date, last_day date, known_at timestamp_ntz",
        ),
        create_small_df(spark, events, "owner int, day date, loaded_at timestamp_ntz"),
        "owner",
        ["n"],
    )
    expected = []
    for n, key, first_day, last_day, known_at in queries:
        load_times = [
            loaded_at
            for event_key, event_day, loaded_at in events
            if event_key == key and (first_day or event_day) <= event_day <= last_day
        ]
        expected += [
            (n, sum(loaded_at <= known_at for loaded_at in load_times), len(load_times))
        ] * (key is not None)
    assert collect_sorted(counts_df) == expected


def test_point_in_time_features_exclude_late_data_and_hindsight_includes_it(
    spark, lake, tmp_path
):
    on_time_rows = [(2, 1, 2), (2, 1, 2), (4, 3, 4), (5, 4, 5), (6, 0, 6)]
    late_rows = [(3, 0, 5), (1, 9, 7)]
    history_df = loads(spark, *on_time_rows, *late_rows, (5, 0, 8), (6, 2, 9))
    replayed_df = replay_features(
        override_lake_tables(lake, tmp_path / "lake", loan_days=history_df),
        ["last_day_dpd", "max_ever_dpd"],
    )
    assert [row[1:] for row in collect_sorted(replayed_df)] == [
        (day(1), False, at(7), None, 9),
        (day(1), True, at(7), None, 9),
        (day(2), False, at(2), None, 1),
        (day(2), True, at(2), 9, 9),
        (day(4), False, at(4), 1, 3),
        (day(4), True, at(4), 0, 9),
        (day(5), False, at(5), 3, 4),
        (day(5), True, at(5), 3, 9),
    ]


def test_corrections_between_two_cases_collapse_into_one_history_version(spark):
    on_time_rows = [(n, 1, 1000 * n) for n in range(1, 101)]
    assert (
        sum(
            len(row.editions) for row in editions(loads(spark, *on_time_rows)).collect()
        )
        == 100
    )
    corrected_rows = editions(
        loads(spark, *on_time_rows, *[(1, n, 50_000 + n) for n in range(1, 500)])
    ).collect()
    assert (len(corrected_rows), sum(len(row.editions) for row in corrected_rows)) == (
        101,
        150,
    )


@pytest.mark.parametrize("feature", ["next_day_dpd", "unsettled_trxns"])
def test_replay_rejects_lookahead_and_unsupported_features(lake, feature):
    with pytest.raises(ValueError, match=feature):
        replay_features(lake, [feature])


def test_reconcile_compares_values_as_numbers_or_strings(spark):
    built_rows = [
        (1, day(1), 7, 100.0, "A", day(1)),
        (2, day(1), None, math.inf, "--", None),
    ]
    built_rows += [(3, day(1), 7, 1.0, "A", None)]
    upstream_rows = [
        *[(1, at(1, 10), 7, " 100.00005 ", "A", "2023-06-01")] * 300,
        (1, at(1), 8, "103", "a", "2023-6-1"),
        (1, at(1), None, "1,250", "missing", None),
        (1, at(1), 7, "9.9e1", "", "--"),
        (2, at(1), 7, "NaN", "B", None),
        *[
            (loan_id, full_date, 7, "1", "A", None)
            for loan_id, full_date in ((None, at(1)), (3, None), (3, at(2)))
        ],
    ]
    report_df = reconcile(
        create_small_df(
            spark,
            upstream_rows,
            "loan_id int, full_date timestamp_ntz, user_id int, x string, c string, w string",
        ),
        create_small_df(
            spark,
            built_rows,
            "loan_id bigint, full_date date, user_id bigint, x double, c string, w date",
        ),
    )
    assert Counter(row[1:4] for row in collect_sorted(report_df)) == {(304, 3, 1): 4}
    assert {row[0]: row[4:] for row in collect_sorted(report_df)} == {
        "user_id": (301, 1, 1, 1, 0, None),
        "x": (300, 2, 1, 0, 1, 2.0),
        "c": (300, 2, 1, 1, 0, None),
        "w": (300, 1, 2, 0, 1, None),
    }


def test_reconcile_does_not_broadcast_wide_snapshot(spark):
    columns = (
        "id AS loan_id",
        "date'2023-06-02' AS full_date",
        *[f"sin(id + {n}e4) AS x{n}" for n in range(50)],
    )
    upstream_df, built_df = (
        staged(spark.range(start, start + 2000).selectExpr(*columns))
        for start in (0, 500)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "400k"}):
        report_df = reconcile(upstream_df, built_df)
        assert "SortMergeJoin [loan_day" in get_physical_plan(report_df)
        assert {row[1:6] for row in collect_sorted(report_df)} == {
            (1500, 500, 500, 1500, 0)
        }


@pytest.mark.parametrize(("n_repeats", "n_scans"), [(0, 2), (100, 4)])
def test_reconcile_scans_each_snapshot_once_unless_join_key_is_skewed(
    spark, n_repeats, n_scans
):
    built_df = spark.range(1000).selectExpr(
        "id AS loan_id", "date'2023-06-02' AS full_date", "double(id) AS x"
    )
    null_key_df = built_df.selectExpr("bigint(NULL)", "full_date", "x")
    duplicates_df = spark.range(n_repeats).selectExpr("7L", "date'2023-06-02'", "9D")
    report_df = reconcile(
        staged(built_df.filter("loan_id > 0").union(null_key_df).union(duplicates_df)),
        staged(built_df),
    )
    assert get_physical_plan(report_df).count("FileScan") == n_scans
    assert [row[1:6] for row in collect_sorted(report_df)] == [
        (999 + n_repeats, 1000, 1, 999, n_repeats)
    ]
