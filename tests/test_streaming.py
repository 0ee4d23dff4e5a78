"""Tests that streaming jobs match the batch result regardless of arrival order, failures and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from duecast.models.trees import TreeModel
from duecast.operators.joins import key_pushdown_filter
from duecast.operators.periods import in_baseline
from duecast.plans import streams_sql
from duecast.sources.lake import Lake
from duecast.sources.metadata import distinct_days
from duecast.streaming import repayments, runner
from duecast.streaming.borrowers import AdverseWindows, LoanState
from duecast.streaming.repayments import DailyRepayments, RepaymentOutcomes
from duecast.streaming.runner import read_file_stream, replay
from duecast.streaming.scores import (
    MasterUpsert,
    ModuleReadiness,
    ScoreAndFlag,
    ScoreDrift,
)
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    Stopped,
    at,
    list_parquet_files,
    day,
    collect_sorted,
    stop,
    table,
)

SQL_BY_JOB = {
    ScoreAndFlag: streams_sql.STREAMING_FLAGS,
    MasterUpsert: streams_sql.STREAMING_MASTER,
    ModuleReadiness: streams_sql.READY_LOAN_DAYS,
    ScoreDrift: streams_sql.DAILY_DRIFT,
    DailyRepayments: streams_sql.DAILY_REPAYMENTS,
    RepaymentOutcomes: streams_sql.MATCHED_REPAYMENTS,
    LoanState: streams_sql.LOAN_STATES,
    AdverseWindows: streams_sql.ADVERSE_WINDOWS,
}


def make_job(job_cls, lake, warehouse):
    if job_cls is ScoreAndFlag:
        return ScoreAndFlag(warehouse, TreeModel.from_lake(lake, "DS"))
    return (
        ScoreDrift(warehouse, lake["score_history"].filter(in_baseline()))
        if job_cls is ScoreDrift
        else job_cls(warehouse)
    )


def land_files_and_run(job, lake, landing_dir: Path, *shard_ids: int):
    """Write the given shards (0-2) of each source table to the landing directory and run the job on unprocessed files."""
    streams = {}
    for name, columns in job.feeds.items():
        source_table = pq.read_table(lake.path(name))
        (landing_dir / name).mkdir(parents=True, exist_ok=True)
        for shard_id in shard_ids:
            pq.write_table(
                source_table.take(list(range(shard_id, len(source_table), 3))),
                landing_dir / name / f"{shard_id}.parquet",
            )
        streams[name] = read_file_stream(
            lake.spark, str(landing_dir / name), lake[name].select(*columns).schema, 1
        )
    job.start(streams).awaitTermination()


@pytest.mark.parametrize("kind", SQL_BY_JOB, ids=lambda job_cls: job_cls.name)
def test_written_but_uncommitted_batch_is_applied_exactly_once_after_restart(
    spark, awkward_dir, warehouse, tmp_path, kind
):
    lake = Lake(spark, awkward_dir)
    failing_job = make_job(kind, lake, warehouse)

    def update_then_fail(batch, batch_id):
        kind.update(failing_job, batch, batch_id)
        if batch_id == 1:
            raise Stopped

    failing_job.update = update_then_fail
    with pytest.raises(StreamingQueryException, match="Stopped"):
        land_files_and_run(failing_job, lake, tmp_path / "landing", 2, 0)

    restarted_job = make_job(kind, lake, warehouse)
    land_files_and_run(restarted_job, lake, tmp_path / "landing", 1)
    assert_same_rows(restarted_job.result(), run_sql(SQL_BY_JOB[kind], awkward_dir))
    if kind is ScoreAndFlag:
        null_date_df = (
            lake["feature_base"]
            .filter("full_date IS NULL")
            .select(*restarted_job.feeds["feature_base"])
        )
        assert_same_rows(restarted_job.undated.read().drop("batch_id"), null_date_df)


def test_replay_produces_requested_number_of_batches(lake, warehouse, monkeypatch):
    batch_sizes = []
    monkeypatch.setattr(
        MasterUpsert,
        "update",
        lambda job, batch, batch_id: batch_sizes.append(batch.count()),
    )
    replay(MasterUpsert(warehouse), lake, batches=4)
    assert len(batch_sizes) == 4 and sum(batch_sizes) == lake["score_history"].count()


def test_in_order_days_update_loan_state_without_reading_earlier_loads(
    spark, warehouse, monkeypatch
):
    job = LoanState(warehouse)

    def process_batch(*loads):
        records = [
            {"loan_id": loan_id, "full_date": day(n), "dpd": dpd, "loaded_at": at(t)}
            for loan_id, n, dpd, t in loads
        ]
        job.update(
            job.prepare(
                table(spark, "loan_days", *records).select(*job.feeds["loan_days"])
            ),
            0,
        )
        return collect_sorted(
            job.result(), "loan_id", "current_dpd", "max_ever_dpd", "instance_number"
        )

    with monkeypatch.context() as patch:
        patch.setattr(job.loads, "_read_folders", stop)
        assert process_batch((1, -40, 7, -40), (1, -39, 0, -39), (2, -1, 1, -1)) == [
            (1, 0, 7, 1),
            (2, 1, 1, 1),
        ]
        assert process_batch((1, 5, 1, 5), (2, 5, 2, 5), (3, 5, 0, 5)) == [
            (1, 1, 7, 2),
            (2, 2, 2, 1),
            (3, 0, 0, 0),
        ]
    assert process_batch((1, -40, 0, 6), (2, 6, 0, 6)) == [
        (1, 1, 1, 1),
        (2, 0, 2, 1),
        (3, 0, 0, 0),
    ]


def test_appended_rows_are_compacted_without_changing_the_result(
    lake, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    job = DailyRepayments(warehouse)
    assert_same_rows(
        replay(job, lake), run_sql(streams_sql.DAILY_REPAYMENTS, lake.folder)
    )
    assert len(list_parquet_files(job.seen.path)) == len(job.seen.days())


def test_key_pushdown_skips_most_state_and_load_pages_for_small_batch(spark, warehouse):
    def count_scanned_rows(stored_table, loan_ids_df):
        filtered_df = stored_table.read().filter(key_pushdown_filter(loan_ids_df))
        assert {row.loan_id for row in filtered_df.collect()} == {7, 190_000}
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    job = LoanState(warehouse)
    column_exprs = (
        "DATE '2023-06-01' AS full_date",
        "1 AS dpd",
        "decimal(5) AS paid_amount",
        "localtimestamp() AS loaded_at",
    )
    loads_df = spark.range(200_000).selectExpr(
        "id * 7919 % 200000 AS loan_id", *column_exprs
    )
    job.update(job.prepare(loads_df), 0)
    corrections_df = loads_df.filter("loan_id IN (7, 190000)").withColumn(
        "dpd", F.lit(0)
    )
    job.update(job.prepare(corrections_df), 1)
    assert collect_sorted(job.result().filter("max_ever_dpd = 0"), "loan_id") == [
        (7,),
        (190_000,),
    ]
    assert (
        max(
            count_scanned_rows(stored_table, corrections_df.select("loan_id"))
            for stored_table in (job.states, job.loads)
        )
        < 50_000
    )


def make_outcomes_batch(job, score_rows=(), payment_rows=()):
    """Build a micro-batch from (loan_id, day) scores and (repayment_id, loan_id, day) successful payments."""
    spark = job.warehouse.spark
    scores = [{"loan_id": loan_id, "full_date": day(n)} for loan_id, n in score_rows]
    payments = [
        {
            "repayment_id": i,
            "loan_id": loan_id,
            "paid_at": at(n),
            "pay_status": "success",
        }
        for i, loan_id, n in payment_rows
    ]
    return job.prepare(
        table(spark, "score_history", *scores), table(spark, "repayments", *payments)
    )


def test_update_scans_batch_once_for_weeks_and_does_not_reread_new_payments(
    warehouse, monkeypatch
):
    job = RepaymentOutcomes(warehouse)
    distinct_days_calls = []
    input_files = []
    job.update(make_outcomes_batch(job, [(1, 5)], [(10, 1, 6)]), 0)
    existing_files = list_parquet_files(job.payments.path)
    replace_days = job.matches.replace_days
    monkeypatch.setattr(
        repayments,
        "distinct_days",
        lambda *args: distinct_days_calls.append(args) or distinct_days(*args),
    )
    job.matches.replace_days = lambda df: input_files.extend(
        df.inputFiles()
    ) or replace_days(df)

    job.update(make_outcomes_batch(job, [(1, 6)], [(11, 1, 7)]), 1)
    assert len(distinct_days_calls) == 1
    assert {
        path.partition("table=live_payments/")[2]
        for path in input_files
        if "table=live_payments/" in path
    } == existing_files
    expected = [(day(5), 10, 1), (day(5), 11, 2), (day(6), 11, 1)]
    assert (
        collect_sorted(job.result(), "full_date", "repayment_id", "days_after")
        == expected
    )


def test_duplicates_null_keys_and_empty_batches_add_no_matches_across_week_boundary(
    warehouse,
):
    job = RepaymentOutcomes(warehouse)
    # June 5 is a Monday.
    score_rows = [(1, 3), (1, 3), (None, 4)]
    payment_rows = [(10, 1, 6), (10, 1, 6), (11, None, 5), (None, 1, 5), (12, 1, 7)]
    batches = [
        ((), ()),
        (score_rows, ()),
        ((), payment_rows),
        ([(1, 4)], payment_rows[:1]),
        ((), ()),
    ]
    for batch_id, batch_inputs in enumerate(batches):
        job.update(make_outcomes_batch(job, *batch_inputs), batch_id)
    expected = [(day(3), 10, 3, None), (day(4), 10, 2, None), (day(4), 12, 3, None)]
    assert (
        collect_sorted(
            job.result(), "full_date", "repayment_id", "days_after", "amount"
        )
        == expected
    )
