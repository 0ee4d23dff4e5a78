"""Queries that replay a stored table through a streaming job in micro-batches and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from duecast.models.trees import TreeModel
from duecast.operators.periods import in_baseline
from duecast.settings import CURE_MODEL
from duecast.sources.lake import Lake
from duecast.sources.warehouse import Warehouse
from duecast.streaming.borrowers import AdverseWindows, LoanState
from duecast.streaming.repayments import DailyRepayments, RepaymentOutcomes
from duecast.streaming.runner import replay
from duecast.streaming.scores import (
    MasterUpsert,
    ModuleReadiness,
    ScoreAndFlag,
    ScoreDrift,
)


def stream_score_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming snapshot rows, updating each day's threshold and flags when late data arrives."""
    lake = Lake(spark, data_dir)
    return replay(
        ScoreAndFlag(Warehouse.scratch(spark), TreeModel.from_lake(lake, CURE_MODEL)),
        lake,
    )


def stream_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scoring results into a master table, handling reruns and duplicates."""
    return replay(MasterUpsert(Warehouse.scratch(spark)), Lake(spark, data_dir))


def stream_module_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a loan-day for the combined model once all three module scores have arrived."""
    return replay(ModuleReadiness(Warehouse.scratch(spark)), Lake(spark, data_dir))


def stream_repayment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scores to repayments made in the following three days, regardless of arrival order."""
    return replay(RepaymentOutcomes(Warehouse.scratch(spark)), Lake(spark, data_dir))


def stream_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily PSI and z-score of incoming scores against the training baseline."""
    lake = Lake(spark, data_dir)
    return replay(
        ScoreDrift(
            Warehouse.scratch(spark), lake["score_history"].filter(in_baseline())
        ),
        lake,
    )


def stream_daily_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily repayment counts and amounts per channel from a stream with duplicate and late events."""
    return replay(DailyRepayments(Warehouse.scratch(spark)), Lake(spark, data_dir))


def stream_loan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each loan's DPD, delinquency episodes and payments from daily loads and their corrections."""
    return replay(LoanState(Warehouse.scratch(spark)), Lake(spark, data_dir))


def stream_adverse_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bounces and negative bank messages per borrower over a seven-day sliding window."""
    return replay(AdverseWindows(Warehouse.scratch(spark)), Lake(spark, data_dir))
