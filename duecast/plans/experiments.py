"""Queries that set up and analyse the A/B test between the two compared models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.jobs.experiment import assign_loans_to_arms, publish_worklist
from duecast.operators import experiments
from duecast.sources.lake import Lake
from duecast.sources.warehouse import Warehouse

TOP_N_PER_ARM = 65


def _load_arm_cases(lake: Lake) -> DataFrame:
    arms = experiments.assign_arms(lake["feature_base"], experiments.COMPARED_MODELS)
    return experiments.get_arm_cases(lake["model_scores"], arms)


def assign_experiment_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the snapshot's loans into two disjoint halves and return the union of the two arm tables."""
    return assign_loans_to_arms(
        Lake(spark, data_dir)["feature_base"], Warehouse.scratch(spark)
    )


def experiment_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a combined daily call list with the 65% of loans least likely to cure in each model's arm."""
    return publish_worklist(Lake(spark, data_dir), Warehouse.scratch(spark)).read()


def top_per_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 65 highest-scoring loans per day and arm, ranked by that arm's model."""
    group_cols = ["full_date", "model_type"]
    top_cases = experiments.top_n_per_group(
        _load_arm_cases(Lake(spark, data_dir)),
        group_cols,
        [F.desc("score"), "loan_id"],
        TOP_N_PER_ARM,
    )
    return top_cases.selectExpr(
        *group_cols, "int(rank) AS score_rank", "loan_id", "score"
    )


def compare_arm_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's weekly next-day cure rate and amount collected, for loans on and off the worklist."""
    lake = Lake(spark, data_dir)
    return experiments.arm_results(
        experiments.rank_cases(_load_arm_cases(lake)), lake["loan_days"]
    )


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per week, the difference between the arms' cumulative cure rates and its statistical significance."""
    lake = Lake(spark, data_dir)
    return experiments.arm_significance(_load_arm_cases(lake), lake["loan_days"])


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the loans flagged by both models, by only one, or by neither."""
    return experiments.flag_agreement(Lake(spark, data_dir)["model_scores"])
