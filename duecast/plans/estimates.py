"""Approximate queries that accept a bounded error in exchange for a single cheap pass over the data."""

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.dates import week_start
from duecast.jobs.monitoring import write_daily_summaries
from duecast.operators import sketches
from duecast.sources.lake import Lake
from duecast.sources.manifests import NUMERICAL
from duecast.sources.warehouse import Warehouse


def approx_coverage_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score threshold for 35% coverage per model and week, without a grid search."""
    scores = Lake(spark, data_dir)["model_scores"].withColumn(
        "week_start", week_start("full_date")
    )
    return sketches.coverage_quantiles(scores, "score", ["model_name", "week_start"])


def approx_gini_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily score summaries and use them to estimate the trailing 30-day Gini and KS."""
    summaries = write_daily_summaries(
        Lake(spark, data_dir)["score_history"], Warehouse.scratch(spark)
    )
    return sketches.trailing_separation(summaries.read())


def approx_feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the decile edges of all numerical features in a single pass."""
    lake = Lake(spark, data_dir)
    snapshot = lake["feature_base"]
    return sketches.decile_edges(
        snapshot, lake.manifest().having_role(NUMERICAL, snapshot.columns)
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's monthly and cumulative distinct customer counts."""
    return sketches.distinct_customers(Lake(spark, data_dir)["ledger_entries"])
