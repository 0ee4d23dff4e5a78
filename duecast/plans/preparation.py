"""Queries that validate, profile, split and clean the feature snapshot."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from duecast.features.snapshot import SNAPSHOT_COLUMNS
from duecast.functions.sql import quoted
from duecast.jobs import preparation
from duecast.operators import cleaning, periods, profiling
from duecast.operators.encoding import with_codes
from duecast.operators.run_windows import run_start_dates, window_volumes
from duecast.plans.scoring import WINDOW_END, WINDOW_START
from duecast.settings import (
    CATEGORY_COLUMNS,
    CURE_MODEL,
    ID_COLUMNS,
    LABEL_COLUMN,
    LOAN_DAY_KEYS,
)
from duecast.sources.lake import Lake
from duecast.sources.manifests import NUMERICAL, OTHERS, save_manifest
from duecast.sources.sql_sources import query_window
from duecast.sources.warehouse import Warehouse

# Numeric columns stored as strings, plus one column of each other type: decimal, boolean, float, double, categorical.
COERCED_COLUMNS = (
    "days_since_last_payment",
    "max_available_balance",
    "min_available_balance",
    "total_expected_amount",
    "credit_score",
    "credit_recovery_ratio_3_by_6",
    "amount",
    "was_called",
    "tenure_completed",
    "unsettled_trxns_3_by_6",
    "risk_bucket",
)


def scan_sql_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot's 278 columns for the scoring day using a SQL query with date parameters."""
    query = f"""SELECT {", ".join(SNAPSHOT_COLUMNS)} FROM parquet.{quoted(Lake(spark, data_dir).path("feature_base"))}
                WHERE date(full_date) >= :start_date AND date(full_date) < :end_date"""
    return query_window(spark, query, WINDOW_START, WINDOW_END)


def incremental_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's start date, the source of that date, and the row and loan counts in its window."""
    lake = Lake(spark, data_dir)
    join_keys = ["start_date", "end_date"]
    runs_df = run_start_dates(lake["job_runs"])
    volumes_df = window_volumes(
        runs_df.select(*join_keys).dropna().distinct(), lake["feature_base"]
    )
    output_cols = [
        "run_id",
        "job_name",
        "date_source",
        "start_date",
        "n_rows",
        "n_loans",
    ]
    return runs_df.join(volumes_df, join_keys, "left").select(*output_cols)


def validate_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cure model's manifests as CSV, then read them back and validate them against the snapshot."""
    lake = Lake(spark, data_dir)
    model_dir = Warehouse.scratch(spark).folder("models", CURE_MODEL)
    save_manifest(spark, lake.manifest(CURE_MODEL), model_dir)
    audit_df, _ = preparation.check_manifests(lake["feature_base"], model_dir)
    return audit_df


def validate_feature_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return snapshot rows with an invalid key, mismatched user, invalid label or duplicate loan-day."""
    lake = Lake(spark, data_dir)
    result = preparation.quarantine_invalid_rows(
        lake["feature_base"], lake["loans"], Warehouse.scratch(spark)
    )
    return result.rejected.read().select(*ID_COLUMNS, LABEL_COLUMN, "reason")


def split_sample_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and out-of-time splits, and tag every row with its split and sample period."""
    snapshot_df = Lake(spark, data_dir)["feature_base"]
    preparation.write_train_oot_split(snapshot_df, Warehouse.scratch(spark))
    split_cols = [
        periods.split_name().alias("split_half"),
        periods.sample_period().alias("sample_period"),
    ]
    return snapshot_df.select(*ID_COLUMNS, LABEL_COLUMN, *split_cols)


def profile_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every snapshot column: type, missing and unparseable value counts, range and mean."""
    lake = Lake(spark, data_dir)
    return profiling.profile_columns(lake["feature_base"], lake.manifest())


def coerce_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast columns of every type to numeric, replacing unparseable and non-finite values with null."""
    snapshot_df = Lake(spark, data_dir)["feature_base"]
    return cleaning.coerce_numeric(
        snapshot_df.select(*LOAN_DAY_KEYS, *COERCED_COLUMNS), COERCED_COLUMNS
    )


def strict_numeric_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the string values in numerical columns that would fail a strict cast."""
    lake = Lake(spark, data_dir)
    snapshot_df = lake["feature_base"]
    return profiling.find_unconvertible_values(
        snapshot_df, lake.manifest().having_role(NUMERICAL, snapshot_df.columns)
    )


def clean_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's input vector for the cure model and its number of imputed values."""
    lake = Lake(spark, data_dir)
    snapshot_df = lake["feature_base"]
    manifest = lake.manifest(CURE_MODEL)
    inputs = cleaning.input_vector(snapshot_df, manifest)
    imputed_count = cleaning.count_imputed(snapshot_df, manifest)
    return snapshot_df.select(
        *LOAN_DAY_KEYS, inputs.alias("inputs"), imputed_count.alias("n_imputed")
    )


def clean_typed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every typed feature for modelling, imputing numerical ones with the sentinel and categoricals with 'missing'."""
    lake = Lake(spark, data_dir)
    snapshot_df = lake["feature_base"]
    manifest = lake.manifest()
    feature_cols = tuple(
        name
        for name in snapshot_df.columns
        if manifest.role(name) != OTHERS and name not in LOAN_DAY_KEYS
    )
    return cleaning.clean_by_role(
        snapshot_df.selectExpr(*LOAN_DAY_KEYS, *map(quoted, feature_cols)),
        replace(manifest, inputs=feature_cols),
    )


def impute_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unknown categorical values with 'missing', and count the imputed values in each row."""
    categories_df = Lake(spark, data_dir)["feature_base"].select(
        *LOAN_DAY_KEYS, *CATEGORY_COLUMNS
    )
    with_counts_df = categories_df.withColumn(
        "n_imputed", cleaning.count_unknown_categories(CATEGORY_COLUMNS)
    )
    return cleaning.impute_categories(with_counts_df, CATEGORY_COLUMNS)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training split's category levels, and use them to ordinal-encode every row."""
    snapshot_df = Lake(spark, data_dir)["feature_base"].select(
        *LOAN_DAY_KEYS, *CATEGORY_COLUMNS
    )
    train_df, _ = periods.split_out_of_time(snapshot_df)
    levels_table = preparation.write_category_levels(train_df, Warehouse.scratch(spark))
    return with_codes(snapshot_df, levels_table.read(), CATEGORY_COLUMNS).drop(
        *CATEGORY_COLUMNS
    )
