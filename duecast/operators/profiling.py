"""Column-level data profiling. Each report is computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from duecast.functions.numbers import (
    finite_or_null,
    is_missing_sql,
    is_numeric_type,
    to_double_sql,
)
from duecast.functions.sql import as_column, double_array, quoted, string_array
from duecast.operators.cleaning import is_unconvertible
from duecast.operators.reshaping import melt, name_features
from duecast.sources.manifests import CATEGORICAL, Manifest
from duecast.sources.metadata import create_small_df


def column_kind(field: StructField, manifest: Manifest) -> str:
    """Classify a column as 'numeric' (by data type), 'categorical' (strings the manifest marks as such) or 'other'."""
    if is_numeric_type(field.dataType):
        return "numeric"
    is_categorical = (
        isinstance(field.dataType, StringType)
        and manifest.role(field.name) == CATEGORICAL
    )
    return "categorical" if is_categorical else "other"


def profile_columns(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each column's kind, its missing, numeric and unparseable value counts, and its min, max and mean."""
    # Encode all three cases in one double: null means missing and NaN means present but not numeric.
    encoded_values = double_array(
        f"coalesce({to_double_sql(field)}, IF({is_missing_sql(field)}, NULL, double('NaN')))"
        for field in df.schema
    )
    stats_df = (
        melt(df, encoded_values)
        .withColumn("number", F.expr("nanvl(value, NULL)"))
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count(*) - count(value) AS n_missing"),
            F.count("number").alias("n_numbers"),
            F.expr("count(value) - count(number) AS n_unparseable"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.avg("number").alias("mean_value"),
        )
    )
    columns_df = create_small_df(
        df.sparkSession,
        [
            (index, field.name, column_kind(field, manifest))
            for index, field in enumerate(df.schema)
        ],
        "feature_no int, column_name string, column_kind string",
    )
    count_cols = ["n_rows", "n_missing", "n_numbers", "n_unparseable"]
    return (
        columns_df.join(stats_df, "feature_no", "left")
        .drop("feature_no")
        .fillna(0, count_cols)
    )


def fill_counts(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position, data type, total row count and non-null count."""
    non_null_counts = F.expr(
        f"array({', '.join(f'count({quoted(name)})' for name in df.columns)})"
    )
    totals_df = df.agg(F.count("*").alias("n_rows"), non_null_counts.alias("counts"))
    data_types = string_array(field.dataType.simpleString() for field in df.schema)
    return melt(totals_df, F.col("counts"), "n_rows").select(
        F.get(string_array(df.columns), "feature_no").alias("column_name"),
        F.expr("feature_no + 1 AS column_no"),
        F.get(data_types, "feature_no").alias("data_type"),
        "n_rows",
        F.col("value").alias("n_filled"),
    )


def find_unconvertible_values(
    df: DataFrame, columns: Sequence[str], date_col: str = "full_date"
) -> DataFrame:
    """Return each distinct string that would fail strict numeric conversion, with its count and date range."""
    string_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    melted_df = melt(
        df, F.array(*map(as_column, string_cols)).cast("array<string>"), date_col
    )
    unconvertible_df = (
        melted_df.filter(is_unconvertible("value"))
        .groupBy("feature_no", F.col("value").alias("bad_value"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(date_col).alias("first_seen"),
            F.max(date_col).alias("last_seen"),
        )
    )
    return name_features(unconvertible_df, string_cols)


def summarise_daily_scores(scores_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Return row, loan and finite score counts and the latest `scored_at` for each day in either input."""
    published_df = scores_df.selectExpr(
        "full_date", "true AS is_held", "loan_id", "score", "scored_at"
    )
    return (
        days_df.select("full_date")
        .unionByName(published_df, allowMissingColumns=True)
        .groupBy("full_date")
        .agg(
            F.count("is_held").alias("n_rows"),
            F.count_distinct("loan_id").alias("n_loans"),
            F.count(finite_or_null("score")).alias("n_scored"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )
