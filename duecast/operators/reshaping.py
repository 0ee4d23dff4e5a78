"""Unpivot wide rows into one row per feature, so that one small aggregation can cover hundreds of columns.

Features are identified by their list index, `feature_no`, which is cheaper to hash and shuffle than a name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.categories import category
from duecast.functions.sql import double_array, string_array
from duecast.operators.cleaning import finite_doubles_sql


def melt(df: DataFrame, values: Column, *id_cols: Column | str) -> DataFrame:
    """Explode the `values` array into one row per element, with `id_cols`, `feature_no` and `value`."""
    # Build the wide array in a separate projection so it is compiled; the generator would interpret it. The outer
    # explode stops the optimiser from building the array a second time just to check that it isn't empty.
    packed_df = df.select(*id_cols, values.alias("_values"))
    exploded_df = packed_df.select(
        "*", F.posexplode_outer("_values").alias("feature_no", "value")
    )
    return exploded_df.filter("feature_no IS NOT NULL").drop("_values")


def melt_numbers(
    df: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot columns as finite doubles, using null for missing or unparseable values."""
    return melt(df, double_array(finite_doubles_sql(df, features)), *id_cols)


def melt_categories(
    df: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot columns as categories, using 'missing' for unknown values."""
    return melt(df, F.array(*map(category, features)).cast("array<string>"), *id_cols)


def name_features(
    df: DataFrame, features: Sequence[str], output_col: str = "feature"
) -> DataFrame:
    """Replace `feature_no` with the feature name, placed as the first column."""
    return df.select(
        F.get(string_array(features), "feature_no").alias(output_col), "*"
    ).drop("feature_no")
