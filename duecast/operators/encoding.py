"""Ordinal and target encodings for categorical features, fitted once so that they stay consistent across runs.

Levels are stored in a table rather than a dictionary, so features can have any cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.categories import category, is_labelled
from duecast.operators.joins import (
    crowded_keys,
    join_salted,
    join_group_summary,
    find_oversized_groups,
)
from duecast.operators.ordering import with_rank
from duecast.operators.reshaping import melt_categories, name_features
from duecast.settings import LOAN_DAY_KEYS

LEVELS_SCHEMA = "feature string, level string, code int"
LIFTS_SCHEMA = "feature string, level string, lift double"

# Prior weight, in rows, for smoothing each level's positive rate towards the overall rate.
SMOOTHING_ROWS = 50


def fit_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign ordinal codes to each feature's distinct values, starting from 0 in code-point order."""
    levels_df = melt_categories(df, features).distinct()
    ranked_df = name_features(with_rank(levels_df, ["feature_no"], ["value"]), features)
    return ranked_df.selectExpr("feature", "value AS level", "int(rank - 1) AS code")


def fit_lifts(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Fit a target encoding: each level's smoothed positive rate minus the overall rate.

    Unlike alphabetical codes, this gives trees a meaningful order to split on.
    """
    df = df.filter(is_labelled(label))
    levels_df = (
        melt_categories(df, features, label)
        .groupBy("feature_no", "value")
        .agg(F.count("*").alias("n"), F.sum(label).alias("positives"))
    )
    levels_df = join_group_summary(levels_df, df.agg(F.avg(label).alias("overall")), ())
    lift_sql = f"(positives - n * overall) / (n + {SMOOTHING_ROWS}) AS lift"
    return name_features(levels_df, features).selectExpr(
        "feature", "value AS level", lift_sql
    )


def with_level_values(
    df: DataFrame,
    levels_df: DataFrame,
    value_col: str,
    defaults: Mapping[str, float | None],
) -> DataFrame:
    """Add `<feature>_<value_col>` for each feature in `defaults`, using its default for unseen levels.

    `levels_df` is a stored lookup table of `feature`, `level` and `value_col`. Each feature's lookup is sized
    separately and broadcast. Only features with too many levels need a shuffle join, with their skewed keys salted.
    """
    oversized_features = find_oversized_groups(
        levels_df.filter(F.col("feature").isin(*defaults)), "feature"
    )
    encoded_df = df
    salt_cols = [
        name for name in df.columns if name.lower() in LOAN_DAY_KEYS
    ] or df.columns
    for feature, default in defaults.items():
        lookup_df = levels_df.filter(F.col("feature") == feature).selectExpr(
            "level AS _level", f"{value_col} AS _value"
        )
        encoded_df = encoded_df.withColumn("_level", category(feature))
        if feature in oversized_features:
            encoded_df = join_salted(
                encoded_df,
                lookup_df,
                ["_level"],
                crowded_keys(df, [category(feature)]),
                salt_cols,
            )
        else:
            encoded_df = encoded_df.join(F.broadcast(lookup_df), "_level", "left")
        encoded_value = F.coalesce("_value", F.lit(default))
        encoded_df = encoded_df.withColumn(
            f"{feature}_{value_col}", encoded_value
        ).drop("_level", "_value")
    return encoded_df


def with_codes(
    df: DataFrame, levels_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `<feature>_code` from stored levels. Unseen values get the first unused code."""
    cardinalities = dict(
        levels_df.filter(F.col("feature").isin(*features))
        .groupBy("feature")
        .count()
        .collect()
    )
    return with_level_values(
        df,
        levels_df,
        "code",
        {feature: cardinalities.get(feature, 0) for feature in features},
    )


def with_lifts(
    df: DataFrame, lifts_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add `<feature>_lift` from stored lifts. Unseen values get a lift of 0, which corresponds to the overall rate."""
    return with_level_values(df, lifts_df, "lift", dict.fromkeys(features, 0.0))
