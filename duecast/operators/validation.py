"""Pre-scoring checks that the manifests match the snapshot and that the snapshot is safe to merge."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.categories import is_labelled
from duecast.functions.dates import to_day
from duecast.operators.joins import fits_broadcast, null_safe_join, join_group_summary
from duecast.operators.profiling import fill_counts
from duecast.settings import LABEL_COLUMN
from duecast.sources.manifests import OTHERS, Manifest
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import checkpoint_df, staged


def audit_manifest(snapshot_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the role, model input position and non-null count of each feature in either manifest or the snapshot."""
    type_line_counts = Counter(name for name, _ in manifest.type_lines)
    positions = {
        name: position
        for position, name in reversed(list(enumerate(manifest.inputs, start=1)))
    }
    features_df = create_small_df(
        snapshot_df.sparkSession,
        [
            (name, manifest.role(name), type_line_counts[name], positions.get(name))
            for name in dict.fromkeys(
                [*manifest.inputs, *type_line_counts, *snapshot_df.columns]
            )
        ],
        "feature string, feature_role string, type_lines bigint, model_position int",
    )
    fill_counts_df = fill_counts(snapshot_df).selectExpr(
        "column_name AS feature", "true AS is_column", "n_filled"
    )
    return features_df.join(fill_counts_df, "feature", "left").fillna(
        {"is_column": False}
    )


def find_input_problems(audit_df: DataFrame) -> DataFrame:
    """Return the audited model inputs that are 'absent', 'untyped' or 'never_filled', one row per problem."""
    problems = F.array(
        F.when(~F.col("is_column"), "absent"),
        F.when(F.col("feature_role") == OTHERS, "untyped"),
        F.when(F.col("n_filled") == 0, "never_filled"),
    )
    inputs_df = audit_df.filter("model_position IS NOT NULL")
    return inputs_df.select(
        "feature",
        "model_position",
        F.explode(F.array_compact(problems)).alias("problem"),
    )


def _find_invalid_keys(keys_df: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Return the distinct invalid (loan, user, day, label check) combinations, each with its first failure reason."""
    duplicates_df = (
        keys_df.filter("loan_id IS NOT NULL")
        .groupBy("loan_id", "day")
        .agg(F.expr("count(*) > 1 AS repeated"))
        .filter("repeated")
    )
    reason_sql = """CASE WHEN owner IS NULL THEN 'unknown_loan'
                     WHEN owner != user_id THEN 'wrong_user'
                     WHEN bad_label THEN 'bad_label'
                     WHEN repeated THEN 'repeated_key' END AS reason"""
    # Exclude null keys from the joins to avoid skew, since they would all go to one task.
    has_null_key = F.expr("loan_id IS NULL OR user_id IS NULL OR day IS NULL")
    return (
        keys_df.filter(~has_null_key)
        .distinct()
        .join(loans_df.selectExpr("loan_id", "user_id AS owner"), "loan_id", "left")
        .join(duplicates_df, ["loan_id", "day"], "left")
        .selectExpr(*keys_df.columns, reason_sql)
        .filter("reason IS NOT NULL")
        .unionByName(
            keys_df.filter(has_null_key)
            .distinct()
            .withColumn("reason", F.lit("null_key"))
        )
    )


def split_valid_invalid(
    snapshot_df: DataFrame, loans_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the snapshot into rows that can be merged into a master table and invalid rows with a `reason`.

    The checks run on the key columns only, and only invalid keys are joined back. The wide rows are therefore not
    shuffled unless the invalid keys are too large to broadcast, in which case both outputs share one shuffle. Even
    then, rows with hot or null keys are not shuffled.
    """
    key_exprs = {
        "loan_id": F.col("loan_id"),
        "user_id": F.col("user_id"),
        "day": to_day("full_date"),
        "bad_label": ~is_labelled(LABEL_COLUMN),
    }
    invalid_keys_df = checkpoint_df(
        _find_invalid_keys(
            snapshot_df.select(*[expr.alias(name) for name, expr in key_exprs.items()]),
            loans_df,
        )
    )
    if fits_broadcast(invalid_keys_df):
        validated_df = null_safe_join(
            snapshot_df, F.broadcast(invalid_keys_df), key_exprs
        )
    else:
        join_keys = {f"_checked_{name}": expr for name, expr in key_exprs.items()}
        reasons_df = invalid_keys_df.withColumnsRenamed(dict(zip(key_exprs, join_keys)))
        validated_df = staged(
            join_group_summary(
                snapshot_df.withColumns(join_keys), reasons_df, list(join_keys)
            ).drop(*join_keys)
        )
    return validated_df.filter("reason IS NULL").drop("reason"), validated_df.filter(
        "reason IS NOT NULL"
    )
