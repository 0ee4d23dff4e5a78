"""Reconcile two snapshots row by row and column by column before one replaces the other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.categories import category_sql
from duecast.functions.dates import to_day
from duecast.functions.sql import double_array
from duecast.operators.cleaning import finite_doubles_sql, require_columns
from duecast.operators.joins import HOT_KEY_SHARE, salted_join
from duecast.operators.reshaping import melt, name_features
from duecast.settings import LOAN_DAY_KEYS, MISSING_CATEGORY
from duecast.sources.scratch import checkpoint_df

TOLERANCE = 1e-6
OUTCOMES = (
    "n_agree",
    "n_differ",
    "n_missing_upstream",
    "n_missing_built",
    "n_missing_both",
)
_BLOOM_FILTER_WORDS = 1 << 19


def _pack_rows(
    df: DataFrame, prefix: str, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> DataFrame:
    """Pack each row into a `loan_day` join key, a numeric array and a string array.

    The key is null if either the loan or the day is null. Missing values in the arrays are null.
    """
    strings_sql = ", ".join(
        f"nullif({category_sql(name)}, '{MISSING_CATEGORY}')" for name in string_cols
    )
    return df.select(
        F.concat(
            F.col("loan_id").cast("string"),
            F.lit("/"),
            to_day("full_date").cast("string"),
        ).alias("loan_day"),
        double_array(finite_doubles_sql(df, numeric_cols)).alias(f"{prefix}_numbers"),
        F.expr(f"CAST(array({strings_sql}) AS ARRAY<STRING>) AS {prefix}_texts"),
    )


def _bloom_prefilter(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Keep the rows whose `loan_day` is in `other_df`, plus a few false positives.

    Broadcasts a fixed-size Bloom filter, so `df` is not shuffled.
    """
    word = F.pmod(F.xxhash64("loan_day"), F.lit(_BLOOM_FILTER_WORDS))
    bit = "shiftleft(1L, pmod(hash(loan_day), 64))"
    bloom_df = checkpoint_df(
        other_df.groupBy(word.alias("_word")).agg(F.expr(f"bit_or({bit}) AS _bits"))
    )
    return df.join(
        F.broadcast(bloom_df),
        (word == F.col("_word")) & F.expr(f"(_bits & {bit}) != 0"),
        "left_semi",
    )


def _comparison_sql(suffix: str, match_sql: str, diff_sql: str) -> str:
    """Build SQL for an array holding each value pair's index in `OUTCOMES` and its difference."""
    outcome_sql = f"""CASE WHEN a IS NULL AND b IS NULL THEN 4 WHEN b IS NULL THEN 3 WHEN a IS NULL THEN 2
        WHEN {match_sql} THEN 0 ELSE 1 END"""
    return f"zip_with(upstream_{suffix}, built_{suffix}, (a, b) -> struct({outcome_sql} AS outcome, {diff_sql} AS gap))"


def _row_counts(
    upstream_df: DataFrame, built_df: DataFrame
) -> tuple[dict[str, int], bool]:
    """Return the matched and unmatched row counts, and whether `upstream_df` is free of hot loan-day keys."""
    union_df = upstream_df.selectExpr("loan_day", "true AS is_upstream").union(
        built_df.selectExpr("loan_day", "false")
    )
    key_counts_df = union_df.groupBy("loan_day").agg(
        F.expr("count_if(is_upstream) AS a"), F.expr("count_if(NOT is_upstream) AS b")
    )
    matched_sql = "loan_day IS NOT NULL AND a > 0 AND b > 0"
    if_branches = {"n_pairs": "a, 0", "n_upstream_only": "0, a", "n_built_only": "0, b"}
    sum_exprs = [
        f"coalesce(sum(IF({matched_sql}, {branches})), 0) AS {name}"
        for name, branches in if_branches.items()
    ]
    balanced_sql = f"coalesce(max(IF(loan_day IS NULL, 0, a)) <= {HOT_KEY_SHARE} * sum(a), true) AS balanced"
    counts = key_counts_df.selectExpr(*sum_exprs, balanced_sql).first()
    return {name: counts[name] for name in if_branches}, counts.balanced


def reconcile(
    upstream_df: DataFrame, built_df: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare `built_df` with `upstream_df` over matched rows, returning one report row per non-key built column.

    Both inputs should be materialised. `built_df` has one row per loan and calendar day, while `upstream_df` may have
    duplicate or missing keys; unmatched rows are counted. `user_id` and the string and date columns of `built_df` are
    compared as strings, with placeholders treated as missing. All other columns are compared as numbers, which match
    within `tolerance` times the larger magnitude. `mean_abs_gap` is averaged over mismatched numbers only.

    The inputs are compared in a single join that does not shuffle hot loan-day keys, and tasks emit only counts.
    """
    require_columns(upstream_df, built_df.columns, "The comparison")
    dtypes = {
        name: data_type
        for name, data_type in built_df.dtypes
        if name not in LOAN_DAY_KEYS
    }
    string_cols = [
        name
        for name, data_type in dtypes.items()
        if name == "user_id" or data_type in ("string", "date")
    ]
    numeric_cols = [name for name in dtypes if name not in string_cols]
    left_df = _pack_rows(upstream_df, "upstream", numeric_cols, string_cols)
    right_df = _pack_rows(built_df, "built", numeric_cols, string_cols)

    numeric_sql = _comparison_sql(
        "numbers",
        f"abs(a - b) <= {tolerance!r}D * greatest(abs(a), abs(b))",
        "abs(a - b)",
    )
    comparisons = F.expr(
        f"concat({numeric_sql}, {_comparison_sql('texts', 'a = b', 'double(NULL)')})"
    )
    row_counts, is_balanced = _row_counts(left_df, right_df)
    matched_df = salted_join(
        left_df,
        _bloom_prefilter(right_df, left_df),
        "loan_day",
        "inner",
        packed=True,
        balanced=is_balanced,
    )
    outcomes_df = melt(matched_df, comparisons).select("feature_no", "value.*")
    all_columns_df = built_df.sparkSession.range(
        len(dtypes), numPartitions=1
    ).selectExpr("int(id) AS feature_no")
    report_df = (
        outcomes_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("feature_no")
        .agg(
            *[
                F.lit(count).cast("bigint").alias(name)
                for name, count in row_counts.items()
            ],
            *[
                F.count_if(F.col("outcome") == index).alias(name)
                for index, name in enumerate(OUTCOMES)
            ],
            F.expr("avg(IF(outcome = 1, gap, NULL)) AS mean_abs_gap"),
        )
    )
    return name_features(report_df, [*numeric_cols, *string_cols], "column_name")
