"""Champion/challenger A/B testing of two models on disjoint halves of the loans."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.dates import week_start
from duecast.functions.numbers import finite_or_null, sum_money, safe_rate
from duecast.operators.joins import join_group_summary
from duecast.operators.modules import pivot_model_scores
from duecast.operators.ordering import with_rank
from duecast.operators.thresholds import choose_thresholds, is_flagged
from duecast.operators.versions import get_current_model_scores, get_latest_records
from duecast.settings import (
    CHALLENGER_MODEL,
    COVERAGE_TARGET,
    CURE_MODEL,
    LOAN_DAY_KEYS,
    SEED,
)
from duecast.sources.scratch import checkpoint_df

COMPARED_MODELS = (CURE_MODEL, CHALLENGER_MODEL)

# The call list covers loans that aren't expected to self-cure: all but the highest-scoring 35%.
LISTED_SHARE = 0.65

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z_SCORE = 1.96


def assign_arms(
    df: DataFrame,
    arms: Sequence[str] = ("A", "B"),
    seed: int = SEED,
    key: str = "loan_id",
) -> DataFrame:
    """Randomly assign the distinct keys to two arms: `floor(n / 2)` to the first and the rest to the second.

    Keys are ordered by a hash of the seed and the key, so the assignment is deterministic regardless of row
    order, partitioning or task retries.
    """
    first_arm, second_arm = arms
    keys = df.select(key).dropna().distinct()
    ranked = with_rank(
        keys, (), [F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), key]
    )
    return ranked.select(
        key,
        F.when(F.expr("rank <= group_size DIV 2"), first_arm)
        .otherwise(second_arm)
        .alias("arm"),
    )


def get_arm_cases(
    model_scores: DataFrame, arms: DataFrame, models: Sequence[str] = COMPARED_MODELS
) -> DataFrame:
    """Return each loan's current finite scores from the model its arm is named after, tagged with `model_type`."""
    scores = get_current_model_scores(model_scores, *models).filter(
        finite_or_null("score").isNotNull()
    )
    arm_scores = scores.join(
        arms.selectExpr("loan_id", "arm AS model_name"),
        ["loan_id", "model_name"],
        "left_semi",
    )
    return arm_scores.selectExpr(
        "full_date", "loan_id", "model_name AS model_type", "score"
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their `rank`."""
    # Up to this threshold, Spark applies the group limit within each task before the shuffle.
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    else:
        ranked = with_rank(df, by, order_by).drop("group_size")
    return ranked.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def is_in_top_share(share: float) -> Column:
    """Check whether a `with_rank` row is among its group's first `ceil(share * size)`, using integer arithmetic."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, got {share}")
    fraction = Fraction(share).limit_denominator(1_000_000)
    return (F.col("rank") - 1) * fraction.denominator < F.col(
        "group_size"
    ) * fraction.numerator


def rank_cases(cases: DataFrame, share: float = LISTED_SHARE) -> DataFrame:
    """Add each case's `call_rank` within its arm and day, least likely to cure first, and the `listed` flag."""
    ranked = with_rank(cases, ["model_type", "full_date"], ["score", "loan_id"])
    return ranked.select(
        *cases.columns,
        F.col("rank").alias("call_rank"),
        is_in_top_share(share).alias("listed"),
    )


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_col: str = "model_type"
) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column with the name of each row's source."""
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()],
    )


def with_next_day_outcomes(cases: DataFrame, loan_days: DataFrame) -> DataFrame:
    """Add each case's next-day `dpd` and `paid_amount`, or nulls if that day wasn't loaded."""
    latest = get_latest_records(
        loan_days.select(*LOAN_DAY_KEYS, "dpd", "paid_amount", "loaded_at"),
        LOAN_DAY_KEYS,
        "loaded_at",
    )
    outcomes = latest.select(
        "loan_id", F.date_sub("full_date", 1).alias("full_date"), "dpd", "paid_amount"
    )
    return cases.join(outcomes, list(LOAN_DAY_KEYS), "left")


def arm_results(ranked_cases: DataFrame, loan_days: DataFrame) -> DataFrame:
    """Aggregate the next-day cure rate and amount collected by arm, week and `listed` flag."""
    return (
        with_next_day_outcomes(ranked_cases, loan_days)
        .groupBy("model_type", week_start("full_date").alias("week_start"), "listed")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_distinct("loan_id").alias("n_loans"),
            F.count("dpd").alias("n_known"),
            F.expr("count_if(dpd = 0) AS n_cured"),
            safe_rate(F.expr("count_if(dpd = 0)"), F.count("dpd")).alias("cure_rate"),
            sum_money("paid_amount").alias("collected"),
        )
    )


def _running_moments(
    cases: DataFrame, loan_days: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Sum the moments of each loan's cumulative cases `n` and cures `c` by week and arm, as `<term>_<arm index>`.

    Each loan-week contributes only its delta to the sums, which avoids repeating a loan for every later week.
    """
    terms = {
        "loans": "int({n} > 0)",
        "n": "{n}",
        "c": "{c}",
        "nn": "{n} * {n}",
        "nc": "{n} * {c}",
        "cc": "{c} * {c}",
    }
    running_window = Window.partitionBy("model_type", "loan_id").orderBy("week_start")
    loan_weeks = (
        with_next_day_outcomes(cases, loan_days)
        .filter("dpd IS NOT NULL")
        .groupBy("model_type", "loan_id", week_start("full_date").alias("week_start"))
        .agg(F.count("*").alias("new_n"), F.expr("count_if(dpd = 0) AS new_c"))
        .withColumns(
            {
                "n": F.sum("new_n").over(running_window),
                "c": F.sum("new_c").over(running_window),
            }
        )
    )
    deltas = {
        f"{name}_{index}": F.when(
            F.col("model_type") == arm,
            F.expr(
                f"{term.format(n='n', c='c')} - {term.format(n='(n - new_n)', c='(c - new_c)')}"
            ),
        ).otherwise(0)
        for index, arm in enumerate(models)
        for name, term in terms.items()
    }
    weekly = loan_weeks.groupBy("week_start").agg(
        *[F.sum(delta).alias(name) for name, delta in deltas.items()]
    )
    return weekly.withColumns(
        {name: F.sum(name).over(Window.orderBy("week_start")) for name in deltas}
    )


def arm_significance(
    cases: DataFrame, loan_days: DataFrame, models: Sequence[str] = COMPARED_MODELS
) -> DataFrame:
    """Run a z-test for each week on the difference between the two arms' cumulative next-day cure rates.

    The unit of randomisation is the loan, not the loan-day, so the standard error is clustered by loan.
    """

    def variance_sql(index: int) -> str:
        n, c, nn, nc, cc = (
            f"CAST({name}_{index} AS DECIMAL(38, 0))"
            for name in ("n", "c", "nn", "nc", "cc")
        )
        # Sum the squared residuals in integer arithmetic, so identical per-loan rates give exactly 0.
        residuals = (
            f"double({cc} * {n} * {n} - 2 * {nc} * {c} * {n} + {nn} * {c} * {c})"
        )
        return f"try_divide(loans_{index} * {residuals}, (loans_{index} - 1) * pow(n_{index}, 4))"

    arms = list(enumerate(name.lower() for name in models))
    rate_diffs = _running_moments(cases, loan_days, models).selectExpr(
        "week_start",
        *[f"loans_{index} AS {arm}_loans" for index, arm in arms],
        *[
            f"try_divide(c_{index}, n_{index}) AS {arm}_cure_rate"
            for index, arm in arms
        ],
        "try_divide(c_0, n_0) - try_divide(c_1, n_1) AS rate_gap",
        f"sqrt({variance_sql(0)} + {variance_sql(1)}) AS std_error",
    )
    z_score = F.try_divide("rate_gap", "std_error")
    is_significant = F.coalesce(F.abs(z_score) > CRITICAL_Z_SCORE, F.lit(False))
    return rate_diffs.withColumns(
        {"z_score": z_score, "is_significant": is_significant}
    )


def flag_agreement(
    model_scores: DataFrame,
    models: Sequence[str] = COMPARED_MODELS,
    target: float = COVERAGE_TARGET,
) -> DataFrame:
    """Return each model's daily threshold and the flag agreement counts, over the loans scored by both models."""
    first, second = columns = [name.lower() for name in models]
    pairs = checkpoint_df(
        pivot_model_scores(model_scores, dict(zip(models, columns)))
        .select("full_date", *columns)
        .dropna()
    )
    scores = pairs.unpivot("full_date", columns, "model", "score")
    thresholds = (
        choose_thresholds(scores, "score", targets=[target], by=["full_date", "model"])
        .groupBy("full_date")
        .agg(
            *[
                F.max(F.when(F.col("model") == c, F.col("threshold"))).alias(
                    f"{c}_threshold"
                )
                for c in columns
            ]
        )
    )
    first_flag, second_flag = (
        is_flagged(column, F.col(f"{column}_threshold")) == 1 for column in columns
    )
    return (
        join_group_summary(pairs, thresholds, ["full_date"])
        .groupBy("full_date")
        .agg(
            F.count("*").alias("n_pairs"),
            *[
                F.max(f"{column}_threshold").alias(f"{column}_threshold")
                for column in columns
            ],
            F.count_if(first_flag & second_flag).alias("n_both"),
            F.count_if(first_flag & ~second_flag).alias(f"n_{first}_only"),
            F.count_if(~first_flag & second_flag).alias(f"n_{second}_only"),
            F.count_if(~first_flag & ~second_flag).alias("n_neither"),
        )
    )
