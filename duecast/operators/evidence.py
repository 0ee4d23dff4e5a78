"""Weight of evidence (WoE) and information value (IV): the univariate predictive power of each feature."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from duecast.functions.categories import is_labelled
from duecast.functions.sql import as_column, double_array, quoted
from duecast.operators.binning import DECILES, MISSING_BIN, decile_bins
from duecast.operators.cleaning import finite_doubles_sql, require_columns
from duecast.operators.drift import floored_share
from duecast.operators.encoding import with_level_values
from duecast.operators.isotonic import fit_isotonic_blocks
from duecast.operators.joins import join_group_summary
from duecast.operators.reshaping import melt_categories, melt_numbers, name_features
from duecast.settings import IV_THRESHOLD, MISSING_CATEGORY
from duecast.sources.manifests import CATEGORICAL, MAX_LINES, NUMERICAL
from duecast.sources.metadata import collect_at_most
from duecast.sources.scratch import checkpoint_df

RISING = "rising"
FALLING = "falling"


def _decile_counts(
    df: DataFrame, features: Sequence[str], outcome: Column
) -> DataFrame:
    bins = name_features(
        decile_bins(melt_numbers(df, features, outcome), ["feature_no"], ["n_cured"]),
        features,
    )
    bin_name = F.when(F.col("bin") == MISSING_BIN, MISSING_CATEGORY).otherwise(
        F.col("bin").cast("string")
    )
    return bins.withColumns({"bin": bin_name, "feature_role": F.lit(NUMERICAL)})


def _level_counts(df: DataFrame, features: Sequence[str], outcome: Column) -> DataFrame:
    levels = (
        melt_categories(df, features, outcome)
        .groupBy("feature_no", F.col("value").alias("bin"))
        .agg(F.count("*").alias("n"), F.sum("n_cured").alias("n_cured"))
    )
    return name_features(levels, features).withColumn(
        "feature_role", F.lit(CATEGORICAL)
    )


def compute_woe(
    df: DataFrame, label: str, numerical: Sequence[str], categorical: Sequence[str] = ()
) -> DataFrame:
    """Return one row per feature and non-empty bin, with its label counts, `woe` and IV contribution.

    Numerical features are binned by decile, with the bin boundary in `upper_edge`. Categorical features get one
    bin per level. Missing values go to the 'missing' bin. WoE is null unless both classes are present.
    """
    df = df.filter(is_labelled(label))
    outcome = as_column(label).alias("n_cured")
    bins = _decile_counts(df, numerical, outcome)
    if categorical:
        bins = bins.unionByName(
            _level_counts(df, categorical, outcome), allowMissingColumns=True
        )

    totals = df.select(outcome).selectExpr(
        "sum(n_cured) AS all_cured", "sum(1 - n_cured) AS all_not_cured"
    )
    return _with_woe_and_iv(
        join_group_summary(bins, totals, ()).withColumn(
            "n_not_cured", F.expr("n - n_cured")
        )
    )


def _with_woe_and_iv(bins: DataFrame, *extra_cols: str) -> DataFrame:
    cured = floored_share("n_cured", "all_cured")
    not_cured = floored_share("n_not_cured", "all_not_cured")
    woe = F.log(cured / not_cured)
    return bins.select(
        "feature",
        "feature_role",
        "bin",
        *extra_cols,
        "upper_edge",
        "n_cured",
        "n_not_cured",
        woe.alias("woe"),
        ((cured - not_cured) * woe).alias("iv_part"),
    )


def _with_direction(bins: DataFrame) -> DataFrame:
    """Add `direction`: falling if cured rows have the lower mean bin index, else rising. The comparison is exact."""

    def sum_bins(sql_expr: str) -> Column:
        non_missing_sum = F.expr(f"sum(IF(place IS NULL, 0, {sql_expr}))")
        return non_missing_sum.over(Window.partitionBy("feature")).cast("decimal(18)")

    falling = sum_bins("place * n_cured") * sum_bins("n_not_cured") < sum_bins(
        "place * n_not_cured"
    ) * sum_bins("n_cured")
    indexed_bins = bins.withColumn("place", F.col("bin").try_cast("int"))
    return indexed_bins.withColumn(
        "direction", F.when(falling, FALLING).otherwise(RISING)
    )


def compute_monotonic_woe(woe_df: DataFrame) -> DataFrame:
    """Merge the numerical bins from `compute_woe` until each feature's cure rate is monotonic.

    The merged rates are the isotonic fit in the feature's `direction`. The 'missing' bin is never merged. The
    result keeps the input columns, so it can be passed to `compute_information_values` and `with_woe_inputs`.
    """
    bins = checkpoint_df(
        _with_direction(woe_df.filter(F.col("feature_role") == NUMERICAL))
    )
    by = ["feature", "feature_role", "direction"]
    is_rising = f"direction = '{RISING}'"
    # Negate the bin edges of falling features so that an increasing fit handles both directions.
    score = f"IF({is_rising}, 1, -1) * coalesce(upper_edge, double('inf')) AS score"
    counts = bins.filter("place IS NOT NULL").selectExpr(
        *by, score, "n_cured AS positives", "n_not_cured AS negatives"
    )
    feature_window = Window.partitionBy("feature")
    edge_window = feature_window.orderBy("edge")
    merged = (
        fit_isotonic_blocks(counts, by)
        .selectExpr(
            *by,
            f"IF({is_rising}, high, -low) AS edge",
            "positives AS n_cured",
            "negatives AS n_not_cured",
        )
        .withColumn("bin", (F.row_number().over(edge_window) - 1).cast("string"))
        .withColumn(
            "upper_edge",
            F.when(F.lead("edge").over(edge_window).isNotNull(), F.col("edge")),
        )
        .drop("edge")
    )
    all_bins = merged.union(bins.filter("place IS NULL").select(*merged.columns))
    totals = {
        f"all_{label}": F.sum(f"n_{label}").over(feature_window)
        for label in ("cured", "not_cured")
    }
    return _with_woe_and_iv(all_bins.withColumns(totals), "direction")


def compute_information_values(
    woe_df: DataFrame, threshold: float = IV_THRESHOLD
) -> DataFrame:
    """Return each feature's bin count, its information value, and whether that value meets the threshold."""
    return woe_df.groupBy("feature", "feature_role").agg(
        F.count("*").alias("n_bins"),
        F.sum("iv_part").alias("iv"),
        F.coalesce(F.sum("iv_part") >= threshold, F.lit(False)).alias("is_selected"),
    )


def _woe_sql(value_sql: str, bins: Sequence[Row]) -> str:
    """Build a CASE expression that maps a number to its bin's WoE, or to null if the bin had no training rows."""
    woe_by_bin = {
        row.bin: "NULL" if row.woe is None else f"{row.woe!r}D" for row in bins
    }
    branches = [
        f"WHEN {value_sql} IS NULL THEN {woe_by_bin.get(MISSING_CATEGORY, 'NULL')}"
    ]
    for row in sorted(
        (row for row in bins if row.bin != MISSING_CATEGORY),
        key=lambda row: int(row.bin),
    ):
        clause = (
            "ELSE"
            if row.upper_edge is None
            else f"WHEN {value_sql} <= {row.upper_edge!r}D THEN"
        )
        branches.append(f"{clause} {woe_by_bin[row.bin]}")
    return f"CASE {' '.join(branches)} END"


def with_woe_inputs(df: DataFrame, woe_df: DataFrame) -> DataFrame:
    """Add `woe_inputs`, an array with the WoE encoding of each feature in the stored `woe_df`, sorted by feature name.

    Bins unseen in training are encoded as 0 and counted in `n_unseen`. No label is needed and nothing is fitted.
    Numerical features have few bins, so they are inlined as CASE expressions; categorical levels are joined.
    """
    roles = dict(
        collect_at_most(
            woe_df.select("feature", "feature_role").distinct(),
            MAX_LINES,
            "The feature list",
        )
    )
    require_columns(df, roles, "Encoding by weight of evidence")
    bins = defaultdict(list)
    numerical_df = woe_df.filter(F.col("feature_role") == NUMERICAL)
    for row in collect_at_most(
        numerical_df, (DECILES + 1) * len(roles), "The table of numerical bins"
    ):
        bins[row.feature].append(row)

    levels = woe_df.selectExpr("feature", "bin AS level", "woe")
    encoded = with_level_values(
        df, levels, "woe", {name: None for name in roles if name not in bins}
    )
    woe_exprs = {
        name: _woe_sql(f"_numbers[{index}]", bins[name])
        for index, name in enumerate(bins)
    }
    return (
        encoded.withColumn("_numbers", double_array(finite_doubles_sql(df, list(bins))))
        .withColumn(
            "_found",
            double_array(
                woe_exprs.get(name, quoted(f"{name}_woe")) for name in sorted(roles)
            ),
        )
        .selectExpr(
            *map(quoted, df.columns),
            "transform(_found, weight -> coalesce(weight, 0D)) AS woe_inputs",
            "size(filter(_found, weight -> weight IS NULL)) AS n_unseen",
        )
    )
