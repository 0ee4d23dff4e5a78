"""Queries for feature selection, dimensionality reduction and model training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.jobs import selection, training
from duecast.jobs.combiner import train_combiner
from duecast.jobs.promotion import run_champion_challenger
from duecast.models.combiner import Combiner
from duecast.models.components import Components, fit_pca
from duecast.models.loading import load_model
from duecast.models.mixed import MixedModel
from duecast.models.pipelines import SparkPipeline
from duecast.models.trees import TreeModel
from duecast.operators.evidence import compute_information_values, with_woe_inputs
from duecast.operators.modules import get_module_scores
from duecast.operators.periods import (
    VALIDATION,
    sample_period,
    get_training_rows,
    is_up_to,
)
from duecast.operators.thresholds import flag_top_share
from duecast.session import run_concurrently
from duecast.settings import (
    CATEGORY_COLUMNS,
    CURE_MODEL,
    FLAG_COLUMN,
    LABEL_COLUMN,
    LOAN_DAY_KEYS,
    SAMPLE_PERIODS,
    SCORE,
)
from duecast.sources.lake import Lake
from duecast.sources.scratch import checkpoint_df
from duecast.sources.warehouse import Warehouse


def _model_folder(spark: SparkSession, name: str) -> str:
    return Warehouse.scratch(spark).folder("models", name)


def woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin every typed feature on the training set, then write and return each bin's weight of evidence (WoE)."""
    lake = Lake(spark, data_dir)
    train_df = get_training_rows(lake["feature_base"], LABEL_COLUMN)
    woe_table = selection.write_woe(train_df, lake.manifest(), Warehouse.scratch(spark))
    return woe_table.read().select("feature", "bin", "n_cured", "n_not_cured", "woe")


def monotone_woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each numerical feature's bins until the cure rate is monotonic, write them, and add information values."""
    lake = Lake(spark, data_dir)
    train_df = get_training_rows(lake["feature_base"], LABEL_COLUMN)
    bins_df = selection.write_monotonic_woe(
        train_df, lake.manifest(), Warehouse.scratch(spark)
    ).read()
    return bins_df.join(compute_information_values(bins_df), "feature").select(
        "feature",
        "bin",
        "direction",
        "upper_edge",
        "n_cured",
        "n_not_cured",
        "woe",
        "iv",
        "is_selected",
    )


def apply_woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training bins of the features selected by information value, and WoE-encode every snapshot row."""
    lake = Lake(spark, data_dir)
    snapshot_df = lake["feature_base"]
    woe_table = selection.write_selected_woe(
        get_training_rows(snapshot_df, LABEL_COLUMN),
        lake.manifest(),
        Warehouse.scratch(spark),
    )
    return with_woe_inputs(snapshot_df, woe_table.read()).select(
        *LOAN_DAY_KEYS, "woe_inputs", "n_unseen"
    )


def select_by_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each typed feature's information value (IV), and write those with IV >= 0.01 to a typed manifest."""
    lake = Lake(spark, data_dir)
    train_df = get_training_rows(lake["feature_base"], LABEL_COLUMN)
    iv_df, _ = selection.select_by_information_value(
        train_df, lake.manifest(), _model_folder(spark, "informative")
    )
    return iv_df


def select_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numerical features by tree-based feature importance, and write the top 100 as a model input list."""
    lake = Lake(spark, data_dir)
    train_df = get_training_rows(lake["feature_base"], LABEL_COLUMN)
    return selection.select_by_feature_importance(
        train_df, lake.manifest(), _model_folder(spark, "important")
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest principal components that explain 70% of the variance of the cure model's inputs."""
    lake = Lake(spark, data_dir)
    return fit_pca(
        lake["feature_base"], lake.manifest(CURE_MODEL).distinct_inputs
    ).explained_variance(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the training period, save it, and project every snapshot row onto the components."""
    lake = Lake(spark, data_dir)
    model_dir = _model_folder(spark, "reduction")
    snapshot_df = lake["feature_base"]
    fit_pca(
        get_training_rows(snapshot_df, None), lake.manifest(CURE_MODEL).distinct_inputs
    ).save(spark, model_dir)
    projected_df = snapshot_df.select(
        *LOAN_DAY_KEYS,
        Components.load(spark, model_dir).coordinates(snapshot_df).alias("coordinates"),
    )
    squared_norm = F.aggregate("coordinates", F.lit(0.0), lambda acc, x: acc + x * x)
    return projected_df.select(
        *LOAN_DAY_KEYS,
        F.size("coordinates").alias("n_components"),
        "coordinates",
        squared_norm.alias("squared_length"),
    )


def train_cure_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted-tree cure model, then score the training sample and all later rows."""
    lake = Lake(spark, data_dir)
    run = training.train_cure_model(
        lake["feature_base"], lake.manifest(CURE_MODEL), _model_folder(spark, "cure")
    )
    return run.scored


def categorical_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a cure model with native categorical splits, and publish its out-of-time scores."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    model_dir = warehouse.folder("models", "categorical")
    run = training.train_categorical_model(
        lake["feature_base"], lake.manifest(CURE_MODEL), model_dir, warehouse, "sets"
    )
    return run.rows().selectExpr(
        *LOAN_DAY_KEYS, "int(n_unseen) AS n_unseen", SCORE, FLAG_COLUMN, LABEL_COLUMN
    )


def compare_category_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the out-of-time ranking performance of native categorical splits and lift-based target encoding."""
    lake = Lake(spark, data_dir)
    model_classes = {"sets": SparkPipeline, "lifts": MixedModel}
    train_args = (
        get_training_rows(lake["feature_base"], LABEL_COLUMN),
        lake.manifest(CURE_MODEL),
        CATEGORY_COLUMNS,
        LABEL_COLUMN,
    )
    model_dirs = {name: _model_folder(spark, name) for name in model_classes}

    def train_and_save(name: str) -> None:
        model_classes[name].train(*train_args).save(spark, model_dirs[name])

    run_concurrently(spark, *[partial(train_and_save, name) for name in model_classes])
    return training.compare_models(lake["feature_base"], model_dirs)


def promote_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a champion/challenger test of the cure model on the validation period, and score later rows with the winner."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    model_dir = warehouse.folder("models", CURE_MODEL)
    TreeModel.from_lake(lake, CURE_MODEL).save(spark, model_dir)
    result = run_champion_challenger(lake["feature_base"], warehouse, model_dir)

    df = (
        lake["feature_base"]
        .filter(~is_up_to(SAMPLE_PERIODS.oot_end))
        .withColumn("sample_period", sample_period())
    )
    versions = {
        "champion_pd": result.champion_version,
        "challenger_pd": result.challenger_version,
        "live_pd": None,
    }
    for score_col, version in versions.items():
        df = load_model(spark, model_dir, version).score(df, score_col)
    return df.select(
        *LOAN_DAY_KEYS,
        LABEL_COLUMN,
        "sample_period",
        "champion_pd",
        "challenger_pd",
        F.lit(result.champion_gini).cast("double").alias("champion_gini"),
        F.lit(result.challenger_gini).cast("double").alias("challenger_gini"),
        F.lit(result.live_model).alias("live_model"),
        F.expr(f"IF(sample_period = '{VALIDATION}', champion_pd, live_pd) AS {SCORE}"),
    )


def train_reduced_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features by information value, reduce them with PCA, train a model, and score out-of-time rows."""
    lake = Lake(spark, data_dir)
    run = training.train_reduced_model(
        lake["feature_base"], lake.manifest(), _model_folder(spark, "reduced")
    )
    return run.scored.select(
        *LOAN_DAY_KEYS, LABEL_COLUMN, "n_features", "n_components", SCORE
    )


def train_roll_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a delinquency roll-forward model on numerical and categorical features, and score out-of-time rows."""
    lake = Lake(spark, data_dir)
    run = training.train_roll_model(
        lake["feature_base"], lake.manifest(CURE_MODEL), _model_folder(spark, "roll")
    )
    return run.scored.drop("sample_period")


def model_refresh_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest: retrain the cure model on prior data at three dates, each scoring until the next."""
    lake = Lake(spark, data_dir)
    model_dir = _model_folder(spark, "refreshes")
    return training.backtest_refreshes(
        lake["feature_base"], lake.manifest(CURE_MODEL), model_dir
    ).scored


def fit_module_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the logistic regression that combines the transaction, message and bureau scores."""
    return (
        train_combiner(Lake(spark, data_dir), Warehouse.scratch(spark))
        .read()
        .drop("converged")
    )


def blend_module_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved combiner to every loan-day with all three module scores, and flag each day's top 35%."""
    lake = Lake(spark, data_dir)
    combiner = Combiner.from_frame(
        train_combiner(lake, Warehouse.scratch(spark)).read()
    )
    complete_scores_df = get_module_scores(lake["model_scores"]).dropna(
        subset=list(combiner.inputs)
    )
    blended_df = checkpoint_df(
        complete_scores_df.select(*LOAN_DAY_KEYS, combiner.probability().alias(SCORE))
    )
    return flag_top_share(blended_df, SCORE, by=["full_date"])
