"""Principal component analysis (PCA) of standardised features, and a classifier trained on the components.

Fitting takes two scans: one for each feature's mean and standard deviation, one for the correlation matrix. Only
that matrix, whose size depends solely on the number of features, is decomposed on the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.categories import is_labelled
from duecast.models.scoring import Predictor, with_prediction
from duecast.models.training import check_no_leakage
from duecast.models.versions import StoredModel
from duecast.operators.cleaning import input_vector
from duecast.operators.reshaping import melt_numbers
from duecast.settings import LABEL_COLUMN, SCORE, VARIANCE_TARGET
from duecast.sources.manifests import Manifest
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import checkpoint_df

# At this limit, the correlation matrix takes 200 MB.
MAX_FEATURES = 5_000

_SCHEMA = """
    features array<string>, means array<double>, scales array<double>, eigenvalues array<double>,
    components array<array<double>>"""
_CLASSIFIER_SCHEMA = "intercept double, weights array<double>"


def _make_standardiser(means: np.ndarray, scales: np.ndarray) -> Predictor:
    """Return a function that standardises a matrix's columns and imputes missing values with the mean."""
    return lambda matrix: np.nan_to_num((matrix - means) / scales, copy=False)


@dataclass(frozen=True, eq=False)
class Components:
    """A fitted PCA: retained features, their means and scales, and one unit vector in `components` per eigenvalue."""

    features: tuple[str, ...]
    means: np.ndarray
    scales: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Components":
        """Load components written by `save`."""
        features, *arrays = (
            spark.read.schema(_SCHEMA).parquet(f"{path}/components").first()
        )
        means, scales, eigenvalues, components = map(np.array, arrays)
        return cls(
            tuple(features),
            means,
            scales,
            eigenvalues,
            components.reshape(len(eigenvalues), len(features)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted PCA to a model directory as a single Parquet row."""
        arrays = [
            array.tolist()
            for array in (self.means, self.scales, self.eigenvalues, self.components)
        ]
        components_df = create_small_df(
            spark, [(list(self.features), *arrays)], _SCHEMA
        )
        components_df.write.parquet(f"{path}/components", mode="overwrite")

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """Return one row per component with its eigenvalue, explained variance ratio and cumulative ratio."""
        ratios = self.eigenvalues / max(len(self.features), 1)
        rows = zip(
            range(1, len(ratios) + 1), self.eigenvalues, ratios, np.cumsum(ratios)
        )
        schema = "component int, eigenvalue double, variance_share double, cumulative_share double"
        return create_small_df(spark, rows, schema)

    def coordinates(self, df: DataFrame) -> Column:
        """Return an array column with each row's projection onto the principal components."""
        standardise = _make_standardiser(self.means, self.scales)
        axes = self.components.T
        n_features, k = axes.shape

        @F.arrow_udf("array<double>")
        def project(batch: pa.Array) -> pa.Array:
            coords = (
                standardise(
                    batch.flatten()
                    .to_numpy(zero_copy_only=False)
                    .reshape(len(batch), n_features)
                )
                @ axes
            )
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * k, coords.ravel()
            )

        return project(input_vector(df, Manifest(self.features)))


def _compute_gram_matrix(
    df: DataFrame, features: tuple[str, ...], standardise: Predictor
) -> np.ndarray:
    """Compute the Gram matrix of the standardised features. Each partition emits one partial matrix."""
    n_features = len(features)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_features, n_features))
        for batch in batches:
            matrix = standardise(
                batch.column(0)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, n_features)
            )
            gram += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(n_features * n_features), "product": gram.ravel()}
        )

    vectors = df.select(input_vector(df, Manifest(features)).alias("inputs"))
    sums = (
        vectors.mapInArrow(aggregate_partition, "cell bigint, product double")
        .groupBy("cell")
        .agg(F.sum("product"))
    )
    return (
        sums.toArrow()
        .sort_by("cell")
        .column(1)
        .to_numpy()
        .reshape(n_features, n_features)
    )


def fit_pca(
    df: DataFrame, features: Sequence[str], variance: float = VARIANCE_TARGET
) -> Components:
    """Fit the fewest components that reach the explained `variance` ratio. Constant features are dropped."""
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"Principal components take at most {MAX_FEATURES:,} features, got {len(features):,}"
        )
    stats = sorted(
        melt_numbers(df, features)
        .groupBy("feature_no")
        .agg(
            F.avg("value").alias("mean"),
            F.expr(
                "sqrt(try_divide(var_pop(value) * count(value), count(*) - 1)) AS scale"
            ),
            F.count("*").alias("n_rows"),
            F.expr("min(value) < max(value) AS varies"),
        )
        .filter("varies")
        .collect()
    )
    if not stats:
        return Components((), np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    retained = tuple(features[row.feature_no] for row in stats)
    means = np.array([row.mean for row in stats])
    scales = np.array([row.scale for row in stats])

    correlations = _compute_gram_matrix(
        df, retained, _make_standardiser(means, scales)
    ) / (stats[0].n_rows - 1)
    eigenvalues_asc, eigenvectors = np.linalg.eigh(correlations)
    eigenvalues = eigenvalues_asc[::-1]
    components = eigenvectors.T[::-1]
    k = np.searchsorted(np.cumsum(eigenvalues / len(retained)), variance) + 1
    # A component's sign is arbitrary. Make its largest loading positive so the sign is stable across fits.
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return Components(
        retained, means, scales, eigenvalues[:k], (components * signs)[:k]
    )


@dataclass(frozen=True, eq=False)
class ReducedModel(StoredModel):
    """A logistic regression on principal components."""

    kind = "reduced"

    reduction: Components
    intercept: float
    weights: np.ndarray
    label: str = LABEL_COLUMN

    @classmethod
    def train(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        variance: float = VARIANCE_TARGET,
        ridge: float = 0.1,
    ) -> "ReducedModel":
        """Fit the PCA and then the classifier on the rows labelled 0 or 1."""
        check_no_leakage(features)
        df = df.filter(is_labelled(label))
        pca = fit_pca(df, features, variance)
        if not pca.features:
            raise ValueError("None of the features varies among the training rows")
        train_df = checkpoint_df(
            df.select(array_to_vector(pca.coordinates(df)).alias("features"), label)
        )
        # Standardisation is deliberately off so that regularisation shrinks the low-variance components the most.
        lr_model = LogisticRegression(
            labelCol=label, regParam=ridge, standardization=False
        ).fit(train_df)
        return cls(pca, lr_model.intercept, lr_model.coefficients.toArray(), label)

    @classmethod
    def read(cls, spark: SparkSession, path: str, label: str) -> "ReducedModel":
        """Load the PCA and the classifier from a model directory."""
        intercept, weights = (
            spark.read.schema(_CLASSIFIER_SCHEMA).parquet(f"{path}/classifier").first()
        )
        return cls(Components.load(spark, path), intercept, np.array(weights), label)

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the PCA and the classifier to a model directory."""
        self.reduction.save(spark, path)
        classifier_df = create_small_df(
            spark, [(self.intercept, self.weights.tolist())], _CLASSIFIER_SCHEMA
        )
        classifier_df.write.parquet(f"{path}/classifier")

    @property
    def manifest(self) -> Manifest:
        """The PCA's input features. They are untyped because the model imputes missing values itself."""
        return Manifest(self.reduction.features)

    def score(self, df: DataFrame, column: str = SCORE) -> DataFrame:
        """Add the probability of label 1. Both steps are linear, so they are combined into one weight per feature."""
        standardise = _make_standardiser(self.reduction.means, self.reduction.scales)
        intercept = self.intercept
        weights = self.weights @ self.reduction.components

        def predict(matrix: np.ndarray) -> np.ndarray:
            with np.errstate(over="ignore"):
                return 1 / (
                    1 + np.exp(-intercept - (standardise(matrix) * weights).sum(axis=1))
                )

        return with_prediction(df, self.manifest, predict, column)
