"""Batch scoring: inputs are cleaned in the JVM and scored in Arrow batches, without a shuffle."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.models.classes import predict_positive_proba
from duecast.models.external import CLASSIFIER_FILE, predict_with_saved_classifier
from duecast.operators.cleaning import cleaned_input_columns, input_vector
from duecast.operators.joins import get_broadcast_limit
from duecast.settings import LABEL_COLUMN, SCORE
from duecast.sources import files
from duecast.sources.manifests import Manifest
from duecast.sources.scratch import new_scratch_path

Predictor = Callable[[np.ndarray], np.ndarray]


class Model(Protocol):
    """The interface that scoring jobs require of a model: its input columns and the `label` that it predicts."""

    manifest: Manifest
    label: str

    def score(self, df: DataFrame, column: str = SCORE) -> DataFrame:
        """Add each row's probability of label 1."""


class Classifier(Protocol):
    """Any picklable scikit-learn-style model. Its classes are assumed to be 0 and 1 unless it defines `classes_`."""

    def predict_proba(self, inputs: pd.DataFrame) -> np.ndarray:
        """Return one row of class probabilities per input row."""


def with_prediction(
    df: DataFrame, manifest: Manifest, predict: Predictor, column: str = SCORE
) -> DataFrame:
    """Add a score column by applying `predict` to a matrix of cleaned inputs, with NaN for missing values."""
    n_inputs = len(manifest.inputs)

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            matrix = (
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), n_inputs)
            )
            yield pa.array(np.asarray(predict(matrix), dtype=np.float64))

    return df.withColumn(column, score_batches(input_vector(df, manifest)))


@dataclass(frozen=True)
class SuppliedModel:
    """A user-supplied classifier. It receives the `cleaned_input_columns`, named and ordered, categoricals as strings.

    Names are matched case-insensitively between its two manifests. A classifier whose pickle fits the broadcast limit
    is serialised with the tasks, and a larger one is distributed through the shared scratch directory.
    """

    manifest: Manifest
    classifier: Classifier
    coerce_all: bool = False
    label: str = LABEL_COLUMN

    def score(self, df: DataFrame, column: str = SCORE) -> DataFrame:
        """Add the classifier's probability of class 1."""
        inputs = cleaned_input_columns(
            df, self.manifest.ignoring_case(), self.coerce_all
        )
        spark = df.sparkSession
        names = list(inputs)
        classifier = self.classifier
        if len(pickled := cloudpickle.dumps(classifier)) > get_broadcast_limit(spark):
            path = f"{new_scratch_path(spark, 'classifier')}/{CLASSIFIER_FILE}"
            files.write_bytes(spark, path, pickled)
            return df.withColumn(
                column, predict_with_saved_classifier(spark, path, inputs)
            )

        @F.arrow_udf("double")
        def predict_batch(*columns: pa.Array) -> pa.Array:
            batch = pa.table(list(columns), names=names).to_pandas()
            return pa.array(predict_positive_proba(classifier, batch))

        return df.withColumn(column, predict_batch(*inputs.values()))
