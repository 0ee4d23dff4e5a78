"""Externally trained, pickled classifiers, such as scikit-learn or XGBoost models.

Each Python worker loads the file from storage once and caches the classifier for later batches. Only the file's URI is
serialised with a task, so classifier size is limited only by worker memory. Unpickling can execute arbitrary code: only
load files that you trust.
"""

import inspect
import io
import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from duecast.models.classes import predict_positive_proba, validate_classifier
from duecast.operators.cleaning import cleaned_input_columns
from duecast.operators.joins import BROADCAST_LIMIT_SETTING, get_broadcast_limit
from duecast.settings import LABEL_COLUMN, SCORE
from duecast.sources import files
from duecast.sources.manifests import Manifest, load_manifest, save_manifest

CLASSIFIER_FILE = "classifier.pkl"
BATCH_ROWS = 10_000

# Hadoop file system schemes that Arrow also supports, mapped to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "viewfs": "viewfs",
}


def _make_file_opener(spark: SparkSession, path: str) -> Callable[[], BinaryIO]:
    """Return a function that opens the file on a worker. Files only Hadoop can read are size-checked and broadcast."""
    scheme, _, address = files.qualify_path(spark, path).partition(":")
    if scheme in ARROW_SCHEMES:
        uri = f"{ARROW_SCHEMES[scheme]}:{address}"

        def open_with_arrow() -> BinaryIO:
            file_system, file_path = FileSystem.from_uri(uri)
            # Pickle protocols up to 3 need readline(), which Arrow's native streams don't support.
            return io.BufferedReader(
                file_system.open_input_stream(file_path, compression=None), 1 << 20
            )

        return open_with_arrow
    if files.get_file_size(spark, path) > get_broadcast_limit(spark):
        raise ValueError(
            f"{path} exceeds {BROADCAST_LIMIT_SETTING}. Keep it on one of {sorted(ARROW_SCHEMES)}"
        )
    broadcast_bytes = spark.sparkContext.broadcast(files.read_bytes(spark, path))
    return lambda: io.BytesIO(broadcast_bytes.value)


def predict_with_saved_classifier(
    spark: SparkSession, path: str, inputs: Mapping[str, Column]
) -> Column:
    """Return a pickled classifier's probability of class 1. The inputs keep their names and order."""
    names = list(inputs)
    open_file = _make_file_opener(spark, path)

    def make_predict_fn() -> Callable[..., np.ndarray]:
        with open_file() as file:
            classifier = pickle.load(file)

        def predict(*columns: np.ndarray) -> np.ndarray:
            return predict_positive_proba(
                classifier, pd.DataFrame(dict(zip(names, columns)))
            )

        # Spark inspects the signature and passes one array per parameter.
        parameters = [
            inspect.Parameter(f"input_{i}", inspect.Parameter.POSITIONAL_ONLY)
            for i in range(len(names))
        ]
        predict.__signature__ = inspect.Signature(parameters)
        return predict

    return predict_batch_udf(
        make_predict_fn, return_type=DoubleType(), batch_size=BATCH_ROWS
    )(*inputs.values())


def save_classifier(
    spark: SparkSession, classifier: object, manifest: Manifest, location: str
) -> None:
    """Write an object with `predict_proba` and its two CSV manifests to a directory that `SavedClassifier` can read."""
    save_manifest(spark, manifest, location)
    files.write_bytes(
        spark, f"{location}/{CLASSIFIER_FILE}", cloudpickle.dumps(classifier)
    )


@dataclass(frozen=True)
class SavedClassifier:
    """A pickled classifier loaded only on executors. It receives the same inputs as in `SuppliedModel`."""

    manifest: Manifest
    path: str
    label: str = LABEL_COLUMN

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, label: str = LABEL_COLUMN
    ) -> "SavedClassifier":
        """Load the model from a directory with two CSV manifests and a classifier file. Only the manifests are read."""
        return cls(
            load_manifest(spark, location), f"{location}/{CLASSIFIER_FILE}", label
        )

    def try_out(self, spark: SparkSession) -> None:
        """Load and validate the classifier on one executor, raising `ValueError` if it can't be used for scoring.

        This detects a corrupt file, a library missing on the executors, and an input count mismatch with the manifest.
        """
        open_file = _make_file_opener(spark, self.path)
        n_inputs = len(self.manifest.distinct_inputs)

        def load_and_validate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with open_file() as file:
                validate_classifier(pickle.load(file), n_inputs)
            yield from batches

        try:
            spark.range(1, numPartitions=1).mapInArrow(
                load_and_validate, "id bigint"
            ).collect()
        except PythonException as error:
            raise ValueError(
                f"The executors can't score with {self.path}: {error}"
            ) from error

    def score(self, df: DataFrame, column: str = SCORE) -> DataFrame:
        """Add the classifier's probability of class 1, without a shuffle."""
        inputs = cleaned_input_columns(df, self.manifest.ignoring_case())
        return df.withColumn(
            column, predict_with_saved_classifier(df.sparkSession, self.path, inputs)
        )
