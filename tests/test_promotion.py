"""Tests for champion/challenger promotion: matching inputs for every model type, and optional significance testing."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from duecast.jobs.promotion import get_challenger_results_table, run_champion_challenger
from duecast.models.external import SavedClassifier, save_classifier
from duecast.models.pipelines import PIPELINE_FOLDER
from duecast.models.training import Boosting
from duecast.models.trees import Node, TreeModel
from duecast.models.versions import resolve_version, live_version
from duecast.settings import LABEL_COLUMN
from duecast.sources.manifests import CATEGORICAL, Manifest, save_manifest
from tests.helpers import collect_sorted

STUMP_PARAMS = Boosting(trees=1, depth=1, min_leaf_rows=1)
SIZE = Manifest.numerical(["size"])
CONSTANT_MODEL = TreeModel(SIZE, (Node(0, 0, True, True, "", 0.0, 0, 0, 0, 0.0),))


@pytest.fixture
def snapshot(spark):
    """Return an even training/validation split in which labels alternate by town and `size` is a weak predictor."""
    return spark.range(1200, numPartitions=2).selectExpr(
        "id AS loan_id",
        "IF(id < 600, TIMESTAMP_NTZ '2023-05-01', TIMESTAMP_NTZ '2023-05-28') AS full_date",
        "chr(97 + id % 12) AS town",
        "double(id % 10 IN (1, 3, 5, 0, 2)) AS size",
        f"int(id % 2) AS {LABEL_COLUMN}",
    )


def save_rule_based_model(spark, model_dir, positive_towns):
    def predict_proba(inputs):
        cure_probabilities = inputs["TOWN"].isin(list(positive_towns)).to_numpy(float)
        return np.column_stack([1 - cure_probabilities, cure_probabilities])

    manifest = Manifest(("SIZE", "TOWN"), (("town", CATEGORICAL),))
    save_classifier(
        spark, SimpleNamespace(predict_proba=predict_proba), manifest, model_dir
    )


def save_outdated_model(model_class, snapshot_df, model_dir):
    """Save a model on `town` and `size` that reflects outdated labels, in which a different set of towns cured."""
    spark = snapshot_df.sparkSession
    outdated_df = snapshot_df.withColumn(LABEL_COLUMN, F.expr("int(town < 'g')"))
    if model_class is SavedClassifier:
        save_rule_based_model(spark, model_dir, "abcdef")
    elif model_class is Pipeline:
        indexer = StringIndexer(inputCol="town", outputCol="place")
        assembler = VectorAssembler(inputCols=["size", "place"], outputCol="features")
        pipeline = Pipeline(
            stages=[
                indexer,
                assembler,
                LogisticRegression(labelCol=LABEL_COLUMN, maxIter=2),
            ]
        )
        pipeline.fit(outdated_df).save(f"{model_dir}/{PIPELINE_FOLDER}")
        save_manifest(spark, Manifest(("size", "town")), model_dir)
    else:
        model_class.train(outdated_df, SIZE, ["town"], LABEL_COLUMN, STUMP_PARAMS).save(
            spark, model_dir
        )


def test_same_gini_gap_is_significant_only_on_large_sample(spark, snapshot, warehouse):
    model_dir = warehouse.folder("model")
    CONSTANT_MODEL.save(spark, model_dir)
    for n_per_class, winner in (10, "champion"), (300, "challenger"):
        sample_df = snapshot.filter(F.col("loan_id") < 600 + 2 * n_per_class)
        result = run_champion_challenger(
            sample_df, warehouse, model_dir, boosting=STUMP_PARAMS, beyond_chance=True
        )
        # In each class, 60% of rows have a DeLong placement value 0.5 higher than the rest.
        std_error = 2 * np.sqrt(2 * 0.6 * 0.4 / 4 / (n_per_class - 1))
        assert (result.challenger_gini, result.gap_low) == pytest.approx(
            (0.2, 0.2 - 1.96 * std_error)
        )
        assert result.live_model == winner and live_version(
            spark, model_dir
        ) == getattr(result, f"{winner}_version")
    results_df = (
        get_challenger_results_table(warehouse)
        .read()
        .selectExpr("gap_low > 0", "live_model")
    )
    assert collect_sorted(results_df) == [(False, "champion"), (True, "challenger")]


def test_promotion_rejects_path_to_single_model_version(spark, snapshot, warehouse):
    CONSTANT_MODEL.save(spark, warehouse.folder("model"))
    with pytest.raises(ValueError, match="is one version"):
        run_champion_challenger(
            snapshot, warehouse, resolve_version(spark, warehouse.folder("model"))[0]
        )
