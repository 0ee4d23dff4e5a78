"""A boosted-tree model that supports both categorical and numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from duecast.models.training import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    check_no_leakage,
    train_boosted_trees,
)
from duecast.models.trees import TreeModel
from duecast.models.versions import StoredModel
from duecast.operators.encoding import LIFTS_SCHEMA, fit_lifts, with_lifts
from duecast.settings import SCORE
from duecast.sources.manifests import CATEGORICAL, MAX_LINES, Manifest
from duecast.sources.metadata import collect_at_most
from duecast.sources.scratch import checkpoint_df


@dataclass(frozen=True)
class MixedModel(StoredModel):
    """Trees over numeric features, plus a lookup table that target-encodes each categorical level as its lift."""

    kind = "mixed"

    trees: TreeModel
    lifts: DataFrame

    @classmethod
    def train(
        cls,
        df: DataFrame,
        manifest: Manifest,
        categorical_cols: Sequence[str],
        label: str,
        boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    ) -> "MixedModel":
        """Fit the lift encoding, then train the trees on the manifest's inputs and the encoded categorical columns."""
        check_no_leakage(categorical_cols)
        lifts = checkpoint_df(fit_lifts(df, categorical_cols, label))
        full_manifest = Manifest(
            inputs=(*manifest.inputs, *(f"{name}_lift" for name in categorical_cols)),
            type_lines=(
                *manifest.type_lines,
                *((name, CATEGORICAL) for name in categorical_cols),
            ),
        )
        return cls(
            train_boosted_trees(
                with_lifts(df, lifts, categorical_cols), full_manifest, label, boosting
            ),
            lifts,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str, label: str) -> "MixedModel":
        """Load the trees and the lift table from a model directory."""
        trees = TreeModel.read(spark, path, label)
        lifts = spark.read.schema(LIFTS_SCHEMA).parquet(f"{path}/levels")
        feature_rows = collect_at_most(
            lifts.select("feature").distinct(), MAX_LINES, "The list of categories"
        )
        column_names = [
            name + suffix for (name,) in feature_rows for suffix in ("", "_lift")
        ]
        return cls(
            replace(trees, manifest=trees.manifest.spelt_like(column_names)), lifts
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the trees, their manifests and the lift table."""
        self.trees.write(spark, path)
        self.lifts.write.parquet(f"{path}/levels")

    @property
    def label(self) -> str:
        """The name of the label column, in which 1 is the positive class."""
        return self.trees.label

    @property
    def manifest(self) -> Manifest:
        """The inputs as named in the snapshot, with each lift column replaced by its raw categorical column."""
        to_raw = {f"{name}_lift": name for name in self.categories}
        return replace(
            self.trees.manifest,
            inputs=tuple(to_raw.get(name, name) for name in self.trees.manifest.inputs),
        )

    @property
    def categories(self) -> list[str]:
        """The categorical columns that the model reads."""
        manifest = self.trees.manifest
        encoded_cols = [
            name.removesuffix("_lift")
            for name in manifest.inputs
            if name.endswith("_lift")
        ]
        return manifest.having_role(CATEGORICAL, encoded_cols)

    def score(self, df: DataFrame, column: str = SCORE) -> DataFrame:
        """Add the probability of label 1, including for rows with levels unseen in training."""
        scored_df = self.trees.score(
            with_lifts(df, self.lifts, self.categories), column
        )
        return scored_df.drop(*(f"{name}_lift" for name in self.categories))
