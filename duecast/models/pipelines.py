"""Spark ML pipelines as models: persisted whole, scored in the JVM, and with native support for categorical splits."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    RFormulaModel,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel, TrainValidationSplitModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.categories import category_sql, is_labelled
from duecast.functions.numbers import untyped_to_double_sql
from duecast.functions.sql import named, quoted, sum_sql
from duecast.models.classes import positive_class_index
from duecast.models.training import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    shuffle_labelled_examples,
    check_no_leakage,
    materialize_examples,
)
from duecast.models.versions import StoredModel
from duecast.operators.cleaning import cleaned_input_columns, require_columns
from duecast.operators.encoding import with_level_values
from duecast.operators.experiments import top_n_per_group
from duecast.operators.reshaping import melt_categories, name_features
from duecast.settings import LABEL_COLUMN, MISSING_NUMBER, SCORE
from duecast.sources import files
from duecast.sources.manifests import (
    CATEGORICAL,
    OTHERS,
    Manifest,
    load_manifest,
    save_manifest,
)
from duecast.sources.metadata import create_small_df
from duecast.sources.scratch import checkpoint_df

PIPELINE_FOLDER = "pipeline"
SEEN_LEVELS_SCHEMA = "feature string, level string"

# Limit cardinality: during training, every tree node keeps a histogram with one bin per level.
MAX_LEVELS = 1000


def _flatten_stages(model: Transformer) -> list[Transformer]:
    """Return a pipeline's stages, flattening nested pipelines and replacing tuning models with their best model."""
    if isinstance(model, (CrossValidatorModel, TrainValidationSplitModel)):
        return _flatten_stages(model.bestModel)
    if isinstance(model, PipelineModel):
        return [inner for stage in model.stages for inner in _flatten_stages(stage)]
    return [model]


def _iter_indexed_columns(
    model: Transformer,
) -> Iterator[tuple[str, str, Sequence[str]]]:
    """Yield (input column, output column, ordered levels) for each column that a pipeline's string indexers encode."""
    for stage in _flatten_stages(model):
        if isinstance(stage, StringIndexerModel) and stage.isSet("inputCols"):
            yield from zip(
                stage.getInputCols(), stage.getOutputCols(), stage.labelsArray
            )
        elif isinstance(stage, StringIndexerModel):
            yield stage.getInputCol(), stage.getOutputCol(), stage.labelsArray[0]


def _drops_rows(stage: Transformer) -> bool:
    return (
        stage.hasParam("handleInvalid")
        and stage.getOrDefault("handleInvalid") == "skip"
    )


def _build_preprocessing_stages(
    inputs: Sequence[str], levels: dict[str, list[str]]
) -> list[Transformer]:
    """Build the stages that assemble raw columns into `features`, whose metadata marks the categorical ones."""
    cleaning_exprs, feature_cols = [], []
    for i, name in enumerate(inputs):
        sql = (
            category_sql(name)
            if name in levels
            else f"coalesce({untyped_to_double_sql(name)}, {MISSING_NUMBER}D)"
        )
        cleaning_exprs.append(f"{sql} AS input_{i}")
        feature_cols.append(f"code_{i}" if name in levels else f"input_{i}")
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(cleaning_exprs)} FROM __THIS__")
    ]
    if levels:
        in_cols, out_cols = (
            [f"{prefix}_{inputs.index(name)}" for name in levels]
            for prefix in ("input", "code")
        )
        stages.append(
            StringIndexerModel.from_arrays_of_labels(
                list(levels.values()), in_cols, out_cols, "keep"
            )
        )
    return [*stages, VectorAssembler(inputCols=feature_cols, outputCol="features")]


@dataclass(frozen=True)
class SparkPipeline(StoredModel):
    """A fitted pipeline that ends in a probabilistic classifier, trained by this class or externally.

    Inputs typed in the manifest get the standard cleaning, and the others are passed to the pipeline unchanged.
    `seen_levels` holds every level in the training data. If it is None, the levels of the pipeline's indexers are used.

    The pipeline may be, or contain, a hyperparameter tuning model, and may index its label in any order. Pipelines
    with a stage that skips invalid rows are rejected, since those loans would be missing from the results.
    """

    kind = "pipeline"

    manifest: Manifest
    pipeline: PipelineModel | CrossValidatorModel | TrainValidationSplitModel
    label: str = LABEL_COLUMN
    seen_levels: DataFrame | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "manifest", self.manifest.ignoring_case())
        if not any(
            stage.hasParam("probabilityCol") for stage in _flatten_stages(self.pipeline)
        ):
            raise ValueError("The pipeline has no stage that gives class probabilities")
        if row_dropping_stages := [
            stage.uid for stage in self._scoring.stages if _drops_rows(stage)
        ]:
            raise ValueError(
                f"{row_dropping_stages} would leave rows unscored. Set handleInvalid to 'keep' or 'error'"
            )

    @classmethod
    def train(
        cls,
        df: DataFrame,
        manifest: Manifest,
        categorical_cols: Sequence[str],
        label: str = LABEL_COLUMN,
        boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
        max_levels: int = MAX_LEVELS,
    ) -> "SparkPipeline":
        """Train boosted trees on the manifest's inputs and categorical columns. Splits can use any subset of levels.

        The pipeline cleans its own inputs, so plain Spark ML can also apply it to raw data. Levels are indexed without
        using the label. Those outside a column's `max_levels` most frequent share the index of unseen levels.
        """
        inputs = tuple(
            {
                name.lower(): name for name in [*manifest.inputs, *categorical_cols]
            }.values()
        )
        manifest = Manifest(
            inputs,
            (*manifest.type_lines, *((name, CATEGORICAL) for name in categorical_cols)),
        )
        categorical_cols = manifest.ignoring_case().having_role(CATEGORICAL, inputs)
        check_no_leakage(inputs)
        require_columns(df, inputs, "The model")

        df = df.filter(is_labelled(label))
        levels = defaultdict(list)
        levels_df = create_small_df(df.sparkSession, [], SEEN_LEVELS_SCHEMA)
        if categorical_cols:
            counts = (
                melt_categories(df, categorical_cols)
                .groupBy("feature_no", F.col("value").alias("level"))
                .count()
            )
            levels_df = checkpoint_df(name_features(counts, categorical_cols))
            top_levels = top_n_per_group(
                levels_df, ["feature"], [F.desc("count"), "level"], max_levels
            ).select("feature", "level")
            for feature, level in sorted(top_levels.collect()):
                levels[feature].append(level)

        stages = _build_preprocessing_stages(inputs, levels)
        train_df = shuffle_labelled_examples(df, F.struct(*map(quoted, inputs)), label)
        features_df = PipelineModel(stages).transform(
            train_df.select("inputs.*", "label")
        )
        estimator = boosting.trainer()
        estimator.setMaxBins(
            max(
                [
                    estimator.getMaxBins(),
                    *(len(col_levels) + 1 for col_levels in levels.values()),
                ]
            )
        )
        classifier = estimator.fit(materialize_examples(features_df, label))
        return cls(
            manifest,
            PipelineModel([*stages, classifier]),
            label,
            levels_df.select("feature", "level"),
        )

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, label: str = LABEL_COLUMN
    ) -> "SparkPipeline":
        """Load the model from a directory with two CSV manifests and a saved Spark ML pipeline."""
        has_levels = files.exists(spark, f"{path}/levels")
        levels_df = (
            spark.read.schema(SEEN_LEVELS_SCHEMA).parquet(f"{path}/levels")
            if has_levels
            else None
        )
        pipeline = DefaultParamsReader.loadParamsInstance(
            f"{path}/{PIPELINE_FOLDER}", spark
        )
        return cls(load_manifest(spark, path), pipeline, label, levels_df)

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the manifests, the pipeline in Spark ML's native format, and the levels seen in training."""
        save_manifest(spark, self.manifest, path)
        self.pipeline.save(f"{path}/{PIPELINE_FOLDER}")
        if self.seen_levels is not None:
            self.seen_levels.write.parquet(f"{path}/levels")

    @property
    def classifier(self) -> Transformer:
        """The last stage that outputs class probabilities."""
        return [
            stage
            for stage in _flatten_stages(self.pipeline)
            if stage.hasParam("probabilityCol")
        ][-1]

    @property
    def categories(self) -> list[str]:
        """The inputs that are categorical in the manifest or are read by one of the pipeline's indexers."""
        indexed_cols = {
            name.lower() for name, _, _ in _iter_indexed_columns(self.pipeline)
        }
        inputs = self.manifest.distinct_inputs
        return [
            name
            for name in inputs
            if name.lower() in indexed_cols or self.manifest.role(name) == CATEGORICAL
        ]

    @property
    def _learnt_from(self) -> str:
        """The label column that the classifier was trained on."""
        return (
            self.classifier.getOrDefault("labelCol")
            if self.classifier.hasParam("labelCol")
            else self.label
        )

    @property
    def _scoring(self) -> PipelineModel:
        """The pipeline without any stage that only indexes the label, since scoring data has no label column."""
        stages = _flatten_stages(self.pipeline)
        label = self._learnt_from
        return PipelineModel(
            [
                stage
                for stage in stages
                if [out_col for _, out_col, _ in _iter_indexed_columns(stage)]
                != [label]
            ]
        )

    def _classes(self, inputs_df: DataFrame) -> Sequence:
        """Return the class labels in probability vector order. Indexers put the most frequent first by default."""
        for stage in _flatten_stages(self.pipeline):
            if (
                isinstance(stage, RFormulaModel)
                and stage.getLabelCol() == self._learnt_from
            ):
                # RFormula's internal indexer is only exposed through the metadata of its output label column.
                labelled_df = inputs_df.withColumn(
                    stage.getFormula().partition("~")[0].strip(), F.lit(1)
                )
                metadata = (
                    self.pipeline.transform(labelled_df)
                    .schema[self._learnt_from]
                    .metadata
                )
                return metadata.get("ml_attr", {}).get("vals", (0, 1))
        return {
            out_col: levels
            for _, out_col, levels in _iter_indexed_columns(self.pipeline)
        }.get(self._learnt_from, (0, 1))

    def score(self, df: DataFrame, column: str = SCORE) -> DataFrame:
        """Add the probability of label 1, without a Python UDF or a shuffle.

        The original columns pass through under temporary aliases, so the pipeline can't collide with or modify them.
        """
        aliases = {f"_own_{i}": name for i, name in enumerate(df.columns)}
        inputs = [
            quoted(name) if self.manifest.role(name) == OTHERS else cleaned.alias(name)
            for name, cleaned in cleaned_input_columns(df, self.manifest).items()
        ]
        passthrough_cols = named(
            {alias: quoted(name) for alias, name in aliases.items()}
        )
        scored_df = self._scoring.transform(df.select(*inputs, *passthrough_cols))
        if not aliases.keys() <= set(scored_df.columns):
            raise ValueError(
                "The pipeline must pass on the columns that it doesn't use"
            )
        class_probs = vector_to_array(
            F.col(self.classifier.getOrDefault("probabilityCol"))
        )
        positive_prob = class_probs[
            positive_class_index(self._classes(df.select(*inputs)))
        ]
        return scored_df.select(
            *named({name: alias for alias, name in aliases.items() if name != column}),
            positive_prob.alias(column),
        )

    def with_unseen(self, df: DataFrame, column: str = "n_unseen") -> DataFrame:
        """Add a per-row count of the cleaned categorical values that were not seen in training."""
        categorical_cols = self.manifest.having_role(CATEGORICAL, self.manifest.inputs)
        levels_df = self.seen_levels
        if levels_df is None:
            known = {
                (name, level)
                for name, _, levels in _iter_indexed_columns(self.pipeline)
                for level in levels
            }
            levels_df = create_small_df(
                df.sparkSession, sorted(known), SEEN_LEVELS_SCHEMA
            )
        names = [name.lower() for name in categorical_cols]
        levels_df = levels_df.selectExpr(
            "lower(feature) AS feature", "level", "0 AS unseen"
        )
        flagged_df = with_level_values(df, levels_df, "unseen", dict.fromkeys(names, 1))
        flag_cols = [f"{name}_unseen" for name in names]
        return flagged_df.withColumn(
            column, F.expr(sum_sql(list(map(quoted, flag_cols))))
        ).drop(*flag_cols)
