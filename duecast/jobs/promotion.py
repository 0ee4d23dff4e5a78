"""Model promotion: a challenger replaces the live model only if it ranks held-out data better."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from duecast.models.external import SavedClassifier
from duecast.models.loading import load_model
from duecast.models.mixed import MixedModel
from duecast.models.pipelines import SparkPipeline
from duecast.models.scoring import Model
from duecast.models.training import (
    DEFAULT_BOOSTING_PARAMS,
    Boosting,
    train_boosted_trees,
)
from duecast.models.versions import (
    StoredModel,
    read_model_card,
    live_version,
    set_live_version,
)
from duecast.operators.comparison import compare_ginis
from duecast.operators.metrics import gini
from duecast.operators.periods import get_training_rows, is_up_to
from duecast.settings import SAMPLE_PERIODS, SamplePeriods
from duecast.sources.manifests import CATEGORICAL
from duecast.sources.metadata import create_small_df
from duecast.sources.publishing import spelt_like
from duecast.sources.scratch import checkpoint_df
from duecast.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


class ChallengerResult(NamedTuple):
    """The champion and challenger versions in a model folder, their validation Ginis, and the winner's role.

    An externally saved champion has an empty version. `gap_low` is the lower bound of the 95% confidence interval
    of the challenger's Gini improvement, if significance was tested.
    """

    model_folder: str
    champion_version: str
    challenger_version: str
    champion_gini: float | None
    challenger_gini: float | None
    gap_low: float | None
    live_model: str


def get_challenger_results_table(warehouse: Warehouse) -> Table:
    """Return the table with one row per recorded `ChallengerResult`."""
    columns = [
        f"{name} {'double' if name.endswith(('gini', 'low')) else 'string'}"
        for name in ChallengerResult._fields
    ]
    return warehouse.table("model_contests", ", ".join(columns))


def _train_challenger(
    champion: Model, train_df: DataFrame, boosting: Boosting
) -> StoredModel:
    """Train boosted trees on the champion's inputs, treating the same features as categorical."""
    manifest = champion.manifest.ignoring_case()
    label = champion.label
    categorical_columns = []
    if isinstance(champion, MixedModel):
        numeric_manifest = replace(
            manifest,
            inputs=tuple(
                name for name in manifest.inputs if name not in champion.categories
            ),
        )
        return MixedModel.train(
            train_df, numeric_manifest, champion.categories, label, boosting
        )
    if isinstance(champion, SparkPipeline):
        categorical_columns = champion.categories
    elif isinstance(champion, SavedClassifier):
        categorical_columns = manifest.having_role(CATEGORICAL, manifest.inputs)
    if categorical_columns:
        return SparkPipeline.train(
            train_df, manifest, categorical_columns, label, boosting
        )
    return train_boosted_trees(train_df, manifest, label, boosting)


def run_champion_challenger(
    snapshot: DataFrame,
    warehouse: Warehouse,
    model_folder: str,
    periods: SamplePeriods = SAMPLE_PERIODS,
    boosting: Boosting = DEFAULT_BOOSTING_PARAMS,
    beyond_chance: bool = False,
) -> ChallengerResult:
    """Train a boosted-tree challenger on the live model's inputs, and promote it if its validation Gini is higher.

    Both versions remain in the model folder. The result is recorded before the live version is switched, so an
    interrupted run leaves the champion live. The champion also stays live if the validation period lacks either
    class. Every scheduled job whose live release points to this folder uses the winner from its next run on.

    If the models are equally good, the challenger leads half the time by chance. With `beyond_chance`, it is promoted
    only if the DeLong 95% confidence interval of its improvement is above 0, which avoids needless call list churn.
    """
    spark = snapshot.sparkSession
    if read_model_card(spark, model_folder):
        raise ValueError(
            f"{model_folder} is one version, which never changes. Pass the model folder that holds it"
        )
    champion = load_model(spark, model_folder)
    snapshot = spelt_like(snapshot, champion.manifest.inputs)
    label = champion.label
    versions = {"champion": live_version(spark, model_folder)}
    challenger = _train_challenger(
        champion, get_training_rows(snapshot, label, periods), boosting
    )
    versions["challenger"] = challenger.store(spark, model_folder)

    validation_df = snapshot.filter(
        ~is_up_to(periods.oot_end) & is_up_to(periods.validation_end)
    )
    for role, version in versions.items():
        validation_df = load_model(spark, model_folder, version).score(
            validation_df, role
        )
    scores = checkpoint_df(validation_df.select(label, *versions))
    unpivoted_df = scores.unpivot(label, list(versions), "role", "score")
    gini_by_role = {
        row.role: row.gini
        for row in gini(unpivoted_df, "score", label, ["role"]).collect()
    }
    champion_gini = gini_by_role.get("champion")
    challenger_gini = gini_by_role.get("challenger")
    gap_low = None
    should_promote = (
        None not in (champion_gini, challenger_gini) and challenger_gini > champion_gini
    )
    if should_promote and beyond_chance:
        gap_low = compare_ginis(scores, "challenger", "champion", label).first().gap_low
        should_promote = gap_low is not None and gap_low > 0

    result = ChallengerResult(
        model_folder,
        *versions.values(),
        champion_gini,
        challenger_gini,
        gap_low,
        "challenger" if should_promote else "champion",
    )
    results_table = get_challenger_results_table(warehouse)
    results_table.append(create_small_df(spark, [result], results_table.schema))
    if should_promote:
        set_live_version(spark, model_folder, versions["challenger"])
    log.info("%s", result)
    return result
