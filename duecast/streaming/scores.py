"""Streaming jobs for scoring and flagging, master table upserts, module readiness and score drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.dates import to_day, week_start
from duecast.functions.numbers import finite_or_null, nan_to_null
from duecast.functions.sql import quoted
from duecast.models.scoring import Model
from duecast.operators.drift import (
    fit_score_baseline,
    compute_histograms,
    compute_stability_metrics,
)
from duecast.operators.modules import MODULE_COLUMNS, pivot_model_scores
from duecast.operators.thresholds import flag_top_share
from duecast.settings import COVERAGE_TARGET, FLAG_COLUMN, LOAN_DAY_KEYS, SCORE
from duecast.sources.metadata import distinct_days
from duecast.sources.publishing import spelt_like
from duecast.sources.scratch import checkpoint_df
from duecast.sources.warehouse import Warehouse, overwrite_partitions
from duecast.streaming.runner import StreamJob


class ScoreAndFlag(StreamJob):
    """Scores snapshot rows once, on arrival, and recomputes the flags for each date that receives new rows.

    A late row can shift its date's threshold and change other rows' flags. Rows with a null date can't be
    flagged and are quarantined in `undated`.
    """

    name = "score_and_flag"

    def __init__(
        self, warehouse: Warehouse, model: Model, target: float = COVERAGE_TARGET
    ):
        super().__init__(warehouse)
        self.model, self.target = model, target
        self.feeds = {
            "feature_base": tuple(
                dict.fromkeys([*LOAN_DAY_KEYS, *model.manifest.inputs])
            )
        }
        schema = f"score_date date, loan_id bigint, {SCORE} double, threshold double, {FLAG_COLUMN} bigint, batch_id bigint"
        self.flags = warehouse.dated_table("live_flags", "score_date", schema)
        self.undated = warehouse.table("live_flags_undated")

    def prepare(self, feature_base: DataFrame) -> DataFrame:
        undated_expr = f"IF(full_date IS NULL, struct({', '.join(map(quoted, feature_base.columns))}), NULL) AS undated"
        scored_df = self.model.score(
            spelt_like(feature_base, self.model.manifest.inputs)
        )
        return scored_df.select(
            to_day("full_date").alias("score_date"),
            "loan_id",
            SCORE,
            F.expr(undated_expr),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Snapshot rows have no unique key, so a replayed batch is identified by its batch ID.
        batch_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        dated_df = batch_df.filter("score_date IS NOT NULL").drop("undated")
        undated_df = batch_df.filter("score_date IS NULL")
        if undated_df.count():
            overwrite_partitions(
                undated_df.select("undated.*", "batch_id"),
                "batch_id",
                self.undated.path,
            )

        def recompute_flags(existing_df: DataFrame) -> DataFrame:
            combined_df = (
                existing_df.filter(F.col("batch_id") != batch_id)
                .select(*dated_df.columns)
                .unionByName(dated_df)
            )
            return flag_top_share(combined_df, SCORE, self.target, by=["score_date"])

        self.flags.merge(dated_df, recompute_flags)

    def result(self) -> DataFrame:
        return self.flags.read().drop("batch_id")


class MasterUpsert(StreamJob):
    """Upserts each loan-day's latest result and earliest scoring time, regardless of arrival order."""

    name = "master_upsert"
    _VALUES = ("user_id", "score", "auto_cure_flag", "scored_at")
    feeds = {"score_history": (*LOAN_DAY_KEYS, *_VALUES)}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = """loan_id bigint, full_date date, user_id bigint, score double, auto_cure_flag int,
            scored_at timestamp_ntz, first_scored_at timestamp_ntz"""
        self.master = warehouse.dated_table("live_master", "full_date", schema)

    def prepare(self, score_history: DataFrame) -> DataFrame:
        column_exprs = {
            "score": nan_to_null("score"),
            "first_scored_at": F.col("scored_at"),
        }
        return score_history.withColumns(column_exprs).select(*self.master.schema.names)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_values = [
            F.max_by(name, "scored_at").alias(name) for name in self._VALUES
        ]
        first_scored_at = F.min("first_scored_at").alias("first_scored_at")
        self.master.merge(
            batch_df,
            lambda existing_df: existing_df.unionByName(batch_df)
            .groupBy(*LOAN_DAY_KEYS)
            .agg(*latest_values, first_scored_at),
        )

    def result(self) -> DataFrame:
        return self.master.read()


class ModuleReadiness(StreamJob):
    """Buffers each loan-day's module scores and emits the row once all three have arrived. Reruns update the row."""

    name = "module_readiness"
    feeds = {"model_scores": (*LOAN_DAY_KEYS, "model_name", "score", "scored_at")}
    _SCORES = tuple(MODULE_COLUMNS.values())

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        scores_ddl = "week_start date, loan_id bigint, full_date date, " + ", ".join(
            f"{c} double" for c in self._SCORES
        )
        timestamps_ddl = ", ".join(
            f"{c}_at timestamp_ntz, {c}_first_at timestamp_ntz" for c in self._SCORES
        )
        self.held = warehouse.dated_table(
            "live_modules_held", "week_start", f"{scores_ddl}, {timestamps_ddl}"
        )
        self.released = warehouse.dated_table(
            "live_modules_ready", "week_start", f"{scores_ddl}, ready_at timestamp_ntz"
        )

    def prepare(self, model_scores: DataFrame) -> DataFrame:
        return model_scores.filter(F.col("model_name").isin(*MODULE_COLUMNS))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        pivoted_df = pivot_model_scores(batch_df, MODULE_COLUMNS).withColumn(
            "week_start", week_start("full_date")
        )
        self.held.merge(
            pivoted_df,
            lambda existing_df: self._combined(existing_df.unionByName(pivoted_df)),
        )

        first_at_cols = [f"{column}_first_at" for column in self._SCORES]
        complete_df = self.held.read_days(
            distinct_days(batch_df, week_start("full_date"))
        ).dropna(subset=first_at_cols)
        self.released.replace_days(
            complete_df.withColumn("ready_at", F.greatest(*first_at_cols))
        )

    def _combined(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy("week_start", *LOAN_DAY_KEYS).agg(
            *[
                F.max_by(column, f"{column}_at").alias(column)
                for column in self._SCORES
            ],
            *[F.max(f"{column}_at").alias(f"{column}_at") for column in self._SCORES],
            *[
                F.min(f"{column}_first_at").alias(f"{column}_first_at")
                for column in self._SCORES
            ],
        )

    def result(self) -> DataFrame:
        return self.released.read().drop("week_start")


class ScoreDrift(StreamJob):
    """Maintains the daily PSI and z-score against a stored baseline.

    The only state is one small histogram per day, so unlike the other jobs this one uses Spark's state store.
    Spark keeps one store per shuffle partition, so run it in a session with few shuffle partitions.
    """

    name = "score_drift"
    output_mode = "complete"
    feeds = {"score_history": ("full_date", "score")}

    def __init__(self, warehouse: Warehouse, baseline_scores: DataFrame):
        """`baseline_scores` is read only on the first run, since the accumulated counts depend on its bin edges."""
        super().__init__(warehouse)
        self.report = warehouse.table(
            "live_score_drift",
            "full_date date, n_rows bigint, psi double, z_score double",
        )
        baseline_table = warehouse.table("live_score_baseline")
        if not baseline_table.exists():
            baseline_table.replace(
                fit_score_baseline(
                    baseline_scores.select(finite_or_null("score").alias("value"))
                )
            )
        self.baseline = checkpoint_df(baseline_table.read())

    def prepare(self, score_history: DataFrame) -> DataFrame:
        return compute_histograms(
            score_history.withColumn("value", finite_or_null("score")),
            self.baseline,
            "full_date",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.report.replace(
            compute_stability_metrics(batch_df, self.baseline, "full_date")
        )

    def result(self) -> DataFrame:
        return self.report.read()
