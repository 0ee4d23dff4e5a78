"""Champion-challenger experiment assignment and call list exports for the calling team."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.features.loan_context import with_previous_call
from duecast.functions.numbers import nan_to_null
from duecast.operators.experiments import (
    LISTED_SHARE,
    COMPARED_MODELS,
    get_arm_cases,
    assign_arms,
    rank_cases,
    union_tagged,
)
from duecast.operators.versions import get_current_model_scores
from duecast.session import run_concurrently
from duecast.settings import SEED
from duecast.sources.csv_files import read_csv, write_csv
from duecast.sources.lake import Lake
from duecast.sources.scratch import checkpoint_df
from duecast.sources.warehouse import Table, Warehouse

WORKLIST_SCHEMA = (
    "full_date date, loan_id bigint, model_type string, score double, call_rank bigint"
)
CALL_LIST_SCHEMA = """
    full_date date, loan_id bigint, score double, city string, last_disposition string, last_remark string"""


def get_arm_table(warehouse: Warehouse, arm: str) -> Table:
    """Return the table of loans assigned to an experiment arm."""
    return warehouse.table(f"arm_{arm.lower()}", "loan_id bigint")


def read_arm_assignments(warehouse: Warehouse, arms: Sequence[str]) -> DataFrame:
    """Return every assigned loan with its `arm`."""
    return union_tagged(
        {arm: get_arm_table(warehouse, arm).read() for arm in arms}, "arm"
    ).select("loan_id", "arm")


def assign_loans_to_arms(
    df: DataFrame,
    warehouse: Warehouse,
    arms: Sequence[str] = ("A", "B"),
    seed: int = SEED,
) -> DataFrame:
    """Split the loans into two arms and append each to its arm's table. Existing assignments are preserved."""
    for arm in arms:
        get_arm_table(warehouse, arm).create()
    new_assignments = checkpoint_df(
        assign_arms(df, arms, seed).join(
            read_arm_assignments(warehouse, arms), "loan_id", "left_anti"
        )
    )
    for arm in arms:
        get_arm_table(warehouse, arm).append(
            new_assignments.filter(F.col("arm") == arm)
        )
    return read_arm_assignments(warehouse, arms)


def publish_worklist(
    lake: Lake,
    warehouse: Warehouse,
    seed: int = SEED,
    share: float = LISTED_SHARE,
    model_names: Sequence[str] = COMPARED_MODELS,
) -> Table:
    """Assign half the loans to each model and list, per day, the `share` it ranks least likely to cure.

    Overwrites the arm tables, the combined worklist table and its CSV export in `exports/worklist`.
    """
    assignments = checkpoint_df(assign_arms(lake["feature_base"], model_names, seed))
    worklist = warehouse.table("worklist", WORKLIST_SCHEMA)
    run_concurrently(
        lake.spark,
        lambda: worklist.replace(
            rank_cases(
                get_arm_cases(lake["model_scores"], assignments, model_names), share
            ).filter("listed")
        ),
        *[
            partial(
                get_arm_table(warehouse, arm).replace,
                assignments.filter(F.col("arm") == arm),
            )
            for arm in model_names
        ],
    )
    write_csv(worklist.read(), warehouse.folder("exports", "worklist"))
    return worklist


def export_call_list(lake: Lake, warehouse: Warehouse, model_name: str) -> DataFrame:
    """Export a model's scores with each loan's city and previous call to `exports/call_list`, and read it back."""
    scores = get_current_model_scores(lake["model_scores"], model_name)
    scores = scores.select("full_date", "loan_id", nan_to_null("score").alias("score"))
    call_list = (
        with_previous_call(scores, lake["collection_calls"])
        .join(lake["loans"].select("loan_id", "city"), "loan_id", "left")
        .select(
            "full_date", "loan_id", "score", "city", "last_disposition", "last_remark"
        )
    )
    export_dir = warehouse.folder("exports", "call_list")
    write_csv(call_list, export_dir)
    return read_csv(lake.spark, export_dir, CALL_LIST_SCHEMA)
