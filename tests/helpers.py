"""Helpers for building test inputs and inspecting results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.types import StructType

from duecast.sources.lake import SCHEMAS, Lake
from duecast.sources.metadata import create_small_df


class Stopped(Exception):
    """Raised by tests to simulate a job failure."""


def stop(*args, **kwargs) -> None:
    """Raise `Stopped`. Patch this over a step to make the job fail there."""
    raise Stopped


def day(day_number: int) -> date:
    """Return the given day of June 2023. Out-of-range values roll over into adjacent months."""
    return date(2023, 5, 31) + timedelta(days=day_number)


def at(day_number: int, hour: int = 0) -> datetime:
    """Return the timestamp at the given hour of `day(day_number)`."""
    return datetime(2023, 5, 31) + timedelta(days=day_number, hours=hour)


def table(spark: SparkSession, name: str, *records: Mapping) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling missing fields with null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return create_small_df(
        spark,
        [[record.get(column) for column in schema.names] for record in records],
        schema,
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def override_lake_tables(
    lake: Lake, folder: Path, **replacements: DataFrame | pa.Table
) -> Lake:
    """Create a lake in `folder` with the given tables replaced and the rest symlinked from `lake`."""
    folder.mkdir()
    for name in ("feature_base", *SCHEMAS):
        if name in replacements:
            data = replacements[name]
            pq.write_table(
                data.toArrow() if isinstance(data, DataFrame) else data,
                folder / f"{name}.parquet",
            )
        else:
            (folder / f"{name}.parquet").symlink_to(Path(lake.path(name)).resolve())
    return Lake(lake.spark, str(folder))


def list_parquet_files(folder: str) -> set[str]:
    """Return the relative paths of all Parquet files under `folder`. Every write generates new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or checkpointed by any thread within the block."""
    plans = []
    write = ClassicDataFrame.write.fget
    checkpoint = ClassicDataFrame.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    with (
        patch.object(
            ClassicDataFrame, "write", property(lambda df: write(record_plan(df)))
        ),
        patch.object(
            ClassicDataFrame, "checkpoint", lambda df: checkpoint(record_plan(df))
        ),
    ):
        yield plans


def rank_sum_auc(scores, labels) -> float:
    """Compute AUC using the Mann-Whitney formula."""
    ranks = pd.Series(list(scores)).rank()
    positive = pd.Series(list(labels)) == 1
    return (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (
        positive.sum() * (~positive).sum()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
