"""Helpers for moving small metadata, such as manifests and model parameters, between DataFrames and the driver."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duecast.functions.dates import to_day


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising `ValueError` rather than truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return rows


def distinct_days(df: DataFrame, column: Column | str) -> list[date]:
    """Return a column's distinct non-null dates in ascending order. Dates are low-cardinality, so safe to collect."""
    days = df.select(to_day(column)).dropna().distinct().collect()
    return sorted(day for (day,) in days)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
