"""Publish results using the naming and type conventions of SQL warehouses."""

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)

from duecast.functions.sql import quoted
from duecast.sources.catalog import Catalog, NamedTable
from duecast.sources.warehouse import Table, Warehouse

TABLE_SUFFIX = "duecast_v1"

# Results are published to either path-based tables or catalog tables.
TableStore = Warehouse | Catalog
PublishedTable = Table | NamedTable


def get_published_name(identifier: str, dataset: str) -> str:
    """Build a published table's name from its identifier, dataset and layout version."""
    return f"{identifier}_{dataset.lower()}_{TABLE_SUFFIX}"


def get_published_type(data_type: DataType) -> DataType:
    """Return a column's published type: integers widen to long, floats to double, and other types are unchanged."""
    if isinstance(data_type, IntegralType):
        return LongType()
    return DoubleType() if isinstance(data_type, FloatType) else data_type


def conform_types(df: DataFrame) -> DataFrame:
    """Losslessly widen every column to its published type."""
    return df.to(
        StructType(
            [
                StructField(field.name, get_published_type(field.dataType))
                for field in df.schema
            ]
        )
    )


def _rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    names = [rename(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"Column names collide when their case is changed: {collisions}"
        )
    return df.toDF(*names)


def upper_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to upper case, raising `ValueError` on name collisions."""
    return _rename_columns(df, str.upper)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to lower case, this library's convention, raising `ValueError` on name collisions."""
    return _rename_columns(df, str.lower)


def spelt_like(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename columns that match `names` case-insensitively to use the casing in `names`."""
    canonical_names = {name.lower(): name for name in names}
    return _rename_columns(df, lambda name: canonical_names.get(name.lower(), name))


def get_published_table(
    store: TableStore, identifier: str, dataset: str, date_col: str | None = None
) -> PublishedTable:
    """Return a published table, which may not exist yet, partitioned by `date_col` if given."""
    name = get_published_name(identifier, dataset)
    return store.dated_table(name, date_col.upper()) if date_col else store.table(name)


def publish(
    df: DataFrame,
    store: TableStore,
    identifier: str,
    dataset: str,
    date_col: str | None = None,
) -> PublishedTable:
    """Overwrite a published table with `df`, using upper-case column names and the published types."""
    table = get_published_table(store, identifier, dataset, date_col)
    table.replace(conform_types(upper_case_columns(df)))
    return table


def append_published(
    df: DataFrame,
    store: TableStore,
    identifier: str,
    dataset: str,
    date_col: str | None = None,
) -> None:
    """Append `df` to a published table, creating it if needed. `df` must have all of the table's columns."""
    df = conform_types(upper_case_columns(df))
    table = get_published_table(store, identifier, dataset, date_col)
    if table.exists():
        schema = table.read().schema
        df = df.selectExpr(*map(quoted, schema.names)).to(schema)
    table.append(df)


def truncate_published(
    store: TableStore, identifier: str, dataset: str, date_col: str | None = None
) -> None:
    """Delete all rows from a published table, keeping its schema. No-op if the table doesn't exist."""
    get_published_table(store, identifier, dataset, date_col).truncate()
