"""Convert raw snapshot columns to model inputs. Every operator here is a projection, so no rows are dropped."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from duecast.functions.categories import category, is_unknown
from duecast.functions.numbers import (
    DECIMAL_PATTERN,
    NON_FINITE_PATTERN,
    is_numeric_type,
    full_match_sql,
    to_double_sql,
)
from duecast.functions.sql import as_column, double_array, quoted, sum_sql
from duecast.settings import MISSING_NUMBER
from duecast.sources.manifests import CATEGORICAL, NUMERICAL, Manifest

_SENTINEL = f"{MISSING_NUMBER}D"


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    """Fail fast with a ValueError listing any required columns that are missing from `df`."""
    existing_cols = set(df.columns)
    missing_cols = [
        name for name in dict.fromkeys(columns) if name not in existing_cols
    ]
    if missing_cols:
        raise ValueError(
            f"{required_by} needs columns that the table lacks: {missing_cols}"
        )


def finite_doubles_sql(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that cast each column to a finite double or null."""
    require_columns(df, columns, "The feature list")
    fields = {field.name: field for field in df.schema}
    return [to_double_sql(fields[name]) for name in columns]


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns of any type to double. Values that aren't finite numbers become null."""
    return df.withColumns(
        {
            name: F.expr(sql)
            for name, sql in zip(columns, finite_doubles_sql(df, columns))
        }
    )


def is_unconvertible(column: str) -> Column:
    """Return whether a string would fail the strict cast. Null, empty strings, 'nan' and 'inf' are accepted."""
    quoted_col = quoted(column)
    return F.expr(
        f"{quoted_col} != '' AND NOT {full_match_sql(quoted_col, f'{DECIMAL_PATTERN}|{NON_FINITE_PATTERN}')}"
    )


def cast_numeric_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double, failing the job with the column name and value of any non-numeric string."""
    require_columns(df, columns, "The strict conversion")

    def cast_column(name: str) -> Column:
        value = as_column(name)
        data_type = df.schema[name].dataType
        if is_numeric_type(data_type):
            return value.cast("double")
        if not isinstance(data_type, StringType):
            raise ValueError(
                f"Column {name} has the type {data_type.simpleString()}, which holds no numbers"
            )
        error_message = F.concat(
            F.lit(f"Column {name} holds '"), value, F.lit("', which is not a number")
        )
        return (
            F.when(is_unconvertible(name), F.raise_error(error_message))
            .when(F.lower(value).contains("nan"), float("nan"))
            .when(value != "", value.cast("double"))
        )

    return df.withColumns({name: cast_column(name) for name in columns})


def impute_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN in double columns with the sentinel, which trees can separate from real values."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce(nanvl({quoted(name)}, NULL), {_SENTINEL})")
            for name in columns
        }
    )


def impute_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and placeholder values with 'missing'."""
    return df.withColumns({name: category(name) for name in columns})


def count_unknown_categories(columns: Sequence[str]) -> Column:
    """Count the values in each row that `impute_categories` would replace."""
    return sum((is_unknown(name).cast("int") for name in columns), F.lit(0))


def _imputed_numbers_sql(df: DataFrame, manifest: Manifest) -> list[str]:
    require_columns(df, manifest.inputs, "The model")
    return [
        f"coalesce({sql}, {_SENTINEL})" if manifest.role(name) == NUMERICAL else sql
        for name, sql in zip(manifest.inputs, finite_doubles_sql(df, manifest.inputs))
    ]


def cleaned_input_columns(
    df: DataFrame, manifest: Manifest, coerce_all: bool = False
) -> dict[str, Column]:
    """Map each manifest input to an expression that cleans it according to its role.

    Numerical and untyped inputs are cast to double, and only the numerical ones are imputed. Categorical inputs
    keep their string values unless `coerce_all` is set, in which case non-numeric strings become 'missing'.
    """
    columns = {
        name: F.expr(sql)
        for name, sql in zip(manifest.inputs, _imputed_numbers_sql(df, manifest))
    }
    categorical_cols = manifest.having_role(CATEGORICAL, columns)
    return columns | {
        name: category(columns[name] if coerce_all else name)
        for name in categorical_cols
    }


def clean_by_role(
    df: DataFrame, manifest: Manifest, coerce_all: bool = False
) -> DataFrame:
    """Replace the manifest's input columns with the expressions from `cleaned_input_columns`."""
    return df.withColumns(cleaned_input_columns(df, manifest, coerce_all))


def input_vector(df: DataFrame, manifest: Manifest) -> Column:
    """Return the model inputs as an array of doubles in manifest order.

    Missing numerical inputs are imputed with the sentinel; other missing inputs are null.
    """
    return double_array(_imputed_numbers_sql(df, manifest))


def count_imputed(df: DataFrame, manifest: Manifest) -> Column:
    """Count the imputed elements in each row's `input_vector`."""
    numeric_exprs = finite_doubles_sql(
        df, manifest.having_role(NUMERICAL, manifest.inputs)
    )
    return F.expr(sum_sql([f"int({expr} IS NULL)" for expr in numeric_exprs]))
