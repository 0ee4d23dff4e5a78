"""Expressions for safe numeric casting and division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from duecast.functions.sql import as_column, quoted

MONEY_TOTAL_TYPE = "decimal(22,2)"

# An ASCII decimal with optional sign and exponent. Spark's built-in cast would also accept '12d' and '0x1p3'.
# The possessive quantifiers prevent backtracking, keeping a failed match linear in the input length.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
NON_FINITE_PATTERN = r"[+-]?(?i:nan|inf|infinity)"


def is_numeric_type(data_type: DataType) -> bool:
    """Check whether a data type is numeric. Booleans count as numeric (1 and 0)."""
    return isinstance(data_type, (NumericType, BooleanType))


def is_floating_type(data_type: DataType) -> bool:
    """Check whether a data type is floating-point, and so can hold NaN or infinity."""
    return isinstance(data_type, (FloatType, DoubleType))


def full_match_sql(expr: str, pattern: str) -> str:
    """Return SQL that is true if `expr` fully matches `pattern`, ignoring leading and trailing spaces."""
    return rf"{expr} RLIKE r'\A *+(?:{pattern}) *+\z'"


def finite_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinities with null. Zero times infinity is NaN, so one check covers both."""
    return f"nanvl({expr} + {expr} * 0, NULL)"


def to_double_sql(field: StructField) -> str:
    """Return SQL that casts a column to double, with null for invalid or non-finite values."""
    column = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return finite_sql(
            f"double(IF({full_match_sql(column, DECIMAL_PATTERN)}, {column}, NULL))"
        )
    if is_floating_type(field.dataType):
        return finite_sql(f"double({column})")
    return f"double({column})" if is_numeric_type(field.dataType) else "double(NULL)"


def untyped_to_double_sql(name: str) -> str:
    """Like `to_double_sql`, but for persisted SQL that may later run against a string column or any numeric type."""
    column = quoted(name)
    is_castable = f"typeof({column}) != 'string' OR {full_match_sql(f'string({column})', DECIMAL_PATTERN)}"
    return finite_sql(f"double(IF({is_castable}, {column}, NULL))")


def is_missing_sql(field: StructField) -> str:
    """Return SQL that is true where a column is null or a floating-point NaN."""
    column = quoted(field.name)
    return (
        f"({column} IS NULL OR isnan({column}))"
        if is_floating_type(field.dataType)
        else f"{column} IS NULL"
    )


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded ratio that is null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinities in a double column with null."""
    column = as_column(column)
    return F.nanvl(column + column * 0, F.lit(None))


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Use this before comparisons, since Spark orders NaN above every number."""
    return F.nanvl(as_column(column), F.lit(None))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return an unrounded ratio, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def safe_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a ratio, or 0 where it is undefined."""
    return F.coalesce(nan_to_null(ratio(numerator, denominator)), F.lit(0.0))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))
