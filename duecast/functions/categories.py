"""Column expressions for categorical values and binary labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.sql import as_column, quoted, string_array
from duecast.settings import MISSING_CATEGORY, MISSING_PLACEHOLDER


def is_unknown(column: Column | str) -> Column:
    """Check whether a category is null or exactly equals the missing-value placeholder."""
    text = as_column(column).cast("string")
    return text.isNull() | (text == MISSING_PLACEHOLDER)


def category(column: Column | str) -> Column:
    """Cast a category to string and impute unknown values as 'missing'. All other values are unchanged."""
    return F.when(is_unknown(column), MISSING_CATEGORY).otherwise(
        as_column(column).cast("string")
    )


def category_sql(name: str) -> str:
    """Return the SQL equivalent of `category`."""
    return f"coalesce(nullif(string({quoted(name)}), '{MISSING_PLACEHOLDER}'), '{MISSING_CATEGORY}')"


def normalize_channel(column: Column | str) -> Column:
    """Trim and uppercase a payment channel, since sources format channels inconsistently."""
    return F.upper(F.trim(column))


def category_index(column: Column | str, categories: Sequence[str]) -> Column:
    """Return a value's zero-based index in `categories`, -1 for an unseen value, or null for null."""
    return (F.array_position(string_array(categories), as_column(column)) - 1).cast(
        "int"
    )


def is_labelled(label: Column | str) -> Column:
    """Check whether a label is 0 or 1. Any other value counts as unlabelled."""
    return as_column(label).isin(0, 1)
