"""Helpers for building SQL expression strings.

Wide projections are written as SQL strings because Spark parses each in one call, while the Column API
makes a Python-to-JVM round trip for every operator.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of output names to SQL expressions into aliased columns."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def sum_sql(terms: Sequence[str]) -> str:
    """Return SQL that sums the terms as a balanced tree, since a long chain causes a stack overflow in Spark."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    mid = len(terms) // 2
    return f"({sum_sql(terms[:mid])} + {sum_sql(terms[mid:])})"


def double_array(expressions: Iterable[str]) -> Column:
    """Combine SQL expressions into an `array<double>` column, which may be empty."""
    return F.expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<DOUBLE>)")


def text_literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> Column:
    """Return the values as an `array<string>` literal, which may be empty."""
    return F.expr(
        f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)"
    )


def as_column(column: Column | str) -> Column:
    """Convert an exact column name to a Column. An existing Column is returned unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column
