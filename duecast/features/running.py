"""Incremental computation of a feature family from stored aggregates instead of the full event history.

Every history feature is built from running sums, minima and maxima. Their values on a cutoff date, stored in one
*opening state* row per entity, can therefore replace all rows up to that date. This holds for any day whose trailing
windows do not extend back to the cutoff.
"""

import re
import zlib
from collections.abc import Iterator

from duecast.features.timeline import Family, Timeline

IS_OPENING_COLUMN = "is_opening"

# Matches a running aggregate generated by `Timeline`, capturing its function, argument and window.
# The argument may contain a nested aggregate.
_RUNNING_AGGREGATE_PATTERN = re.compile(
    r"\{(sum|min|max)\(((?:[^{}]|\{[^{}]*\})*)\) OVER ([^{}]*)\}"
)

# SQL templates for merging partial daily aggregates, keyed by aggregate function.
_MERGE_TEMPLATES = {
    "count": "coalesce(sum({}), 0)",
    "count_if": "coalesce(sum({}), 0)",
} | {agg_func: agg_func + "({})" for agg_func in ("sum", "min", "max")}


def _extract_aggregates(sql: str) -> Iterator[str]:
    for agg_func, argument, _ in _RUNNING_AGGREGATE_PATTERN.findall(sql):
        yield from _extract_aggregates(argument)
        yield f"{agg_func}({argument})"


def _state_column_name(agg_sql: str) -> str:
    """Name the column by a hash of its SQL, so state stored under another definition fails instead of giving wrong totals."""
    return f"opening_{zlib.crc32(agg_sql.encode()):08x}"


def reach(family: Family) -> int:
    """Return the maximum lookback, in days, across the family's trailing windows."""
    return max(
        map(int, re.findall(r"(\d+) PRECEDING", " ".join(family.features.values()))),
        default=0,
    )


def from_summaries(family: Family) -> Family:
    """Return a family that computes the same features from partial daily aggregates, with any number of rows per day."""
    daily = {
        name: _MERGE_TEMPLATES[sql.partition("(")[0]].format(name)
        for name, sql in family.daily.items()
    }
    return Family(daily, family.features)


def build_opening_state_family(family: Family, timeline: Timeline) -> Family:
    """Return a family whose features are the opening state columns of `family`."""
    aggregates = (
        agg_sql
        for sql in family.features.values()
        for agg_sql in _extract_aggregates(sql)
    )
    return Family(
        family.daily,
        {
            _state_column_name(agg_sql): timeline.so_far(agg_sql)
            for agg_sql in aggregates
        },
    )


def build_incremental_family(family: Family) -> Family:
    """Return a family that computes the same features when an entity's first row may be opening state (`is_opening`)."""
    state_aggregates = {IS_OPENING_COLUMN: f"bool_or({IS_OPENING_COLUMN})"}

    def rewrite_aggregate(match: re.Match) -> str:
        agg_func, argument, window = match.groups()
        state_col = _state_column_name(f"{agg_func}({argument})")
        state_aggregates[state_col] = f"max({state_col})"
        return f"{{{agg_func}(IF({IS_OPENING_COLUMN}, {state_col}, {_RUNNING_AGGREGATE_PATTERN.sub(rewrite_aggregate, argument)})) OVER {window}}}"

    features = {
        name: _RUNNING_AGGREGATE_PATTERN.sub(rewrite_aggregate, sql)
        for name, sql in family.features.items()
    }
    return Family({**family.daily, **state_aggregates}, features)
