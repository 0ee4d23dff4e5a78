"""The two steps shared by all history features: aggregate events by day, then apply cumulative windows.

Rows with a non-skewed key are shuffled once, and both steps run in the same partition. Aggregating first handles skew,
even for a borrower with a third of all events. Their events are aggregated by many tasks in parallel, and the window
that follows sees at most one row per calendar day.

Trailing totals are differences of two running totals, so their cost doesn't grow with the horizon.
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.dates import to_day
from duecast.functions.numbers import MONEY_TOTAL_TYPE, ratio_sql
from duecast.functions.sql import named
from duecast.operators.gathering import Gathering

HORIZON_DAYS = (7, 15, 30)

_INNERMOST_WINDOW_PATTERN = re.compile(r"\{([^{}]*)\}")


def select_features(
    df: DataFrame, passthrough_cols: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select passthrough columns and SQL expressions whose window terms `Timeline` has wrapped in braces.

    Each distinct window term is computed once. Many features share a running total, which Spark would recompute for each.
    """
    while terms := dict.fromkeys(
        term
        for sql in expressions.values()
        for term in _INNERMOST_WINDOW_PATTERN.findall(sql)
    ):
        aliases = {
            term: f"_window_{i}" for i, term in enumerate(terms, start=len(df.columns))
        }
        df = df.selectExpr(
            "*", *[f"{term} AS {alias}" for term, alias in aliases.items()]
        )
        for term, alias in aliases.items():
            expressions = {
                feature: sql.replace(f"{{{term}}}", alias)
                for feature, sql in expressions.items()
            }
    return df.select(*passthrough_cols, *named(expressions))


@dataclass(frozen=True)
class Family:
    """Related features as name-to-SQL mappings: the `daily` aggregates, and the window `features` derived from them."""

    daily: Mapping[str, str]
    features: Mapping[str, str]

    @classmethod
    def of(cls, families: Iterable["Family"]) -> "Family":
        """Merge several families so they can be computed in a single pass."""
        return sum(families, cls({}, {}))

    def __add__(self, other: "Family") -> "Family":
        conflicts = [
            name
            for name in self.daily.keys() & other.daily
            if self.daily[name] != other.daily[name]
        ]
        if conflicts:
            raise ValueError(
                f"Daily measures are defined in two ways: {sorted(conflicts)}"
            )
        return Family(
            {**self.daily, **other.daily}, {**self.features, **other.features}
        )

    def only(self, names: Collection[str]) -> "Family":
        """Return a copy with only the named features. Spark then prunes the unused daily measures."""
        return replace(
            self,
            features={
                name: sql for name, sql in self.features.items() if name in names
            },
        )


@dataclass(frozen=True)
class Timeline:
    """Builds window SQL for `select_features`, over rows unique by an entity key (`owner`) and a date column (`day`)."""

    owner: str
    day: str

    def previous(self, value: str, days: int = 1, default: str = "NULL") -> str:
        """Return SQL that lags a value by `days` rows, or leads it if negative. Assumes no gaps in the dates."""
        return self._window(f"lag({value}, {days}, {default})", self.day)

    def so_far(self, aggregate: str, skip_days: int = 0) -> str:
        """Return SQL for a cumulative aggregate through the current day, excluding the last `skip_days` days."""
        return self._through(aggregate, self.day, skip_days)

    def total(self, measure: str, skip_days: int = 0) -> str:
        """Return SQL for the running total of a measure, defaulting to 0."""
        return f"coalesce({self.so_far(f'sum({measure})', skip_days)}, 0)"

    def last_days(self, measure: str, days: int, skip_days: int = 0) -> str:
        """Return SQL for a rolling sum over `days` days, ending `skip_days` days before the current day."""
        return f"({self.total(measure, skip_days)} - {self.total(measure, skip_days + days)})"

    def horizons(self, measure: str) -> dict[str, str]:
        """Return SQL for a measure's sums over the four standard horizons, keyed by column name suffix."""
        trailing = {
            f"last{days}_days": self.last_days(measure, days) for days in HORIZON_DAYS
        }
        return trailing | {"until_now": self.total(measure)}

    def last_months(self, measure: str, months: int) -> str:
        """Return SQL for a rolling sum over the days after the same date `months` calendar months ago."""
        # Padding every month to 31 days puts that date at a constant offset. If the date doesn't exist, as with
        # February 31, the window correctly starts after the month's actual last day.
        padded_day = (
            f"(year({self.day}) * 12 + month({self.day})) * 31 + day({self.day})"
        )
        current_total, prior_total = (
            self._through(f"sum({measure})", padded_day, offset)
            for offset in (0, 31 * months)
        )
        return f"(coalesce({current_total}, 0) - coalesce({prior_total}, 0))"

    def days_in_months(self, months: int) -> str:
        """Return SQL for the number of days in the `last_months` window."""
        return f"datediff({self.day}, add_months({self.day}, -{months}))"

    def daily_average(self, measure: str, months: int) -> str:
        """Return SQL for `last_months` averaged per calendar day, including days with no activity."""
        return ratio_sql(self.last_months(measure, months), self.days_in_months(months))

    def daily_amount(self, measure: str, months: int) -> str:
        """Return SQL for the `daily_average` of a measure in cents, converted to currency units."""
        return ratio_sql(
            f"{self.last_months(measure, months)} / 100", self.days_in_months(months)
        )

    def first_day(self, condition: str) -> str:
        """Return SQL for the earliest day to date on which a condition was true, or null."""
        return self.so_far(f"min(IF({condition}, {self.day}, NULL))")

    def last_day(self, condition: str, skip_days: int = 0) -> str:
        """Return SQL for the latest day to date on which a condition was true, or null."""
        return self.so_far(f"max(IF({condition}, {self.day}, NULL))", skip_days)

    def days_since(self, earlier_day: str) -> str:
        """Return SQL for the number of calendar days elapsed since `earlier_day`."""
        return f"datediff({self.day}, {earlier_day})"

    def days_from(self, first_day: str) -> str:
        """Return SQL for the number of calendar days from `first_day` to the current day, inclusive."""
        return f"(datediff({self.day}, {first_day}) + 1)"

    def months_from(self, first_day: str) -> str:
        """Return SQL for the number of calendar months from `first_day`'s month to the current month, inclusive."""
        return f"(months_between(trunc({self.day}, 'month'), trunc({first_day}, 'month')) + 1)"

    def _through(self, aggregate: str, order_by: str, offset: int) -> str:
        frame_end = f"{offset} PRECEDING" if offset else "CURRENT ROW"
        return self._window(
            aggregate, f"{order_by} RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        )

    def _window(self, function: str, order_by: str) -> str:
        return f"{{{function} OVER (PARTITION BY {self.owner} ORDER BY {order_by})}}"

    def features(
        self,
        spine: DataFrame,
        source: DataFrame,
        family: Family,
        *extra_events: DataFrame,
        to_events: Callable[[DataFrame], DataFrame] = lambda df: df,
        by_owner: Gathering | None = None,
    ) -> DataFrame:
        """Compute a family's point-in-time features for each distinct entity and day in `spine`, including that day's events.

        The events are `to_events(source)` plus any small `extra_events`. `to_events` adds no shuffle if it groups only
        within an entity. Spine rows are unioned with the events, with nulls in the event columns, which avoids a join.
        The daily measures must be aggregates that ignore such rows. The entity keys of `spine` and `source` are scanned
        twice, unless `by_owner` has already counted them.
        """
        key = [self.owner, self.day]

        def aggregate_by_day(source_df: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
            events = to_events(source_df)
            for extra_df in extra_dfs:
                events = events.unionByName(extra_df, allowMissingColumns=True)
            return events.groupBy(*key).agg(
                F.bool_or("_wanted").alias("_wanted"), *named(family.daily)
            )

        flagged_spine = spine.select(*key, F.lit(True).alias("_wanted"))
        by_owner = by_owner or Gathering.measured(self.owner, source, flagged_spine)
        daily = by_owner.apply(aggregate_by_day, source, *extra_events, flagged_spine)
        return (
            select_features(daily, [*key, "_wanted"], family.features)
            .filter("_wanted")
            .drop("_wanted")
        )


LOAN = Timeline("loan_id", "full_date")
BORROWER = Timeline("user_id", "as_of")


def cents_sql(amount: str) -> str:
    """Return SQL for an amount in integer cents. Integer sums are as exact as decimal sums and several times faster."""
    return f"bigint({amount} * 100)"


def money(total_cents: str) -> str:
    """Return SQL that converts a total in cents back to a decimal amount."""
    return f"CAST({total_cents} * 0.01 AS {MONEY_TOTAL_TYPE})"


def positive_flag_sql(count: str) -> str:
    """Return SQL that is 1 if a count is positive, else 0."""
    return f"int({count} > 0)"


def select_borrower_days(df: DataFrame) -> DataFrame:
    """Select `user_id` and the calendar day (`as_of`) from rows where both are non-null. Does not deduplicate."""
    non_null_df = df.filter("user_id IS NOT NULL AND full_date IS NOT NULL")
    return non_null_df.select("user_id", to_day("full_date").alias("as_of"))
