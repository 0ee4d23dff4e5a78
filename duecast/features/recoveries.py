"""Features measuring how much of the credit a merchant extends to customers is recovered, and how quickly.

A *recovery* is a debit that references one of the same merchant's credits and is dated on or after it. A credit is
fully settled once its recoveries reach its amount, partially settled once they exceed 0, and unsettled otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.features.timeline import BORROWER, Family, money
from duecast.functions.numbers import ratio_sql

SETTLEMENT_STATES = ("full_settled", "partial_settled", "unsettled")
TREND_MONTHS = (3, 6, 12)

_RECOVERY_AGGREGATES = {
    "credit_recovered": "sum(recovered)",
    "amt_recovered_0to30": "sum(IF(age <= 30, recovered, NULL))",
    "amt_recovered_31to60": "sum(IF(age BETWEEN 31 AND 60, recovered, NULL))",
}
_DAILY_AGGREGATES = (
    {f"day_{name}": agg_sql for name, agg_sql in _RECOVERY_AGGREGATES.items()}
    | {f"day_{state}_trxns": f"sum({state})" for state in SETTLEMENT_STATES}
    | {"day_extended": "sum(extended)"}
)


def aggregate_credit_movements(movements_df: DataFrame) -> DataFrame:
    """Aggregate to one row per credit and day, with the cents `extended` (on the issue date only) and `recovered`."""
    grouped = movements_df.groupBy("user_id", "credit_id", "as_of")
    return grouped.agg(
        F.max("extended").alias("extended"), F.sum("recovered").alias("recovered")
    )


def build_credit_movements(entries_df: DataFrame) -> DataFrame:
    """Build daily credit movements from deduplicated entries. Daily aggregation limits skew from credits with many debits."""
    linked_df = entries_df.filter(
        "is_credit OR (is_debit AND credit_entry_id IS NOT NULL)"
    ).fillna({"cents": 0})
    amount_exprs = (
        "IF(is_credit, cents, NULL) AS extended",
        "IF(is_credit, 0, cents) AS recovered",
    )
    return aggregate_credit_movements(
        linked_df.selectExpr(
            "*", "IF(is_credit, entry_id, credit_entry_id) AS credit_id", *amount_exprs
        )
    )


def build_settlement_events(movements_df: DataFrame) -> DataFrame:
    """Return the amounts in cents, credit age and state transition for each movement on or after its credit's issue date.

    The input comes from `build_credit_movements`. Each state column is 1 when the credit enters that state and -1 when
    it leaves, so running sums give the number of credits in each state on any day without rescanning the credits.
    """
    cumulative_window = (
        Window.partitionBy("user_id", "credit_id")
        .orderBy("as_of")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balances_df = (
        movements_df.withColumn("owed", F.max("extended").over(cumulative_window))
        .filter("owed IS NOT NULL")
        .withColumns(
            {
                "given_on": F.min("as_of").over(cumulative_window),
                "paid": F.sum("recovered").over(cumulative_window),
            }
        )
    )

    def state_index_sql(paid_sql: str) -> str:
        return (
            f"CASE WHEN {paid_sql} >= owed THEN 0 WHEN {paid_sql} > 0 THEN 1 ELSE 2 END"
        )

    transitions_df = balances_df.selectExpr(
        "*",
        f"{state_index_sql('paid')} AS now",
        f"IF(as_of = given_on, -1, {state_index_sql('paid - recovered')}) AS before",
    )
    return transitions_df.selectExpr(
        "user_id",
        "as_of",
        "given_on",
        "extended",
        "recovered",
        "datediff(as_of, given_on) AS age",
        *[
            f"int(now = {index}) - int(before = {index}) AS {state}"
            for index, state in enumerate(SETTLEMENT_STATES)
        ],
    )


def with_expiry_events(events_df: DataFrame) -> DataFrame:
    """Add expiry events that reverse each settlement event when its credit ages out of each trailing window of months.

    Each row contributes `in_<months>` times `moved_<state>` to that window's credit count. Expiry events do not affect
    any other sum.
    """

    def expiry_date_sql(months: int) -> str:
        shifted_date = f"add_months(given_on, {months})"
        return f"date_add({shifted_date}, int(day({shifted_date}) < day(given_on))) AS old_{months}"

    def event_struct_sql(date_sql: str, signs: list[str]) -> str:
        return f"struct({date_sql} AS day, {', '.join(f'{sign} AS in_{m}' for sign, m in zip(signs, TREND_MONTHS))})"

    original_event = event_struct_sql(
        "as_of", [f"int(as_of < old_{m})" for m in TREND_MONTHS]
    )
    expiry_events = [
        event_struct_sql(
            f"IF(as_of < old_{expiry_months}, old_{expiry_months}, NULL)",
            ["-1" if m == expiry_months else "0" for m in TREND_MONTHS],
        )
        for expiry_months in TREND_MONTHS
    ]
    return (
        events_df.selectExpr("*", *map(expiry_date_sql, TREND_MONTHS))
        .selectExpr(
            "*", f"inline(array({', '.join([original_event, *expiry_events])}))"
        )
        .filter("day IS NOT NULL")
        .selectExpr(
            "user_id",
            "day AS as_of",
            "age",
            *[
                f"IF(day = as_of, {name}, NULL) AS {name}"
                for name in ("extended", "recovered", *SETTLEMENT_STATES)
            ],
            *[f"{state} AS moved_{state}" for state in SETTLEMENT_STATES],
            *[f"in_{m}" for m in TREND_MONTHS],
        )
    )


def get_first_transactions(entries_df: DataFrame) -> DataFrame:
    """Return one event per merchant, dated on their first credit or debit."""
    first_txn_df = (
        entries_df.filter("is_credit OR is_debit")
        .groupBy("user_id")
        .agg(F.min("as_of").alias("as_of"))
    )
    return first_txn_df.withColumn("is_first", F.lit(True))


def _build_trend_features(name: str, averages: dict[int, str]) -> dict[str, str]:
    return {
        f"{name}_{months}mnth_avg_daily": average
        for months, average in averages.items()
    } | {
        f"{name}_3_by_{months}": ratio_sql(averages[3], averages[months])
        for months in (6, 12)
    }


def _recovery_ratio_sql(months: int) -> str:
    return ratio_sql(
        BORROWER.last_months("day_credit_recovered", months),
        BORROWER.last_months("day_extended", months),
    )


_STATE_COUNTS = {
    f"{state}_trxns": BORROWER.total(f"day_{state}_trxns")
    for state in SETTLEMENT_STATES
}
_RECOVERED_AMOUNTS = {
    name: f"{BORROWER.total(f'day_{name}')} / 100" for name in _RECOVERY_AGGREGATES
}
_FIRST_TXN_DATE = BORROWER.first_day("firsts > 0")
_OVERALL_RECOVERY_RATIO = ratio_sql(
    BORROWER.total("day_credit_recovered"), BORROWER.total("day_extended")
)

AGEING_FEATURES = Family(
    daily=_DAILY_AGGREGATES,
    features={
        **_STATE_COUNTS,
        "credit_extended": money(BORROWER.total("day_extended")),
        **{name: money(BORROWER.total(f"day_{name}")) for name in _RECOVERY_AGGREGATES},
        "credit_recovery_ratio": _OVERALL_RECOVERY_RATIO,
    },
)

TREND_FEATURES = Family(
    daily=_DAILY_AGGREGATES,
    features={
        column: sql
        for name in _RECOVERY_AGGREGATES
        for column, sql in _build_trend_features(
            name, {m: BORROWER.daily_amount(f"day_{name}", m) for m in TREND_MONTHS}
        ).items()
    },
)

# Overall averages start at the merchant's first transaction. A recovery ratio divides two averages over the same period.
RATE_FEATURES = Family(
    daily=_DAILY_AGGREGATES | {"firsts": "count_if(is_first)"},
    features={
        **{
            f"{name}_overall_avg_{unit}": ratio_sql(
                total_sql, periods_since(_FIRST_TXN_DATE)
            )
            for name, total_sql in (_STATE_COUNTS | _RECOVERED_AMOUNTS).items()
            for unit, periods_since in (
                ("daily", BORROWER.days_from),
                ("monthly", BORROWER.months_from),
            )
        },
        "credit_recovery_ratio_3_mnth_avg_daily": _recovery_ratio_sql(3),
        "credit_recovery_ratio_3_by_6": ratio_sql(
            _recovery_ratio_sql(3), _recovery_ratio_sql(6)
        ),
        "credit_recovery_ratio_overall_mnth_avg_monthly": _OVERALL_RECOVERY_RATIO,
    },
)

# Daily average number of credits issued in each trailing window, by their settlement state on the as-of date.
RECENT_CREDIT_FEATURES = Family(
    daily={
        f"{state}_{m}": f"sum(in_{m} * moved_{state})"
        for state in SETTLEMENT_STATES
        for m in TREND_MONTHS
    },
    features={
        column: sql
        for state in SETTLEMENT_STATES
        for column, sql in _build_trend_features(
            f"{state}_trxns",
            {
                m: ratio_sql(BORROWER.total(f"{state}_{m}"), BORROWER.days_in_months(m))
                for m in TREND_MONTHS
            },
        ).items()
    },
)
