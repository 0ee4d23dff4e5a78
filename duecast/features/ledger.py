"""Features derived from a merchant's customer ledger. Transactions are the credit and debit entries."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.features import recoveries
from duecast.features.timeline import BORROWER, Family, cents_sql, money
from duecast.functions.numbers import ratio_sql
from duecast.operators.gathering import Gathering
from duecast.sources.scratch import HIGH_COMPRESSION_CODEC, new_scratch_path, staged

ENTRY_KINDS = ("credit", "debit", "customer_added", "signup")

_DAILY_AGGREGATES = {
    "txns": "count_if(is_credit OR is_debit)",
    "credits": "count_if(is_credit)",
    "debits": "count_if(is_debit)",
    "txn_cents": "sum(IF(is_credit OR is_debit, cents, NULL))",
    "credit_cents": "sum(IF(is_credit, cents, NULL))",
    "debit_cents": "sum(IF(is_debit, cents, NULL))",
    "customers_added": "count_if(is_customer_added)",
    "signups": "count_if(is_signup)",
}
_FIRST_TXN_DATE = BORROWER.first_day("txns > 0")
_TOTAL_CREDIT_AMOUNT = f"{BORROWER.total('credit_cents')} / 100"
_IS_FIRST_TXN_DAY_OF_MONTH = f"txns > 0 AND NOT trunc(as_of, 'month') <=> trunc({BORROWER.last_day('txns > 0', 1)}, 'month')"

ACTIVITY_FEATURES = Family(
    daily=_DAILY_AGGREGATES,
    features={
        "total_trxns": BORROWER.total("txns"),
        "credit_trxns": BORROWER.total("credits"),
        "debit_trxns": BORROWER.total("debits"),
        "total_txn_amnt": money(BORROWER.total("txn_cents")),
        "credit_amnt": money(BORROWER.total("credit_cents")),
        "debit_amnt": money(BORROWER.total("debit_cents")),
        "active_days": BORROWER.total("int(txns > 0)"),
        "total_txn_months": BORROWER.total(f"int({_IS_FIRST_TXN_DAY_OF_MONTH})"),
    },
)

CUSTOMER_FEATURES = Family(
    daily={"new_customers": "count(new_customer_id)"},
    features={"total_customers": BORROWER.total("new_customers")},
)

RECENCY_FEATURES = Family(
    daily=_DAILY_AGGREGATES,
    features={
        "d_1_txns": "txns",
        "d_30_txns": BORROWER.last_days("txns", 30),
        "days_since_first_txn": BORROWER.days_since(_FIRST_TXN_DATE),
        "days_since_last_txn": BORROWER.days_since(BORROWER.last_day("txns > 0")),
        "days_since_first_cust_added": BORROWER.days_since(
            BORROWER.first_day("customers_added > 0")
        ),
        "days_since_last_cust_added": BORROWER.days_since(
            BORROWER.last_day("customers_added > 0")
        ),
        "app_age": BORROWER.days_since(BORROWER.first_day("signups > 0")),
    },
)

# A merchant's activation date is the date of their first added customer or transaction.
ADOPTION_FEATURES = Family(
    daily=_DAILY_AGGREGATES,
    features={
        "activation_age": BORROWER.days_since(
            BORROWER.first_day("txns + customers_added > 0")
        ),
        "no_app_customers": BORROWER.total("customers_added"),
    },
)

AVERAGE_FEATURES = Family(
    daily=_DAILY_AGGREGATES,
    features={
        **{
            f"avg_trxns_amt_l{m}month_daily": BORROWER.daily_amount("txn_cents", m)
            for m in (3, 2)
        },
        "avg_trxns_cnt_l2month_daily": BORROWER.daily_average("txns", 2),
        **{
            f"avg_credit_trxns_cnt_l{m}month_daily": BORROWER.daily_average(
                "credits", m
            )
            for m in (1, 2, 3)
        },
        **{
            f"avg_debit_trxns_cnt_l{m}month_daily": BORROWER.daily_average("debits", m)
            for m in (1, 2)
        },
        "credit_extended_last_month_value": money(
            BORROWER.last_months("credit_cents", 1)
        ),
        "credit_extended_overall_avg_daily": ratio_sql(
            _TOTAL_CREDIT_AMOUNT, BORROWER.days_from(_FIRST_TXN_DATE)
        ),
        "credit_extended_overall_avg_monthly": ratio_sql(
            _TOTAL_CREDIT_AMOUNT, BORROWER.months_from(_FIRST_TXN_DATE)
        ),
    },
)


def normalize_entries(ledger: DataFrame) -> DataFrame:
    """Project ledger entries to the schema that the daily aggregates expect, without deduplicating them."""
    kind_flags = [f"entry_kind = '{kind}' AS is_{kind}" for kind in ENTRY_KINDS]
    id_cols = "entry_id", "user_id", "customer_id", "credit_entry_id"
    return ledger.selectExpr(
        *id_cols,
        "date(entry_at) AS as_of",
        f"{cents_sql('amount')} AS cents",
        *kind_flags,
    )


def without_copies(entries: DataFrame) -> DataFrame:
    """Deduplicate entries. Duplicates share a merchant, so input partitioned by merchant needs no extra shuffle."""
    return entries.dropDuplicates(["user_id", "entry_id"])


def get_customer_first_seen_dates(entries: DataFrame) -> DataFrame:
    """Return the first-seen date per merchant and customer. Counting these gives exact running distinct counts."""
    customer_entries = entries.filter("customer_id IS NOT NULL")
    return customer_entries.groupBy(
        "user_id", F.expr("customer_id AS new_customer_id")
    ).agg(F.min("as_of").alias("as_of"))


def _aggregate_earliest_entries(entries: DataFrame) -> DataFrame:
    """Aggregate each customer's transactions into one row and their other entries into another.

    Each row holds the earliest date and the entry `count`, so this much smaller result preserves the first-seen
    dates of all merchants and customers.
    """
    grouped = entries.groupBy(
        "user_id", "customer_id", F.expr("is_credit OR is_debit AS is_transaction")
    )
    kind_flags = [F.bool_or(kind).alias(kind) for kind in ("is_credit", "is_debit")]
    return grouped.agg(
        F.min("as_of").alias("as_of"), *kind_flags, F.count("*").alias("count")
    ).drop("is_transaction")


def _plan_merchant_partitioning(
    earliest_entries: DataFrame, days: DataFrame
) -> Gathering:
    """Plan partitioning by merchant from the requested days and the counts from `_aggregate_earliest_entries`."""
    counts = earliest_entries.select("user_id", "count").union(
        days.select("user_id", F.lit(1))
    )
    return Gathering.of_sizes(
        "user_id", counts.groupBy("user_id").agg(F.sum("count").alias("count"))
    )


_ENTRY_FAMILIES = (
    ACTIVITY_FEATURES,
    RECENCY_FEATURES,
    ADOPTION_FEATURES,
    AVERAGE_FEATURES,
    CUSTOMER_FEATURES,
)
_SETTLEMENT_FAMILIES = (
    recoveries.AGEING_FEATURES,
    recoveries.TREND_FEATURES,
    recoveries.RATE_FEATURES,
    recoveries.RECENT_CREDIT_FEATURES,
)

ALL_ENTRY_FEATURES = Family.of(_ENTRY_FAMILIES)
ALL_SETTLEMENT_FEATURES = Family.of(_SETTLEMENT_FAMILIES)
ALL_LEDGER_FEATURES = ALL_ENTRY_FEATURES + ALL_SETTLEMENT_FEATURES


def build_ledger_features(
    days: DataFrame,
    ledger: DataFrame,
    family: Family = ALL_LEDGER_FEATURES,
    staging_dir: str | None = None,
) -> DataFrame:
    """Build the requested ledger and recovery features per distinct merchant and day. Duplicate entries count once.

    Entries and settlements use separate timelines, so neither event type incurs the cost of the other's features. If
    both are needed, the ledger is scanned once and staged, in the new directory `staging_dir` if given. A single pass
    over the staged data then computes the first-seen dates and per-merchant row counts for both timelines.
    """
    join_keys = [BORROWER.owner, BORROWER.day]
    timelines = build_ledger_timelines(days, ledger, family, staging_dir)
    return reduce(
        lambda left, right: left.join(right, join_keys), timelines
    ).selectExpr(*join_keys, *family.features)


def build_ledger_timelines(
    days: DataFrame, ledger: DataFrame, family: Family, staging_dir: str | None = None
) -> list[DataFrame]:
    """Build the one or two DataFrames that `build_ledger_features` joins, each with one row per merchant and day."""

    def is_requested(subfamily: Family) -> bool:
        return bool(subfamily.only(family.features).features)

    def to_settlement_events(transactions: DataFrame) -> DataFrame:
        events = recoveries.build_settlement_events(
            recoveries.build_credit_movements(without_copies(transactions))
        )
        return (
            recoveries.with_expiry_events(events)
            if is_requested(recoveries.RECENT_CREDIT_FEATURES)
            else events
        )

    entry_family, settlement_family = (
        Family.of(filter(is_requested, subfamilies)).only(family.features)
        for subfamilies in (_ENTRY_FAMILIES, _SETTLEMENT_FAMILIES)
    )
    entries = earliest_entries = normalize_entries(ledger)
    merchant_partitioning = None
    if entry_family.features and settlement_family.features:
        staging_dir = staging_dir or new_scratch_path(ledger.sparkSession, "ledger")
        entries = staged(entries, f"{staging_dir}/entries", HIGH_COMPRESSION_CODEC)
        earliest_entries = staged(
            _aggregate_earliest_entries(entries),
            f"{staging_dir}/earliest",
            HIGH_COMPRESSION_CODEC,
        )
        merchant_partitioning = _plan_merchant_partitioning(earliest_entries, days)
    build_timeline = partial(BORROWER.features, days, by_owner=merchant_partitioning)

    # Duplicates do not affect first-seen dates, so these can be computed before deduplication.
    timelines = []
    if entry_family.features:
        first_seen_dfs = (
            [get_customer_first_seen_dates(earliest_entries)]
            if is_requested(CUSTOMER_FEATURES)
            else []
        )
        timelines.append(
            build_timeline(
                entries, entry_family, *first_seen_dfs, to_events=without_copies
            )
        )
    if settlement_family.features:
        first_seen_dfs = (
            [recoveries.get_first_transactions(earliest_entries)]
            if is_requested(recoveries.RATE_FEATURES)
            else []
        )
        transactions = entries.filter("is_credit OR is_debit")
        timelines.append(
            build_timeline(
                transactions,
                settlement_family,
                *first_seen_dfs,
                to_events=to_settlement_events,
            )
        )
    return timelines
