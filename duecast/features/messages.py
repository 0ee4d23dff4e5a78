"""Borrower features from parsed bank messages: account activity, payment channels and adverse events."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.features.timeline import (
    BORROWER,
    Family,
    positive_flag_sql,
    cents_sql,
    money,
)
from duecast.functions.categories import normalize_channel, category_index
from duecast.functions.dates import to_day

CHANNELS = ("UPI", "ATM", "BANK_TRANSFER", "CHEQUE", "CASH")
BOUNCE_KINDS = ("cheque_bounce", "nach_bounce")
NEGATIVE_KINDS = (
    "min_balance_breach",
    "loan_default",
    "credit_card_overdue",
    "loan_emi_overdue",
    "credit_card_default",
)
ADVERSE_KINDS = BOUNCE_KINDS + NEGATIVE_KINDS

# (feature name, aggregate function (count, sum, min or max), value column, filter condition)
Measure = tuple[str, str, str, str]


def _build_cumulative_family(measures: Iterable[Measure]) -> Family:
    daily, features = {}, {}
    for name, agg_func, value_col, condition in measures:
        daily_col = f"day_{name}"
        daily[daily_col] = (
            f"{agg_func}(IF({condition}, {cents_sql(value_col) if agg_func == 'sum' else value_col}, NULL))"
        )
        if agg_func in ("min", "max"):
            features[name] = BORROWER.so_far(f"{agg_func}({daily_col})")
        else:
            features[name] = (
                money(BORROWER.total(daily_col))
                if agg_func == "sum"
                else BORROWER.total(daily_col)
            )
    return Family(daily, features)


def _build_transaction_measures(account_filter: str, suffix: str) -> list[Measure]:
    credit_filter = f"{account_filter} AND is_credit"
    debit_filter = f"{account_filter} AND is_debit"
    return [
        (f"num_credit_txns{suffix}", "count", "message_id", credit_filter),
        (f"num_debit_txns{suffix}", "count", "message_id", debit_filter),
        (f"total_credit_amount{suffix}", "sum", "amount", credit_filter),
        (f"min_cdt_amt{suffix}", "min", "amount", credit_filter),
        (f"max_cdt_amt{suffix}", "max", "amount", credit_filter),
        (f"total_debit_amount{suffix}", "sum", "amount", debit_filter),
        (f"min_debit_amount{suffix}", "min", "amount", debit_filter),
        (f"max_debit_amount{suffix}", "max", "amount", debit_filter),
    ]


def _build_channel_measures(direction: str, metric: str) -> list[Measure]:
    agg_func, value_col = (
        ("count", "message_id") if metric == "count" else ("sum", "amount")
    )
    return [
        (
            f"total_{direction}_{metric}_{channel.lower()}",
            agg_func,
            value_col,
            f"is_{direction} AND channel_no = {index}",
        )
        for index, channel in enumerate(CHANNELS)
    ]


def _count_kinds_sql(*kinds: str) -> str:
    return f"count_if(kind_no IN ({', '.join(str(ADVERSE_KINDS.index(kind)) for kind in kinds)}))"


def _build_horizon_flags(prefix: str, measure: str) -> dict[str, str]:
    return {
        f"{prefix}_{horizon}": positive_flag_sql(count_sql)
        for horizon, count_sql in BORROWER.horizons(measure).items()
    }


_COUNTS_BY_KIND = {kind: _count_kinds_sql(kind) for kind in ADVERSE_KINDS}

ACCOUNT_SUMMARY_FEATURES = _build_cumulative_family(
    [
        ("no_of_total_sms", "count", "message_id", "true"),
        ("no_of_total_readable_sms", "count", "message_id", "readable"),
        ("max_total_due_amount_cc", "max", "card_due", "is_card"),
        ("min_total_due_amount_cc", "min", "card_due", "is_card"),
        ("max_available_limit_cc", "max", "card_limit", "is_card"),
        ("min_available_limit_cc", "min", "card_limit", "is_card"),
        *_build_transaction_measures("is_card", "_cc"),
        ("max_available_balance", "max", "available_balance", "is_bank"),
        ("min_available_balance", "min", "available_balance", "is_bank"),
        ("total_available_balance", "sum", "available_balance", "is_bank"),
        ("num_available_balance", "count", "available_balance", "is_bank"),
        *_build_transaction_measures("is_bank", ""),
    ]
)

CHANNEL_TOTAL_FEATURES = _build_cumulative_family(
    [
        *_build_channel_measures("debit", "count"),
        *_build_channel_measures("credit", "count"),
        *_build_channel_measures("credit", "amount"),
        *_build_channel_measures("debit", "amount"),
    ]
)

ADVERSE_LIFETIME_FEATURES = Family(
    daily=_COUNTS_BY_KIND,
    features={
        **{f"num_{kind}s": BORROWER.total(kind) for kind in BOUNCE_KINDS},
        **{
            f"{kind}_flag": positive_flag_sql(BORROWER.total(kind))
            for kind in NEGATIVE_KINDS
        },
    },
)

ADVERSE_HORIZON_FEATURES = Family(
    daily=_COUNTS_BY_KIND,
    features={
        **{
            f"num_{kind}_{horizon}": count_sql
            for kind in BOUNCE_KINDS
            for horizon, count_sql in BORROWER.horizons(kind).items()
        },
        **{
            name: flag_sql
            for kind in NEGATIVE_KINDS
            for name, flag_sql in _build_horizon_flags(
                kind if kind == "min_balance_breach" else f"{kind}_flag", kind
            ).items()
        },
    },
)

COMPOSITE_FLAG_FEATURES = Family(
    daily=_COUNTS_BY_KIND
    | {
        "negatives": _count_kinds_sql(*NEGATIVE_KINDS),
        "bounces": _count_kinds_sql(*BOUNCE_KINDS),
    },
    features={
        **{
            f"{kind}_final_flag": positive_flag_sql(BORROWER.total(kind))
            for kind in NEGATIVE_KINDS
        },
        **_build_horizon_flags("sms_negative_flag", "negatives"),
        **_build_horizon_flags("bounce_flag", "bounces"),
    },
)

ALL_ADVERSE_FEATURES = (
    ADVERSE_LIFETIME_FEATURES + ADVERSE_HORIZON_FEATURES + COMPOSITE_FLAG_FEATURES
)
ALL_MESSAGE_FEATURES = (
    ACCOUNT_SUMMARY_FEATURES + CHANNEL_TOTAL_FEATURES + ALL_ADVERSE_FEATURES
)


def filter_adverse_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that have a timestamp and report a bounce or negative event."""
    return messages.filter(
        F.col("sent_at").isNotNull() & F.col("adverse_kind").isin(*ADVERSE_KINDS)
    )


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Project messages that have a timestamp onto the schema used by the daily aggregates. Duplicates are not removed."""
    # Encode string columns as flags and integers first so Spark can deduplicate with a hash aggregate instead of a sort.
    return messages.filter("sent_at IS NOT NULL").select(
        "message_id",
        "user_id",
        "readable",
        "amount",
        "available_balance",
        "card_due",
        "card_limit",
        to_day("sent_at").alias("as_of"),
        *[
            F.expr(f"readable AND account_kind = '{kind}' AS is_{kind}")
            for kind in ("bank", "card")
        ],
        *[
            F.expr(f"readable AND direction = '{direction}' AS is_{direction}")
            for direction in ("credit", "debit")
        ],
        category_index(normalize_channel("channel"), CHANNELS).alias("channel_no"),
        category_index("adverse_kind", ADVERSE_KINDS).alias("kind_no"),
    )


def without_copies(messages: DataFrame) -> DataFrame:
    """Deduplicate messages. Duplicates share a borrower, so input partitioned by borrower needs no extra shuffle."""
    return messages.dropDuplicates(["user_id", "message_id"])


def build_message_features(
    days_df: DataFrame, messages: DataFrame, family: Family = ALL_MESSAGE_FEATURES
) -> DataFrame:
    """Compute the given message features for each distinct borrower and day. Duplicate messages are counted once."""
    if family.features.keys() <= ALL_ADVERSE_FEATURES.features.keys():
        messages = filter_adverse_messages(messages)
    return BORROWER.features(
        days_df, normalize_messages(messages), family, to_events=without_copies
    )
