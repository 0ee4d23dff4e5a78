"""DuckDB reference SQL for the borrower feature queries. Each user-day is joined to all events on or before it."""

from duecast.plans.common_sql import (
    LATEST_LOAN_DAYS,
    impute_category,
    unpivot_rows,
    unpivot_snapshot,
)

_USER_DAYS = """(SELECT DISTINCT user_id, full_date::DATE AS as_of FROM feature_base
    WHERE user_id IS NOT NULL AND full_date IS NOT NULL)"""
_MESSAGES = "(SELECT DISTINCT *, sent_at::DATE AS dated FROM bank_messages)"
_LEDGER_ENTRIES = "(SELECT DISTINCT * REPLACE (coalesce(amount, 0) AS amount), entry_at::DATE AS dated FROM ledger_entries)"
_RECOVERIES = f"""(
    SELECT d.user_id, d.dated, d.amount, d.credit_entry_id, d.dated - c.dated AS age
    FROM {_LEDGER_ENTRIES} d JOIN {_LEDGER_ENTRIES} c ON c.entry_id = d.credit_entry_id AND c.user_id = d.user_id
    WHERE d.entry_kind = 'debit' AND c.entry_kind = 'credit' AND d.dated >= c.dated)"""

_LOOKBACK_FILTERS = {f"last{n}_days": f"as_of - dated < {n}" for n in (7, 15, 30)} | {
    "until_now": "true"
}
_BOUNCE_KINDS = ("cheque_bounce", "nach_bounce")
_NEGATIVE_EVENT_KINDS = (
    "min_balance_breach",
    "loan_default",
    "credit_card_overdue",
    "loan_emi_overdue",
    "credit_card_default",
)
_RECOVERY_AGE_FILTERS = {
    "credit_recovered": "true",
    "amt_recovered_0to30": "age <= 30",
    "amt_recovered_31to60": "age BETWEEN 31 AND 60",
}
_CREDIT = "entry_kind = 'credit'"
_DEBIT = "entry_kind = 'debit'"
_TXN = "entry_kind IN ('credit', 'debit')"
_CARD = "readable AND account_kind = 'card'"
_BANK = "readable AND account_kind = 'bank'"


def _aggregate_as_of(events: str, columns: list[str]) -> str:
    return f"""
SELECT days.user_id, as_of, {", ".join(columns)}
FROM {_USER_DAYS} days LEFT JOIN {events} events ON events.user_id = days.user_id AND dated <= as_of
GROUP BY days.user_id, as_of"""


def _count_if(condition: str) -> str:
    return f"count(dated) FILTER ({condition})"


def _flag(condition: str) -> str:
    return f"({_count_if(condition)} > 0)::INT"


def _sum_if(condition: str, value: str = "amount") -> str:
    return f"coalesce(sum({value}) FILTER ({condition}), 0)::DECIMAL(22, 2)"


def _within_last_months(months: int) -> str:
    return f"dated > as_of - INTERVAL {months} MONTH"


def _daily_average(total: str, months: int) -> str:
    return f"{total}::DOUBLE / (as_of - (as_of - INTERVAL {months} MONTH)::DATE)"


def _transaction_aggregates(account_filter: str, suffix: str) -> list[str]:
    credit_filter = f"{account_filter} AND direction = 'credit'"
    debit_filter = f"{account_filter} AND direction = 'debit'"
    return [
        f"{_count_if(credit_filter)} AS num_credit_txns{suffix}, {_count_if(debit_filter)} AS num_debit_txns{suffix}",
        f"{_sum_if(credit_filter)} AS total_credit_amount{suffix}",
        *(
            f"{agg}(amount) FILTER ({credit_filter}) AS {agg}_cdt_amt{suffix}"
            for agg in ("min", "max")
        ),
        f"{_sum_if(debit_filter)} AS total_debit_amount{suffix}",
        *(
            f"{agg}(amount) FILTER ({debit_filter}) AS {agg}_debit_amount{suffix}"
            for agg in ("min", "max")
        ),
    ]


TRANSACTION_SUMMARY = _aggregate_as_of(
    _MESSAGES,
    [
        f"{_count_if('true')} AS no_of_total_sms, {_count_if('readable')} AS no_of_total_readable_sms",
        *(
            f"{agg}(card_due) FILTER ({_CARD}) AS {agg}_total_due_amount_cc"
            for agg in ("max", "min")
        ),
        *(
            f"{agg}(card_limit) FILTER ({_CARD}) AS {agg}_available_limit_cc"
            for agg in ("max", "min")
        ),
        *_transaction_aggregates(_CARD, "_cc"),
        *(
            f"{agg}(available_balance) FILTER ({_BANK}) AS {agg}_available_balance"
            for agg in ("max", "min")
        ),
        f"{_sum_if(_BANK, 'available_balance')} AS total_available_balance",
        f"count(available_balance) FILTER ({_BANK}) AS num_available_balance",
        *_transaction_aggregates(_BANK, ""),
    ],
)

CHANNEL_TOTALS = _aggregate_as_of(
    _MESSAGES,
    [
        agg_fn(
            f"readable AND direction = '{direction}' AND lower(trim(channel, ' ')) = '{channel}'"
        )
        + f" AS total_{direction}_{metric}_{channel}"
        for direction, metric, agg_fn in (
            ("debit", "count", _count_if),
            ("credit", "count", _count_if),
            ("credit", "amount", _sum_if),
            ("debit", "amount", _sum_if),
        )
        for channel in ("upi", "atm", "bank_transfer", "cheque", "cash")
    ],
)

ADVERSE_EVENTS = _aggregate_as_of(
    _MESSAGES,
    [
        agg_fn(f"adverse_kind = '{kind}' AND {lookback_filter}")
        + f" AS {name}_{lookback}"
        for kind, name, agg_fn in (
            *((kind, f"num_{kind}", _count_if) for kind in _BOUNCE_KINDS),
            (_NEGATIVE_EVENT_KINDS[0], _NEGATIVE_EVENT_KINDS[0], _flag),
            *((kind, f"{kind}_flag", _flag) for kind in _NEGATIVE_EVENT_KINDS[1:]),
        )
        for lookback, lookback_filter in _LOOKBACK_FILTERS.items()
    ],
)

COMPOSITE_FLAGS = _aggregate_as_of(
    _MESSAGES,
    [
        *(
            _flag(f"adverse_kind = '{kind}'") + f" AS {kind}_final_flag"
            for kind in _NEGATIVE_EVENT_KINDS
        ),
        *(
            f"{_flag(f'adverse_kind IN {kinds} AND {lookback_filter}')} AS {name}_{lookback}"
            for name, kinds in (
                ("sms_negative_flag", _NEGATIVE_EVENT_KINDS),
                ("bounce_flag", _BOUNCE_KINDS),
            )
            for lookback, lookback_filter in _LOOKBACK_FILTERS.items()
        ),
    ],
)

_CREDITS_CTE = f"""credits AS (
    SELECT days.user_id, as_of, c.entry_id, c.dated, c.amount,
           {", ".join(f"{_sum_if(age_filter, 'r.amount')} AS its_{name}" for name, age_filter in _RECOVERY_AGE_FILTERS.items())}
    FROM {_USER_DAYS} days
    LEFT JOIN (SELECT * FROM {_LEDGER_ENTRIES} WHERE {_CREDIT}) c ON c.user_id = days.user_id AND c.dated <= as_of
    LEFT JOIN {_RECOVERIES} r ON r.credit_entry_id = c.entry_id AND r.dated <= as_of
    GROUP BY days.user_id, as_of, c.entry_id, c.dated, c.amount)"""
_SETTLEMENT_FILTERS = {
    "full_settled_trxns": "its_credit_recovered >= amount",
    "partial_settled_trxns": "its_credit_recovered < amount AND its_credit_recovered > 0",
    "unsettled_trxns": "its_credit_recovered < amount AND its_credit_recovered <= 0",
}

RECOVERY_AGEING = f"""
WITH {_CREDITS_CTE}
SELECT user_id, as_of, {", ".join(f"{_count_if(condition)} AS {name}" for name, condition in _SETTLEMENT_FILTERS.items())},
       {_sum_if("true")} AS credit_extended, {", ".join(f"{_sum_if('true', f'its_{name}')} AS {name}" for name in _RECOVERY_AGE_FILTERS)},
       credit_recovered::DOUBLE / nullif(credit_extended, 0) AS credit_recovery_ratio
FROM credits GROUP BY user_id, as_of"""

_FIRST_TXN_DATE = f"min(dated) FILTER ({_TXN})"
PERIOD_AVERAGES = _aggregate_as_of(
    _LEDGER_ENTRIES,
    [
        *(
            f"{_daily_average(agg_fn(f'{kind_filter} AND {_within_last_months(months)}'), months)} AS avg_{name}_l{months}month_daily"
            for name, agg_fn, kind_filter, lookback_months in (
                ("trxns_amt", _sum_if, _TXN, (3, 2)),
                ("trxns_cnt", _count_if, _TXN, (2,)),
                ("credit_trxns_cnt", _count_if, _CREDIT, (1, 2, 3)),
                ("debit_trxns_cnt", _count_if, _DEBIT, (1, 2)),
            )
            for months in lookback_months
        ),
        f"{_sum_if(f'{_CREDIT} AND {_within_last_months(1)}')} AS credit_extended_last_month_value",
        *(
            f"{_sum_if(_CREDIT)}::DOUBLE / (date_diff('{unit}', {_FIRST_TXN_DATE}, as_of) + 1)"
            f" AS credit_extended_overall_avg_{name}"
            for unit, name in (("day", "daily"), ("month", "monthly"))
        ),
    ],
)

TREND_RATIOS = _aggregate_as_of(
    _RECOVERIES,
    [
        column
        for name, age_filter in _RECOVERY_AGE_FILTERS.items()
        for column in (
            *(
                f"{_daily_average(_sum_if(f'{age_filter} AND {_within_last_months(m)}'), m)} AS {name}_{m}mnth_avg_daily"
                for m in (3, 6, 12)
            ),
            *(
                f"{name}_3mnth_avg_daily / nullif({name}_{m}mnth_avg_daily, 0) AS {name}_3_by_{m}"
                for m in (6, 12)
            ),
        )
    ],
)

_LIFETIME_AGGREGATES = [
    *(
        f"date_diff('{unit}', {_FIRST_TXN_DATE}, as_of) + 1 AS n_{unit}s"
        for unit in ("day", "month")
    ),
    *(
        f"nullif({_sum_if(f'{_CREDIT} AND {_within_last_months(m)}')}, 0) AS given_{m}"
        for m in (3, 6)
    ),
]
_RECENT_SETTLEMENT_AGGREGATES = [
    f"{_daily_average(_count_if(f'{condition} AND {_within_last_months(m)}'), m)} AS {name}_{m}"
    for name, condition in _SETTLEMENT_FILTERS.items()
    for m in (3, 6, 12)
]
SETTLEMENT_TRENDS = f"""
WITH {_CREDITS_CTE}
SELECT user_id, as_of, {", ".join(f"{name} / n_days AS {name}_overall_avg_daily" for name in _SETTLEMENT_FILTERS)},
       unsettled_trxns / n_months AS unsettled_trxns_overall_avg_monthly,
       credit_recovered::DOUBLE / n_days AS credit_recovered_overall_avg_daily,
       amt_recovered_31to60::DOUBLE / n_days AS amt_recovered_31to60_overall_avg_daily,
       amt_recovered_31to60::DOUBLE / n_months AS amt_recovered_31to60_overall_avg_monthly,
       full_settled_trxns_3 AS full_settled_trxns_3mnth_avg_daily,
       partial_settled_trxns_3 AS partial_settled_trxns_3mnth_avg_daily,
       unsettled_trxns_3 / nullif(unsettled_trxns_6, 0) AS unsettled_trxns_3_by_6,
       unsettled_trxns_3 / nullif(unsettled_trxns_12, 0) AS unsettled_trxns_3_by_12,
       back_3 / given_3 AS credit_recovery_ratio_3_mnth_avg_daily,
       back_3 / given_3 / nullif(back_6 / given_6, 0) AS credit_recovery_ratio_3_by_6,
       credit_recovery_ratio AS credit_recovery_ratio_overall_mnth_avg_monthly
FROM ({RECOVERY_AGEING})
JOIN (SELECT user_id, as_of, {", ".join(_RECENT_SETTLEMENT_AGGREGATES)} FROM credits GROUP BY user_id, as_of) USING (user_id, as_of)
JOIN ({_aggregate_as_of(_LEDGER_ENTRIES, _LIFETIME_AGGREGATES)}) USING (user_id, as_of)
JOIN ({_aggregate_as_of(_RECOVERIES, [f"{_sum_if(_within_last_months(m))}::DOUBLE AS back_{m}" for m in (3, 6)])}) USING (user_id, as_of)"""

LEDGER_ACTIVITY = _aggregate_as_of(
    _LEDGER_ENTRIES,
    [
        f"{_count_if(_TXN)} AS total_trxns, {_count_if(_CREDIT)} AS credit_trxns, {_count_if(_DEBIT)} AS debit_trxns",
        f"{_sum_if(_TXN)} AS total_txn_amnt, {_sum_if(_CREDIT)} AS credit_amnt, {_sum_if(_DEBIT)} AS debit_amnt",
        f"count(DISTINCT dated) FILTER ({_TXN}) AS active_days",
        f"count(DISTINCT date_trunc('month', dated)) FILTER ({_TXN}) AS total_txn_months",
        "count(DISTINCT customer_id) AS total_customers",
        *(
            f"{_count_if(f'{_TXN} AND as_of - dated < {days}')} AS d_{days}_txns"
            for days in (1, 30)
        ),
        *(
            f"(as_of - {agg}(dated) FILTER ({kind_filter}))::INT AS days_since_{occurrence}_{name}"
            for name, kind_filter in (
                ("txn", _TXN),
                ("cust_added", "entry_kind = 'customer_added'"),
            )
            for occurrence, agg in (("first", "min"), ("last", "max"))
        ),
        "(as_of - min(dated) FILTER (entry_kind = 'signup'))::INT AS app_age",
    ],
)

LATEST_VALUES_AS_OF = f"""
SELECT loan_id, full_date, user_id, bureau.dated AS bureau_date, bureau.score AS bureau_score,
       balance.sent_at AS balance_at, balance.available_balance, txn.entry_at AS last_txn_at,
       txn.amount AS last_txn_amount
FROM (
    SELECT loan_id, full_date, user_id,
           (SELECT last(struct_pack(dated := s.full_date, score) ORDER BY s.full_date, scored_at) FROM model_scores s
            WHERE s.loan_id = d.loan_id AND model_name = 'BUREAU' AND isfinite(score) AND s.full_date <= d.full_date)
           AS bureau,
           (SELECT last(struct_pack(sent_at, available_balance) ORDER BY sent_at, message_id) FROM bank_messages m
            WHERE m.user_id = loans.user_id AND available_balance IS NOT NULL AND sent_at::DATE <= d.full_date)
           AS balance,
           (SELECT last(struct_pack(entry_at, amount := e.amount) ORDER BY entry_at, entry_id) FROM ledger_entries e
            WHERE e.user_id = loans.user_id AND {_TXN} AND entry_at::DATE <= d.full_date) AS txn
    FROM {LATEST_LOAN_DAYS} d LEFT JOIN loans USING (loan_id) WHERE dpd > 0)"""

# This query also requires the built snapshot to be registered as the table `built`.
SNAPSHOT_RECONCILIATION = f"""
WITH {unpivot_snapshot()},
ours AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * REPLACE (was_called::INT AS was_called) FROM built),
pairs AS (
    SELECT s.row_id AS upstream_id, o.row_id AS built_id
    FROM snapshot s JOIN ours o ON s.loan_id = o.loan_id AND s.full_date::DATE = o.full_date),
compared AS (
    SELECT column_name, column_name = 'user_id' OR column_type IN ('VARCHAR', 'DATE') AS is_text,
           if(is_text, {impute_category("a.text")} <> 'missing', a.value IS NOT NULL) AS in_upstream,
           if(is_text, {impute_category("b.text")} <> 'missing', b.value IS NOT NULL) AS in_built,
           if(is_text, NULL, abs(a.value - b.value)) AS gap,
           if(is_text, a.text = b.text, gap <= 1e-6 * greatest(abs(a.value), abs(b.value))) AS agrees
    FROM pairs JOIN cells a ON a.row_id = upstream_id JOIN {unpivot_rows("ours")} b ON b.row_id = built_id
    JOIN (DESCRIBE built) ON column_name = a.feature AND column_name = b.feature
    WHERE column_name NOT IN ('loan_id', 'full_date'))
SELECT column_name, count(*) AS n_pairs, (SELECT count(*) FROM snapshot) - count(*) AS n_upstream_only,
       (SELECT count(*) FROM ours WHERE row_id NOT IN (SELECT built_id FROM pairs)) AS n_built_only,
       count(*) FILTER (in_upstream AND in_built AND agrees) AS n_agree,
       count(*) FILTER (in_upstream AND in_built AND NOT agrees) AS n_differ,
       count(*) FILTER (in_built > in_upstream) AS n_missing_upstream,
       count(*) FILTER (in_upstream > in_built) AS n_missing_built,
       count(*) FILTER (NOT in_upstream AND NOT in_built) AS n_missing_both,
       avg(gap) FILTER (NOT agrees) AS mean_abs_gap
FROM compared GROUP BY column_name"""
