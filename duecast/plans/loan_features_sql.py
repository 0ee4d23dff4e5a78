"""DuckDB reference SQL for the loan feature queries."""

from duecast.plans.common_sql import (
    LATEST_LOAN_DAYS,
    PANEL,
    WEEK_START,
    impute_category,
    parse_number,
)

_DPD_LEVELS = {"1": 1, "2": 2, "3": 3, "4": 4, "5": 5, "10": 10, "10plus": 11}
_DPD_TRANSITIONS = {
    "2": (0, 2),
    "3": (0, 3),
    **{
        f"{to_dpd}from{from_dpd}": (from_dpd, to_dpd)
        for from_dpd, to_dpd in (
            (1, 2),
            (2, 3),
            (2, 6),
            (1, 6),
            (6, 11),
            (2, 11),
            (1, 11),
        )
    },
}
_CHANNELS = ("nach", "upload", "manual", "auto", "offline_settlement")


def _rows_window(start_offset: int | str, end_offset: int = 0) -> str:
    return f"OVER (PARTITION BY loan_id ORDER BY full_date ROWS BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"


def _select_from_panel(columns: list[str], panel: str = PANEL) -> str:
    """Return a query over the panel plus `last_dpd`, `next_dpd` and `dpd_N` (the DPD N days earlier, defaulting to 0)."""
    lags = ", ".join(
        f"lag(dpd, {days}, 0) OVER life AS dpd_{days}" for days in range(1, 11)
    )
    return f"""
SELECT loan_id, full_date, {", ".join(columns)}
FROM (SELECT *, {lags}, lag(dpd) OVER life AS last_dpd, lead(dpd) OVER life AS next_dpd FROM {panel}
      WINDOW life AS (PARTITION BY loan_id ORDER BY full_date))"""


_SO_FAR = _rows_window("UNBOUNDED")
_BEFORE = _rows_window("UNBOUNDED", 1)
_LOOKBACK_WINDOWS = {"until_now": _SO_FAR} | {
    f"last{n}days": _rows_window(n - 1) for n in (7, 15, 30)
}
_DPD_ENTRY_WINDOWS = (
    {f"last{n}_days": _rows_window(n - 1) for n in (7, 15, 30)}
    | {"until_now": _SO_FAR}
    | {f"previously_last{n}_days": _rows_window(n, 1) for n in (7, 15, 30)}
    | {"previously": _BEFORE}
)
_ON_TIME_COUNT = "count(*) FILTER (due_amount > 0 AND paid_amount >= due_amount)"
_EPISODE_NUMBER = (
    f"count(*) FILTER (dpd > 0 AND dpd_1 <= 0) {_SO_FAR} AS instance_number"
)
_CALL_COUNT = "(SELECT count(*) FROM collection_calls c WHERE c.loan_id = p.loan_id AND called_at::DATE = p.full_date)"

DAILY_PANEL = f"SELECT * FROM {PANEL}"

DPD_OUTCOMES = _select_from_panel(
    [
        "dpd AS asondate_dpd, last_dpd AS last_day_dpd, next_dpd AS next_day_dpd",
        "if(dpd > 0, (next_dpd = 0)::INT, NULL) AS auto_cure_flag",
        "if(dpd > 0, (next_dpd > dpd)::INT, NULL) AS roll_flag",
    ]
)

EPISODE_HISTORY = _select_from_panel(
    [_EPISODE_NUMBER, f"max(dpd) {_SO_FAR} AS max_ever_dpd"]
)

ON_TIME_COUNTS = _select_from_panel(
    [
        f"{_ON_TIME_COUNT} {window} AS edi_paid_on_time_{name}"
        for name, window in _LOOKBACK_WINDOWS.items()
    ]
)

COLLECTION_EFFICIENCY = _select_from_panel(
    [
        f"(sum({paid_expr}) {window})::DOUBLE / nullif(sum(due_amount) {window}, 0) AS {prefix}collections_efficiency_{name}"
        for prefix, paid_expr in (
            ("", "paid_amount"),
            ("adj_", "least(paid_amount, due_amount)"),
        )
        for name, window in _LOOKBACK_WINDOWS.items()
    ]
)

DPD_ENTRIES = _select_from_panel(
    [
        f"count(*) FILTER (dpd >= {level} AND dpd_1 < {level}) {window} AS went_into_dpd{name}_{lookback}"
        for name, level in _DPD_LEVELS.items()
        for lookback, window in _DPD_ENTRY_WINDOWS.items()
    ]
)

RECENCY = _select_from_panel(
    [
        f"(full_date - max(full_date) FILTER ({condition}) {_BEFORE})::INT AS {name}"
        for name, condition in [
            ("days_since_last_payment", "paid_amount > 0"),
            *((f"days_ago_indpd{level}", f"dpd = {level}") for level in range(1, 11)),
            ("days_ago_indpd10plus", "dpd > 10"),
        ]
    ]
)

CONSECUTIVE_MOVES = _select_from_panel(
    [
        f"""count(*) FILTER (dpd = {to_dpd} AND dpd_{to_dpd - from_dpd} = {from_dpd}) {_SO_FAR} AS consecutively_moved_to_dpd{name}_until_now,
        (consecutively_moved_to_dpd{name}_until_now > 0)::INT AS consecutively_moved_to_dpd{name}_until_now_flag"""
        for name, (from_dpd, to_dpd) in _DPD_TRANSITIONS.items()
    ]
)

_CHANNEL_COUNTS = ", ".join(
    f"count(*) FILTER (lower(trim(channel, ' ')) = '{name}') AS {name}_repayments_until_now"
    for name in _CHANNELS
)
REPAYMENTS_BY_CHANNEL = f"""
SELECT p.loan_id, full_date, {_CHANNEL_COUNTS}, count(repayment_id) AS total_repayments_until_now
FROM {PANEL} p LEFT JOIN (SELECT DISTINCT * FROM repayments WHERE pay_status = 'success') r
  ON r.loan_id = p.loan_id AND paid_at::DATE <= full_date
GROUP BY p.loan_id, full_date"""

_ATTRIBUTES = f"""
SELECT loan_id, full_date, strftime(full_date, '%Y-%m') AS fd_month_year, {WEEK_START} AS collections_week, user_id, amount,
       total_expected_amount, tenure_days, city, loan_type, user_type, verification_type, risk_bucket,
       {parse_number("credit_score")} AS credit_score, strftime(disbursed_on, '%Y-%m') AS disbursal_ym,
       (full_date - disbursed_on) / nullif(tenure_days, 0) AS tenure_completed"""

LOAN_ATTRIBUTES = (
    f"{_ATTRIBUTES} FROM {LATEST_LOAN_DAYS} LEFT JOIN loans USING (loan_id)"
)

CONTACT_OUTCOMES = f"""
SELECT p.loan_id, full_date, count(*) FILTER (called_at::DATE = full_date) AS n_calls, (n_calls > 0)::INT AS was_called,
       max(called_at) AS last_called_at,
       last({impute_category("disposition")} ORDER BY called_at, call_id) FILTER (call_id IS NOT NULL) AS disposition
FROM {PANEL} p LEFT JOIN collection_calls c ON c.loan_id = p.loan_id AND called_at::DATE <= full_date
WHERE dpd > 0 GROUP BY p.loan_id, full_date"""

_FEATURE_QUERIES = (
    DPD_OUTCOMES,
    EPISODE_HISTORY,
    ON_TIME_COUNTS,
    COLLECTION_EFFICIENCY,
    DPD_ENTRIES,
    RECENCY,
    CONSECUTIVE_MOVES,
    f"{_ATTRIBUTES} FROM {PANEL} LEFT JOIN loans USING (loan_id)",
    REPAYMENTS_BY_CHANNEL,
    f"""SELECT p.loan_id, p.full_date, max(s.full_date) AS bureau_date,
               last(score ORDER BY s.full_date, scored_at) AS bureau_score
        FROM {PANEL} p LEFT JOIN (SELECT * FROM model_scores WHERE model_name = 'BUREAU' AND isfinite(score)) s
          ON s.loan_id = p.loan_id AND s.full_date <= p.full_date
        GROUP BY ALL""",
    f"SELECT * REPLACE (was_called = 1 AS was_called) FROM ({CONTACT_OUTCOMES})",
)
JOINED_LOAN_FEATURES = (
    f"SELECT * FROM (SELECT loan_id, full_date, total_outstanding FROM {PANEL})"
    + "".join(
        f" JOIN ({query}) USING (loan_id, full_date)" for query in _FEATURE_QUERIES
    )
)

_REFRESHED_COLUMNS = [
    f"dpd AS asondate_dpd, max(dpd) {_SO_FAR} AS max_ever_dpd, {_ON_TIME_COUNT} {_rows_window(29)} AS edi_paid_on_time_last30days"
]
REFRESHED_FEATURES = f"""
WITH early_loads AS (SELECT * FROM loan_days WHERE loaded_at < '2023-06-03')
SELECT rebuilt.*,
       CASE WHEN earlier.loan_id IS NULL THEN 'inserted' WHEN earlier = rebuilt THEN 'unchanged' ELSE 'updated' END
       AS row_change
FROM ({_select_from_panel(_REFRESHED_COLUMNS)}) rebuilt
LEFT JOIN ({_select_from_panel(_REFRESHED_COLUMNS, PANEL.replace("loan_days", "early_loads"))}) earlier
  ON earlier.loan_id = rebuilt.loan_id AND earlier.full_date = rebuilt.full_date"""

EPISODES = f"""
SELECT loan_id, instance_number, min(full_date) AS start_date, max(full_date) AS end_date, count(*)::INT AS n_days,
       max(dpd) AS max_dpd, sum(calls)::BIGINT AS n_calls,
       CASE WHEN bool_or(next_dpd IS NULL) THEN 'open' WHEN n_calls = 0 THEN 'auto_cured' ELSE 'cured_after_call' END
       AS outcome
FROM (SELECT *, {_CALL_COUNT} AS calls FROM ({_select_from_panel(["dpd", "next_dpd", _EPISODE_NUMBER])}) p WHERE dpd > 0)
GROUP BY loan_id, instance_number"""

ROLL_RATES = f"""
SELECT {WEEK_START} AS week_start, least(dpd, 11) AS dpd_level, {_CALL_COUNT} > 0 AS was_called, count(*) AS n_cases,
       count(*) FILTER (next_dpd = 0) AS n_cured, count(*) FILTER (next_dpd > dpd) AS n_rolled,
       n_cured / n_cases AS cure_rate, n_rolled / n_cases AS roll_rate
FROM ({_select_from_panel(["dpd", "next_dpd"])}) p WHERE dpd > 0 AND next_dpd IS NOT NULL GROUP BY 1, 2, 3"""

VINTAGES = f"""
WITH cohorts AS (SELECT *, strftime(disbursed_on, '%Y-%m') AS disbursal_ym FROM loans),
aged AS (
    SELECT *, ((full_date - disbursed_on) // 7)::INT AS age_week
    FROM {LATEST_LOAN_DAYS} JOIN cohorts USING (loan_id) WHERE full_date >= disbursed_on)
SELECT w.disbursal_ym, w.age_week, n_loans, count(DISTINCT loan_id) FILTER (aged.age_week = w.age_week) AS n_active,
       count(DISTINCT loan_id) FILTER (dpd > 10) AS n_ever_10plus, n_ever_10plus / n_loans AS ever_10plus_share,
       coalesce(sum(paid_amount), 0)::DOUBLE / nullif(sum(due_amount), 0) AS efficiency
FROM (SELECT DISTINCT disbursal_ym, age_week FROM aged) w
JOIN (SELECT disbursal_ym, count(*) AS n_loans FROM cohorts GROUP BY ALL) USING (disbursal_ym)
JOIN aged ON aged.disbursal_ym = w.disbursal_ym AND aged.age_week <= w.age_week
GROUP BY w.disbursal_ym, w.age_week, n_loans"""
