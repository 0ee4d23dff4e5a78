"""DuckDB reference SQL for the scoring queries."""

from duecast.plans import loan_features_sql as loan
from duecast.plans.common_sql import (
    BASELINE_FILTER,
    CURRENT_SCORES,
    MODULE_SCORES,
    impute_category,
    unpivot_rows,
    flag_by_threshold,
    fit_isotonic,
    nan_to_null,
    parse_number,
    precision,
    recall,
    scored_snapshot,
    compute_auc_ks,
    start_date,
    tree_scores,
)

_WINDOW_FILTER = "full_date::DATE = DATE '2023-06-02'"

FLAGGED_WINDOW = f"""
{scored_snapshot(where=_WINDOW_FILTER)}
SELECT credit_score, loan_id, user_id, full_date, pred_pd, pred_pd_binary_tc_thresh,
       auto_cure_flag::BIGINT AS auto_cure_flag
FROM {flag_by_threshold("scored")}"""

_SCORECARD = f"""1 / (1 + exp(-(
    coalesce((nullif({parse_number("credit_score")}, -99999) - 700) / 128, 0)
    - coalesce(nullif(asondate_dpd, -99999) / 4, 0)
    + CASE {impute_category("risk_bucket")} WHEN 'A' THEN 1 WHEN 'B' THEN 0.5 WHEN 'missing' THEN -0.5 ELSE 0 END
    + CASE {impute_category("disposition")} WHEN 'PROMISE_TO_PAY' THEN 0.75 WHEN 'missing' THEN 0.25 ELSE 0 END)))"""

SCORECARD_FLAGS = f"""
WITH scored AS (SELECT *, {_SCORECARD} AS pred_pd FROM feature_base WHERE {_WINDOW_FILTER})
SELECT credit_score, asondate_dpd, risk_bucket, disposition, loan_id, user_id, full_date, pred_pd,
       pred_pd_binary_tc_thresh, auto_cure_flag::BIGINT AS auto_cure_flag
FROM {flag_by_threshold("scored")}"""

WINDOW_METRICS = f"""
{scored_snapshot(where=_WINDOW_FILTER)}
SELECT count(*) AS n_rows, coalesce(max(threshold), 0) AS threshold, coalesce(max(coverage), 0) AS coverage,
       count(*) FILTER (pred_pd_binary_tc_thresh = 1) AS n_flagged,
       100 * {precision()} AS precision_pct, 100 * {recall()} AS recall_pct,
       (SELECT auc FROM {compute_auc_ks("scored", "pred_pd", "auto_cure_flag")}) AS auc,
       (SELECT gini FROM {compute_auc_ks("scored", "pred_pd", "auto_cure_flag")}) AS gini
FROM {flag_by_threshold("scored")}"""

MASTER_AFTER_RUN = f"""
{scored_snapshot(where=f"full_date >= {start_date('DS')}")}
SELECT * FROM (
    SELECT loan_id, full_date::DATE AS full_date, pred_pd, pred_pd_binary_tc_thresh, true AS is_new
    FROM {flag_by_threshold("scored")} WHERE loan_id IS NOT NULL
    UNION ALL
    SELECT loan_id, full_date, {nan_to_null("score")}, NULL, false FROM {CURRENT_SCORES})
QUALIFY row_number() OVER (PARTITION BY loan_id, full_date ORDER BY is_new DESC, pred_pd DESC) = 1"""

MASTER_ACROSS_MODELS = f"""
{scored_snapshot()},
by_run AS (
    SELECT loan_id, full_date::DATE AS full_date, run_no, model_name,
           if(model_name = 'DS', pred_pd, {_SCORECARD}) AS pred_pd
    FROM scored JOIN (
        VALUES (1, 'DS', '2023-04-01', '2023-05-15'), (3, 'supplied', '2023-05-15', '2023-05-31'),
               (4, 'DS', '2023-05-31', '9999-12-31')) runs(run_no, model_name, first_day, last_day)
    ON full_date::DATE BETWEEN first_day::DATE AND last_day::DATE)
SELECT loan_id, full_date, run_no, model_name, pred_pd, threshold, pred_pd_binary_tc_thresh
FROM {flag_by_threshold("by_run", part="run_no")} WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id, full_date ORDER BY run_no DESC, pred_pd DESC) = 1"""

DAILY_FLAGS = f"""
{scored_snapshot(where="full_date IS NOT NULL")}
SELECT part AS score_date, loan_id, user_id, pred_pd, threshold, pred_pd_binary_tc_thresh, auto_cure_flag
FROM {flag_by_threshold("scored", part="full_date::DATE")}"""

CHAMPION_CHALLENGER_FLAGS = " UNION ALL ".join(
    f"""SELECT * FROM ({scored_snapshot(name, f"full_date >= {start_date(name)}")}
    SELECT '{name}' AS model_type, {start_date(name)} AS start_date, loan_id, full_date, pred_pd,
           pred_pd_binary_tc_thresh
    FROM {flag_by_threshold("scored")})""" for name in ("DS", "ANL")
)

FLAGS_FROM_RAW_EVENTS = f"""
WITH RECURSIVE snapshot AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, loan_id, full_date, asondate_dpd, last_day_dpd, max_ever_dpd,
           instance_number, edi_paid_on_time_last7days, collections_efficiency_last15days,
           went_into_dpd1_last30_days, days_since_last_payment, total_repayments_until_now,
           if(loans.user_id IS NULL, NULL, (
               SELECT count(DISTINCT message_id) FROM bank_messages m
               WHERE m.user_id = loans.user_id AND adverse_kind = 'nach_bounce'
                 AND o.full_date - sent_at::DATE BETWEEN 0 AND 29)) AS num_nach_bounce_last30_days,
           if(loans.user_id IS NULL, NULL, (
               SELECT count(DISTINCT entry_id) FROM ledger_entries e
               WHERE e.user_id = loans.user_id AND entry_kind IN ('credit', 'debit')
                 AND o.full_date - entry_at::DATE BETWEEN 0 AND 29)) AS d_30_txns,
           tenure_days
    FROM ({loan.DPD_OUTCOMES}) o
    JOIN ({loan.EPISODE_HISTORY}) USING (loan_id, full_date)
    JOIN ({loan.ON_TIME_COUNTS}) USING (loan_id, full_date)
    JOIN ({loan.COLLECTION_EFFICIENCY}) USING (loan_id, full_date)
    JOIN ({loan.DPD_ENTRIES}) USING (loan_id, full_date)
    JOIN ({loan.RECENCY}) USING (loan_id, full_date)
    JOIN ({loan.REPAYMENTS_BY_CHANNEL}) USING (loan_id, full_date)
    LEFT JOIN loans USING (loan_id)
    WHERE asondate_dpd > 0 AND full_date >= {start_date("ANL")}),
cells AS {unpivot_rows("snapshot")}, {tree_scores("ANL")}
SELECT * EXCLUDE (row_id, part, k, threshold, coverage) FROM {flag_by_threshold("scored")}"""

# Build two daily panels per overdue loan-day: one from the rows loaded at that point in time, and one from all rows.
POINT_IN_TIME_SCORES = f"""
WITH RECURSIVE views AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, if(in_hindsight, 'infinity'::TIMESTAMP, known_at) AS horizon
    FROM (SELECT loan_id, full_date AS today, min(loaded_at) AS known_at, unnest([false, true]) AS in_hindsight
          FROM loan_days GROUP BY loan_id, full_date HAVING arg_min(dpd, loaded_at) > 0)),
seen AS MATERIALIZED (
    SELECT * FROM views JOIN loan_days USING (loan_id) WHERE loaded_at <= horizon AND full_date <= today
    QUALIFY row_number() OVER (PARTITION BY row_id, full_date ORDER BY loaded_at DESC) = 1),
panels AS (
    SELECT days.row_id, today - dated AS age, dpd,
           lag(dpd, 1, 0) OVER (PARTITION BY days.row_id ORDER BY dated) AS prior,
           coalesce(if(full_date = dated, due_amount, 0), 0) AS due,
           coalesce(if(full_date = dated, paid_amount, 0), 0) AS paid
    FROM (SELECT row_id, unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS dated
          FROM seen GROUP BY row_id) days
    ASOF JOIN seen ON days.row_id = seen.row_id AND dated >= full_date),
histories AS (
    SELECT row_id, max(dpd) FILTER (age = 0) AS asondate_dpd, max(dpd) FILTER (age = 1) AS last_day_dpd,
           max(dpd) AS max_ever_dpd, count(*) FILTER (dpd > 0 AND prior <= 0) AS instance_number,
           count(*) FILTER (age < 7 AND due > 0 AND paid >= due) AS edi_paid_on_time_last7days,
           (sum(paid) FILTER (age < 15))::DOUBLE / nullif(sum(due) FILTER (age < 15), 0)
               AS collections_efficiency_last15days,
           count(*) FILTER (age < 30 AND dpd > 0 AND prior <= 0) AS went_into_dpd1_last30_days,
           (min(age) FILTER (age > 0 AND paid > 0))::INT AS days_since_last_payment
    FROM panels GROUP BY row_id),
snapshot AS MATERIALIZED (
    SELECT histories.*,
           (SELECT count(DISTINCT repayment_id) FROM repayments r
            WHERE r.loan_id = views.loan_id AND pay_status = 'success' AND paid_at::DATE <= today
              AND loaded_at <= horizon) AS total_repayments_until_now,
           if(loans.user_id IS NULL, NULL, (
               SELECT count(DISTINCT message_id) FROM bank_messages m
               WHERE m.user_id = loans.user_id AND adverse_kind = 'nach_bounce' AND loaded_at <= horizon
                 AND today - sent_at::DATE BETWEEN 0 AND 29)) AS num_nach_bounce_last30_days,
           if(loans.user_id IS NULL, NULL, (
               SELECT count(DISTINCT entry_id) FROM ledger_entries e
               WHERE e.user_id = loans.user_id AND entry_kind IN ('credit', 'debit') AND loaded_at <= horizon
                 AND today - entry_at::DATE BETWEEN 0 AND 29)) AS d_30_txns,
           tenure_days
    FROM histories JOIN views USING (row_id) LEFT JOIN loans USING (loan_id)),
cells AS {unpivot_rows("snapshot")}, {tree_scores("ANL")}
SELECT loan_id, today AS full_date, known_at, scored.* EXCLUDE (row_id),
       max(pred_pd) FILTER (in_hindsight) OVER (PARTITION BY loan_id, today) AS hindsight_pd
FROM views JOIN scored USING (row_id) QUALIFY NOT in_hindsight"""


def _combined_scores(where: str = "true") -> str:
    return f"""
WITH RECURSIVE snapshot AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, loan_id, full_date, coalesce(txn_score, -99999) AS txn_score,
           coalesce(sms_score, -99999) AS sms_score, coalesce(bureau_score, -99999) AS bureau_score
    FROM {MODULE_SCORES} WHERE {where}),
cells AS {unpivot_rows("snapshot")}, {tree_scores("COMBINED")}"""


COMBINED_MASTER = f"""
{_combined_scores(f"full_date >= {start_date('COMBINED')}")}
SELECT * EXCLUDE (row_id, part, k, threshold, coverage) FROM {flag_by_threshold("scored")}"""

CALIBRATED_SCORES = f"""
{_combined_scores()},
labelled AS MATERIALIZED (
    SELECT loan_id, full_date, if(auto_cure_flag IN (0, 1), auto_cure_flag, NULL) AS auto_cure_flag, pred_pd
    FROM scored LEFT JOIN {CURRENT_SCORES} USING (loan_id, full_date)),
counts AS (
    SELECT 0 AS part, pred_pd AS place, sum(auto_cure_flag) AS positives, count(*) AS n
    FROM labelled WHERE {BASELINE_FILTER} AND auto_cure_flag IS NOT NULL GROUP BY ALL),
fitted AS MATERIALIZED {fit_isotonic("counts")},
calibrated AS (
    SELECT labelled.*, coalesce(
        below.rate + (above.rate - below.rate) * (pred_pd - below.place) / (above.place - below.place),
        below.rate, above.rate) AS calibrated_pd
    FROM labelled
    ASOF LEFT JOIN fitted below ON pred_pd >= below.place ASOF LEFT JOIN fitted above ON pred_pd < above.place)
SELECT *, avg((pred_pd - auto_cure_flag) ** 2) FILTER (full_date > '2023-05-15') OVER () AS raw_brier,
       avg((calibrated_pd - auto_cure_flag) ** 2) FILTER (full_date > '2023-05-15') OVER () AS calibrated_brier
FROM calibrated"""

CALIBRATED_MASTER = f"""
SELECT master.*, calibrated_pd
FROM ({COMBINED_MASTER}) master LEFT JOIN ({CALIBRATED_SCORES}) chances USING (loan_id, full_date)"""

JOINED_MODULE_SCORES = f"SELECT * FROM {MODULE_SCORES}"

TREE_SCORES = f"{scored_snapshot()} SELECT loan_id, full_date, pred_pd FROM scored"

SCORE_CONTRIBUTIONS = f"""
{scored_snapshot()},
visits AS MATERIALIZED (
    SELECT row_id, nodes.*, sum(leaf_value) FILTER (is_leaf) OVER (PARTITION BY row_id, tree_no) AS reached
    FROM walk JOIN nodes USING (node_id)),
node_values AS (SELECT node_id, is_root, avg(reached) AS node_value FROM visits GROUP BY ALL),
steps AS (
    SELECT row_id, feature, node_id,
           CASE WHEN value IS NULL THEN missing_id WHEN value < split_value THEN yes_id ELSE no_id END AS next_id
    FROM visits JOIN inputs USING (row_id, feature) WHERE NOT is_leaf),
credits AS (
    SELECT row_id, feature, sum(there.node_value - here.node_value) AS credit
    FROM steps JOIN node_values here USING (node_id) JOIN node_values there ON there.node_id = next_id GROUP BY ALL),
explained AS (
    SELECT row_id, list(coalesce(credit, 0) ORDER BY line_no) AS contributions,
           first(feature ORDER BY credit, line_no) FILTER (credit < 0) AS main_reason
    FROM (SELECT row_id, line_no, variables AS feature FROM snapshot, feature_manifest WHERE list_name = 'DS')
    LEFT JOIN credits USING (row_id, feature) GROUP BY row_id)
SELECT loan_id, full_date, pred_pd, (SELECT sum(node_value) FROM node_values WHERE is_root) AS base_margin,
       contributions, main_reason
FROM scored JOIN explained USING (row_id)"""

HEURISTIC_SCORES = f"""
SELECT loan_id, full_date, 1 / (1 + exp(-(1 - lent / 250000 + if(balance = -99999, -0.5, balance / 10000)))) AS pred_pd
FROM (SELECT loan_id, full_date, coalesce(amount::DOUBLE, -99999) AS lent,
             coalesce({parse_number("max_available_balance")}, -99999) AS balance
      FROM feature_base)"""
