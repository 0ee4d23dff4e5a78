"""DuckDB reference SQL for the streaming jobs' final output, expressed as batch queries."""

from duecast.plans.common_sql import (
    LATEST_LOAN_DAYS,
    MODULE_SCORES,
    nan_to_null,
    score_drift,
)
from duecast.plans.scoring_sql import DAILY_FLAGS

STREAMING_FLAGS = f"SELECT score_date, loan_id, pred_pd, threshold, pred_pd_binary_tc_thresh FROM ({DAILY_FLAGS})"

STREAMING_MASTER = f"""
SELECT loan_id, full_date, user_id, {nan_to_null("score")} AS score, auto_cure_flag, scored_at,
       min(scored_at) OVER (PARTITION BY loan_id, full_date) AS first_scored_at
FROM score_history
QUALIFY row_number() OVER (PARTITION BY loan_id, full_date ORDER BY scored_at DESC) = 1"""

READY_LOAN_DAYS = f"""
SELECT loan_id, full_date, txn_score, sms_score, bureau_score, ready_at
FROM {MODULE_SCORES} JOIN (
    SELECT loan_id, full_date, max(first_at) AS ready_at
    FROM (SELECT loan_id, full_date, model_name, min(scored_at) AS first_at FROM model_scores
          WHERE model_name IN ('TXN', 'SMS', 'BUREAU') GROUP BY ALL)
    GROUP BY ALL HAVING count(*) = 3) USING (loan_id, full_date)"""

MATCHED_REPAYMENTS = """
SELECT DISTINCT loan_id, full_date, repayment_id, (paid_at::DATE - full_date)::INT AS days_after, paid_at, amount
FROM score_history JOIN repayments USING (loan_id) WHERE pay_status = 'success' AND days_after BETWEEN 1 AND 3"""

DAILY_DRIFT = f"""
WITH {score_drift("score_history", "full_date")} SELECT cohort AS full_date, n_rows, psi, z_score FROM drift"""

DAILY_REPAYMENTS = """
SELECT paid_at::DATE AS paid_on,
       if(spelt IN ('NACH', 'UPLOAD', 'MANUAL', 'AUTO', 'OFFLINE_SETTLEMENT'), spelt, 'OTHER') AS channel,
       count(*) AS n_attempts, count(*) FILTER (pay_status = 'success') AS n_success,
       coalesce(sum(amount) FILTER (pay_status = 'success'), 0)::DECIMAL(22, 2) AS collected
FROM (SELECT DISTINCT *, upper(trim(channel, ' ')) AS spelt FROM repayments) GROUP BY 1, 2"""

LOAN_STATES = f"""
SELECT loan_id, max(full_date) AS last_date, last(dpd ORDER BY full_date) AS current_dpd, max(dpd) AS max_ever_dpd,
       count(*) FILTER (dpd > 0 AND earlier_dpd <= 0) AS instance_number,
       max(full_date) FILTER (paid_amount > 0) AS last_payment_date,
       coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS total_paid
FROM (SELECT *, lag(dpd, 1, 0) OVER (PARTITION BY loan_id ORDER BY full_date) AS earlier_dpd FROM {LATEST_LOAN_DAYS})
GROUP BY loan_id"""

ADVERSE_WINDOWS = """
SELECT user_id, sent_at::DATE + later::INT AS as_of,
       count(*) FILTER (adverse_kind IN ('cheque_bounce', 'nach_bounce')) AS n_bounces,
       count(*) FILTER (adverse_kind IN (
           'min_balance_breach', 'loan_default', 'credit_card_overdue', 'loan_emi_overdue', 'credit_card_default'))
       AS n_negative
FROM (SELECT *, unnest(range(7)) AS later FROM (SELECT DISTINCT * FROM bank_messages WHERE sent_at IS NOT NULL))
GROUP BY 1, 2 HAVING n_bounces + n_negative > 0"""
