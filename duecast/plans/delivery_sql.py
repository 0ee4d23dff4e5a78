"""DuckDB reference SQL for the delivery queries."""

from duecast.plans.common_sql import CURRENT_MODEL_SCORES, finite_or_null, nan_to_null

MERGED_MASTER = f"""
SELECT loan_id, full_date, user_id, {nan_to_null("score")} AS score, auto_cure_flag, scored_at,
       CASE WHEN scored_at < '2023-06-03' THEN 'kept'
            WHEN min(scored_at) OVER (PARTITION BY loan_id, full_date) < '2023-06-03' THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM score_history
QUALIFY row_number() OVER (PARTITION BY loan_id, full_date ORDER BY scored_at DESC) = 1"""

TABLE_STATS_BY_STAGE = f"""
WITH stages AS (SELECT unnest(['published', 'emptied', 'reloaded']) AS stage),
held AS (
    SELECT stage, model_name, loan_id FROM stages, model_scores
    WHERE model_name = 'DS' OR (model_name = 'ANL' AND stage = 'published')
    UNION ALL
    SELECT 'reloaded', model_name, loan_id FROM {CURRENT_MODEL_SCORES} WHERE model_name = 'ANL')
SELECT stage, model_name, model_name <> 'COMBINED' AS table_exists,
       if(table_exists, 'LOAN_ID,FULL_DATE,MODEL_NAME,SCORE,SCORED_AT', NULL) AS column_names,
       if(table_exists, count(loan_id), NULL) AS n_rows, if(table_exists, count(DISTINCT loan_id), NULL) AS n_loans
FROM (SELECT stage, unnest(['DS', 'ANL', 'COMBINED']) AS model_name FROM stages)
LEFT JOIN held USING (stage, model_name) GROUP BY stage, model_name"""

DATABASE_WINDOW = f"""
SELECT loan_id, user_id, full_date, was_called, amount, city, credit_score,
       {finite_or_null("tenure_completed::DOUBLE")} AS tenure_completed,
       {finite_or_null("unsettled_trxns_3_by_6")} AS unsettled_trxns_3_by_6, auto_cure_flag::BIGINT AS auto_cure_flag
FROM feature_base WHERE full_date::DATE = DATE '2023-06-02'"""

CALL_LIST = f"""
SELECT full_date, s.loan_id, {nan_to_null("score")} AS score, city, disposition AS last_disposition, remark AS last_remark
FROM {CURRENT_MODEL_SCORES} s
LEFT JOIN loans USING (loan_id)
LEFT JOIN collection_calls c ON c.loan_id = s.loan_id AND called_at::DATE < full_date
WHERE model_name = 'DS'
QUALIFY row_number() OVER (PARTITION BY s.loan_id, full_date ORDER BY called_at DESC, call_id DESC) = 1"""
