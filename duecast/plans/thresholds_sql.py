"""DuckDB reference SQL for the threshold queries."""

from duecast.plans.common_sql import (
    BASELINE_FILTER,
    CURRENT_SCORES,
    THRESHOLD_GRID,
    WEEK_START,
    impute_category,
    flag_by_threshold,
    nan_to_null,
    precision,
    safe_divide,
    recall,
    thresholds,
)

THRESHOLD_SWEEP = f"""
SELECT k, threshold, count(loan_id) AS n_selected,
       {safe_divide("n_selected", "(SELECT count(*) FROM score_history)")} AS coverage,
       count(*) FILTER (auto_cure_flag = 1) AS n_cured, {safe_divide("n_cured", "n_selected")} AS cure_precision
FROM {THRESHOLD_GRID} LEFT JOIN score_history ON {nan_to_null("score")} >= threshold
GROUP BY k, threshold"""

THRESHOLD_CANDIDATES = f"""
SELECT (row_number() OVER (ORDER BY coverage, k))::INT AS candidate_no, * EXCLUDE n_cured
FROM ({THRESHOLD_SWEEP}) WHERE coverage >= 0.35::DOUBLE QUALIFY candidate_no <= 50"""

FIXED_THRESHOLD_COVERAGE = f"""
WITH training AS (SELECT * FROM score_history WHERE {BASELINE_FILTER})
SELECT {WEEK_START} AS week_start, threshold, count(*) FILTER ({nan_to_null("score")} >= threshold) AS n_selected,
       n_selected / count(*) AS coverage,
       count(*) FILTER ({nan_to_null("score")} >= threshold AND auto_cure_flag = 1) AS n_cured,
       {safe_divide("n_cured", "n_selected")} AS cure_precision
FROM (SELECT *, coalesce((SELECT threshold FROM {thresholds("training", "score")}), 0) AS threshold FROM score_history)
GROUP BY week_start, threshold"""

DAILY_THRESHOLD_METRICS = f"""
SELECT full_date, count(*) AS n_rows, threshold, coverage, coverage >= 0.35::DOUBLE AS meets_target,
       sum(pred_pd_binary_tc_thresh)::BIGINT AS n_flagged, {precision()} AS cure_precision, {recall()} AS cure_recall
FROM {flag_by_threshold("score_history", "score", "full_date")} GROUP BY full_date, threshold, coverage"""

RISK_BUCKET_FLAGS = f"""
WITH scores AS (
    SELECT loan_id, full_date, score, {impute_category("risk_bucket")} AS risk_bucket
    FROM {CURRENT_SCORES} LEFT JOIN loans USING (loan_id))
SELECT loan_id, full_date, risk_bucket, threshold, pred_pd_binary_tc_thresh
FROM {flag_by_threshold("scores", "score", "risk_bucket")}"""

COVERAGE_TRADEOFF = f"""
WITH chosen AS (
    SELECT target_pct::INT AS target_pct, threshold
    FROM (SELECT *, unnest(range(5, 100, 5)) AS target_pct FROM ({THRESHOLD_SWEEP}))
    QUALIFY row_number() OVER (PARTITION BY target_pct ORDER BY coverage >= target_pct / 100 DESC, coverage, k) = 1)
SELECT target_pct, threshold, count(loan_id) AS n_flagged, count(*) FILTER (auto_cure_flag = 1) AS true_cures,
       count(*) FILTER (auto_cure_flag = 0) AS false_cures,
       {safe_divide("true_cures", "true_cures + false_cures")} AS cure_precision,
       {safe_divide("true_cures", "(SELECT count(*) FROM score_history WHERE auto_cure_flag = 1)")} AS cure_recall
FROM chosen LEFT JOIN score_history ON {nan_to_null("score")} > threshold
GROUP BY target_pct, threshold"""
