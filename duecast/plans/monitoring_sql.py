"""DuckDB reference SQL for the monitoring queries."""

from duecast.plans.common_sql import (
    BASELINE_FILTER,
    CATEGORY_COLUMNS,
    CURRENT_MODEL_SCORES,
    CURRENT_SCORES,
    MONTH_START,
    REPAID_LABEL,
    WEEK_START,
    bin_shares,
    assign_decile_bins,
    impute_category,
    finite_or_null,
    select_model_inputs,
    nan_to_null,
    score_drift,
    compute_auc_ks,
    unpivot_snapshot,
)

_DATED_CELLS_CTES = unpivot_snapshot("full_date IS NOT NULL")

WEEKLY_REPORT = f"""
WITH outcomes AS (SELECT *, {REPAID_LABEL} AS repaid FROM {CURRENT_SCORES} s), {score_drift("outcomes", WEEK_START)}
SELECT cohort AS week_start, drift.n_rows, gini, ks, psi, kl, z_score
FROM drift LEFT JOIN {compute_auc_ks("outcomes", "score", "repaid", WEEK_START)} ON part = cohort"""

REPAYMENT_OUTCOMES = f"""
SELECT s.loan_id, full_date, {nan_to_null("score")} AS score, count(repayment_id) AS n_repayments,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS repaid_amount, min(paid_at) AS first_paid_at,
       if(full_date > '2023-06-27', NULL, (n_repayments > 0)::INT) AS repaid
FROM {CURRENT_SCORES} s LEFT JOIN (SELECT DISTINCT * FROM repayments WHERE pay_status = 'success') r
  ON r.loan_id = s.loan_id AND paid_at::DATE - full_date BETWEEN 1 AND 3
GROUP BY s.loan_id, full_date, score"""

WEEKLY_GINI = f"""
WITH outcomes AS (SELECT *, {WEEK_START} AS week_start, {REPAID_LABEL} AS repaid FROM {CURRENT_MODEL_SCORES} s)
SELECT part.model_name, part.week_start, n_rows, n_positives AS n_repaid, gini
FROM {compute_auc_ks("outcomes", "score", "repaid", "struct_pack(model_name, week_start)")}"""

MONTHLY_KS = f"""
WITH outcomes AS (
    SELECT score, {MONTH_START} AS month_start, {impute_category("risk_bucket")} AS risk_bucket, {REPAID_LABEL} AS repaid
    FROM {CURRENT_SCORES} s LEFT JOIN loans USING (loan_id))
SELECT part.month_start, part.risk_bucket, n_rows, ks, ks_score
FROM {compute_auc_ks("outcomes", "score", "repaid", "struct_pack(month_start, risk_bucket)")}"""

SCORE_BINS = f"""
WITH observed AS (
    SELECT model_name AS subject, {WEEK_START} AS cohort, {finite_or_null("score")} AS value, {BASELINE_FILTER} AS is_baseline
    FROM {CURRENT_MODEL_SCORES}),
{bin_shares(assign_decile_bins("observed"))}
SELECT subject AS model_name, cohort AS week_start, bin, bin_rows AS n_rows, a AS week_share, e AS baseline_share,
       sum((a - e) * ln(a / e)) OVER (PARTITION BY subject, cohort) AS psi
FROM shares WHERE subject IN (SELECT subject FROM observed WHERE is_baseline AND value IS NOT NULL)"""

FEATURE_PSI = f"""
WITH {_DATED_CELLS_CTES},
observed AS (
    SELECT feature AS subject, {WEEK_START} AS cohort, value, {BASELINE_FILTER} AS is_baseline
    FROM cells JOIN snapshot USING (row_id) WHERE feature IN {select_model_inputs("DS")}),
{bin_shares(assign_decile_bins("observed"))}
SELECT subject AS feature, cohort AS week_start, sum(bin_rows)::BIGINT AS n_rows, sum((a - e) * ln(a / e)) AS psi
FROM shares GROUP BY ALL"""

CATEGORY_KL = f"""
WITH {_DATED_CELLS_CTES},
observed AS (
    SELECT feature AS subject, {WEEK_START} AS cohort, {impute_category("text")} AS bin, {BASELINE_FILTER} AS is_baseline
    FROM cells JOIN snapshot USING (row_id) WHERE feature IN {CATEGORY_COLUMNS}),
{bin_shares("observed")}
SELECT subject AS feature, cohort AS week_start, count(*) FILTER (bin_rows > 0) AS n_levels,
       count(*) FILTER (baseline_rows = 0) AS n_new_levels, sum(a * ln(a / e)) AS kl
FROM shares GROUP BY ALL"""

FEATURE_Z_SCORES = f"""
WITH {_DATED_CELLS_CTES},
observed AS (SELECT feature, full_date, value FROM cells JOIN snapshot USING (row_id) WHERE feature IN {select_model_inputs("DS")}),
spread AS (
    SELECT feature, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM observed WHERE {BASELINE_FILTER} GROUP BY feature HAVING count(DISTINCT value) > 1)
SELECT feature, full_date::DATE AS score_date, count(value) AS n_values, avg((value IS NULL)::INT) AS missing_share,
       avg(value) AS mean_value, (mean_value - mean) / deviation AS z_score
FROM observed LEFT JOIN spread USING (feature) GROUP BY feature, score_date, mean, deviation"""
