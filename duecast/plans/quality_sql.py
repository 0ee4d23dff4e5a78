"""DuckDB reference SQL for the model quality queries."""

from duecast.plans.common_sql import (
    CURRENT_MODEL_SCORES,
    CURRENT_SCORES,
    MONTH_START,
    WEEK_START,
    impute_category,
    precision,
    recall,
    scored_snapshot,
    compute_auc_ks,
    thresholds,
)

_STD_ERROR = "2 * sqrt(var_samp({0}) FILTER (cured) / n_cured + var_samp({0}) FILTER (NOT cured) / n_not_cured)"

ROC_POINTS = """
WITH used AS (SELECT score, auto_cure_flag AS label FROM score_history WHERE isfinite(score) AND label IN (0, 1)),
points AS (
    SELECT DISTINCT dense_rank() OVER falling AS point_no, score AS threshold,
           (sum(label) OVER falling)::BIGINT AS true_positives, (sum(1 - label) OVER falling)::BIGINT AS false_positives
    FROM used WINDOW falling AS (ORDER BY score DESC)
    UNION ALL SELECT 0, NULL, 0, 0)
SELECT *, true_positives / (SELECT nullif(sum(label), 0) FROM used) AS tpr,
       false_positives / (SELECT nullif(sum(1 - label), 0) FROM used) AS fpr
FROM points"""

SEGMENT_GINI = f"""
WITH grouped AS (
    SELECT score, auto_cure_flag,
           unnest([['both', kind, bucket], ['loan_type', kind, '*'], ['risk_bucket', '*', bucket], ['none', '*', '*']])
           AS segment
    FROM (SELECT *, {impute_category("loan_type")} AS kind, {impute_category("risk_bucket")} AS bucket
          FROM score_history LEFT JOIN loans USING (loan_id)))
SELECT part[1] AS grouped_by, part[2] AS loan_type, part[3] AS risk_bucket, n_rows, n_positives AS n_cured, auc, gini
FROM {compute_auc_ks("grouped", "score", "auto_cure_flag", "segment")}"""

# Self-join to compare every cured loan-day with every uncured loan-day in the same cohort.
PAIRED_GINIS = f"""
WITH usable AS (SELECT * FROM {CURRENT_MODEL_SCORES} WHERE isfinite(score)),
cases AS MATERIALIZED (
    SELECT unnest([{WEEK_START}::VARCHAR, 'all']) AS cohort, loan_id, full_date, a.score AS ds, b.score AS anl,
           auto_cure_flag = 1 AS cured
    FROM usable a JOIN usable b USING (loan_id, full_date) JOIN {CURRENT_SCORES} USING (loan_id, full_date)
    WHERE a.model_name = 'DS' AND b.model_name = 'ANL' AND auto_cure_flag IN (0, 1)),
placed AS (
    SELECT a.cohort, a.cured, avg(if(a.ds = b.ds, 0.5, ((a.ds > b.ds) = a.cured)::INT)) AS ds,
           avg(if(a.anl = b.anl, 0.5, ((a.anl > b.anl) = a.cured)::INT)) AS anl
    FROM cases a LEFT JOIN cases b ON a.cohort = b.cohort AND a.cured = (NOT b.cured)
    GROUP BY a.cohort, a.cured, a.loan_id, a.full_date)
SELECT cohort, count(*) FILTER (cured) AS n_cured, count(*) FILTER (NOT cured) AS n_not_cured,
       2 * avg(ds) FILTER (cured) - 1 AS ds_gini, 2 * avg(anl) FILTER (cured) - 1 AS anl_gini,
       {_STD_ERROR.format("ds")} AS ds_std_error, {_STD_ERROR.format("anl")} AS anl_std_error,
       ds_gini - anl_gini AS gini_gap, {_STD_ERROR.format("ds - anl")} AS gap_std_error,
       gini_gap - 1.96 * gap_std_error AS gap_low, gini_gap + 1.96 * gap_std_error AS gap_high
FROM placed GROUP BY cohort"""

DECILE_GAINS = f"""
WITH ranked AS (
    SELECT {MONTH_START} AS month_start, score, auto_cure_flag,
           (10 * (rank() OVER (PARTITION BY month_start ORDER BY score DESC) - 1)
            // count(*) OVER (PARTITION BY month_start) + 1)::INT AS decile
    FROM {CURRENT_SCORES} WHERE isfinite(score) AND auto_cure_flag IN (0, 1))
SELECT month_start, decile, count(*) AS n_rows, sum(auto_cure_flag)::BIGINT AS n_cured, min(score) AS min_score,
       avg(score) AS mean_score, n_cured / n_rows AS cure_rate,
       coalesce(sum(n_cured) OVER (PARTITION BY month_start ORDER BY decile)
                / nullif(sum(n_cured) OVER (PARTITION BY month_start), 0), 0) AS captured_share
FROM ranked GROUP BY month_start, decile"""

HOLDOUT_METRICS = f"""
{scored_snapshot(where="full_date BETWEEN '2023-04-01' AND '2023-05-31'")},
tagged AS (
    SELECT pred_pd, auto_cure_flag,
           CASE WHEN full_date <= '2023-05-15' THEN 'train' WHEN full_date <= '2023-05-25' THEN 'oot'
                ELSE 'validation' END AS sample_period
    FROM scored),
training AS (SELECT * FROM tagged WHERE sample_period = 'train'),
judged AS (SELECT *, coalesce((SELECT threshold FROM {thresholds("training", "pred_pd")}), 0) AS threshold FROM tagged)
SELECT sample_period, count(*) AS n_rows, threshold, avg((pred_pd > threshold)::INT) AS flagged_share,
       {precision("pred_pd > threshold")} AS cure_precision, {recall("pred_pd > threshold")} AS cure_recall, gini
FROM judged LEFT JOIN {compute_auc_ks("tagged", "pred_pd", "auto_cure_flag", "sample_period")} ON part = sample_period
GROUP BY sample_period, threshold, gini"""
