"""DuckDB reference SQL for the experiment queries."""

from duecast.plans.common_sql import (
    CURRENT_MODEL_SCORES,
    LATEST_LOAN_DAYS,
    safe_divide,
    thresholds,
)

_LOAN_SPLIT = """(
    SELECT loan_id, row_number() OVER (ORDER BY md5('42:' || loan_id)) <= count(*) OVER () // 2 AS in_first_half
    FROM (SELECT DISTINCT loan_id FROM feature_base WHERE loan_id IS NOT NULL))"""

_ARM_CASES = f"""(
    SELECT full_date, loan_id, model_name AS model_type, score,
           row_number() OVER (arm_day ORDER BY score, loan_id) AS call_rank,
           row_number() OVER (arm_day ORDER BY score DESC, loan_id) AS score_rank,
           (65 * count(*) OVER arm_day + 99) // 100 AS list_length
    FROM {CURRENT_MODEL_SCORES} JOIN {_LOAN_SPLIT} USING (loan_id)
    WHERE model_name = if(in_first_half, 'DS', 'ANL') AND isfinite(score)
    WINDOW arm_day AS (PARTITION BY model_name, full_date))"""

ARM_ASSIGNMENTS = (
    f"SELECT loan_id, if(in_first_half, 'A', 'B') AS arm FROM {_LOAN_SPLIT}"
)

WORKLIST = f"SELECT full_date, loan_id, model_type, score, call_rank FROM {_ARM_CASES} WHERE call_rank <= list_length"

TOP_CASES = f"""
SELECT full_date, model_type, score_rank::INT AS score_rank, loan_id, score FROM {_ARM_CASES} WHERE score_rank <= 65"""

ARM_OUTCOMES = f"""
SELECT model_type, date_trunc('week', c.full_date)::DATE AS week_start, call_rank <= list_length AS listed,
       count(*) AS n_cases, count(DISTINCT c.loan_id) AS n_loans, count(dpd) AS n_known,
       count(*) FILTER (dpd = 0) AS n_cured, {safe_divide("n_cured", "n_known")} AS cure_rate,
       coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS collected
FROM {_ARM_CASES} c LEFT JOIN {LATEST_LOAN_DAYS} d ON d.loan_id = c.loan_id AND d.full_date = c.full_date + 1
GROUP BY model_type, week_start, listed"""

RUNNING_SIGNIFICANCE = f"""
WITH known AS (
    SELECT model_type, c.loan_id, date_trunc('week', c.full_date)::DATE AS its_week, (dpd = 0)::INT AS cured
    FROM {_ARM_CASES} c JOIN {LATEST_LOAN_DAYS} d ON d.loan_id = c.loan_id AND d.full_date = c.full_date + 1),
so_far AS (
    SELECT week_start, model_type, count(*) AS n, sum(cured) AS c,
           sum(sum(cured)) OVER arm / sum(count(*)) OVER arm AS r
    FROM (SELECT DISTINCT its_week AS week_start FROM known) JOIN known ON its_week <= week_start
    GROUP BY week_start, model_type, loan_id WINDOW arm AS (PARTITION BY week_start, model_type)),
arms AS (
    SELECT week_start, model_type, r, count(*) AS n_loans,
           n_loans / nullif(n_loans - 1, 0) * sum((c - r * n) ** 2) / sum(n) ** 2 AS spread
    FROM so_far GROUP BY week_start, model_type, r)
SELECT week_start, coalesce(ds.n_loans, 0) AS ds_loans, coalesce(anl.n_loans, 0) AS anl_loans,
       ds.r AS ds_cure_rate, anl.r AS anl_cure_rate, ds.r - anl.r AS rate_gap,
       sqrt(ds.spread + anl.spread) AS std_error, rate_gap / nullif(std_error, 0) AS z_score,
       coalesce(abs(z_score) > 1.96, false) AS is_significant
FROM (FROM arms WHERE model_type = 'DS') ds FULL JOIN (FROM arms WHERE model_type = 'ANL') anl USING (week_start)"""

FLAG_AGREEMENT = f"""
WITH usable AS (SELECT * FROM {CURRENT_MODEL_SCORES} WHERE isfinite(score)),
pairs AS (
    SELECT full_date, a.score AS ds, b.score AS anl FROM usable a JOIN usable b USING (loan_id, full_date)
    WHERE a.model_name = 'DS' AND b.model_name = 'ANL')
SELECT full_date, count(*) AS n_pairs, d.threshold AS ds_threshold, a.threshold AS anl_threshold,
       count(*) FILTER (ds > d.threshold AND anl > a.threshold) AS n_both,
       count(*) FILTER (ds > d.threshold AND anl <= a.threshold) AS n_ds_only,
       count(*) FILTER (ds <= d.threshold AND anl > a.threshold) AS n_anl_only,
       count(*) FILTER (ds <= d.threshold AND anl <= a.threshold) AS n_neither
FROM pairs
JOIN {thresholds("pairs", "ds", "full_date")} d ON d.part = full_date
JOIN {thresholds("pairs", "anl", "full_date")} a ON a.part = full_date
GROUP BY full_date, d.threshold, a.threshold"""
