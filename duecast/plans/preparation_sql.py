"""DuckDB reference SQL for the snapshot preparation queries."""

from duecast.plans.common_sql import (
    CATEGORY_COLUMNS,
    NUMERICAL_FEATURES,
    FEATURE_ROLES,
    impute_category,
    finite_or_null,
    parse_number,
    unpivot_snapshot,
)

_SNAPSHOT_COLUMNS = (
    "(SELECT column_name AS feature, column_type FROM (DESCRIBE feature_base))"
)
_COERCED_COLUMNS = """days_since_last_payment max_available_balance min_available_balance total_expected_amount
    credit_score credit_recovery_ratio_3_by_6""".split()

SNAPSHOT_WINDOW = "SELECT * FROM feature_base WHERE full_date::DATE = DATE '2023-06-02'"

RUN_WINDOWS = """
WITH runs AS (
    SELECT *, if(regexp_full_match(data_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND data_start_date > '0001',
                 try_cast(data_start_date AS DATE), NULL) AS typed,
           (SELECT max(e.started_at)::DATE FROM job_runs e
            WHERE e.job_name = r.job_name AND e.run_state = 'success' AND e.started_at < r.started_at) AS succeeded
    FROM job_runs r),
windows AS (
    SELECT run_id, job_name, started_at::DATE AS end_date,
           CASE WHEN typed IS NOT NULL THEN 'explicit' WHEN data_start_date <> '' THEN 'invalid'
                WHEN succeeded IS NOT NULL THEN 'last_success' ELSE 'default' END AS date_source,
           if(data_start_date <> '', typed, coalesce(succeeded, DATE '2023-04-01')) AS start_date
    FROM runs)
SELECT run_id, job_name, date_source, start_date, if(start_date IS NULL, NULL, count(full_date)) AS n_rows,
       if(start_date IS NULL, NULL, count(DISTINCT loan_id)) AS n_loans
FROM windows LEFT JOIN feature_base ON full_date::DATE BETWEEN start_date AND end_date
GROUP BY run_id, job_name, date_source, start_date"""

MANIFEST_AUDIT = f"""
WITH {unpivot_snapshot()},
positions AS (
    SELECT feature, min(place)::INT AS model_position
    FROM (SELECT variables AS feature, row_number() OVER (ORDER BY line_no) AS place
          FROM feature_manifest WHERE list_name = 'DS')
    GROUP BY feature),
filled AS (SELECT feature, count(text) AS n_filled FROM {_SNAPSHOT_COLUMNS} LEFT JOIN cells USING (feature) GROUP BY feature)
SELECT feature, coalesce(feature_role, 'Others') AS feature_role, coalesce(type_lines, 0) AS type_lines,
       model_position, n_filled IS NOT NULL AS is_column, n_filled
FROM {FEATURE_ROLES} FULL JOIN positions USING (feature) FULL JOIN filled USING (feature)"""

REJECTED_ROWS = """
SELECT f.loan_id, f.user_id, full_date, auto_cure_flag,
       CASE WHEN f.loan_id IS NULL OR f.user_id IS NULL OR full_date IS NULL THEN 'null_key'
            WHEN loans.loan_id IS NULL THEN 'unknown_loan'
            WHEN loans.user_id <> f.user_id THEN 'wrong_user'
            WHEN auto_cure_flag NOT IN (0, 1) THEN 'bad_label'
            WHEN count(*) OVER (PARTITION BY f.loan_id, full_date::DATE) > 1 THEN 'repeated_key' END AS reason
FROM feature_base f LEFT JOIN loans ON loans.loan_id = f.loan_id
QUALIFY reason IS NOT NULL"""

SAMPLE_PERIODS = """
SELECT loan_id, user_id, full_date, auto_cure_flag,
       CASE WHEN full_date <= '2023-05-15' THEN 'train' WHEN full_date > '2023-05-15' THEN 'oot' END AS split_half,
       CASE WHEN full_date < '2023-04-01' THEN 'before' WHEN full_date <= '2023-05-15' THEN 'train'
            WHEN full_date <= '2023-05-25' THEN 'oot' WHEN full_date <= '2023-05-31' THEN 'validation'
            WHEN full_date > '2023-05-31' THEN 'after' END AS sample_period
FROM feature_base"""

COLUMN_PROFILE = f"""
WITH {unpivot_snapshot()}
SELECT feature AS column_name,
       CASE WHEN column_type NOT IN ('VARCHAR', 'TIMESTAMP') THEN 'numeric'
            WHEN column_type = 'VARCHAR' AND feature_role = 'Categorical' THEN 'categorical'
            ELSE 'other' END AS column_kind,
       count(row_id) AS n_rows,
       count(row_id) FILTER (text IS NULL OR (column_type <> 'VARCHAR' AND text LIKE '%nan')) AS n_missing,
       count(value) AS n_numbers, n_rows - n_missing - n_numbers AS n_unparseable,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM {_SNAPSHOT_COLUMNS} LEFT JOIN {FEATURE_ROLES} USING (feature) LEFT JOIN cells USING (feature)
GROUP BY feature, column_type, feature_role"""

COERCED_NUMBERS = f"""
SELECT loan_id, full_date, {", ".join(f"{parse_number(name)} AS {name}" for name in _COERCED_COLUMNS)},
       amount::DOUBLE AS amount, was_called::INT::DOUBLE AS was_called,
       {finite_or_null("tenure_completed::DOUBLE")} AS tenure_completed,
       {finite_or_null("unsettled_trxns_3_by_6")} AS unsettled_trxns_3_by_6, {parse_number("risk_bucket")} AS risk_bucket
FROM feature_base"""

UNCONVERTIBLE_VALUES = f"""
WITH {unpivot_snapshot()}
SELECT feature, text AS bad_value, count(*) AS n_rows, min(full_date) AS first_seen, max(full_date) AS last_seen
FROM cells JOIN snapshot USING (row_id) JOIN {_SNAPSHOT_COLUMNS} USING (feature)
WHERE column_type = 'VARCHAR' AND feature IN {NUMERICAL_FEATURES} AND text <> ''
  AND NOT regexp_full_match(text, ' *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity) *', 'i')
GROUP BY ALL"""

MODEL_INPUTS = f"""
WITH {unpivot_snapshot()},
cleaned AS (
    SELECT row_id, line_no, value, value IS NULL AND feature IN {NUMERICAL_FEATURES} AS imputed
    FROM cells JOIN feature_manifest ON variables = feature AND list_name = 'DS')
SELECT loan_id, full_date, list(if(imputed, -99999, value) ORDER BY line_no) AS inputs,
       count_if(imputed)::INT AS n_imputed
FROM cleaned JOIN snapshot USING (row_id) GROUP BY row_id, loan_id, full_date"""

IMPUTED_CATEGORIES = f"""
SELECT loan_id, full_date, {", ".join(f"{impute_category(name)} AS {name}" for name in CATEGORY_COLUMNS)},
       {" + ".join(f"(nullif(f.{name}, '--') IS NULL)::INT" for name in CATEGORY_COLUMNS)} AS n_imputed
FROM feature_base f"""

CATEGORY_CODES = f"""
SELECT loan_id, full_date, {
    ", ".join(
        f'''(SELECT coalesce(list_position(levels, {impute_category(f"f.{name}")}) - 1, len(levels), 0)::INT
             FROM (SELECT list_sort(list(DISTINCT {impute_category(f"t.{name}")})) AS levels
                   FROM feature_base t WHERE t.full_date <= '2023-05-15')) AS {name}_code'''
        for name in CATEGORY_COLUMNS
    )
}
FROM feature_base f"""
