"""Shared SQL fragments for the DuckDB reference queries. They favour readability over performance."""

CATEGORY_COLUMNS = (
    "city",
    "disposition",
    "loan_type",
    "user_type",
    "verification_type",
    "risk_bucket",
)

TRAINING_FILTER = "full_date BETWEEN TIMESTAMP '2023-04-01' AND TIMESTAMP '2023-05-15'"
BASELINE_FILTER = "full_date::DATE BETWEEN DATE '2023-04-01' AND DATE '2023-05-15'"
WEEK_START = "date_trunc('week', full_date)::DATE"
MONTH_START = "date_trunc('month', full_date)::DATE"
THRESHOLD_GRID = (
    "(SELECT k::INT AS k, k * 1e-3 AS threshold FROM range(1000) points(k))"
)

FEATURE_ROLES = """(
    SELECT variables AS feature, count(*) AS type_lines,
           CASE WHEN bool_or(var_type = 'Categorical') THEN 'Categorical'
                WHEN bool_or(var_type = 'Numerical') THEN 'Numerical' ELSE 'Others' END AS feature_role
    FROM feature_manifest WHERE list_name = 'TYPES' GROUP BY variables)"""
NUMERICAL_FEATURES = (
    f"(SELECT feature FROM {FEATURE_ROLES} WHERE feature_role = 'Numerical')"
)


def latest_per_key(table: str, keys: str, order_by: str) -> str:
    """Return a subquery that keeps the latest row for each key."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by} DESC) = 1)"


CURRENT_SCORES = latest_per_key("score_history", "loan_id, full_date", "scored_at")
CURRENT_MODEL_SCORES = latest_per_key(
    "model_scores", "model_name, loan_id, full_date", "scored_at"
)
LATEST_LOAN_DAYS = latest_per_key("loan_days", "loan_id, full_date", "loaded_at")

PANEL = f"""(
    SELECT days.loan_id, days.full_date, loaded.dpd,
           coalesce(if(loaded.full_date = days.full_date, due_amount, NULL), 0) AS due_amount,
           coalesce(if(loaded.full_date = days.full_date, paid_amount, NULL), 0) AS paid_amount,
           total_outstanding, loaded.full_date < days.full_date AS is_filled
    FROM (SELECT loan_id, unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
          FROM loan_days GROUP BY loan_id) days
    ASOF JOIN {LATEST_LOAN_DAYS} loaded ON days.loan_id = loaded.loan_id AND days.full_date >= loaded.full_date)"""

REPAID_LABEL = """if(full_date > DATE '2023-06-27', NULL, EXISTS (
    SELECT 1 FROM repayments r
    WHERE r.loan_id = s.loan_id AND pay_status = 'success' AND paid_at::DATE - s.full_date BETWEEN 1 AND 3)::INT)"""


def finite_or_null(expr: str) -> str:
    """Return an expression that replaces NaN and infinite doubles with null."""
    return f"if(isfinite({expr}), {expr}, NULL)"


def nan_to_null(expr: str) -> str:
    """Return an expression that replaces NaN with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def parse_number(expr: str) -> str:
    """Return an expression that parses a string as a finite double, or is null if it cannot."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({expr}, '{pattern}'), {finite_or_null(f'try_cast({expr} AS DOUBLE)')}, NULL)"


def impute_category(expr: str) -> str:
    """Return an expression that replaces null and the '--' placeholder with 'missing'."""
    return f"coalesce(nullif({expr}, '--'), 'missing')"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return a division expression that is 0 when the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def start_date(job_name: str) -> str:
    """Return a subquery for a job's watermark: the date from which its next run reads."""
    return f"""(SELECT coalesce(max(started_at)::DATE, DATE '2023-04-01')
                FROM job_runs WHERE job_name = '{job_name}' AND run_state = 'success')"""


def unpivot_snapshot(where: str = "true") -> str:
    """Return two CTEs: `snapshot`, the rows numbered by `row_id`, and `cells`, their unpivoted text and numeric values."""
    casts = (
        "was_called::INT AS was_called, tenure_completed::DOUBLE AS tenure_completed"
    )
    return f"""
snapshot AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM feature_base WHERE {where}),
cells AS {unpivot_rows(f"(SELECT * REPLACE ({casts}) FROM snapshot)")}"""


def unpivot_rows(relation: str) -> str:
    """Return a subquery that unpivots a relation to one row per `row_id` and remaining column."""
    return f"""(
    SELECT row_id, feature, text, {parse_number("text")} AS value
    FROM (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM {relation})
    UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE row_id))))"""


def select_model_inputs(model_name: str) -> str:
    """Return a subquery that lists a model's input features."""
    return f"(SELECT variables FROM feature_manifest WHERE list_name = '{model_name}')"


def tree_scores(model_name: str) -> str:
    """Return CTEs that traverse a stored model's trees over `cells`, ending in `scored` (`snapshot` plus `pred_pd`)."""
    return f"""
nodes AS (SELECT * FROM model_trees WHERE model_name = '{model_name}'),
inputs AS MATERIALIZED (
    SELECT row_id, feature, coalesce(value, if(feature IN {NUMERICAL_FEATURES}, -99999, NULL)) AS value
    FROM cells WHERE feature IN (SELECT feature FROM nodes)),
walk AS (
    SELECT row_id, unnest((SELECT list(node_id) FROM nodes WHERE is_root)) AS node_id FROM snapshot
    UNION ALL
    SELECT row_id, CASE WHEN value IS NULL THEN missing_id WHEN value < split_value THEN yes_id ELSE no_id END
    FROM walk JOIN nodes USING (node_id) JOIN inputs USING (row_id, feature) WHERE NOT is_leaf),
scored AS MATERIALIZED (
    SELECT * FROM snapshot JOIN (
        SELECT row_id, 1 / (1 + exp(-sum(leaf_value))) AS pred_pd
        FROM walk JOIN nodes USING (node_id) WHERE is_leaf GROUP BY row_id) USING (row_id))"""


def scored_snapshot(model_name: str = "DS", where: str = "true") -> str:
    """Return a WITH clause whose `scored` CTE holds the filtered snapshot rows, scored by a stored model."""
    return f"WITH RECURSIVE {unpivot_snapshot(where)}, {tree_scores(model_name)}"


def thresholds(
    relation: str, score: str, part: str = "0", target_coverage: str = "0.35::DOUBLE"
) -> str:
    """Return a subquery with each partition's `threshold` and `coverage`, found by a 1,000-point grid search."""
    return f"""(
    SELECT * FROM (
        SELECT part, k, k * 1e-3 AS threshold, count(*) FILTER (score >= k * 1e-3) / count(*) AS coverage
        FROM (SELECT {part} AS part, {nan_to_null(score)} AS score, unnest(range(1000)) AS k FROM {relation})
        GROUP BY part, k)
    QUALIFY row_number() OVER (PARTITION BY part ORDER BY coverage >= {target_coverage} DESC, coverage, k) = 1)"""


def flag_by_threshold(relation: str, score: str = "pred_pd", part: str = "0") -> str:
    """Return a subquery that adds each partition's threshold and flags the rows scoring above it."""
    return f"""(
    SELECT *, coalesce({nan_to_null(score)} > threshold, false)::BIGINT AS pred_pd_binary_tc_thresh
    FROM (SELECT *, {part} AS part FROM {relation}) JOIN {thresholds(relation, score, part)} USING (part))"""


def precision(flag: str = "pred_pd_binary_tc_thresh = 1") -> str:
    """Return an aggregate expression for precision: the fraction of flagged, labelled rows that cured."""
    return safe_divide(
        f"count_if({flag} AND auto_cure_flag = 1)",
        f"count_if({flag} AND auto_cure_flag IN (0, 1))",
    )


def recall(flag: str = "pred_pd_binary_tc_thresh = 1") -> str:
    """Return an aggregate expression for recall: the fraction of cured rows that were flagged."""
    return safe_divide(
        f"count_if({flag} AND auto_cure_flag = 1)", "count_if(auto_cure_flag = 1)"
    )


def compute_auc_ks(relation: str, score: str, label: str, part: str = "0") -> str:
    """Return a subquery with each partition's rank-sum AUC, Gini, KS statistic and the score at which KS is reached."""
    return f"""(
    SELECT part, count(*) AS n_rows, p::BIGINT AS n_positives,
           (sum(label * mid_rank) - p * (p + 1) / 2) / nullif(p * n, 0) AS auc, 2 * auc - 1 AS gini,
           max(abs(tp * n - fp * p)) / nullif(p * n, 0) AS ks,
           if(p * n > 0, first(score ORDER BY abs(tp * n - fp * p) DESC, score DESC), NULL) AS ks_score
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               sum(label) OVER falling AS tp, sum(1 - label) OVER falling AS fp,
               sum(label) OVER (PARTITION BY part) AS p, sum(1 - label) OVER (PARTITION BY part) AS n
        FROM (SELECT {part} AS part, {score} AS score, {label} AS label FROM {relation})
        WHERE isfinite(score) AND label IN (0, 1)
        WINDOW rising AS (PARTITION BY part ORDER BY score), falling AS (PARTITION BY part ORDER BY score DESC))
    GROUP BY part, p, n)"""


def fit_isotonic(counts: str) -> str:
    """Return a subquery with the isotonic regression `rate` of `positives` out of `n` at each `place` in a `part`.

    Uses the max-min formula: the maximum over starts <= `place` of the minimum pooled rate over ends >= `place`.
    """
    return f"""(
    SELECT part, place, max(lowest) AS rate FROM (
        SELECT part, place, min(pooled) OVER (PARTITION BY part, start ORDER BY place DESC) AS lowest FROM (
            SELECT a.part, a.place AS start, b.place, sum(b.positives) OVER run / sum(b.n) OVER run AS pooled
            FROM {counts} a JOIN {counts} b ON a.part = b.part AND a.place <= b.place
            WINDOW run AS (PARTITION BY a.part, a.place ORDER BY b.place)))
    GROUP BY part, place)"""


def assign_decile_bins(relation: str) -> str:
    """Return a subquery that adds the baseline decile `bin` to rows with `subject`, `value` and `is_baseline`."""
    return f"""(
    SELECT v.*, if(value IS NULL, -1, coalesce(len([edge FOR edge IN edges IF edge < value]), 0))::INT AS bin
    FROM {relation} v LEFT JOIN (
        SELECT subject, list_distinct([ordered[(i * len(ordered) + 9) // 10] FOR i IN range(1, 10)]) AS edges
        FROM (SELECT subject, list(value ORDER BY value) AS ordered
              FROM {relation} WHERE is_baseline AND value IS NOT NULL GROUP BY subject)) USING (subject))"""


def bin_shares(binned_rows: str) -> str:
    """Return CTEs ending in `shares`: the actual (`a`) and expected (`e`) proportions per `subject`, `cohort` and bin.

    Includes every bin that appears in either the cohort or the baseline.
    """
    return f"""
placed AS MATERIALIZED (SELECT * FROM {binned_rows}),
cohort_bins AS (SELECT subject, cohort, bin, count(*) AS n FROM placed GROUP BY ALL),
baseline_bins AS (SELECT subject, bin, count(*) AS m FROM placed WHERE is_baseline GROUP BY ALL),
shares AS (
    SELECT subject, cohort, bin, coalesce(n, 0) AS bin_rows, coalesce(m, 0) AS baseline_rows,
           greatest(bin_rows / sum(n) OVER its_bins, 1e-6) AS a,
           if(sum(m) OVER its_bins > 0, greatest(baseline_rows / sum(m) OVER its_bins, 1e-6), NULL) AS e
    FROM cohort_bins
    FULL JOIN (SELECT * FROM baseline_bins JOIN (SELECT DISTINCT subject, cohort FROM placed) USING (subject))
    USING (subject, cohort, bin)
    WINDOW its_bins AS (PARTITION BY subject, cohort))"""


def score_drift(scores: str, cohort: str) -> str:
    """Return CTEs ending in `drift`: each cohort's row count, PSI, KL divergence and z-score against the baseline."""
    return f"""
observed AS (
    SELECT 0 AS subject, {cohort} AS cohort, {finite_or_null("score")} AS value, {BASELINE_FILTER} AS is_baseline FROM {scores}),
{bin_shares(assign_decile_bins("observed"))},
spread AS (
    SELECT subject, avg(value) AS mean, if(count(DISTINCT value) > 1, stddev_samp(value), NULL) AS deviation
    FROM observed WHERE is_baseline GROUP BY subject),
drift AS (
    SELECT cohort, n_rows, if(mean IS NULL, NULL, psi) AS psi, if(mean IS NULL, NULL, kl) AS kl,
           (cohort_mean - mean) / deviation AS z_score
    FROM (SELECT subject, cohort, count(*) AS n_rows, avg(value) AS cohort_mean FROM observed GROUP BY ALL)
    JOIN (SELECT cohort, sum((a - e) * ln(a / e)) AS psi, sum(a * ln(a / e)) AS kl FROM shares GROUP BY ALL)
    USING (cohort) LEFT JOIN spread USING (subject))"""


MODULE_SCORES = f"""(
    SELECT loan_id, full_date,
           max({finite_or_null("score")}) FILTER (model_name = 'TXN') AS txn_score,
           max({finite_or_null("score")}) FILTER (model_name = 'SMS') AS sms_score,
           max({finite_or_null("score")}) FILTER (model_name = 'BUREAU') AS bureau_score,
           count({finite_or_null("score")})::INT AS n_scores, max(scored_at) AS last_scored_at
    FROM {CURRENT_MODEL_SCORES} WHERE model_name IN ('TXN', 'SMS', 'BUREAU') GROUP BY ALL)"""
