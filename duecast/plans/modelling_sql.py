"""DuckDB reference SQL for the feature selection queries."""

from duecast.plans.common_sql import (
    FEATURE_ROLES,
    TRAINING_FILTER,
    assign_decile_bins,
    impute_category,
    fit_isotonic,
    unpivot_snapshot,
)

_WOE_CTES = f"""
WITH {unpivot_snapshot(f"{TRAINING_FILTER} AND auto_cure_flag IN (0, 1)")},
observed AS (
    SELECT feature AS subject, feature_role, text, value, auto_cure_flag, true AS is_baseline
    FROM cells JOIN snapshot USING (row_id) JOIN {FEATURE_ROLES} USING (feature) WHERE feature_role <> 'Others'),
counts AS (
    SELECT subject AS feature, feature_role,
           CASE WHEN feature_role = 'Categorical' THEN {impute_category("text")}
                WHEN b.bin < 0 THEN 'missing' ELSE b.bin::VARCHAR END AS bin,
           count(*) FILTER (auto_cure_flag = 1) AS n_cured, count(*) FILTER (auto_cure_flag = 0) AS n_not_cured
    FROM {assign_decile_bins("observed")} b GROUP BY 1, 2, 3),
weights AS (
    SELECT *, greatest(n_cured / all_cured, 1e-6) AS p, greatest(n_not_cured / all_not_cured, 1e-6) AS q,
           if(all_cured * all_not_cured > 0, ln(p / q), NULL) AS woe
    FROM (SELECT *, sum(n_cured) OVER its_bins AS all_cured, sum(n_not_cured) OVER its_bins AS all_not_cured
          FROM counts WINDOW its_bins AS (PARTITION BY feature)))"""

WEIGHTS_OF_EVIDENCE = (
    f"{_WOE_CTES} SELECT feature, bin, n_cured, n_not_cured, woe FROM weights"
)

INFORMATION_VALUES = f"""
{_WOE_CTES}
SELECT feature, feature_role, count(*) AS n_bins, sum((p - q) * woe) AS iv, coalesce(iv >= 0.01, false) AS is_selected
FROM weights GROUP BY feature, feature_role"""

WOE_ENCODED_FEATURES = f"""
{_WOE_CTES},
selected AS (SELECT feature, feature_role FROM weights GROUP BY ALL HAVING sum((p - q) * woe) >= 0.01),
cuts AS (
    SELECT subject AS feature, list(value ORDER BY value) AS ordered FROM observed WHERE value IS NOT NULL GROUP BY 1),
edges AS (
    SELECT feature, list_distinct([ordered[(i * len(ordered) + 9) // 10] FOR i IN range(1, 10)]) AS edges FROM cuts),
placed AS (
    SELECT row_id, loan_id, full_date, feature, feature_role IS NOT NULL AS is_selected,
           CASE WHEN feature_role = 'Categorical' THEN {impute_category("text")} WHEN value IS NULL THEN 'missing'
                ELSE coalesce(len([edge FOR edge IN edges IF edge < value]), 0)::VARCHAR END AS bin
    FROM (WITH {unpivot_snapshot()} SELECT cells.*, loan_id, full_date FROM cells JOIN snapshot USING (row_id))
    LEFT JOIN selected USING (feature) LEFT JOIN edges USING (feature))
SELECT loan_id, full_date,
       coalesce(list(coalesce(woe, 0) ORDER BY feature) FILTER (is_selected), []) AS woe_inputs,
       (count(*) FILTER (is_selected AND woe IS NULL))::INT AS n_unseen
FROM placed LEFT JOIN weights USING (feature, bin) GROUP BY row_id, loan_id, full_date"""

MONOTONE_BINS = f"""
{_WOE_CTES},
placed AS MATERIALIZED (SELECT * FROM {assign_decile_bins("observed")} WHERE feature_role = 'Numerical'),
directions AS (
    SELECT subject, if(avg(bin) FILTER (bin >= 0 AND auto_cure_flag = 1)
                       < avg(bin) FILTER (bin >= 0 AND auto_cure_flag = 0), -1, 1) AS sign
    FROM placed GROUP BY subject),
starting AS MATERIALIZED (
    SELECT subject AS part, sign, if(bin < 0, NULL, sign * bin) AS place, max(value) AS edge,
           sum(auto_cure_flag) AS positives, count(*) AS n
    FROM placed JOIN directions USING (subject) GROUP BY ALL),
merged AS (
    SELECT part AS feature, sign, max(edge) AS edge, sum(positives)::BIGINT AS n_cured,
           sum(n - positives)::BIGINT AS n_not_cured
    FROM starting LEFT JOIN {fit_isotonic("starting")} USING (part, place) GROUP BY part, sign, rate),
shares AS (
    SELECT *, greatest(n_cured / sum(n_cured) OVER its_bins, 1e-6) AS p,
           greatest(n_not_cured / sum(n_not_cured) OVER its_bins, 1e-6) AS q,
           if(sum(n_cured) OVER its_bins * sum(n_not_cured) OVER its_bins > 0, ln(p / q), NULL) AS woe
    FROM merged WINDOW its_bins AS (PARTITION BY feature))
SELECT feature, if(edge IS NULL, 'missing', (rank() OVER (its_bins ORDER BY edge) - 1)::VARCHAR) AS bin,
       if(sign < 0, 'falling', 'rising') AS direction, nullif(edge, max(edge) OVER its_bins) AS upper_edge,
       n_cured, n_not_cured, woe, sum((p - q) * woe) OVER its_bins AS iv, coalesce(iv >= 0.01, false) AS is_selected
FROM shares WINDOW its_bins AS (PARTITION BY feature)"""
