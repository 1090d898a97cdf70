"""DuckDB reference SQL for the calibration queries."""

from flowsift.plans.inputs_sql import (
    CONFUSION_COUNTS,
    DETECTION_STATUS,
    PERCENTILES,
    DETECTION_METRICS,
    quantile_sql,
)

_VALID_SCORES_CTE = """
used AS (
    SELECT *, label NOT IN ('BENIGN', 'Benign') AS is_attack FROM detector_scores
    WHERE label IS NOT NULL AND isfinite(ae_mse) AND isfinite(rf_proba)
)"""

# Full threshold search. Expects a `used` table with run_id, is_attack, ae_mse and rf_proba.
THRESHOLD_SEARCH_CTES = f"""
profile AS (
    SELECT run_id, ordered[1] AS mse_min, {quantile_sql("ordered", "0.99")} AS mse_p99 FROM (
        SELECT run_id, list(ae_mse ORDER BY ae_mse) AS ordered
        FROM used WHERE NOT is_attack GROUP BY ALL
    )
),
ensemble AS (
    SELECT *, unnest(range(9)) AS turn,
        unnest(['W_4:6', 'W_5:5', 'W_6:4', 'W_7:3', 'W_8:2', 'Max', 'Min', 'Product', 'Average'])
            AS strategy,
        unnest(
            [w * a + (1 - w) * r FOR w IN [0.4, 0.5, 0.6, 0.7, 0.8]::DOUBLE[]]
            || [greatest(a, r), least(a, r), a * r, (a + r) / 2]
        ) AS score
    FROM (
        SELECT used.*, rf_proba AS r,
            greatest(0, least(1, (ae_mse - mse_min) / (mse_p99 - mse_min + 1e-10))) AS a
        FROM used JOIN profile USING (run_id)
    )
),
candidates AS (
    SELECT run_id, strategy, level::DOUBLE AS percentile,
        {quantile_sql("ordered", "level * 0.01")} AS threshold
    FROM (
        SELECT run_id, strategy, list(score ORDER BY score) AS ordered,
            unnest({PERCENTILES}) AS level
        FROM ensemble WHERE NOT is_attack GROUP BY run_id, strategy
    )
),
tried AS (
    SELECT *, score > threshold AS is_anomaly FROM ensemble JOIN candidates USING (run_id, strategy)
),
sweep AS (
    SELECT *, {DETECTION_METRICS} FROM (
        SELECT run_id, turn, strategy, percentile, threshold, {CONFUSION_COUNTS}
        FROM tried GROUP BY ALL
    )
),
passing AS (
    SELECT * FROM sweep WHERE prec > 0.6 AND tpr > 0.8 AND fpr < 1.5 * (100 - percentile) / 100
    QUALIFY row_number() OVER (PARTITION BY run_id, strategy ORDER BY f1 DESC, percentile) = 1
),
chosen AS (
    SELECT * FROM passing
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, turn DESC) = 1
),
verdicts AS (SELECT * FROM tried SEMI JOIN chosen USING (run_id, strategy, percentile))"""

_SEARCH_WITH_CLAUSE = f"WITH {_VALID_SCORES_CTE}, {THRESHOLD_SEARCH_CTES}"

BENIGN_ERROR_PROFILE = f"""
WITH {_VALID_SCORES_CTE}
SELECT run_id, count(*) AS benign_rows, min(ae_mse) AS mse_min, max(ae_mse) AS mse_max,
    avg(ae_mse) AS mse_mean, stddev_pop(ae_mse) AS mse_std, median(ae_mse) AS mse_median,
    quantile_cont(ae_mse, 0.9) AS mse_p90, quantile_cont(ae_mse, 0.95) AS mse_p95,
    quantile_cont(ae_mse, 0.99) AS mse_p99
FROM used WHERE NOT is_attack GROUP BY ALL"""

ERROR_SEPARATION = f"""
WITH {_VALID_SCORES_CTE}
SELECT run_id,
    count(*) FILTER (NOT is_attack) AS benign_rows,
    count(*) FILTER (is_attack) AS attack_rows,
    avg(ae_mse) FILTER (NOT is_attack) AS benign_mean,
    median(ae_mse) FILTER (NOT is_attack) AS benign_median,
    avg(ae_mse) FILTER (is_attack) AS attack_mean,
    median(ae_mse) FILTER (is_attack) AS attack_median,
    attack_mean / nullif(benign_mean, 0) AS separation
FROM used GROUP BY run_id"""

WEB_ATTACK_ERRORS = f"""
WITH {_VALID_SCORES_CTE}
SELECT run_id, count(web) AS web_rows, avg(web) AS web_mean, median(web) AS web_median,
    quantile_cont(web, 0.99) AS web_p99,
    quantile_cont(ae_mse, 0.99) FILTER (NOT is_attack) AS benign_p99
FROM (SELECT *, CASE WHEN contains(label, 'Web Attack') THEN ae_mse END AS web FROM used)
GROUP BY ALL"""

ENSEMBLE_SCORES = f"""{_SEARCH_WITH_CLAUSE}
SELECT score_id, strategy, run_id, is_attack, a AS ae_score, score FROM ensemble"""

DETECTOR_AUC = f"""{_SEARCH_WITH_CLAUSE},
ranked AS (
    SELECT *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(is_attack::INT) OVER (PARTITION BY run_id, scorer ORDER BY score DESC) AS prec
    FROM (
        SELECT run_id, strategy AS scorer, is_attack, score FROM ensemble
        UNION ALL
        SELECT run_id, unnest(['ae_mse', 'rf_proba']), is_attack, unnest([ae_mse, rf_proba])
        FROM used SEMI JOIN profile USING (run_id)
    )
    WINDOW rising AS (PARTITION BY run_id, scorer ORDER BY score)
)
SELECT run_id, scorer, count(*) FILTER (NOT is_attack) AS benign_rows,
    count(*) FILTER (is_attack) AS attack_rows,
    (avg(mid_rank) FILTER (is_attack) - (attack_rows + 1) / 2) / benign_rows AS roc_auc,
    avg(prec) FILTER (is_attack) AS avg_precision
FROM ranked GROUP BY run_id, scorer HAVING attack_rows > 0"""

STRATEGY_THRESHOLDS = f"{_SEARCH_WITH_CLAUSE} SELECT * FROM candidates"

THRESHOLD_SWEEP = f"{_SEARCH_WITH_CLAUSE} SELECT * EXCLUDE (turn) FROM sweep"

BEST_THRESHOLDS = f"""{_SEARCH_WITH_CLAUSE}
SELECT * EXCLUDE (turn),
    (row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, turn))::INT AS f1_rank,
    f1_rank <= 8 AS in_top_eight
FROM passing"""

BEST_STRATEGY = f"""{_SEARCH_WITH_CLAUSE}
SELECT run_id, 'max' AS selection, * EXCLUDE (run_id, turn) FROM chosen
UNION ALL
SELECT run_id, 'median', * EXCLUDE (run_id, turn) FROM passing
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1, turn) - 1
    = count(*) OVER (PARTITION BY run_id) // 2"""

PRECISION_LEVELS = f"""{_SEARCH_WITH_CLAUSE}
SELECT run_id, printf('p%.1f', percentile) AS level_name, strategy, threshold, prec
FROM sweep SEMI JOIN chosen USING (run_id, strategy)"""

CALIBRATE_AND_DECIDE = f"""{_SEARCH_WITH_CLAUSE}
SELECT score_id, run_id, label, strategy, threshold, score AS ensemble_score, is_anomaly,
    if(is_attack = is_anomaly, 't', 'f') || if(is_anomaly, 'p', 'n') AS outcome
FROM verdicts"""

ATTACK_DETECTION_RATES = f"""{_SEARCH_WITH_CLAUSE}
SELECT run_id, label, left(label, 30) AS short_label, count(*) AS n_flows,
    count(*) FILTER (is_anomaly) AS detected, detected / n_flows AS rate,
    {DETECTION_STATUS} AS status
FROM verdicts WHERE is_attack GROUP BY run_id, label"""

BINARY_CONFUSION = f"""{_SEARCH_WITH_CLAUSE},
cells AS (
    SELECT run_id, is_attack, is_anomaly,
        unnest(['Normal', 'Normal', 'Attack', 'Attack']) AS actual,
        unnest(['Normal', 'Attack', 'Normal', 'Attack']) AS predicted
    FROM verdicts
)
SELECT run_id, actual, predicted,
    count(*) FILTER (is_attack = (actual = 'Attack') AND is_anomaly = (predicted = 'Attack'))
        AS n_flows,
    n_flows / count(*) AS share
FROM cells GROUP BY run_id, actual, predicted"""

SCORE_HISTOGRAM = f"""{_SEARCH_WITH_CLAUSE},
sides AS (
    SELECT run_id, is_attack, list(score) AS scores,
        min(score) - if(min(score) = max(score), 0.5, 0) AS lo,
        max(score) + if(min(score) = max(score), 0.5, 0) AS hi
    FROM verdicts GROUP BY ALL
),
bins AS (SELECT *, (hi - lo) / 50 AS width, unnest(range(50))::INT AS bin_no FROM sides)
SELECT run_id, is_attack, bin_no, lo + bin_no * width AS bin_start, bin_start + width AS bin_end,
    len([s FOR s IN scores IF least(floor((s - lo) / (hi - lo) * 50), 49) = bin_no]) AS n_flows,
    n_flows / (len(scores) * width) AS density
FROM bins"""
