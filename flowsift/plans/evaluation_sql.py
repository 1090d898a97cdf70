"""DuckDB SQL equivalents of the evaluation queries."""

from flowsift.plans.calibration_sql import THRESHOLD_SEARCH_CTES
from flowsift.plans.classification_sql import CLASSIFICATION_REPORT_BODY
from flowsift.plans.inputs_sql import CONFUSION_COUNTS, DETECTION_METRICS
from flowsift.plans.scoring_sql import build_scoring_ctes

LABELLED_FLOWS = (
    "SELECT *, route = 'attack' AS is_attack FROM clean_flows WHERE route != 'invalid'"
)

COMPARE_BUNDLES = f"""{build_scoring_ctes(LABELLED_FLOWS, "true")}
SELECT measured.*, measured.f1 - bundles.f1 AS f1_change FROM (
    SELECT *, {DETECTION_METRICS} FROM (
        SELECT model_id, dataset_year, {CONFUSION_COUNTS}
        FROM scored JOIN subjects USING (flow_id) GROUP BY ALL
    )
) measured JOIN bundles USING (model_id)"""

RECALIBRATE_BUNDLE = f"""{build_scoring_ctes(LABELLED_FLOWS)},
used AS (
    SELECT model_id AS run_id, is_attack, ae_mse, rf_proba FROM scored JOIN subjects USING (flow_id)
),
{THRESHOLD_SEARCH_CTES}
SELECT run_id AS model_id, mse_min, mse_p99, strategy, percentile, threshold, tpr, fpr, prec, f1
FROM profile LEFT JOIN chosen USING (run_id)"""

TWO_STAGE_CONFUSION = f"""{build_scoring_ctes(LABELLED_FLOWS)}
SELECT actual, verdict, count(*) AS n_flows,
    count(*) / sum(count(*)) OVER (PARTITION BY actual) AS row_share,
    avg(confidence) AS mean_confidence
FROM (
    SELECT if(is_attack, family, 'BENIGN') AS actual,
        coalesce(attack_class, 'BENIGN') AS verdict, confidence
    FROM scored JOIN subjects USING (flow_id)
) GROUP BY actual, verdict"""

DEPLOYED_CLASSIFIER_REPORT = f"""
SELECT run_id AS model_id, * EXCLUDE (run_id) FROM (
    {build_scoring_ctes("FROM clean_flows WHERE route = 'attack'")},
    used AS (
        SELECT model_id AS run_id, family AS true_class, attack_class AS predicted_class,
            family = attack_class AS correct
        FROM scored JOIN subjects USING (flow_id) WHERE is_anomaly
    ),
    {CLASSIFICATION_REPORT_BODY}
)"""

FALSE_ALARMS_BY_SOURCE = f"""{build_scoring_ctes("FROM clean_flows WHERE route = 'benign'")}
SELECT src_ip, count(*) AS benign_flows, count(*) FILTER (is_anomaly) AS false_alarms,
    avg(is_anomaly::INT) AS fpr, median(ensemble_score) AS median_score,
    quantile_cont(ensemble_score, 0.99) AS p99_score
FROM scored JOIN subjects USING (flow_id)
WHERE src_ip IS NOT NULL GROUP BY ALL HAVING false_alarms > 0"""

RECONSTRUCTION_ERROR_BY_FEATURE = f"""{build_scoring_ctes(LABELLED_FLOWS)}
SELECT family, feature, count(*) AS n_flows, avg(miss) AS feature_mse,
    coalesce(avg(miss) / nullif(sum(avg(miss)) OVER (PARTITION BY family), 0), 0) AS error_share
FROM (
    SELECT family, unnest(features) AS feature, unnest(misses) AS miss
    FROM rebuilt JOIN subjects USING (flow_id)
) GROUP BY family, feature"""
