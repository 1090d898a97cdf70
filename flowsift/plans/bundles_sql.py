"""DuckDB reference SQL for the bundle queries."""

from flowsift.plans.scoring_sql import DEDUPLICATED_LIVE_FLOWS, build_scoring_ctes

BUNDLE_SUMMARY = """
WITH layers AS (
    SELECT *, len(weights) * len(weights[1]) + len(bias)
        + coalesce(len(norm.gain) + len(norm.shift), 0) AS learned
    FROM model_layers
)
SELECT model_id, row_number() OVER (ORDER BY created_at DESC, model_id DESC) = 1 AS is_current,
    len(scaler)::INT AS input_dim, encoding_dim, len(class_names)::INT AS n_classes,
    n_trees, n_nodes, ae_parameters, classifier_parameters, strategy, threshold, tpr, fpr, prec, f1
FROM model_bundles JOIN (
    SELECT model_id,
        (arg_max(len(weights), layer_no) FILTER (network = 'encoder'))::INT AS encoding_dim,
        (sum(learned) FILTER (network != 'classifier'))::BIGINT AS ae_parameters,
        (sum(learned) FILTER (network = 'classifier'))::BIGINT AS classifier_parameters
    FROM layers GROUP BY ALL
) USING (model_id) JOIN (
    SELECT model_id, count(*) FILTER (node_no = 0) AS n_trees, count(*) AS n_nodes
    FROM forest_nodes GROUP BY ALL
) USING (model_id)"""

EXPORT_BUNDLES = """
WITH scales AS (
    SELECT model_id, unnest(range(len(scaler))) AS place, unnest(scaler) AS s FROM model_bundles
),
numbers AS (
    SELECT model_id, unnest(['threshold', 'post_clip_min', 'post_clip_max']) AS leaf_path,
        unnest([threshold, -5, 5]) AS number_value
    FROM model_bundles
    UNION ALL
    SELECT model_id,
        'ae_normalization/'
            || unnest(['min', 'max', 'mean', 'std', 'median', 'p90', 'p95', 'p99', 'norm_max']),
        unnest([
            mse_min, mse_max, mse_mean, mse_std, mse_median, mse_p90, mse_p95, mse_p99, mse_p99
        ])
    FROM model_bundles
    UNION ALL
    SELECT model_id,
        printf('precision_levels/p%.1f/', l.percentile) || unnest(['threshold', 'precision']),
        unnest([l.threshold, l.prec])
    FROM (SELECT model_id, unnest(levels) AS l FROM model_bundles)
    UNION ALL
    SELECT model_id, 'clip_params/' || s.feature || unnest(['/lower', '/upper']),
        unnest([s.lower, s.upper])
    FROM scales
    UNION ALL
    SELECT model_id, unnest(['scaler_mean/', 'scaler_std/']) || place, unnest([s.mean, s.std])
    FROM scales
),
texts AS (
    SELECT model_id, 'strategy_name' AS leaf_path, strategy AS text_value FROM model_bundles
    UNION ALL
    SELECT model_id, 'feature_names/' || place, s.feature FROM scales
    UNION ALL
    SELECT model_id, 'attack_labels/' || unnest(range(len(class_names))), unnest(class_names)
    FROM model_bundles
)
SELECT * FROM numbers UNION ALL BY NAME SELECT * FROM texts"""

VERIFY_EXPORTED_BUNDLES = f"""{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS, "true")}
SELECT model_id, count(flow_id) AS n_flows, count(*) FILTER (is_anomaly) AS anomalies,
    avg(ae_mse) AS mean_ae_mse, avg(rf_proba) AS mean_rf_proba, avg(ensemble_score) AS mean_score,
    0::BIGINT AS mismatches
FROM bundles LEFT JOIN scored USING (model_id) GROUP BY ALL"""
