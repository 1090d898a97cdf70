"""DuckDB SQL equivalents of the scoring queries, including neural network and forest inference."""

from flowsift.plans.captures_sql import SCORABLE_ROWS
from flowsift.plans.inputs_sql import (
    CLEAN_FLOWS_CTE,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    clean_value_sql,
    per_feature_sql,
)

DEDUPLICATED_LIVE_FLOWS = "SELECT DISTINCT ON (flow_id) * FROM live_flows"


def _build_network_ctes(name: str, source: str) -> str:
    """Build the CTEs for a network's forward pass from `source` to `<name>_output`.

    Both tables have the columns `model_id`, `flow_id` and `signal`.
    """
    return f"""
{name}_steps AS (
    SELECT model_id, flow_id, 0 AS layer_no, signal FROM {source}
    UNION ALL
    SELECT model_id, flow_id, layer_no + 1, list(if(relu, greatest(y, 0), y) ORDER BY unit)
    FROM (
        SELECT *, (list_dot_product(inputs, signal) + bias - mean) / spread * gain + shift AS y
        FROM {name}_steps JOIN units USING (model_id, layer_no) WHERE network = '{name}'
    ) GROUP BY model_id, flow_id, layer_no
),
{name}_output AS (
    SELECT model_id, flow_id, arg_max(signal, layer_no) AS signal FROM {name}_steps GROUP BY ALL
)"""


def build_scoring_ctes(flows_query: str, bundle_filter: str = "age = 1") -> str:
    """Build CTEs that score `flows_query` with the matching bundles (the latest has `age = 1`)."""
    return f"""
WITH RECURSIVE {CLEAN_FLOWS_CTE},
subjects AS ({flows_query}),
bundles AS (
    SELECT *, row_number() OVER (ORDER BY created_at DESC, model_id DESC) AS age
    FROM model_bundles QUALIFY {bundle_filter}
),
readings AS MATERIALIZED (
    SELECT model_id, flow_id, feature, place, clean < lower AS is_below, clean > upper AS is_above,
        greatest(-5, least(5, (greatest(lower, least(upper, clean)) - mean) / std)) AS reading
    FROM (
        SELECT flow_id, unnest({FEATURE_NAMES}) AS feature,
            unnest([{clean_value_sql("raw")} FOR raw IN [{FEATURE_COLUMNS}]]) AS clean
        FROM subjects
    ) JOIN (
        SELECT model_id, generate_subscripts(scaler, 1) AS place, unnest(scaler, recursive := true)
        FROM bundles
    ) USING (feature)
),
scaled AS MATERIALIZED (
    SELECT model_id, flow_id, list(feature ORDER BY place) AS features,
        list(reading ORDER BY place) AS signal
    FROM readings GROUP BY ALL
),
units AS MATERIALIZED (
    SELECT model_id, network, layer_no, relu, generate_subscripts(bias, 1) AS unit,
        unnest(weights) AS inputs, unnest(bias) AS bias, coalesce(unnest(norm.mean), 0) AS mean,
        coalesce(sqrt(unnest(norm.variance) + 1e-5), 1) AS spread,
        coalesce(unnest(norm.gain), 1) AS gain, coalesce(unnest(norm.shift), 0) AS shift
    FROM model_layers
),
{_build_network_ctes("encoder", "scaled")},
{_build_network_ctes("decoder", "encoder_output")},
{_build_network_ctes("classifier", "scaled")},
rebuilt AS (
    SELECT model_id, flow_id, features,
        list_transform(scaled.signal, lambda z, i: (z - decoder_output.signal[i]) ** 2) AS misses,
        list_avg(misses) AS ae_mse
    FROM scaled JOIN decoder_output USING (model_id, flow_id)
),
classified AS (
    SELECT model_id, flow_id, class_names[list_position(signal, list_max(signal))] AS attack_class,
        1 / list_sum(odds) AS confidence, [x / list_sum(odds) FOR x IN odds] AS probabilities
    FROM (SELECT *, [exp(y - list_max(signal)) FOR y IN signal] AS odds FROM classifier_output)
    JOIN bundles USING (model_id)
),
nodes AS (SELECT *, attack_rows / (benign_rows + attack_rows) AS share FROM forest_nodes),
walks AS (
    SELECT model_id, flow_id, tree_no, node_no, 0 AS step,
        NULL::VARCHAR AS parent_feature, NULL::DOUBLE AS parent_share
    FROM scaled JOIN nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT model_id, flow_id, tree_no, if(reading <= split_value, left_no, right_no), step + 1,
        feature, share
    FROM walks JOIN nodes USING (model_id, tree_no, node_no)
    LEFT JOIN readings USING (model_id, flow_id, feature)
    WHERE feature IS NOT NULL
),
voted AS (
    SELECT model_id, flow_id, list_avg(list(vote ORDER BY tree_no)) AS rf_proba FROM (
        SELECT model_id, flow_id, tree_no, arg_max(share, step) AS vote
        FROM walks JOIN nodes USING (model_id, tree_no, node_no) GROUP BY ALL
    ) GROUP BY ALL
),
scored AS (
    SELECT flow_id, model_id, ae_mse, rf_proba,
        CASE strategy WHEN 'Max' THEN greatest(a, rf_proba) WHEN 'Min' THEN least(a, rf_proba)
            WHEN 'Product' THEN a * rf_proba WHEN 'Average' THEN (a + rf_proba) / 2
            ELSE ae_weight * a + (1 - ae_weight) * rf_proba END AS ensemble_score,
        ensemble_score > threshold AS is_anomaly,
        if(is_anomaly, attack_class, NULL) AS attack_class,
        if(is_anomaly, confidence, NULL) AS confidence
    FROM (
        SELECT *, greatest(0, least(1, (ae_mse - mse_min) / (mse_p99 - mse_min + 1e-10))) AS a
        FROM rebuilt JOIN voted USING (model_id, flow_id)
        JOIN classified USING (model_id, flow_id) JOIN bundles USING (model_id)
    )
)"""


APPLY_STORED_SCALER = f"""{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)}
SELECT flow_id, {per_feature_sql("signal[list_position(features, '{name}')]")} FROM scaled"""

AUTOENCODER_ERRORS = (
    f"{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)} SELECT flow_id, ae_mse FROM rebuilt"
)

LATENT_VECTORS = f"{build_scoring_ctes('FROM flows')} SELECT flow_id, signal AS latent FROM encoder_output"

FOREST_PROBABILITIES = (
    f"{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)} SELECT flow_id, rf_proba FROM voted"
)

CLASSIFY_FLOWS = f"{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)} SELECT * EXCLUDE (model_id) FROM classified"

SCORE_LIVE_FLOWS = f"{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)} SELECT * FROM scored"

SCORE_CAPTURES = f"""
{build_scoring_ctes(f"SELECT *, file_id || '/' || line_no AS flow_id FROM ({SCORABLE_ROWS})")}
SELECT file_id, line_no, label, missing_features, scored.* EXCLUDE (flow_id)
FROM scored JOIN subjects USING (flow_id)"""

ALERT_PRECISION_LEVELS = f"""{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)}
SELECT flow_id, ensemble_score, attack_class,
    reached.percentile AS level_percentile, reached.prec AS expected_precision
FROM (
    SELECT scored.*, list_max([l FOR l IN levels IF ensemble_score > l.threshold]) AS reached
    FROM scored JOIN bundles USING (model_id) WHERE is_anomaly
)"""

ALERT_INCIDENTS = f"""{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)},
alerts AS (
    SELECT *, coalesce(started_at, sent_at) AS seen
    FROM scored JOIN subjects USING (flow_id) WHERE is_anomaly
),
paused AS (
    SELECT *, epoch_us(seen) - lag(epoch_us(seen)) OVER in_order > 30 * 60e6 AS starts FROM alerts
    WINDOW in_order AS (PARTITION BY src_ip, attack_class ORDER BY seen)
)
SELECT min(flow_id) AS incident_id, src_ip, attack_class, min(seen) AS first_seen,
    max(seen) AS last_seen, count(*) AS alerts, count(DISTINCT dst_ip) AS targets,
    count(DISTINCT sensor_id) AS sensors, max(ensemble_score) AS max_score
FROM (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY src_ip, attack_class ORDER BY seen) AS burst
    FROM paused
) GROUP BY src_ip, attack_class, burst"""

EXPLAIN_ALERTS = f"""{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)},
credits AS (
    SELECT flow_id, parent_feature AS feature, sum(share - parent_share) / (
        SELECT count(DISTINCT tree_no) FROM nodes SEMI JOIN bundles USING (model_id)
    ) AS credit
    FROM walks JOIN nodes USING (model_id, tree_no, node_no) GROUP BY flow_id, parent_feature
)
SELECT flow_id, feature, reading AS scaled_value, misses[place] / len(misses) AS ae_part,
    if(abs(credit) >= 1e-12, credit, 0) AS forest_part
FROM readings JOIN rebuilt USING (flow_id) LEFT JOIN credits USING (flow_id, feature)
WHERE flow_id IN (SELECT flow_id FROM scored WHERE is_anomaly)"""

FLAG_ATTACKS = f"""{build_scoring_ctes("FROM clean_flows WHERE route = 'attack'")}
SELECT flow_id, family, ae_mse, rf_proba, ensemble_score, {FEATURE_COLUMNS}
FROM scored JOIN subjects USING (flow_id) WHERE is_anomaly"""

RESCORE_AND_MERGE_ALERTS = f"""{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS, "age <= 2")},
aged AS (SELECT scored.*, age FROM scored JOIN bundles USING (model_id))
SELECT flow_id,
    CASE WHEN earlier.age IS NULL THEN 'raised' WHEN latest.is_anomaly THEN 'kept'
         ELSE 'cleared' END AS alert_state,
    latest.model_id, latest.ensemble_score, latest.attack_class,
    earlier.ensemble_score AS previous_score, earlier.attack_class AS previous_class
FROM (FROM aged WHERE age = 1) latest
LEFT JOIN (FROM aged WHERE age = 2 AND is_anomaly) earlier USING (flow_id)
WHERE latest.is_anomaly OR earlier.is_anomaly"""
