"""DuckDB SQL for the final output of each streaming query, once all rows have been processed."""

from flowsift.plans.captures_sql import PREPROCESS_CTES
from flowsift.plans.evaluation_sql import LABELLED_FLOWS
from flowsift.plans.inputs_sql import DETECTION_STATUS, FEATURE_COLUMNS
from flowsift.plans.scoring_sql import DEDUPLICATED_LIVE_FLOWS, build_scoring_ctes

_UTC_TIME = "make_timestamp(epoch_us(coalesce(started_at, sent_at)))"

STREAM_SCORE_FLOWS = f"""{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)}
SELECT flow_id, sensor_id, scored.* EXCLUDE (flow_id) FROM scored JOIN subjects USING (flow_id)"""

STREAM_PREPROCESS_CAPTURES = f"""
WITH {PREPROCESS_CTES}
SELECT file_id, line_no, coalesce(route, 'rejected') AS route,
    CASE WHEN kind IS NULL THEN 'file_skipped' WHEN kind != 'data' THEN kind
         WHEN family IS NULL THEN 'invalid_label' END AS reason,
    family, {FEATURE_COLUMNS}
FROM capture_lines LEFT JOIN lines USING (file_id, line_no)
LEFT JOIN preprocessed USING (file_id, line_no)"""

STREAM_HOURLY_ALERTS = f"""{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)},
timed AS (
    SELECT scored.*, sensor_id, date_trunc('hour', {_UTC_TIME}) AS hour_start,
        count(attack_class) OVER (PARTITION BY sensor_id, hour_start, attack_class) AS votes
    FROM scored JOIN subjects USING (flow_id)
)
SELECT sensor_id, hour_start, count(*) AS n_flows, count(*) FILTER (is_anomaly) AS alerts,
    max(ensemble_score) AS max_score,
    first(attack_class ORDER BY votes DESC, attack_class) AS top_class
FROM timed GROUP BY ALL"""

STREAM_FEATURE_DRIFT = f"""{build_scoring_ctes(DEDUPLICATED_LIVE_FLOWS)}
SELECT sensor_id, date_trunc('day', {_UTC_TIME})::TIMESTAMP AS day_start, feature,
    count(*) AS n_flows, count(*) FILTER (is_below) AS below_bound,
    count(*) FILTER (is_above) AS above_bound, avg(reading) AS mean_scaled
FROM readings JOIN subjects USING (flow_id) GROUP BY ALL"""

STREAM_DETECTION_RATES = f"""{build_scoring_ctes(LABELLED_FLOWS)}
SELECT family, route, count(*) AS n_flows, count(*) FILTER (is_anomaly) AS detected,
    detected / n_flows AS rate, if(route = 'attack', {DETECTION_STATUS}, NULL) AS status
FROM scored JOIN subjects USING (flow_id) GROUP BY family, route"""
