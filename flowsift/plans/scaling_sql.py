"""DuckDB SQL equivalents of the scaling queries."""

from flowsift.plans.inputs_sql import (
    CLEAN_FLOWS_CTE,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    PERCENTILES,
    per_feature_sql,
    quantile_sql,
)

_BOUND_COLUMNS = f"""
    {quantile_sql("ordered", "0.005")} AS lower_bound, {quantile_sql("ordered", "0.995")} AS upper_bound"""

SCALED_FLOWS_CTES = f"""{CLEAN_FLOWS_CTE},
cells AS (
    SELECT flow_id, dataset_year, route, family,
        unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURE_COLUMNS}]) AS clean
    FROM clean_flows WHERE route != 'invalid'
),
bounded AS (
    SELECT *, greatest(lower_bound, least(upper_bound, clean)) AS inside
    FROM cells JOIN (
        SELECT feature, {_BOUND_COLUMNS} FROM (
            SELECT feature, list(clean ORDER BY clean) AS ordered
            FROM cells WHERE route = 'benign' GROUP BY ALL
        )
    ) USING (feature)
),
scaler AS (
    SELECT feature, list_position({FEATURE_NAMES}, feature) - 1 AS feature_no,
        lower_bound, upper_bound,
        CASE WHEN min(inside) = max(inside) THEN min(inside) ELSE favg(inside) END AS mean,
        CASE WHEN min(inside) = max(inside) THEN 1 ELSE stddev_pop(inside) END AS std
    FROM bounded WHERE route = 'benign' GROUP BY ALL
),
standardized AS (
    SELECT bounded.*, feature_no, (inside - mean) / std AS standard
    FROM bounded JOIN scaler USING (feature)
),
scaled AS (
    SELECT flow_id, family, route = 'attack' AS is_attack,
        list(greatest(-5, least(5, standard)) ORDER BY feature_no) AS z
    FROM standardized GROUP BY ALL
)"""

_BASELINE_CTES = f"""{SCALED_FLOWS_CTES},
errors AS (SELECT *, list_dot_product(z, z) / len(z) AS mse FROM scaled),
benign AS (SELECT list(mse ORDER BY mse) AS ordered FROM errors WHERE NOT is_attack)"""

WINSOR_BOUNDS = f"""
WITH {SCALED_FLOWS_CTES}
SELECT dataset_year, feature, len(ordered) AS benign_flows, {_BOUND_COLUMNS} FROM (
    SELECT dataset_year, feature, list(clean ORDER BY clean) AS ordered
    FROM cells WHERE route = 'benign' GROUP BY ALL
)"""

FIT_SCALER = f"WITH {SCALED_FLOWS_CTES} SELECT * FROM scaler"

SCALE_FLOWS = f"""
WITH {SCALED_FLOWS_CTES} SELECT flow_id, is_attack, {per_feature_sql("z[{place}]")} FROM scaled"""

WINSOR_CLIP_RATES = f"""
WITH {SCALED_FLOWS_CTES}
SELECT family, feature, count(*) AS n_flows,
    count(*) FILTER (clean < lower_bound) AS below_bound,
    count(*) FILTER (clean > upper_bound) AS above_bound,
    avg((clean != inside)::INT) AS clipped_share,
    count(*) FILTER (abs(standard) > 5) AS capped
FROM standardized GROUP BY ALL"""

MEAN_RECONSTRUCTION_ERRORS = f"""
WITH {_BASELINE_CTES}
SELECT flow_id, is_attack, mse, greatest(0, least(1, (mse - lo) / (hi - lo + 1e-10))) AS norm_score
FROM (
    SELECT *, (SELECT ordered[1] FROM benign) AS lo,
        (SELECT {quantile_sql("ordered", "0.99")} FROM benign) AS hi
    FROM errors
)"""

BASELINE_DETECTION_RATES = f"""
WITH {_BASELINE_CTES},
tried AS (
    SELECT family, mse, unnest({PERCENTILES})::DOUBLE AS percentile,
        unnest((
            SELECT [{quantile_sql("ordered", "level * 0.01")} FOR level IN {PERCENTILES}] FROM benign
        )) AS threshold
    FROM errors
)
SELECT percentile, family, threshold, count(*) AS n_flows,
    count(*) FILTER (mse > threshold) AS detected, avg((mse > threshold)::INT) AS rate
FROM tried GROUP BY ALL"""
