"""DuckDB SQL equivalents of the cleaning queries."""

from flowsift.plans.inputs_sql import (
    CLEAN_FLOWS_CTE,
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    clean_value_sql,
)

LABEL_DISTRIBUTION = f"""
WITH {CLEAN_FLOWS_CTE}
SELECT DISTINCT label, family, route,
    count(*) OVER (PARTITION BY label) AS label_flows,
    count(*) OVER (PARTITION BY family) AS family_flows
FROM clean_flows WHERE label IS NOT NULL"""

CLEAN_AND_ROUTE_FLOWS = f"""
WITH {CLEAN_FLOWS_CTE} SELECT flow_id, route, family, {FEATURE_COLUMNS} FROM clean_flows"""

RELOAD_ROUTED_CSV = f"""
WITH {CLEAN_FLOWS_CTE}
SELECT flow_id, family, route = 'attack' AS is_attack, {FEATURE_COLUMNS}
FROM clean_flows WHERE route != 'invalid'"""

FEATURE_CLEANING_REPORT = f"""
SELECT dataset_year, feature, count(*) AS n_flows,
    count(*) FILTER (raw IS NULL) AS null_values,
    count(*) FILTER (isnan(raw)) AS nan_values,
    count(*) FILTER (isinf(raw)) AS infinite_values,
    count(*) FILTER (isfinite(raw) AND raw < -1e9) AS clipped_low,
    count(*) FILTER (isfinite(raw) AND raw > 1e9) AS clipped_high,
    min({clean_value_sql("raw")}) AS min_clean,
    max({clean_value_sql("raw")}) AS max_clean
FROM (
    SELECT dataset_year, unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURE_COLUMNS}]) AS raw
    FROM flows
) GROUP BY ALL"""
