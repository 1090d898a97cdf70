"""DuckDB SQL fragments shared by multiple queries.

Only the feature names come from the Spark code, so the two implementations cross-check each other.
"""

from flowsift.catalog import FEATURES

FEATURE_COLUMNS = ", ".join(FEATURES)
FEATURE_NAMES = str(list(FEATURES))
PERCENTILES = "[97.0, 98.0, 99.0, 99.5, 99.7, 99.9]"

DETECTION_METRICS = """
    coalesce(tp / nullif(tp + fn, 0), 0) AS tpr,
    coalesce(fp / nullif(fp + tn, 0), 0) AS fpr,
    coalesce(tp / nullif(tp + fp, 0), 0) AS prec,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CONFUSION_COUNTS = """
    count(*) FILTER (is_attack AND is_anomaly) AS tp,
    count(*) FILTER (NOT is_attack AND is_anomaly) AS fp,
    count(*) FILTER (is_attack AND NOT is_anomaly) AS fn,
    count(*) FILTER (NOT is_attack AND NOT is_anomaly) AS tn"""

DETECTION_STATUS = (
    "CASE WHEN rate > 0.5 THEN 'GOOD' WHEN rate > 0.2 THEN 'WARN' ELSE 'POOR' END"
)


def per_feature_sql(template: str) -> str:
    """Build one column per feature; `template` may use `{name}` and the 1-based index `{place}`."""
    return ", ".join(
        f"{template.format(name=name, place=index)} AS {name}"
        for index, name in enumerate(FEATURES, 1)
    )


def clean_value_sql(value: str) -> str:
    """Build SQL that replaces null or non-finite values with 0 and clips to [-1e9, 1e9]."""
    return f"CASE WHEN isfinite({value}) THEN greatest(-1e9, least(1e9, {value})) + 0 ELSE 0 END"


def quantile_sql(sorted_list: str, quantile: str) -> str:
    """Build SQL for a linearly interpolated quantile of a sorted list; `quantile` is a decimal."""
    position = f"(len({sorted_list}) - 1) * {quantile}"
    lower, upper = (
        f"{sorted_list}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position}))::DOUBLE * ({upper} - {lower}))"


def route_by_label_sql(table: str) -> str:
    """Build a query that adds `family` and `route` columns to a labelled table."""
    return f"""
    SELECT t.*,
        coalesce(listed.family, replace(t.label, chr(65533), '-')) AS family,
        CASE WHEN t.label IN ('BENIGN', 'Benign') THEN 'benign'
             WHEN t.label IS NULL OR t.label IN ('', 'Unknown', '0', 'nan') THEN 'invalid'
             ELSE 'attack' END AS route
    FROM {table} t LEFT JOIN label_families listed
        ON listed.label = replace(t.label, chr(65533), '-')"""


CLEAN_FLOWS_CTE = f"""
clean_flows AS (
    SELECT flow_id, dataset_year, src_ip, label, route, family, {per_feature_sql(clean_value_sql("{name}"))}
    FROM ({route_by_label_sql("flows")})
)"""
