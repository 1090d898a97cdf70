"""DuckDB SQL equivalents of the capture queries."""

from flowsift.plans.inputs_sql import (
    FEATURE_COLUMNS,
    clean_value_sql,
    per_feature_sql,
    route_by_label_sql,
)

_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

# Match hex-encoded UTF-8: a valid character, else the longest truncated sequence, else any byte.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE})"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE})"
_VALID_UTF8_PATTERN = f"(?:[0-7].)+|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
_INVALID_UTF8_PATTERN = f"{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|{_UTF8_THREE_BYTE_PREFIX}|.."


def _build_parse_ctes(file_filter: str) -> str:
    return f"""
files AS (
    SELECT *,
        [trim(name, ' ') FOR name IN string_split(header, ',')] AS names,
        CASE WHEN dataset_year NOT IN (2017, 2018) THEN 'unsupported_year'
             WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
             WHEN header IS NULL OR header = '' THEN 'empty'
             WHEN NOT list_contains(names, 'Label') THEN 'no_label'
             ELSE 'loaded' END AS status
    FROM capture_files
),
spellings AS (
    SELECT 2017 AS dataset_year, feature, feature_no, name_2017 AS header_name FROM feature_catalog
    UNION ALL
    SELECT 2018, feature, feature_no, name_2018 FROM feature_catalog
),
lines AS (
    SELECT file_id, line_no, dataset_year, file_name, names,
        decode(unhex(array_to_string([
            CASE WHEN regexp_full_match(piece, '{_VALID_UTF8_PATTERN}') THEN piece ELSE 'EFBFBD' END
            FOR piece IN regexp_extract_all(hex(line_bytes), '{_VALID_UTF8_PATTERN}|{_INVALID_UTF8_PATTERN}')
        ], ''))) AS line,
        string_split(line, ',') AS fields,
        CASE WHEN octet_length(line_bytes) = 0 THEN 'empty_line'
             WHEN line = header THEN 'header_line'
             WHEN len(fields) > len(names) THEN 'overlong_line'
             ELSE 'data' END AS kind,
        nullif(fields[list_position(names, 'Label')], '') AS label
    FROM capture_lines JOIN files USING (file_id)
    WHERE {file_filter}
),
numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, '{_DECIMAL_PATTERN}') AND isfinite(try_cast(field AS DOUBLE))
             THEN try_cast(field AS DOUBLE) END
        FOR field IN [fields[list_position(names, name)] FOR name IN wanted]
    ] AS found
    FROM lines JOIN (
        SELECT dataset_year, list(header_name ORDER BY feature_no) AS wanted
        FROM spellings GROUP BY ALL
    ) USING (dataset_year)
    WHERE kind = 'data'
),
parsed AS (
    SELECT file_id, line_no, dataset_year, file_name, {per_feature_sql("found[{place}]")}, label
    FROM numbers
)"""


_PARSE_CTES = _build_parse_ctes("status = 'loaded'")

SCORABLE_ROWS = f"""
WITH {_build_parse_ctes("status IN ('loaded', 'no_label')")}
SELECT parsed.*, list_count(wanted) - len(list_intersect(wanted, names)) AS missing_features
FROM parsed JOIN numbers USING (file_id, line_no) WHERE list_has_any(wanted, names)"""

PREPROCESS_CTES = f"""{_PARSE_CTES},
routed AS ({route_by_label_sql("parsed")}),
preprocessed AS (
    SELECT * REPLACE (CASE WHEN dataset_year = 2018 THEN protocol END AS protocol)
    FROM (
        SELECT file_id, line_no, dataset_year, file_name, route, family,
            {per_feature_sql(clean_value_sql("{name}"))}
        FROM routed WHERE route != 'invalid'
    )
)"""

IS_NEWEST_DELIVERY = """row_number() OVER (
    PARTITION BY dataset_year, file_name ORDER BY delivered_at DESC, file_id DESC) = 1"""

PARSE_CAPTURES = f"WITH {_PARSE_CTES} SELECT * EXCLUDE (file_name) FROM parsed"

CAPTURE_FILE_PROFILE = f"""
WITH {_PARSE_CTES},
counted AS (
    SELECT file_id, len(files.names)::INT AS n_columns,
        count(*) FILTER (kind = 'data') AS data_rows,
        count(*) FILTER (kind = 'empty_line') AS empty_lines,
        count(*) FILTER (kind = 'header_line') AS header_lines,
        count(*) FILTER (kind = 'overlong_line') AS overlong_lines,
        count(DISTINCT label) FILTER (kind = 'data') AS distinct_labels
    FROM files LEFT JOIN lines USING (file_id)
    WHERE status = 'loaded' GROUP BY ALL
)
SELECT * FROM (SELECT file_id, status FROM files) LEFT JOIN counted USING (file_id)"""

CAPTURE_MISSING_FEATURES = f"""
WITH {_PARSE_CTES},
checked AS (
    SELECT dataset_year, feature, header_name, list_contains(names, header_name) AS present,
        (SELECT count(*) FROM parsed WHERE parsed.file_id = files.file_id) AS size
    FROM files JOIN spellings USING (dataset_year)
    WHERE status = 'loaded' AND header_name IS NOT NULL
)
SELECT dataset_year, feature, header_name,
    count(*) FILTER (present) AS files_with,
    count(*) FILTER (NOT present) AS files_without,
    coalesce(sum(size) FILTER (present), 0)::BIGINT AS rows_with,
    coalesce(sum(size) FILTER (NOT present), 0)::BIGINT AS rows_without
FROM checked GROUP BY ALL"""

CAPTURE_NUMERIC_COLUMNS = f"""
WITH {_PARSE_CTES},
headed AS (
    SELECT DISTINCT file_id, dataset_year, unnest(names) AS column_name
    FROM files WHERE status = 'loaded'
),
cells AS (
    SELECT headed.dataset_year, column_name,
        nullif(trim(fields[list_position(names, column_name)], ' '), '') AS field
    FROM headed LEFT JOIN lines ON lines.file_id = headed.file_id AND kind = 'data'
    WHERE column_name != 'Label'
),
counted AS (
    SELECT dataset_year, column_name, count(field) AS filled_fields,
        count(*) FILTER (
            NOT regexp_full_match(field, '{_DECIMAL_PATTERN}|[+-]?(?i:inf|infinity|nan)')
        ) AS text_fields
    FROM cells GROUP BY ALL
)
SELECT counted.*, text_fields = 0 AS is_numeric, feature IS NOT NULL AS is_selected
FROM counted LEFT JOIN spellings
    ON spellings.dataset_year = counted.dataset_year AND header_name = column_name"""

PREPROCESS_STATS = f"""
WITH {PREPROCESS_CTES},
totals AS (
    SELECT dataset_year, count(*) AS total_samples,
        count(*) FILTER (route = 'benign') AS benign_samples,
        count(*) FILTER (route = 'attack') AS attack_samples,
        count(*) FILTER (route = 'invalid') AS dropped_samples
    FROM routed GROUP BY ALL
),
features AS (
    SELECT dataset_year,
        (count(DISTINCT feature) FILTER (list_contains(names, header_name)))::INT AS total_features
    FROM files JOIN spellings USING (dataset_year) WHERE status = 'loaded' GROUP BY ALL
)
SELECT * FROM (
    SELECT dataset_year, family, count(*) AS family_samples
    FROM routed WHERE family IS NOT NULL GROUP BY ALL
) JOIN totals USING (dataset_year) JOIN features USING (dataset_year)"""

PREPROCESS_CAPTURES = (
    f"WITH {PREPROCESS_CTES} SELECT * EXCLUDE (file_name) FROM preprocessed"
)

UPSERT_REDELIVERED_CAPTURES = f"""
WITH {PREPROCESS_CTES}
SELECT dataset_year, file_name, line_no, file_id, route, family, {FEATURE_COLUMNS}
FROM preprocessed
WHERE file_id IN (SELECT file_id FROM files WHERE status = 'loaded' QUALIFY {IS_NEWEST_DELIVERY})"""
