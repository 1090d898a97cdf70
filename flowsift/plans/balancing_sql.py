"""DuckDB reference SQL for the deterministic balancing queries."""

from flowsift.plans.inputs_sql import CLEAN_FLOWS_CTE

_FAMILY_CTES = f"""{CLEAN_FLOWS_CTE},
families AS (
    SELECT family, count(*) AS n_flows FROM clean_flows WHERE route = 'attack' GROUP BY ALL
)"""

DROP_RARE_CLASSES = f"""
WITH {_FAMILY_CTES}
SELECT flow_id, family, (dense_rank() OVER (ORDER BY family) - 1)::INT AS class_no,
    n_flows AS class_flows
FROM clean_flows JOIN families USING (family) WHERE route = 'attack' AND n_flows >= 50"""

CLASS_BALANCE_PLAN = f"""
WITH {_FAMILY_CTES},
shares AS (
    SELECT *, (n + 4) // 5 AS places,
        n_flows * places // n AS whole, n_flows * places % n AS remainder
    FROM (SELECT *, sum(n_flows) OVER () AS n FROM families WHERE n_flows >= 50)
),
split AS (
    SELECT family, n_flows - test_rows AS train_rows, test_rows FROM (
        SELECT *, (whole + (
            row_number() OVER (ORDER BY remainder DESC, family) <= places - sum(whole) OVER ()
        )::INT)::BIGINT AS test_rows
        FROM shares
    )
),
kept AS (
    SELECT *, sum(balanced_rows) OVER () / (count(*) OVER () * balanced_rows) AS class_weight FROM (
        SELECT family, greatest(train_rows, max(train_rows) OVER () // 2) AS balanced_rows
        FROM split WHERE train_rows >= 100
    )
)
SELECT family, n_flows,
    CASE WHEN n_flows < 50 THEN 'rare' WHEN train_rows < 100 THEN 'thin' ELSE 'kept' END AS status,
    train_rows, test_rows, balanced_rows, balanced_rows - train_rows AS synthetic_rows, class_weight
FROM families LEFT JOIN split USING (family) LEFT JOIN kept USING (family)"""
