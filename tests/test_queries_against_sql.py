"""Compare every query that has an exact expected result against its reference SQL in DuckDB."""

import importlib
import importlib.util
import re

import pytest

from flowsift.plans.index import all_queries
from tests.support import assert_same_rows, physical_plan, run_sql


def _get_queries_with_reference_sql():
    """Yield a test case for each query in module `x` with a matching constant in `x_sql`."""
    for name, query in all_queries().items():
        module_name = f"{query.__module__}_sql"
        sql_module = importlib.util.find_spec(module_name) and importlib.import_module(
            module_name
        )
        if hasattr(sql_module, name.upper()):
            yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(
    ("query", "statement"), list(_get_queries_with_reference_sql())
)
def test_query_matches_reference_sql(spark, odd_dir, query, statement):
    expected = run_sql(odd_dir, statement)
    result_df = query(spark, odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result_df)
    )
