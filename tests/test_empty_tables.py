"""Tests for empty input: queries with no data to fit report it and return no rows."""

import pyarrow.compute as pc
import pytest

from flowsift.plans import balancing, bundles, calibration, streams
from flowsift.plans.index import all_queries
from tests.support import read_table

FITTING_MODULES = ("scaling", "balancing")


@pytest.mark.parametrize(
    "query",
    [
        *(
            query
            for query in all_queries().values()
            if query.__module__.endswith(FITTING_MODULES)
        ),
        calibration.calibrate_and_decide,
        streams.stream_hourly_alerts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_bundles_are_verified_even_without_flows(spark, empty_dir):
    rows = bundles.verify_exported_bundles(spark, empty_dir).drop("model_id").collect()
    assert rows == [(0, 0, None, None, None, 0)] * 3
