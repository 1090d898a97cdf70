"""Skew join tests: a hot key with a third of the rows is split when broadcast is unavailable."""

from datetime import timedelta

import pytest

from flowsift.operators.incidents import merge_into_incidents
from flowsift.operators.sampling import flag_stratified_sample
from tests.support import physical_plan


@pytest.fixture
def rows(spark, nothing_is_small, small_partitions):
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 900) key"
    )


def _split_result(df):
    result = df.collect()
    assert "skew=true" in physical_plan(df)
    return result


def test_stratified_sample_handles_skewed_stratum(rows):
    flagged_rows = _split_result(
        flag_stratified_sample(rows, "id", ["key"], "n div 5", "seed")
    )
    assert sum(row.is_drawn for row in flagged_rows) == 18_000


def test_incident_merge_handles_skewed_source_ip(rows):
    alerts_df = rows.selectExpr(
        "id AS flow_id",
        "string(key) AS src_ip",
        "string(id) AS dst_ip",
        "id % 7 AS sensor_id",
        "timestamp_millis(id) AS seen_at",
        "'Bot' AS attack_class",
        "0.5D AS ensemble_score",
    )
    incident = min(
        _split_result(merge_into_incidents(alerts_df, timedelta(minutes=30)))
    )
    assert (incident.alerts, incident.targets, incident.sensors) == (30_000, 30_000, 7)
