import os
from pathlib import Path

import pytest

from flowsift.jobs.workspace import Workspace
from flowsift.runtime import frames
from flowsift.runtime.session import build_session
from flowsift.sources.registry import get_latest_bundle
from tests import odd_tables
from tests.support import copy_tables, read_table


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On small tables, the optimizing JIT compiler (C2) costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A fractional-hour UTC offset exposes any accidental use of local time.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[8,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """Copy the smallest dataset, adding skew and edge-case rows."""
    return copy_tables(
        tiny_dir,
        tmp_path_factory.mktemp("odd"),
        **odd_tables.build_edge_case_tables(tiny_dir),
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    """Copy the smallest dataset with empty fact tables and unchanged reference tables."""
    fact_table_names = (
        "flows",
        "live_flows",
        "capture_lines",
        "detector_scores",
        "classifier_logits",
    )
    empty_tables = {
        name: read_table(tiny_dir, name).slice(0, 0) for name in fact_table_names
    }
    return copy_tables(tiny_dir, tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force the large-data code path for all aggregates and join inputs."""
    monkeypatch.setattr(frames, "SMALL_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def bundle(spark, tiny_dir):
    return get_latest_bundle(spark, tiny_dir).load()


@pytest.fixture
def small_partitions(spark):
    """Lower the adaptive query execution (AQE) partition size thresholds to suit the test data."""
    keys = ("skewJoin.skewedPartitionThresholdInBytes", "advisoryPartitionSizeInBytes")
    for key in keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", "32k")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    for key in keys:
        spark.conf.unset(f"spark.sql.adaptive.{key}")
