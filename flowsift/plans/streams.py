"""Queries that replay an archived table through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.jobs.workspace import Workspace
from flowsift.sources.captures import Captures
from flowsift.sources.registry import get_latest_bundle
from flowsift.sources.tables import read_catalog, read_table
from flowsift.streaming import ingest, monitors
from flowsift.streaming.feeds import replay_table


def stream_score_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score live flows as they arrive, storing exactly one prediction per flow."""
    workspace, flows = _prepare_replay(spark, data_dir, out_dir, "live_flows")
    bundle = get_latest_bundle(spark, data_dir).load()
    ingest.start_scoring(flows, bundle, workspace).awaitTermination()
    return ingest.read_predictions(workspace)


def stream_preprocess_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route capture lines as they arrive, storing rejected lines with their rejection reason."""
    workspace, lines = _prepare_replay(spark, data_dir, out_dir, "capture_lines")
    catalog = read_catalog(spark, data_dir)
    captures = Captures.of(read_table(spark, data_dir, "capture_files"), lines, catalog)
    families = read_table(spark, data_dir, "label_families")
    ingest.start_preprocessing(captures, families, workspace).awaitTermination()
    return ingest.read_preprocessed_lines(workspace, catalog).selectExpr(
        "file_id",
        "line_no",
        "route",
        "reason",
        "if(reason IS NULL, family, NULL) AS family",
        *captures.features,
    )


def stream_hourly_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain flow and alert counts per sensor and hour, including late-arriving flows."""
    workspace, flows = _prepare_replay(spark, data_dir, out_dir, "live_flows")
    bundle = get_latest_bundle(spark, data_dir).load()
    monitors.start_hourly_alerts(flows, bundle, workspace).awaitTermination()
    return monitors.hourly_alert_table(workspace).read().drop("day")


def stream_feature_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor live feature drift from the bundle's training data, per sensor and day."""
    workspace, flows = _prepare_replay(spark, data_dir, out_dir, "live_flows")
    scaler = get_latest_bundle(spark, data_dir).scaler()
    monitors.start_feature_drift(flows, scaler, workspace).awaitTermination()
    return monitors.feature_drift_table(workspace).read().drop("day")


def stream_detection_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the deployed model's detection and false positive rates as labelled flows arrive."""
    workspace, flows = _prepare_replay(spark, data_dir, out_dir, "flows")
    families = read_table(spark, data_dir, "label_families")
    bundle = get_latest_bundle(spark, data_dir).load()
    monitors.start_detection_rates(
        flows, families, bundle, workspace
    ).awaitTermination()
    return monitors.detection_rate_table(workspace).read()


def _prepare_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None, table_name: str
) -> tuple[Workspace, DataFrame]:
    workspace = Workspace.at(spark, out_dir)
    return workspace, replay_table(spark, data_dir, table_name, workspace)
