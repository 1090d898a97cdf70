"""Append-only streams with one row per input: preprocessed capture lines and flow predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowsift.catalog import DEFAULT_CATALOG, Catalog, feature_schema
from flowsift.jobs.preprocess import route_lines
from flowsift.jobs.workspace import Workspace
from flowsift.models.bundle import Bundle
from flowsift.models.scoring import score_live_flows
from flowsift.runtime.frames import read_or_empty
from flowsift.sources.captures import Captures
from flowsift.streaming.sinks import start_append_stream

_PREDICTIONS_TABLE = "streamed_verdicts"
_LINES_TABLE = "streamed_lines"
_PREDICTION_SCHEMA = (
    "flow_id bigint, sensor_id bigint, model_id bigint, ae_mse double, rf_proba double, "
    "ensemble_score double, is_anomaly boolean, attack_class string, confidence double"
)


def start_scoring(
    live_flows: DataFrame,
    bundle: Bundle,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Score live flows and append one prediction per flow, even with duplicate or late records."""
    path = workspace.output(_PREDICTIONS_TABLE)
    checkpoint = workspace.stream_checkpoint(_PREDICTIONS_TABLE)
    return start_append_stream(
        score_live_flows(live_flows, bundle, "sensor_id"), path, checkpoint, every
    )


def read_predictions(workspace: Workspace) -> DataFrame:
    """Read the predictions that `start_scoring` has written so far."""
    return read_or_empty(
        workspace.spark, workspace.output(_PREDICTIONS_TABLE), _PREDICTION_SCHEMA
    )


def start_preprocessing(
    captures: Captures,
    families: DataFrame,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Append streamed lines to the benign, attack and quarantine (`rejected`) partitions.

    All three belong to one table, so each micro-batch is committed to them atomically.
    """
    path = workspace.output(_LINES_TABLE)
    checkpoint = workspace.stream_checkpoint(_LINES_TABLE)
    routed_df = route_lines(captures, families)
    return start_append_stream(
        routed_df, path, checkpoint, every, partition_by=["route"]
    )


def read_preprocessed_lines(
    workspace: Workspace, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Read the lines that `start_preprocessing` has written so far."""
    features_ddl = feature_schema(feature.column for feature in catalog)
    schema = (
        "file_id bigint, line_no bigint, dataset_year int, reason string, family string, "
        f"{features_ddl}, rejected_line binary, route string"
    )
    return read_or_empty(workspace.spark, workspace.output(_LINES_TABLE), schema)
