"""Streaming metrics for a deployed detector. Late flows always count in their event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from flowsift.functions.literals import array, string, strings
from flowsift.functions.times import FLOW_TIME, utc_date, utc_day_start, utc_hour_start
from flowsift.jobs.workspace import Workspace
from flowsift.models.bundle import Bundle
from flowsift.models.scoring import detect, score_live_flows
from flowsift.operators.cleaning import with_family, with_route
from flowsift.operators.copies import deduplicate_flows
from flowsift.operators.detection_reports import family_detection_rates
from flowsift.operators.scaling import Scaler, compute_scaling_stats
from flowsift.sources.keyed_table import KeyedTable
from flowsift.streaming.sinks import start_upsert_stream


def hourly_alert_table(workspace: Workspace) -> KeyedTable:
    """Return the table of flow and alert counts per sensor and UTC hour, partitioned by day."""
    schema = (
        "sensor_id bigint, hour_start timestamp, n_flows bigint, alerts bigint, max_score double, "
        "top_class string, day date"
    )
    keys = ["sensor_id", "hour_start"]
    return KeyedTable(
        workspace.spark, workspace.output("hourly_alerts"), schema, keys, "day"
    )


def start_hourly_alerts(
    live_flows: DataFrame,
    bundle: Bundle,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts hourly aggregates into `hourly_alert_table`.

    `top_class` is the most frequent attack class, with ties broken by name.
    """
    class_names = sorted(bundle.classifier.class_names)
    agg_exprs = [
        "count(*) AS n_flows",
        "count_if(is_anomaly) AS alerts",
        "max(ensemble_score) AS max_score",
        f"{array(f'count_if(attack_class = {string(name)})' for name in class_names)} AS votes",
    ]
    top_class_expr = f"element_at({strings(class_names)}, int(array_position(votes, array_max(votes))))"
    hourly_df = (
        score_live_flows(
            live_flows,
            bundle,
            "sensor_id",
            f"{utc_hour_start(FLOW_TIME)} AS hour_start",
        )
        .groupBy("sensor_id", "hour_start")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "*",
            f"if(alerts > 0, {top_class_expr}, NULL) AS top_class",
            f"{utc_date('hour_start')} AS day",
        )
        .drop("votes")
    )
    checkpoint = workspace.stream_checkpoint("hourly_alerts")
    return start_upsert_stream(
        hourly_df, hourly_alert_table(workspace), checkpoint, every
    )


def feature_drift_table(workspace: Workspace) -> KeyedTable:
    """Return the table of drift from the scaler's benign baseline by sensor, UTC day and feature."""
    schema = (
        "sensor_id bigint, day_start timestamp, feature string, n_flows bigint, "
        "below_bound bigint, above_bound bigint, mean_scaled double, day date"
    )
    keys = ["sensor_id", "day_start", "feature"]
    return KeyedTable(
        workspace.spark, workspace.output("feature_drift"), schema, keys, "day"
    )


def start_feature_drift(
    live_flows: DataFrame,
    scaler: Scaler,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts daily feature statistics into `feature_drift_table`.

    `mean_scaled` stays near 0 when there is no drift.
    """
    select_exprs = ["flow_id", "sensor_id", f"{utc_day_start(FLOW_TIME)} AS day_start"]
    deduplicated_df = deduplicate_flows(
        live_flows.selectExpr(*select_exprs, *scaler.features)
    )
    daily_df = (
        compute_scaling_stats(deduplicated_df, scaler, ["sensor_id", "day_start"])
        .drop("capped")
        .selectExpr("*", f"{utc_date('day_start')} AS day")
    )
    checkpoint = workspace.stream_checkpoint("feature_drift")
    return start_upsert_stream(
        daily_df, feature_drift_table(workspace), checkpoint, every
    )


def detection_rate_table(workspace: Workspace) -> KeyedTable:
    """Return the table of detection rates: the fraction of labelled flows flagged per family."""
    schema = "family string, route string, n_flows bigint, detected bigint, rate double, status string"
    return KeyedTable(
        workspace.spark, workspace.output("detection_rates"), schema, ["family"]
    )


def start_detection_rates(
    flows: DataFrame,
    families: DataFrame,
    bundle: Bundle,
    workspace: Workspace,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that scores labelled flows and upserts rates into `detection_rate_table`."""
    routed_df = with_family(with_route(flows).filter("route != 'invalid'"), families)
    rates_df = family_detection_rates(detect(routed_df, bundle, "family", "route"))
    checkpoint = workspace.stream_checkpoint("detection_rates")
    return start_upsert_stream(
        rates_df, detection_rate_table(workspace), checkpoint, every
    )
