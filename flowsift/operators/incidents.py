"""Sessionization of alerts into incidents by source host and attack class.

A session window would sort all of a host's alerts in one task, and the data is skewed: a gateway
may raise a third of all alerts. Instead, alerts are bucketed into time slots as long as the session
gap. Alerts in the same slot always belong to the same session, so only each slot's first and last
timestamps need sorting. With a 30-minute gap, that is at most 17,568 slots per key per year.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flowsift.errors import SettingsError
from flowsift.runtime.frames import broadcast_if_small, materialize_summary


def merge_into_incidents(alerts: DataFrame, gap: timedelta) -> DataFrame:
    """Return one row per incident, starting a new incident when inactivity exceeds `gap`.

    `alerts` should be materialized and have a unique `flow_id`, plus `src_ip` (nulls count as one
    host), `dst_ip`, `sensor_id`, `seen_at`, `attack_class` and `ensemble_score`.
    """
    gap_us = gap // timedelta(microseconds=1)
    if gap_us < 0:
        raise SettingsError("The gap between incidents cannot be negative.")
    bucketed = alerts.selectExpr("*", "unix_micros(seen_at) AS time").selectExpr(
        "*",
        "struct(src_ip, attack_class) AS source",
        f"time - pmod(time, {gap_us or 1}) AS slot",
    )
    window = "OVER (PARTITION BY source ORDER BY slot)"
    slots = materialize_summary(
        bucketed.groupBy("source", "slot")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .selectExpr("*", f"first - lag(last) {window} > {gap_us} AS follows_pause")
        .selectExpr("source", "slot", f"count_if(follows_pause) {window} AS burst")
    )
    agg_exprs = [
        "min(flow_id) AS incident_id",
        "min(seen_at) AS first_seen",
        "max(seen_at) AS last_seen",
        "count(*) AS alerts",
        "count(DISTINCT dst_ip) AS targets",
        "count(DISTINCT sensor_id) AS sensors",
        "max(ensemble_score) AS max_score",
    ]
    sessions = bucketed.join(broadcast_if_small(slots), ["source", "slot"]).groupBy(
        "source", "burst"
    )
    incidents = sessions.agg(*map(expr, agg_exprs))
    return incidents.select("incident_id", "source.*", *incidents.columns[3:])
