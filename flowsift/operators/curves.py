"""Exact areas under the ROC and precision-recall curves, for groups of any size.

Rows are pre-aggregated into counts per score before any shuffle. The distinct scores are then
range-partitioned into roughly equal partitions. Cumulative sums are computed within each partition
and offset by the totals of the preceding ones, so no group has to be sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from flowsift.runtime.frames import broadcast_if_small, materialize_summary, stash

_BINARY_CLASSES = ("attacks", "benign")


def compute_auc_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `benign_rows`, `attack_rows`, `roc_auc` and `avg_precision` for each group.

    `scores` must have `is_attack` and a finite `score`. Groups missing either class are omitted.
    Ties between the classes count as 0.5 in `roc_auc`. Sums use decimal arithmetic, so results are
    bitwise identical under any partitioning.
    """
    counts = scores.groupBy(*by, "score").agg(
        expr("count_if(is_attack) AS attacks"),
        expr("count_if(NOT is_attack) AS benign"),
    )
    partitioned = counts.repartitionByRange(*by, desc("score"))
    partitioned = stash(partitioned.withColumn("range_no", spark_partition_id()))
    group_keys = ", ".join(by)
    offset_window = f"OVER (PARTITION BY {group_keys} ORDER BY range_no)"
    offsets = materialize_summary(
        partitioned.groupBy(*by, "range_no")
        .agg(*(F.sum(c).alias(c) for c in _BINARY_CLASSES))
        .selectExpr(
            *by,
            "range_no",
            *(f"sum({c}) {offset_window} - {c} AS {c}_before" for c in _BINARY_CLASSES),
        )
    )
    score_window = f"OVER (PARTITION BY {group_keys}, range_no ORDER BY score DESC)"
    cumulative_counts = partitioned.join(
        broadcast_if_small(offsets), [*by, "range_no"]
    ).selectExpr(
        "*",
        *(
            f"{c}_before + sum({c}) {score_window} AS {c}_reached"
            for c in _BINARY_CLASSES
        ),
    )
    precision = "attacks_reached / (attacks_reached + benign_reached)"
    agg_exprs = [
        "sum(benign) AS benign_rows",
        "sum(attacks) AS attack_rows",
        "sum(CAST(benign AS decimal(18)) * (2 * attacks_reached - attacks)) AS half_wins",
        f"sum(CAST(attacks * {precision} AS decimal(38, 22))) AS precisions",
    ]
    return (
        cumulative_counts.groupBy(*by)
        .agg(*map(expr, agg_exprs))
        .filter("benign_rows > 0 AND attack_rows > 0")
        .selectExpr(
            *by,
            "benign_rows",
            "attack_rows",
            "double(half_wins) / (2D * benign_rows * attack_rows) AS roc_auc",
            "double(precisions) / attack_rows AS avg_precision",
        )
    )
