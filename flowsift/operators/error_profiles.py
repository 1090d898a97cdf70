"""Summary statistics for the reconstruction errors of detector runs.

A `scores` DataFrame has one row per evaluated flow, with `run_id`, `label`, `is_attack` and the
finite model outputs `ae_mse` and `rf_proba`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowsift.functions.labels import is_benign
from flowsift.functions.literals import array, string
from flowsift.functions.numbers import is_finite
from flowsift.operators.quantiles import approximate_quantiles, exact_quantiles

_PROFILE_QUANTILES = {
    "mse_median": 0.5,
    "mse_p90": 0.9,
    "mse_p95": 0.95,
    "mse_p99": 0.99,
}
_PROFILE_AGGREGATES = (
    "min(ae_mse) AS mse_min",
    "max(ae_mse) AS mse_max",
    "avg(ae_mse) AS mse_mean",
)


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Filter a raw score log to rows with a label and finite outputs, and add `is_attack`."""
    is_valid = (
        f"label IS NOT NULL AND {is_finite('ae_mse')} AND {is_finite('rf_proba')}"
    )
    return score_log.filter(is_valid).selectExpr(
        "*", f"NOT {is_benign('label')} AS is_attack"
    )


def compute_benign_range(scores: DataFrame) -> DataFrame:
    """Compute only the benign `mse_min` and `mse_p99` needed to normalise each run's errors."""
    levels = {"mse_min": 0, "mse_p99": _PROFILE_QUANTILES["mse_p99"]}
    return exact_quantiles(
        scores.filter("NOT is_attack"), "ae_mse", ["run_id"], levels
    ).drop("n")


def compute_benign_profile(scores: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, population stddev and quantiles of benign errors per run."""
    benign = scores.filter("NOT is_attack")
    agg_exprs = [
        "count(*) AS benign_rows",
        *_PROFILE_AGGREGATES,
        "stddev_pop(ae_mse) AS mse_std",
    ]
    quantiles = exact_quantiles(benign, "ae_mse", ["run_id"], _PROFILE_QUANTILES).drop(
        "n"
    )
    return benign.groupBy("run_id").agg(*map(expr, agg_exprs)).join(quantiles, "run_id")


def compute_approximate_profile(
    scores: DataFrame, by: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute the exact count, min, max and mean and approximate quantiles of errors per group."""
    profile = approximate_quantiles(
        scores, "ae_mse", by, _PROFILE_QUANTILES, rank_error, also=_PROFILE_AGGREGATES
    )
    return profile.withColumnRenamed("n", "n_flows")


def compute_class_separation(scores: DataFrame) -> DataFrame:
    """Compute each class's mean and median error and the attack-to-benign mean ratio per run."""
    return _compare_error_stats(
        scores, {"benign": "NOT is_attack", "attack": "is_attack"}
    ).selectExpr(
        "run_id",
        "benign_rows",
        "attack_rows",
        "benign_mean",
        "benign_median",
        "attack_mean",
        "attack_median",
        "try_divide(attack_mean, benign_mean) AS separation",
    )


def compare_web_attack_errors(scores: DataFrame) -> DataFrame:
    """Compare each run's web attack errors with the benign 99th percentile they must exceed."""
    cohorts = {"benign": "NOT is_attack", "web": "contains(label, 'Web Attack')"}
    return _compare_error_stats(scores, cohorts).select(
        "run_id", "web_rows", "web_mean", "web_median", "web_p99", "benign_p99"
    )


def _compare_error_stats(scores: DataFrame, cohorts: Mapping[str, str]) -> DataFrame:
    """Return one row per run with `<cohort>_rows`, `_mean`, `_median` and `_p99` per cohort."""
    agg_exprs, pivot_exprs = [], []
    for name, condition in cohorts.items():
        agg_exprs.append(f"count_if({condition}) AS {name}_rows")
        agg_exprs.append(f"avg(if({condition}, ae_mse, NULL)) AS {name}_mean")
        pivot_exprs += [
            f"max(if(side = '{name}', {q}, NULL)) AS {name}_{q}"
            for q in ("median", "p99")
        ]

    names = array(
        f"if({condition}, {string(name)}, NULL)" for name, condition in cohorts.items()
    )
    exploded = scores.selectExpr(
        "run_id", "ae_mse", f"explode({names}) AS side"
    ).dropna()
    quantiles = exact_quantiles(
        exploded, "ae_mse", ["run_id", "side"], {"median": 0.5, "p99": 0.99}
    )
    return (
        scores.groupBy("run_id")
        .agg(*map(expr, agg_exprs))
        .join(
            quantiles.groupBy("run_id").agg(*map(expr, pivot_exprs)), "run_id", "left"
        )
    )
