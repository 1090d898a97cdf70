"""Queries that fit and apply the scaler and compute training-free baseline anomaly scores."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowsift.catalog import FEATURES
from flowsift.config import EnsembleSettings
from flowsift.functions.labels import IS_ATTACK
from flowsift.functions.literals import array, double
from flowsift.functions.scores import normalized_error
from flowsift.jobs.workspace import Workspace
from flowsift.models.autoencoder import fit_linear_autoencoder
from flowsift.models.scoring import reconstruction_errors
from flowsift.operators.cleaning import with_feature_name
from flowsift.operators.quantiles import Levels, exact_quantiles, percentile_levels
from flowsift.operators.scaling import compute_outlier_bounds, compute_scaling_stats
from flowsift.plans.inputs import Archive, empty_on_insufficient_data
from flowsift.runtime.frames import create_local_dataframe, stash
from flowsift.sources.tables import FEATURE_SCHEMA

_SCALER_SCHEMA = (
    "feature string, feature_no int, lower_bound double, upper_bound double, "
    "mean double, std double"
)


def winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact outlier bounds (benign 0.5% and 99.5% quantiles) per year and feature."""
    bounds = compute_outlier_bounds(
        Archive(spark, data_dir).benign(), by=["dataset_year"]
    )
    return with_feature_name(bounds, FEATURES).withColumnRenamed("n", "benign_flows")


def approx_winsor_bounds(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate the outlier bounds of all benign flows in one pass, within `rank_error`."""
    bounds = compute_outlier_bounds(
        Archive(spark, data_dir).benign(), rank_error=rank_error
    )
    return with_feature_name(bounds, FEATURES).withColumnRenamed("n", "benign_flows")


@empty_on_insufficient_data(_SCALER_SCHEMA)
def fit_scaler(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the scaler on all benign flows, save it and return one row of parameters per feature."""
    scaler = Archive(spark, data_dir).fit_scaler()
    Workspace.at(spark, out_dir).models.save_scaler(scaler)
    rows = [
        (scale.feature, i, *astuple(scale)[1:]) for i, scale in enumerate(scaler.scales)
    ]
    return create_local_dataframe(spark, rows, _SCALER_SCHEMA)


@empty_on_insufficient_data(f"flow_id bigint, is_attack boolean, {FEATURE_SCHEMA}")
def scale_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale benign and attack flows into model inputs, using a scaler fitted on benign flows."""
    archive = Archive(spark, data_dir)
    flows = archive.valid().selectExpr("flow_id", IS_ATTACK, *FEATURES)
    return archive.fit_scaler().transform(flows)


@empty_on_insufficient_data(
    "family string, feature string, n_flows bigint, below_bound bigint, above_bound bigint, "
    "clipped_share double, capped bigint"
)
def winsor_clip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the benign bounds and the cap clip values, per family and feature."""
    archive = Archive(spark, data_dir)
    flows = archive.with_family(archive.valid())
    stats = compute_scaling_stats(flows, archive.fit_scaler(), ["family"])
    return stats.selectExpr(
        "family",
        "feature",
        "n_flows",
        "below_bound",
        "above_bound",
        "(below_bound + above_bound) / n_flows AS clipped_share",
        "capped",
    )


@empty_on_insufficient_data(
    "flow_id bigint, is_attack boolean, mse double, norm_score double"
)
def mean_reconstruction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flow by its MSE against the benign mean, as a baseline for trained models."""
    errors = _compute_baseline_errors(Archive(spark, data_dir), "flow_id")
    mse_min, mse_p99 = _compute_benign_quantiles(errors, {"lowest": 0, "p99": 0.99})
    score = normalized_error("mse", double(mse_min), double(mse_p99))
    return errors.selectExpr("flow_id", IS_ATTACK, "mse", f"{score} AS norm_score")


@empty_on_insufficient_data("flow_id bigint, is_attack boolean, mse double")
def pca_reconstruction_errors(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Compute each flow's reconstruction MSE under a PCA model fitted on benign traffic."""
    archive = Archive(spark, data_dir)
    scaler = archive.fit_scaler()
    model = fit_linear_autoencoder(
        scaler.vectorize(archive.benign()), len(FEATURES), components
    )
    errors = reconstruction_errors(archive.valid(), scaler, model, "flow_id", IS_ATTACK)
    return errors.withColumnRenamed("ae_mse", "mse")


@empty_on_insufficient_data(
    "percentile double, family string, threshold double, n_flows bigint, detected bigint, "
    "rate double"
)
def baseline_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline score's detection rate per family at each candidate percentile."""
    archive = Archive(spark, data_dir)
    percentiles = EnsembleSettings().percentiles
    errors = _compute_baseline_errors(archive, "label")
    thresholds = _compute_benign_quantiles(errors, percentile_levels(percentiles))
    candidates = array(
        f"struct({double(percentile)} AS percentile, {double(threshold)} AS threshold, "
        f"count_if(mse > {double(threshold)}) AS detected)"
        for percentile, threshold in zip(percentiles, thresholds)
    )
    return (
        archive.with_family(errors)
        .groupBy("family")
        .agg(expr("count(*) AS n_flows"), expr(f"{candidates} AS candidates"))
        .selectExpr("*", "inline(candidates)")
        .selectExpr(
            "percentile",
            "family",
            "threshold",
            "n_flows",
            "detected",
            "detected / n_flows AS rate",
        )
    )


def _compute_baseline_errors(archive: Archive, passthrough_col: str) -> DataFrame:
    """Compute each flow's MSE against the benign mean and materialize the result for reuse.

    The scaled benign mean is 0, so the MSE is the mean of the squared features.
    """
    scaled = archive.fit_scaler().transform(archive.valid())
    mse_expr = (
        f"({' + '.join(f'{name} * {name}' for name in FEATURES)}) / {len(FEATURES)}"
    )
    return stash(scaled.selectExpr(passthrough_col, "route", f"{mse_expr} AS mse"))


def _compute_benign_quantiles(errors: DataFrame, levels: Levels) -> tuple[float, ...]:
    benign = errors.filter("route = 'benign'")
    return tuple(
        exact_quantiles(benign, "mse", ["route"], levels).select(*levels).first()
    )
