"""Detector stage: fit the scaler, autoencoder and random forest, calibrate and flag attacks.

The input, *routed flows*, has a unique `flow_id`, `family`, a `route` of 'benign' or 'attack' and
the feature columns.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowsift.config import CleaningSettings, Settings
from flowsift.errors import MissingInputError, NoStrategyError
from flowsift.functions.labels import IS_ATTACK
from flowsift.jobs.workspace import Workspace
from flowsift.models import scoring
from flowsift.models.autoencoder import fit_autoencoder
from flowsift.models.bundle import Bundle, Calibration, Detector
from flowsift.models.forest import Forest
from flowsift.models.forest_training import fit_forest
from flowsift.models.network import Autoencoder
from flowsift.operators import detection_reports
from flowsift.operators.cleaning import clean_features
from flowsift.operators.error_profiles import (
    compute_benign_profile,
    compute_class_separation,
    compare_web_attack_errors,
)
from flowsift.operators.scaling import Scaler, fit_scaler
from flowsift.operators.thresholds import ThresholdSearch
from flowsift.runtime import files
from flowsift.runtime.frames import stash, write_and_reload
from flowsift.runtime.reporting import log, report_findings, save_reports
from flowsift.runtime.session import run_concurrently

FLAGGED_TABLE = "flagged_attacks"


@dataclass(frozen=True)
class DetectorRun:
    """A trained detector and its raw `scores`. `calibration` is None if no strategy qualifies."""

    detector: Detector
    calibration: Calibration | None
    scores: DataFrame


def run_detector(
    flows: DataFrame,
    features: Sequence[str],
    workspace: Workspace,
    settings: Settings = Settings(),
) -> DetectorRun:
    """Train and calibrate the detector, then write the flagged attacks and diagnostics.

    If no strategy qualifies, the outputs are written without verdicts to overwrite stale results.
    """
    run, search = fit_detector(flows, features, workspace, settings)
    if run.calibration is None:
        verdicts = run.scores.limit(0).selectExpr(
            "*", "0D ensemble_score", "false is_anomaly"
        )
    else:
        verdicts = scoring.apply_calibration(run.scores, run.calibration)
    total_flows = run.scores.count()
    jobs = [
        lambda: save_flagged_attacks(
            verdicts, features, total_flows, workspace, settings.cleaning
        ),
        lambda: _save_detection_rates(verdicts, workspace),
        lambda: _save_diagnostics(search, workspace),
    ]
    run_concurrently(workspace.spark, jobs)
    return run


def fit_detector(
    flows: DataFrame,
    features: Sequence[str],
    workspace: Workspace,
    settings: Settings = Settings(),
) -> tuple[DetectorRun, ThresholdSearch]:
    """Train and save both models, score the same flows with them and search for a threshold."""
    scaler = fit_scaler(flows.filter("route = 'benign'"), features, settings)
    workspace.models.save_scaler(scaler)
    (autoencoder, _), (forest, _) = run_concurrently(
        workspace.spark,
        [
            lambda: run_autoencoder(flows, scaler, workspace, settings),
            lambda: run_forest(flows, scaler, workspace, settings),
        ],
    )
    detector = Detector(scaler, autoencoder, forest)

    passthrough_cols = ["flow_id", "family", "route", "0L AS run_id", *features]
    outputs = scoring.detector_outputs(flows, detector, *passthrough_cols)
    scores = write_and_reload(
        outputs, workspace.output("scores"), partition_by=["route"]
    ).selectExpr("*", IS_ATTACK, "family AS label")
    search = ThresholdSearch(scores, settings.ensemble, compute_benign_profile(scores))
    save_search(search, workspace)
    try:
        calibration = Calibration.from_search(search)
    except NoStrategyError as error:
        log.error("The detector cannot be deployed. %s", error)
        calibration = None
    workspace.models.save_calibration(calibration)
    return DetectorRun(detector, calibration, scores), search


def rerun_threshold_search(flows: DataFrame, bundle: Bundle) -> ThresholdSearch:
    """Rerun the threshold search for a bundle on new flows, using its `model_id` as the run ID."""
    run_id_expr = f"bigint({bundle.model_id}) AS run_id"
    scores = stash(
        scoring.detector_outputs(flows, bundle.detector, run_id_expr, IS_ATTACK)
    )
    return ThresholdSearch(scores, profile=compute_benign_profile(scores))


def run_autoencoder(
    flows: DataFrame,
    scaler: Scaler,
    workspace: Workspace,
    settings: Settings = Settings(),
) -> tuple[Autoencoder, DataFrame]:
    """Train the autoencoder on benign flows; save and return the best model and its history."""
    benign_vectors = scaler.vectorize(
        flows.filter("route = 'benign'"), "flow_id", "route"
    )
    checkpoint_path = workspace.models.path("autoencoder_checkpoint.npz")
    autoencoder, history = fit_autoencoder(
        benign_vectors, len(scaler.scales), settings.autoencoder, checkpoint_path
    )
    workspace.models.save_autoencoder(autoencoder)
    save_reports(
        workspace.spark, workspace.statistics(), {"autoencoder_history": history}
    )
    return autoencoder, history


def run_forest(
    flows: DataFrame,
    scaler: Scaler,
    workspace: Workspace,
    settings: Settings = Settings(),
) -> tuple[Forest, DataFrame]:
    """Train the forest on a balanced sample; save and return the model and feature importances."""
    vectors = scaler.vectorize(flows, "flow_id", "route")
    forest, importance = fit_forest(vectors, scaler.features, settings.forest)
    workspace.models.save_forest(forest)
    save_reports(
        workspace.spark, workspace.statistics(), {"feature_importance": importance}
    )
    return forest, importance


def save_search(search: ThresholdSearch, workspace: Workspace) -> None:
    """Save each run's error profile, strategy results, selected strategy and precision levels."""
    reports = {
        "error_profile": search.profile,
        "threshold_sweep": search.sweep,
        "strategy_results": search.best_thresholds,
        "chosen_strategy": search.choice,
        "precision_levels": search.precision_levels,
    }
    save_reports(workspace.spark, workspace.statistics(), reports)


def save_flagged_attacks(
    verdicts: DataFrame,
    features: Sequence[str],
    total_flows: int,
    workspace: Workspace,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Write the true positives as classifier input, with features cleaned but not scaled."""
    true_positives = verdicts.filter("route = 'attack' AND is_anomaly").selectExpr(
        "flow_id", "family", "ae_mse", "rf_proba", "ensemble_score", *features
    )
    saved_attacks = write_and_reload(
        clean_features(true_positives, features, cleaning),
        workspace.output(FLAGGED_TABLE),
    )
    counts = {"flagged_attacks": saved_attacks.count(), "all_flows": total_flows}
    log.info(
        "Kept %(flagged_attacks)d of %(all_flows)d flows as flagged attacks.", counts
    )
    files.write_json(
        workspace.spark, workspace.statistics("flagged_attacks.json"), counts
    )
    return saved_attacks


def read_flagged_attacks(workspace: Workspace) -> DataFrame:
    """Read the table written to the workspace by `save_flagged_attacks`."""
    path = workspace.output(FLAGGED_TABLE)
    if not files.exists(workspace.spark, path):
        raise MissingInputError(f"There are no flagged attacks at {path}.")
    return workspace.spark.read.parquet(files.escape_glob(path))


def _save_detection_rates(verdicts: DataFrame, workspace: Workspace) -> None:
    rates = detection_reports.family_detection_rates(verdicts).orderBy(
        "route", "family"
    )
    path = workspace.statistics("detection_rates")
    report_findings("Detection rates per family", rates, path, logging.INFO)


def _save_diagnostics(search: ThresholdSearch, workspace: Workspace) -> None:
    """Save the reports used to evaluate and plot detector performance."""
    builders = {
        "error_separation": lambda: compute_class_separation(search.scores),
        "web_attack_errors": lambda: compare_web_attack_errors(search.scores),
        "binary_confusion": lambda: detection_reports.binary_confusion(search.choice),
        "score_histogram": lambda: detection_reports.score_histogram(search.verdicts),
        "score_scatter": lambda: detection_reports.scatter_sample(
            search.normalized, "flow_id"
        ),
    }
    reports = dict(zip(builders, run_concurrently(workspace.spark, builders.values())))
    save_reports(workspace.spark, workspace.statistics(), reports)
