"""Queries that evaluate saved model bundles on the labelled flow archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowsift.errors import NoStrategyError
from flowsift.functions.labels import IS_ATTACK
from flowsift.functions.numbers import safe_divide
from flowsift.jobs.detector import rerun_threshold_search
from flowsift.jobs.workspace import Workspace
from flowsift.models import scoring
from flowsift.models.bundle import Bundle, Calibration
from flowsift.operators import detection_reports
from flowsift.operators.class_reports import classification_report
from flowsift.operators.cleaning import with_feature_name
from flowsift.operators.thresholds import CANDIDATE_COLUMNS
from flowsift.plans.inputs import (
    Archive,
    iter_bundle_groups,
    empty_on_insufficient_data,
)
from flowsift.runtime.frames import (
    broadcast_if_small,
    materialize_summary,
    stash,
    union_all,
)
from flowsift.runtime.reporting import log
from flowsift.sources.model_folder import ModelFolder
from flowsift.sources.registry import get_latest_bundle
from flowsift.sources.tables import read_table

RECALIBRATION_FILE = "recalibration.json"


@empty_on_insufficient_data(
    "model_id bigint, dataset_year int, tp bigint, fp bigint, fn bigint, tn bigint, "
    "tpr double, fpr double, prec double, f1 double, f1_change double"
)
def compare_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detection metrics per saved bundle and year, with the change in F1 since training."""
    flows = Archive(spark, data_dir, for_scoring=True).valid()

    def compute_metrics(bundles: list[Bundle]) -> DataFrame:
        scored = scoring.score_with_bundles(flows, bundles, "dataset_year", IS_ATTACK)
        predictions = scored.selectExpr("dataset_year", "is_attack", "inline(verdicts)")
        return materialize_summary(
            detection_reports.confusion_rates(predictions, ["model_id", "dataset_year"])
        )

    baseline_f1 = read_table(spark, data_dir, "model_bundles").selectExpr(
        "model_id", "f1 AS noted_f1"
    )
    return (
        union_all(map(compute_metrics, iter_bundle_groups(spark, data_dir)))
        .join(broadcast_if_small(baseline_f1), "model_id")
        .selectExpr("*", "f1 - noted_f1 AS f1_change")
        .drop("noted_f1")
    )


def recalibrate_bundle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the deployed bundle's error profile, strategy and threshold on the archive.

    The models are not retrained. If a strategy qualifies, the new calibration is saved alongside a
    copy of the deployed one.
    """
    bundle = get_latest_bundle(spark, data_dir).load()
    search = rerun_threshold_search(
        Archive(spark, data_dir, for_scoring=True).valid(), bundle
    )
    try:
        new_calibration = Calibration.from_search(search)
    except NoStrategyError as error:
        log.warning("Bundle %d keeps its calibration. %s", bundle.model_id, error)
    else:
        models = Workspace.at(spark, out_dir).models
        folder = ModelFolder(spark, models.path(f"bundle-{bundle.model_id}"))
        folder.save_calibration(bundle.calibration)
        folder.save_calibration(new_calibration, RECALIBRATION_FILE)
    return search.profile.join(search.choice, "run_id", "left").selectExpr(
        "run_id AS model_id",
        "mse_min",
        "mse_p99",
        *CANDIDATE_COLUMNS,
        "tpr",
        "fpr",
        "prec",
        "f1",
    )


def two_stage_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-to-end confusion matrix by family, including missed attacks and false alarms."""
    archive = Archive(spark, data_dir, for_scoring=True)
    bundle = get_latest_bundle(spark, data_dir).load()
    predictions = scoring.score_flows(
        archive.with_family(archive.valid()), bundle, "family", "route"
    )
    return detection_reports.two_stage_confusion(predictions)


def deployed_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed classifier's report for the archived attacks flagged by its detector.

    Families missing from the bundle's classes get a row with a recall of 0, which shows when new
    attack types require retraining.
    """
    attacks = Archive(spark, data_dir, for_scoring=True).attacks()
    predictions = scoring.score_flows(
        attacks, get_latest_bundle(spark, data_dir).load(), "family"
    )
    detected_attacks = predictions.filter("is_anomaly").selectExpr(
        "model_id AS run_id", "family AS true_class", "attack_class AS predicted_class"
    )
    return classification_report(detected_attacks).withColumnRenamed(
        "run_id", "model_id"
    )


def false_alarms_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source IPs whose benign flows trigger the deployed detector, with score percentiles."""
    benign = (
        Archive(spark, data_dir, for_scoring=True).benign().filter("src_ip IS NOT NULL")
    )
    predictions = scoring.detect(
        benign, get_latest_bundle(spark, data_dir).load(), "src_ip"
    )
    return detection_reports.false_alarms(
        stash(predictions.drop("ae_mse", "rf_proba")), "src_ip"
    )


def reconstruction_error_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed autoencoder's reconstruction error per family and feature.

    This shows which features make each attack family anomalous.
    """
    archive = Archive(spark, data_dir)
    bundle = get_latest_bundle(spark, data_dir)
    flows = archive.with_family(archive.valid())
    scaler = bundle.scaler()
    errors = (
        scoring.feature_errors(flows, scaler, bundle.autoencoder(), "family")
        .selectExpr(
            "family", "posexplode(squared_errors) AS (feature_no, squared_error)"
        )
        .groupBy("family", "feature_no")
        .agg(expr("count(*) AS n_flows"), expr("avg(squared_error) AS feature_mse"))
    )
    share = safe_divide("feature_mse", "sum(feature_mse) OVER (PARTITION BY family)")
    return with_feature_name(errors, scaler.features).selectExpr(
        "*", f"{share} AS error_share"
    )
