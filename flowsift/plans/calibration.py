"""Queries over logged detector outputs: error profiles, thresholds and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.config import SELECTIONS
from flowsift.functions.scores import detection_status
from flowsift.jobs.detector import save_search
from flowsift.jobs.workspace import Workspace
from flowsift.operators import detection_reports, error_profiles
from flowsift.operators.curves import compute_auc_metrics
from flowsift.operators.thresholds import (
    CANDIDATE_COLUMNS,
    METRIC_COLUMNS,
    ThresholdSearch,
)
from flowsift.plans.inputs import read_detector_scores
from flowsift.runtime.frames import write_and_reload
from flowsift.runtime.reporting import report_findings
from flowsift.runtime.session import run_concurrently


def benign_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact benign reconstruction error profile, used to normalize scores."""
    return error_profiles.compute_benign_profile(read_detector_scores(spark, data_dir))


def approx_error_profile(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Profile errors by run and label in one pass, with quantiles accurate to `rank_error`."""
    scores_df = read_detector_scores(spark, data_dir)
    return error_profiles.compute_approximate_profile(
        scores_df, ["run_id", "label"], rank_error
    )


def error_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well reconstruction error separates attacks from benign traffic in each run."""
    return error_profiles.compute_class_separation(
        read_detector_scores(spark, data_dir)
    )


def web_attack_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare errors for web attacks, which resemble browsing, with each run's benign p99."""
    return error_profiles.compare_web_attack_errors(
        read_detector_scores(spark, data_dir)
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's normalized error and its score under each of the nine strategies."""
    return _build_threshold_search(spark, data_dir).strategy_scores.select(
        "score_id", "strategy", "run_id", "is_attack", "ae_score", "score"
    )


def detector_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision to compare ensemble strategies with single models."""
    return compute_auc_metrics(
        _build_threshold_search(spark, data_dir).all_scores, ["run_id", "scorer"]
    )


def score_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 10,000 flows per run for a scatter plot of the two models' scores."""
    return detection_reports.scatter_sample(
        _build_threshold_search(spark, data_dir).normalized, "score_id"
    )


def strategy_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate thresholds: six exact percentiles of benign scores per run and strategy."""
    return _build_threshold_search(spark, data_dir).thresholds


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, rates, precision and F1 per strategy and candidate threshold."""
    return _build_threshold_search(spark, data_dir).sweep.select(
        "run_id", *CANDIDATE_COLUMNS, *METRIC_COLUMNS
    )


def approx_threshold_sweep(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0001
) -> DataFrame:
    """Sweep thresholds approximated within `rank_error`; counts at each threshold are exact."""
    search = ThresholdSearch(
        read_detector_scores(spark, data_dir), rank_error=rank_error
    )
    return search.sweep.select(
        "run_id",
        "strategy",
        "percentile",
        "benign_rows",
        "attack_rows",
        "threshold",
        *METRIC_COLUMNS,
    )


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategy's best threshold that passes the quality gates, ranked by F1 per run."""
    return _build_threshold_search(spark, data_dir).best_thresholds.selectExpr(
        "run_id",
        *CANDIDATE_COLUMNS,
        *METRIC_COLUMNS,
        "f1_rank",
        "f1_rank <= 8 AS in_top_eight",
    )


def best_strategy(
    spark: SparkSession,
    data_dir: str,
    selections: tuple[str, ...] = SELECTIONS,
    out_dir: str | None = None,
) -> DataFrame:
    """Select the strategy and threshold to deploy for each run, by 'max' and by 'median' F1."""
    search = _build_threshold_search(spark, data_dir)
    selected_df = search.choices(*selections)
    _report_failed_runs(search, Workspace.at(spark, out_dir))
    return selected_df.drop("strategy_no")


def precision_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision at every threshold of each run's selected strategy, used to grade alerts."""
    return _build_threshold_search(spark, data_dir).precision_levels.drop("percentile")


def calibrate_and_decide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate each run, classify its flows, and save the calibration and true positives."""
    scores_df = read_detector_scores(spark, data_dir)
    workspace = Workspace.at(spark, out_dir)
    search = ThresholdSearch(
        scores_df, profile=error_profiles.compute_benign_profile(scores_df)
    )
    predictions_df = search.verdicts.select(
        "score_id",
        "run_id",
        "label",
        "strategy",
        "threshold",
        "ensemble_score",
        "is_anomaly",
        "outcome",
    )
    run_concurrently(
        spark,
        [
            lambda: _report_failed_runs(search, workspace),
            lambda: save_search(search, workspace),
            lambda: write_and_reload(
                predictions_df.filter("outcome = 'tp'"),
                workspace.output("anomalous_attacks"),
            ),
        ],
    )
    return predictions_df


def attack_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection rate and status per attack family for each run's selected detector."""
    attacks_df = _build_threshold_search(spark, data_dir).verdicts.filter("is_attack")
    return detection_reports.detection_rates(
        attacks_df, ["run_id", "label"]
    ).selectExpr(
        "run_id",
        "label",
        "left(label, 30) AS short_label",
        "n_flows",
        "detected",
        "rate",
        f"{detection_status('rate')} AS status",
    )


def binary_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary confusion matrix for each run's selected detector."""
    return detection_reports.binary_confusion(
        _build_threshold_search(spark, data_dir).choice
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin density histograms of each run's selected score, split by benign or attack."""
    return detection_reports.score_histogram(
        _build_threshold_search(spark, data_dir).verdicts
    )


def _build_threshold_search(spark: SparkSession, data_dir: str) -> ThresholdSearch:
    return ThresholdSearch(read_detector_scores(spark, data_dir))


def _report_failed_runs(search: ThresholdSearch, workspace: Workspace) -> None:
    path = workspace.statistics("runs_without_strategy")
    report_findings(
        "Runs in which no strategy passes the gates", search.runs_without_choice, path
    )
