"""Queries that derive predictions and evaluation metrics from logged classifier logits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowsift.jobs.workspace import Workspace
from flowsift.operators import class_reports
from flowsift.runtime.frames import collect_bounded, stash, write_and_reload
from flowsift.runtime.session import run_concurrently
from flowsift.sources.tables import read_table

_MAX_RUNS = 100_000


def class_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return class names, probabilities, confidence and correctness for each valid test flow.

    Classes differ between runs, so each run is also written to its own table with one probability
    column per class. The log is scanned once, and each write reads only its run's partition.
    """
    workspace = Workspace.at(spark, out_dir)
    predictions = stash(
        _compute_predictions(spark, data_dir).select(
            "sample_id",
            "run_id",
            "true_class",
            "predicted_class",
            "correct",
            "confidence",
            "probabilities",
        ),
        partition_by=["run_id"],
    )

    def write_run(run_id: int, class_names: list[str]) -> None:
        run_predictions = predictions.filter(f"run_id = {run_id}")
        wide_predictions = class_reports.with_probability_columns(
            run_predictions, class_names
        )
        write_and_reload(
            wide_predictions, workspace.output("predictions", f"run-{run_id}")
        )

    runs = read_table(spark, data_dir, "training_runs").select("run_id", "class_names")
    jobs = [
        partial(write_run, **run)
        for run in collect_bounded(runs, _MAX_RUNS, "runs").to_pylist()
    ]
    run_concurrently(spark, jobs)
    return predictions


def classifier_accuracy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's test accuracy, unweighted cross-entropy and invalid row count."""
    return class_reports.accuracy_and_loss(_load_logits(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support per run and class.

    Summary rows give each run's accuracy and its macro and weighted averages.
    """
    return class_reports.classification_report(_compute_predictions(spark, data_dir))


def class_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix, both as counts and normalized by true class."""
    return class_reports.confusion_matrix(_compute_predictions(spark, data_dir))


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class test accuracy, banded red, orange or green to highlight weak classes."""
    return class_reports.class_accuracy(_compute_predictions(spark, data_dir))


def _load_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    logits = read_table(spark, data_dir, "classifier_logits")
    return class_reports.with_class_names(
        logits, read_table(spark, data_dir, "training_runs")
    )


def _compute_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_reports.predictions(_load_logits(spark, data_dir))
