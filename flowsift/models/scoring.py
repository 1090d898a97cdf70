"""Model inference on batch or streaming DataFrames of flows.

Scoring never shuffles. Spark cleans and scales the features, the broadcast models run once per
Arrow batch, and Spark combines their outputs into the verdict. Throughout this module, `keep_cols`
lists the input columns or SQL expressions to pass through to the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flowsift.functions.literals import array, double, strings
from flowsift.functions.scores import normalized_error
from flowsift.models.bundle import Bundle, Calibration, Detector
from flowsift.models.forest import Forest
from flowsift.models.network import Autoencoder, Classifier, Network
from flowsift.operators.copies import deduplicate_flows, thin_out
from flowsift.operators.scaling import Scaler
from flowsift.operators.vectors import to_column, to_matrix
from flowsift.runtime.frames import broadcast_model
from flowsift.runtime.session import ship_package

Model = TypeVar("Model")

# Feature contributions smaller than this are rounding error from terms that cancel out.
_LEAST_CREDIT = 1e-12


def apply_model(
    vectors: DataFrame,
    model: Model,
    predict: Callable[[Model, np.ndarray], Sequence[np.ndarray]],
    output_ddl: str,
    thinned: bool = False,
) -> DataFrame:
    """Run `predict` on each batch of vectors, replacing `vector` with the `output_ddl` columns.

    If `thinned` is true, deduplicate each batch by `flow_id` before scoring.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    model_broadcast = broadcast_model(spark, model)
    passthrough_fields = [field for field in vectors.schema if field.name != "vector"]
    schema = StructType(passthrough_fields + StructType.fromDDL(output_ddl).fields)
    names = schema.names

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in thin_out(batches) if thinned else batches:
            results = predict(model_broadcast.value, to_matrix(batch["vector"]))
            columns = [*batch.drop_columns("vector").columns, *map(to_column, results)]
            yield pa.record_batch(columns, names=names)

    return vectors.mapInArrow(score_batches, schema)


def reconstruction_errors(
    flows: DataFrame, scaler: Scaler, autoencoder: Autoencoder, *keep_cols: str
) -> DataFrame:
    """Compute `ae_mse`, the mean squared reconstruction error of each scaled flow."""
    vectors = scaler.vectorize(flows, *keep_cols)
    return apply_model(
        vectors, autoencoder, lambda model, rows: [model.errors(rows)], "ae_mse double"
    )


def feature_errors(
    flows: DataFrame, scaler: Scaler, autoencoder: Autoencoder, *keep_cols: str
) -> DataFrame:
    """Compute `squared_errors`, the per-feature reconstruction errors in the scaler's order."""
    return apply_model(
        scaler.vectorize(flows, *keep_cols),
        autoencoder,
        lambda model, rows: [model.squared_errors(rows)],
        "squared_errors array<double>",
    )


def network_outputs(vectors: DataFrame, network: Network, name: str) -> DataFrame:
    """Return the network's output, such as a latent vector or class logits, as an array column."""
    return apply_model(
        vectors, network, lambda model, rows: [model(rows)], f"{name} array<double>"
    )


def attack_probabilities(
    flows: DataFrame, scaler: Scaler, forest: Forest, *keep_cols: str
) -> DataFrame:
    """Compute `rf_proba`, the random forest's attack probability for each flow."""
    return apply_model(
        scaler.vectorize(flows, *keep_cols),
        forest,
        lambda model, rows: [model.attack_probability(rows)],
        "rf_proba double",
    )


def classify(
    flows: DataFrame, scaler: Scaler, classifier: Classifier, *keep_cols: str
) -> DataFrame:
    """Predict each flow's `attack_class`, with its `confidence` and all class `probabilities`."""
    vectors = scaler.vectorize(flows, *keep_cols)
    output_ddl = "predicted_no int, probabilities array<double>"
    return apply_model(vectors, classifier, Classifier.predict, output_ddl).selectExpr(
        *vectors.columns[:-1],
        f"{strings(classifier.class_names)}[predicted_no] AS attack_class",
        "probabilities[predicted_no] AS confidence",
        "probabilities",
    )


def detector_outputs(
    flows: DataFrame, detector: Detector, *keep_cols: str
) -> DataFrame:
    """Compute the raw outputs of both detector models, `ae_mse` and `rf_proba`."""
    vectors = detector.scaler.vectorize(flows, *keep_cols)
    return apply_model(vectors, detector, _detect, "ae_mse double, rf_proba double")


def apply_calibration(outputs: DataFrame, calibration: Calibration) -> DataFrame:
    """Add `ensemble_score` and `is_anomaly`, which is true strictly above the threshold."""
    score, is_anomaly = _decision_exprs(calibration, "ae_mse", "rf_proba")
    return outputs.selectExpr(
        "*", f"{score} AS ensemble_score", f"{is_anomaly} AS is_anomaly"
    )


def detect(flows: DataFrame, bundle: Bundle, *keep_cols: str) -> DataFrame:
    """Compute the detector's scores and anomaly flag without running the classifier."""
    return apply_calibration(
        detector_outputs(flows, bundle.detector, *keep_cols), bundle.calibration
    )


def score_flows(flows: DataFrame, bundle: Bundle, *keep_cols: str) -> DataFrame:
    """Return the full verdict: `model_id`, the `detect` columns, `attack_class` and `confidence`.

    The last two are null unless the flow is anomalous.
    """
    return _unpack_single_verdict(score_with_bundles(flows, [bundle], *keep_cols))


def score_live_flows(
    live_flows: DataFrame, bundle: Bundle, *keep_cols: str
) -> DataFrame:
    """Return `flow_id` and the full verdict, deduplicated to one row per flow.

    Duplicates are dropped within each batch during scoring. Global deduplication runs afterwards
    because verdicts are cheaper to shuffle than features.
    """
    scored = score_with_bundles(
        live_flows, [bundle], "flow_id", *keep_cols, thinned=True
    )
    return deduplicate_flows(_unpack_single_verdict(scored), is_thinned=True)


def score_with_bundles(
    flows: DataFrame, bundles: Sequence[Bundle], *keep_cols: str, thinned: bool = False
) -> DataFrame:
    """Compute `verdicts`, an array with one full verdict per bundle, in a single pass."""
    feature_exprs = []
    output_ddls = []
    verdict_exprs = []
    for i, bundle in enumerate(bundles):
        bundle.detector.scaler.check_input(flows)
        feature_exprs += bundle.detector.scaler.formulas().values()
        output_ddls.append(
            f"ae_{i} double, rf_{i} double, class_{i} int, confidence_{i} double"
        )
        score, is_anomaly = _decision_exprs(bundle.calibration, f"ae_{i}", f"rf_{i}")
        attack_class = f"{strings(bundle.classifier.class_names)}[class_{i}]"
        verdict_exprs.append(f"""struct(
                bigint({bundle.model_id}) AS model_id, ae_{i} AS ae_mse, rf_{i} AS rf_proba,
                {score} AS ensemble_score, {is_anomaly} AS is_anomaly,
                if({is_anomaly}, {attack_class}, NULL) AS attack_class,
                if({is_anomaly}, confidence_{i}, NULL) AS confidence)""")
    vectors = flows.selectExpr(*keep_cols, f"{array(feature_exprs)} AS vector")
    scored = apply_model(
        vectors, list(bundles), _run_bundles, ", ".join(output_ddls), thinned
    )
    return scored.selectExpr(
        *vectors.columns[:-1], f"{array(verdict_exprs)} AS verdicts"
    )


def explain(flows: DataFrame, detector: Detector, *keep_cols: str) -> DataFrame:
    """Return one row per flow and `feature` with its `scaled_value` and contribution to each model.

    A flow's `ae_part` values sum to its `ae_mse`, and its `forest_part` values sum to its
    `rf_proba` minus the forest's baseline prediction at the root nodes.
    """
    vectors = detector.scaler.vectorize(flows, *keep_cols)
    output_cols = ["scaled_value", "ae_part", "forest_part"]
    output_ddl = ", ".join(f"{name} array<double>" for name in output_cols)
    explained = apply_model(vectors, detector, _parts, output_ddl)
    return explained.selectExpr(
        "*", f"{strings(detector.scaler.features)} AS feature"
    ).selectExpr(
        *vectors.columns[:-1], f"inline(arrays_zip(feature, {', '.join(output_cols)}))"
    )


def with_precision_level(alerts: DataFrame, calibration: Calibration) -> DataFrame:
    """Add the highest `level_percentile` that the score exceeds and its `expected_precision`."""
    percentile = precision = "double(NULL)"
    for level in sorted(calibration.levels):
        exceeds_threshold = f"ensemble_score > {double(level.threshold)}"
        percentile = (
            f"if({exceeds_threshold}, {double(level.percentile)}, {percentile})"
        )
        precision = f"if({exceeds_threshold}, {double(level.prec)}, {precision})"
    return alerts.selectExpr(
        "*", f"{percentile} AS level_percentile", f"{precision} AS expected_precision"
    )


def _unpack_single_verdict(scored: DataFrame) -> DataFrame:
    verdict_df = scored.selectExpr("*", "verdicts[0] AS verdict")
    return verdict_df.selectExpr(*scored.columns[:-1], "verdict.*")


def _decision_exprs(
    calibration: Calibration, ae_mse: str, rf_proba: str
) -> tuple[str, str]:
    """Build the SQL expressions for the ensemble score and the anomaly flag."""
    profile = calibration.profile
    ae_score = normalized_error(ae_mse, double(profile.min), double(profile.p99))
    score = calibration.strategy.score(ae_score, rf_proba)
    return score, f"{score} > {double(calibration.threshold)}"


def _detect(detector: Detector, rows: np.ndarray) -> list[np.ndarray]:
    return [detector.autoencoder.errors(rows), detector.forest.attack_probability(rows)]


def _parts(detector: Detector, rows: np.ndarray) -> list[np.ndarray]:
    contributions = detector.forest.contributions(rows)
    contributions[np.abs(contributions) < _LEAST_CREDIT] = 0
    return [
        rows,
        detector.autoencoder.squared_errors(rows) / rows.shape[1],
        contributions,
    ]


def _run_bundles(bundles: list[Bundle], rows: np.ndarray) -> list[np.ndarray]:
    """Run all three models of each bundle. Each row concatenates the bundles' feature vectors."""
    outputs = []
    for bundle in bundles:
        features, rows = np.hsplit(rows, [len(bundle.detector.scaler.scales)])
        class_indices, probabilities = bundle.classifier.predict(features)
        outputs += [
            *_detect(bundle.detector, features),
            class_indices,
            probabilities.max(axis=1),
        ]
    return outputs
