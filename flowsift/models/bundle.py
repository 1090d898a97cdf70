"""The model bundle: everything needed to score and classify a raw flow."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from flowsift.errors import InvalidBundleError, NoStrategyError
from flowsift.functions.scores import Strategy
from flowsift.models.forest import Forest
from flowsift.models.network import Autoencoder, Classifier
from flowsift.operators.scaling import Scaler
from flowsift.operators.thresholds import ThresholdSearch


class ErrorProfile(NamedTuple):
    """Reconstruction error statistics of benign traffic; `min` and `p99` normalise later errors."""

    min: float
    max: float
    mean: float
    std: float
    median: float
    p90: float
    p95: float
    p99: float


class PrecisionLevel(NamedTuple):
    """A candidate threshold and the measured precision of alerts above it."""

    percentile: float
    threshold: float
    prec: float


@dataclass(frozen=True)
class Calibration:
    """The strategy and threshold for combining two model scores, with metrics on labelled flows."""

    profile: ErrorProfile
    strategy: Strategy
    threshold: float
    tpr: float
    fpr: float
    prec: float
    f1: float
    levels: tuple[PrecisionLevel, ...]

    @classmethod
    def from_search(cls, search: ThresholdSearch) -> Calibration:
        """Build from a single-run threshold search that was given the full benign error profile."""
        choice = search.choice.first()
        if choice is None:
            settings = search.settings
            raise NoStrategyError(
                f"No strategy reaches a precision above {settings.min_precision} and a detection rate "
                f"above {settings.min_tpr} within its false-alarm allowance."
            )
        profile = search.profile.first()
        levels = search.precision_levels.select(*PrecisionLevel._fields).collect()
        return cls(
            profile=ErrorProfile(
                *(profile[f"mse_{name}"] for name in ErrorProfile._fields)
            ),
            strategy=search.strategies[choice.strategy_no],
            threshold=choice.threshold,
            tpr=choice.tpr,
            fpr=choice.fpr,
            prec=choice.prec,
            f1=choice.f1,
            levels=tuple(sorted(PrecisionLevel(*level) for level in levels)),
        )


@dataclass(frozen=True, eq=False)
class Detector:
    """The scaler, autoencoder and random forest used to compute a flow's anomaly score."""

    scaler: Scaler
    autoencoder: Autoencoder
    forest: Forest

    def __post_init__(self) -> None:
        num_features = len(self.scaler.scales)
        latent_dim = self.autoencoder.encoder.outputs
        self.autoencoder.encoder.check_shape("encoder", num_features, latent_dim)
        self.autoencoder.decoder.check_shape("decoder", latent_dim, num_features)
        self.forest.check_shape(self.scaler.features)


@dataclass(frozen=True, eq=False)
class Bundle:
    """A calibrated detector and a classifier for flagged flows, validated for compatible shapes."""

    model_id: int
    detector: Detector
    calibration: Calibration
    classifier: Classifier

    def __post_init__(self) -> None:
        class_names = self.classifier.class_names
        num_features = len(self.detector.scaler.scales)
        if len(set(class_names)) < len(class_names):
            raise InvalidBundleError(f"The class names {class_names} are not distinct.")
        self.classifier.network.check_shape(
            "classifier", num_features, len(class_names)
        )
