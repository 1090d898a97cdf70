"""Job settings and their defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace
from typing import Any

from flowsift.errors import SettingsError

SELECTIONS = ("max", "median")


def validate_selection(selection: str) -> None:
    """Raise `SettingsError` if the strategy selection method is unknown."""
    if selection not in SELECTIONS:
        raise SettingsError(
            f"Unknown strategy selection {selection!r}; use one of {SELECTIONS}."
        )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class CleaningSettings:
    """Fill value for missing and infinite values, and the bounds used for clipping."""

    fill_value: float = 0.0
    clip_min: float = -1e9
    clip_max: float = 1e9

    def __post_init__(self) -> None:
        _require(self.clip_min < self.clip_max, "clip_min must lie below clip_max.")


@dataclass(frozen=True)
class ScalerSettings:
    """Benign quantiles used to clip each feature, and the bounds on its standardised value."""

    lower_quantile: float = 0.005
    upper_quantile: float = 0.995
    cap_min: float = -5.0
    cap_max: float = 5.0

    def __post_init__(self) -> None:
        quantiles_valid = 0 <= self.lower_quantile <= self.upper_quantile <= 1
        _require(quantiles_valid, "The scaler's quantiles must rise, within 0 to 1.")
        _require(self.cap_min < self.cap_max, "cap_min must lie below cap_max.")


@dataclass(frozen=True)
class NetworkSettings:
    """Neural network architecture and training hyperparameters.

    `workers` is the number of model replicas trained in parallel. Its default is derived from the
    row count, never from the cluster size. `sync_steps` is the maximum number of batches between
    weight averaging steps.
    """

    hidden: tuple[int, ...]
    dropout: tuple[float, ...]
    batch_size: int
    max_epochs: int
    plateau_patience: int
    stop_patience: int
    min_gain: float
    learning_rate: float = 0.001
    plateau_factor: float = 0.5
    min_learning_rate: float = 1e-7
    weight_decay: float = 0.0
    max_gradient_norm: float | None = None
    workers: int | None = None
    sync_steps: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            0 < len(self.hidden) == len(self.dropout),
            "Give a dropout rate per hidden layer.",
        )
        _require(
            all(0 <= rate < 1 for rate in self.dropout),
            "Dropout must be 0 or more, below 1.",
        )
        _require(
            self.batch_size >= 2,
            "Batch normalisation needs batches of two rows or more.",
        )
        _require(self.max_epochs >= 1, "A network must train for at least one epoch.")
        _require(
            self.workers is None or self.workers >= 1,
            "Training needs at least one worker.",
        )


@dataclass(frozen=True)
class AutoencoderSettings(NetworkSettings):
    """Autoencoder settings. `hidden` lists the encoder layer sizes, which the decoder mirrors."""

    hidden: tuple[int, ...] = (1024, 512, 256, 128, 64)
    dropout: tuple[float, ...] = (0.3, 0.25, 0.2, 0.15, 0.0)
    batch_size: int = 1024
    max_epochs: int = 350
    plateau_patience: int = 8
    stop_patience: int = 20
    min_gain: float = 1e-6
    weight_decay: float = 1e-4
    max_gradient_norm: float | None = 1.0
    bottleneck: int = 16
    validation_share: float = 0.15


@dataclass(frozen=True)
class ClassifierSettings(NetworkSettings):
    """Settings for the attack family classifier."""

    hidden: tuple[int, ...] = (512, 256, 128, 64)
    dropout: tuple[float, ...] = (0.4, 0.3, 0.2, 0.1)
    batch_size: int = 512
    max_epochs: int = 100
    plateau_patience: int = 7
    stop_patience: int = 15
    min_gain: float = 1e-4


@dataclass(frozen=True)
class ForestSettings:
    """Settings for the binary random forest, trained on up to `sample_rows` flows per class."""

    trees: int = 100
    max_depth: int = 20
    min_leaf_rows: int = 5
    split_candidates: str = "sqrt"
    split_bins: int = 32
    sample_rows: int = 50_000
    seed: int = 42


@dataclass(frozen=True)
class EnsembleSettings:
    """Candidate strategies and thresholds, their acceptance criteria and the selection method.

    A threshold at benign percentile p must have a false positive rate below
    `fpr_allowance` * (100 - p) / 100.
    """

    ae_weights: tuple[float, ...] = (0.4, 0.5, 0.6, 0.7, 0.8)
    percentiles: tuple[float, ...] = (97.0, 98.0, 99.0, 99.5, 99.7, 99.9)
    min_precision: float = 0.6
    min_tpr: float = 0.8
    fpr_allowance: float = 1.5
    selection: str = "max"

    def __post_init__(self) -> None:
        validate_selection(self.selection)
        _require(
            all(0 <= w <= 1 for w in self.ae_weights), "Weights must lie within 0 to 1."
        )
        percentiles_valid = self.percentiles and all(
            0 <= p <= 100 for p in self.percentiles
        )
        _require(
            bool(percentiles_valid), "There must be percentiles, all within 0 to 100."
        )


@dataclass(frozen=True)
class BalanceSettings:
    """Settings for filtering, splitting and oversampling attack families for the classifier."""

    min_family_rows: int = 50
    min_train_rows: int = 100
    test_share: float = 0.2
    target_ratio: float = 0.5
    neighbors: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 < self.test_share < 1, "The test share must lie between 0 and 1.")
        _require(self.neighbors >= 1, "Oversampling needs at least one neighbour.")


@dataclass(frozen=True)
class Settings:
    """Settings for all pipeline stages."""

    cleaning: CleaningSettings = CleaningSettings()
    scaler: ScalerSettings = ScalerSettings()
    autoencoder: AutoencoderSettings = AutoencoderSettings()
    forest: ForestSettings = ForestSettings()
    ensemble: EnsembleSettings = EnsembleSettings()
    balance: BalanceSettings = BalanceSettings()
    classifier: ClassifierSettings = ClassifierSettings()

    def changed(self, **overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides applied, e.g. `Settings().changed(forest={"trees": 20})`."""
        updated_sections = {}
        for name, values in overrides.items():
            _validate_setting_names(self, [name])
            _validate_setting_names(getattr(self, name), values)
            frozen_values = {
                k: tuple(v) if isinstance(v, list) else v for k, v in values.items()
            }
            updated_sections[name] = replace(getattr(self, name), **frozen_values)
        return replace(self, **updated_sections)


def _validate_setting_names(section: Any, names: Iterable[str]) -> None:
    known = [field.name for field in fields(section)]
    unknown = [name for name in names if name not in known]
    if unknown:
        raise SettingsError(f"Unknown settings {unknown}; choose from {known}.")
