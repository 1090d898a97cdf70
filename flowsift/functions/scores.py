"""SQL expressions for ensemble scores and evaluation metrics."""

from __future__ import annotations

from dataclasses import dataclass

from flowsift.config import EnsembleSettings
from flowsift.errors import InvalidBundleError
from flowsift.functions.literals import double
from flowsift.functions.numbers import clip_value, safe_divide

_WEIGHTED_PREFIX = "W_"
_UNWEIGHTED_STRATEGIES = {
    "Max": "greatest({ae}, {rf})",
    "Min": "least({ae}, {rf})",
    "Product": "({ae} * {rf})",
    "Average": "(({ae} + {rf}) / 2D)",
}

# Metrics derived from the confusion matrix counts tp, fp, fn and tn.
RATES = (
    f"{safe_divide('tp', 'tp + fn')} AS tpr",
    f"{safe_divide('fp', 'fp + tn')} AS fpr",
    f"{safe_divide('tp', 'tp + fp')} AS prec",
    f"{safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1",
)


@dataclass(frozen=True)
class Strategy:
    """A rule for combining the normalised autoencoder error with the random forest probability."""

    name: str
    ae_weight: float | None = None

    def __post_init__(self) -> None:
        is_weighted = (
            self.name.startswith(_WEIGHTED_PREFIX) and self.ae_weight is not None
        )
        if not is_weighted and self.name not in _UNWEIGHTED_STRATEGIES:
            raise InvalidBundleError(
                f"Strategy {self.name!r} is unknown or lacks its weight."
            )

    def score(self, ae: str = "ae_score", rf: str = "rf_proba") -> str:
        """Return the ensemble score expression for the two model outputs."""
        if self.name in _UNWEIGHTED_STRATEGIES:
            return _UNWEIGHTED_STRATEGIES[self.name].format(ae=ae, rf=rf)
        return (
            f"({double(self.ae_weight)} * {ae} + {double(1 - self.ae_weight)} * {rf})"
        )


def strategies(settings: EnsembleSettings) -> list[Strategy]:
    """Return all candidate strategies in tie-breaking order."""
    weighted = [
        Strategy(f"{_WEIGHTED_PREFIX}{10 * weight:g}:{10 - 10 * weight:g}", weight)
        for weight in settings.ae_weights
    ]
    return weighted + [Strategy(name) for name in _UNWEIGHTED_STRATEGIES]


def normalized_error(error: str, benign_min: str, benign_p99: str) -> str:
    """Scale and clip an error to [0, 1] using the benign minimum and 99th percentile."""
    return clip_value(
        f"({error} - {benign_min}) / ({benign_p99} - {benign_min} + 1e-10D)", "0D", "1D"
    )


def detection_status(rate: str) -> str:
    """Bucket an attack family's detection rate as 'GOOD', 'WARN' or 'POOR'."""
    return f"CASE WHEN {rate} > 0.5D THEN 'GOOD' WHEN {rate} > 0.2D THEN 'WARN' ELSE 'POOR' END"


def accuracy_band(accuracy: str) -> str:
    """Bucket an attack class's accuracy as 'red', 'orange' or 'green'."""
    return (
        f"CASE WHEN {accuracy} < 0.5D THEN 'red' "
        f"WHEN {accuracy} < 0.8D THEN 'orange' ELSE 'green' END"
    )
