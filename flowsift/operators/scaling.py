"""Robust feature scaling, fitted on benign traffic so that attacks cannot affect the parameters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowsift.catalog import FEATURES
from flowsift.config import CleaningSettings, ScalerSettings, Settings
from flowsift.errors import MissingInputError, NotEnoughDataError
from flowsift.functions.literals import array, double, doubles
from flowsift.functions.numbers import (
    clean_value,
    clip_value,
    safe_divide,
    deterministic_mean,
)
from flowsift.operators.cleaning import (
    unpivot_features,
    replace_columns,
    with_feature_name,
)
from flowsift.operators.quantiles import approximate_quantiles, exact_quantiles


@dataclass(frozen=True)
class FeatureScale:
    """A feature's outlier bounds, and the mean and standard deviation of its clipped values."""

    feature: str
    lower: float
    upper: float
    mean: float
    std: float


@dataclass(frozen=True)
class Scaler:
    """Transforms raw features into model inputs: clean, clip to the bounds, standardise and cap.

    Scaling is a projection with the parameters inlined as literals, so it works on both batch and
    streaming DataFrames.
    """

    scales: tuple[FeatureScale, ...]
    cap_min: float = ScalerSettings.cap_min
    cap_max: float = ScalerSettings.cap_max
    cleaning: CleaningSettings = CleaningSettings()

    @property
    def features(self) -> list[str]:
        """The feature column names in model input order."""
        return [scale.feature for scale in self.scales]

    def check_input(self, flows: DataFrame) -> None:
        """Raise `MissingInputError` if any feature column is missing."""
        columns = set(flows.columns)
        missing = [feature for feature in self.features if feature not in columns]
        if missing:
            raise MissingInputError(f"The flows lack the features {missing}.")

    def transform(self, flows: DataFrame) -> DataFrame:
        """Replace each feature column with its scaled value."""
        self.check_input(flows)
        return replace_columns(flows, self.formulas())

    def vectorize(self, flows: DataFrame, *keep_cols: str) -> DataFrame:
        """Select `keep_cols` and assemble the scaled features into a `vector` array column."""
        self.check_input(flows)
        return flows.selectExpr(
            *keep_cols, f"{array(self.formulas().values())} AS vector"
        )

    def trace(self, flows: DataFrame, *keep_cols: str) -> DataFrame:
        """Return scaling diagnostics with one row per flow and `feature_no`.

        `is_below` and `is_above` flag values outside the outlier bounds, `is_capped` flags values
        capped after standardisation, and `scaled` is the final value.
        """
        self.check_input(flows)
        lower, upper, mean, std = (
            _feature_lookup_expr([getattr(scale, name) for scale in self.scales])
            for name in ("lower", "upper", "mean", "std")
        )
        z_score = _standardize_expr("value", lower, upper, mean, std)
        return _unpivot_and_clean(
            flows, self.features, self.cleaning, *keep_cols
        ).selectExpr(
            *keep_cols,
            "feature_no",
            f"value < {lower} AS is_below",
            f"value > {upper} AS is_above",
            f"{z_score} != {self._capped(z_score)} AS is_capped",
            f"{self._capped(z_score)} AS scaled",
        )

    def formulas(self) -> dict[str, str]:
        """Return the SQL scaling expression for each feature."""
        exprs = {}
        for scale in self.scales:
            parameters = map(double, (scale.lower, scale.upper, scale.mean, scale.std))
            value = clean_value(scale.feature, self.cleaning)
            exprs[scale.feature] = self._capped(_standardize_expr(value, *parameters))
        return exprs

    def _capped(self, value: str) -> str:
        return clip_value(value, double(self.cap_min), double(self.cap_max))


def compute_outlier_bounds(
    benign: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    settings: Settings = Settings(),
    rank_error: float | None = None,
) -> DataFrame:
    """Compute `n`, `lower_bound` and `upper_bound`, grouped by the `by` columns and `feature_no`.

    The bounds are exact by default. Set `rank_error` to approximate them in a single pass.
    """
    values = _unpivot_and_clean(benign, features, settings.cleaning, *by)
    keys = [*by, "feature_no"]
    levels = {
        "lower_bound": settings.scaler.lower_quantile,
        "upper_bound": settings.scaler.upper_quantile,
    }
    if rank_error is None:
        return exact_quantiles(values, "value", keys, levels)
    return approximate_quantiles(values, "value", keys, levels, rank_error)


def fit_scaler(
    benign: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: Settings = Settings(),
) -> Scaler:
    """Fit the outlier bounds, then the mean and population stddev of the clipped values.

    The parameters are bitwise identical under any partitioning, so downstream ties in distance or
    score are broken deterministically.
    """
    bounds = sorted(
        compute_outlier_bounds(benign, features, settings=settings).collect()
    )
    if not bounds:
        raise NotEnoughDataError("There are no benign flows to fit the scaler on.")

    lower = _feature_lookup_expr([row.lower_bound for row in bounds])
    upper = _feature_lookup_expr([row.upper_bound for row in bounds])
    normalized = safe_divide(
        f"{clip_value('value', lower, upper)} - {lower}", f"{upper} - {lower}"
    )
    moments = sorted(
        _unpivot_and_clean(benign, features, settings.cleaning)
        .selectExpr("feature_no", f"{normalized} AS share")
        .groupBy("feature_no")
        .agg(
            expr(deterministic_mean("share")), expr(deterministic_mean("share * share"))
        )
        .collect()
    )

    scales = []
    for feature, (_, _, low, high), (_, mean, mean_square) in zip(
        features, bounds, moments
    ):
        std = (high - low) * math.sqrt(max(mean_square - mean * mean, 0.0))
        scales.append(
            FeatureScale(feature, low, high, low + (high - low) * mean, std or 1.0)
        )
    return Scaler(
        tuple(scales),
        settings.scaler.cap_min,
        settings.scaler.cap_max,
        settings.cleaning,
    )


def compute_scaling_stats(
    flows: DataFrame, scaler: Scaler, by: Sequence[str]
) -> DataFrame:
    """Compute clipped and capped value counts and the scaled mean for each group and feature."""
    agg_exprs = [
        "count(*) AS n_flows",
        "count_if(is_below) AS below_bound",
        "count_if(is_above) AS above_bound",
        "count_if(is_capped) AS capped",
        "avg(scaled) AS mean_scaled",
    ]
    stats = (
        scaler.trace(flows, *by).groupBy(*by, "feature_no").agg(*map(expr, agg_exprs))
    )
    return with_feature_name(stats, scaler.features)


def _unpivot_and_clean(
    flows: DataFrame,
    features: Sequence[str],
    cleaning: CleaningSettings,
    *keep_cols: str,
) -> DataFrame:
    values = unpivot_features(flows, features, *keep_cols)
    return values.selectExpr(
        *keep_cols, "feature_no", f"{clean_value('value', cleaning)} AS value"
    )


def _standardize_expr(value: str, lower: str, upper: str, mean: str, std: str) -> str:
    return f"(({clip_value(value, lower, upper)} - {mean}) / {std})"


def _feature_lookup_expr(values: Sequence[float]) -> str:
    return f"{doubles(values)}[feature_no]"
