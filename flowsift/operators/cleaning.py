"""Feature cleaning, and family and route assignment for labelled flows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowsift.catalog import FEATURES
from flowsift.config import CleaningSettings
from flowsift.functions import labels
from flowsift.functions.literals import array, double, strings
from flowsift.functions.numbers import clean_value, is_finite
from flowsift.runtime.frames import broadcast_if_small


def replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace the given columns with SQL expressions in one projection, preserving column order."""
    return df.selectExpr(
        *(f"{exprs[name]} AS {name}" if name in exprs else name for name in df.columns)
    )


def clean_features(
    flows: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Impute and clip the feature columns. This operation is idempotent."""
    return replace_columns(
        flows, {name: clean_value(name, settings) for name in features}
    )


def with_route(flows: DataFrame) -> DataFrame:
    """Add `route` ('benign', 'attack' or 'invalid') from `label`."""
    return flows.selectExpr("*", f"{labels.route('label')} AS route")


def with_family(flows: DataFrame, families: DataFrame) -> DataFrame:
    """Add `family` from a (label, family) lookup table, falling back to the normalised `label`."""
    lookup = broadcast_if_small(
        families.selectExpr("label AS listed", "family AS listed_family")
    )
    normalized_label = labels.repair_label("label")
    return (
        flows.join(lookup, expr(f"{normalized_label} = listed"), "left")
        .selectExpr("*", f"coalesce(listed_family, {normalized_label}) AS family")
        .drop("listed", "listed_family")
    )


def unpivot_features(
    flows: DataFrame, features: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot to one row per flow and feature, with `keep_cols`, `feature_no` and `value`."""
    return flows.selectExpr(
        *keep_cols, f"posexplode({array(features)}) AS (feature_no, value)"
    )


def with_feature_name(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the `feature_no` index with a `feature` column containing the feature name."""
    named_df = replace_columns(df, {"feature_no": f"{strings(features)}[feature_no]"})
    return named_df.withColumnRenamed("feature_no", "feature")


def cleaning_report(
    flows: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = FEATURES,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Report imputed and clipped value counts and the cleaned range for each group and feature."""
    finite_expr = is_finite("value")
    clean_expr = clean_value("value", settings)
    agg_exprs = [
        "count(*) AS n_flows",
        "count(*) - count(value) AS null_values",
        "count_if(isnan(value)) AS nan_values",
        "count_if(abs(value) = double('inf')) AS infinite_values",
        f"count_if({finite_expr} AND value < {double(settings.clip_min)}) AS clipped_low",
        f"count_if({finite_expr} AND value > {double(settings.clip_max)}) AS clipped_high",
        f"min({clean_expr}) AS min_clean",
        f"max({clean_expr}) AS max_clean",
    ]
    values = unpivot_features(flows, features, *by)
    return with_feature_name(
        values.groupBy(*by, "feature_no").agg(*map(expr, agg_exprs)), features
    )
