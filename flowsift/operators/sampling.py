"""Deterministic random splits and samples of an exact size.

Each row gets a pseudo-random key derived from its id, and the rows with the lowest keys in each
stratum form the sample. The cutoff key is computed as an order statistic, so the rows themselves
are neither sorted nor shuffled, regardless of stratum size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowsift.config import AutoencoderSettings, ForestSettings
from flowsift.errors import NotEnoughDataError
from flowsift.functions.draws import random_long
from flowsift.functions.literals import decimal
from flowsift.operators.quantiles import exact_order_statistics
from flowsift.runtime.frames import broadcast_if_small, materialize_summary

_DEFAULT_BUCKET_EXPR = "int(shiftright(value, 52))"


def flag_stratified_sample(
    df: DataFrame, id_column: str, by: Sequence[str], size_expr: str, seed: str
) -> DataFrame:
    """Add `is_drawn`, true for exactly `size_expr` rows per stratum, sampled without replacement.

    `size_expr` is a SQL expression over the stratum size `n` and the `by` columns. Strata smaller
    than that are selected in full. `id_column` must be a unique bigint and the `by` columns must
    not be null.
    """
    key = random_long(seed, id_column)
    positions = {"last_key": f"(least(bigint({size_expr}), n) - 1)"}
    cutoffs = materialize_summary(
        exact_order_statistics(df, key, by, positions, _DEFAULT_BUCKET_EXPR).drop("n")
    )
    return (
        df.join(broadcast_if_small(cutoffs), list(by), "left")
        .selectExpr("*", f"coalesce({key} <= last_key, false) AS is_drawn")
        .drop("last_key")
    )


def stratified_sample(
    df: DataFrame, id_column: str, by: Sequence[str], size: int, seed: str
) -> DataFrame:
    """Sample up to `size` rows per stratum, adding the one-based sampling order as `draw_no`."""
    window = f"PARTITION BY {', '.join(by)} ORDER BY {random_long(seed, id_column)}"
    return (
        flag_stratified_sample(df, id_column, by, str(size), seed)
        .filter("is_drawn")
        .drop("is_drawn")
        .selectExpr("*", f"row_number() OVER ({window}) AS draw_no")
    )


def train_validation_split(
    benign: DataFrame, settings: AutoencoderSettings
) -> DataFrame:
    """Add `subset` ('train' or 'validation') per `route`, rounding the validation size up."""
    train_size = f"floor(n * (1 - {decimal(settings.validation_share)}))"
    return (
        flag_stratified_sample(
            benign, "flow_id", ["route"], train_size, f"validation {settings.seed}"
        )
        .selectExpr("*", "if(is_drawn, 'train', 'validation') AS subset")
        .drop("is_drawn")
    )


def undersample(flows: DataFrame, settings: ForestSettings) -> DataFrame:
    """Undersample benign and attack flows to the attack count, capped at `sample_rows` each."""
    n_benign, n_attacks = flows.selectExpr(
        "count_if(route = 'benign')", "count_if(route = 'attack')"
    ).first()
    size = min(settings.sample_rows, n_attacks)
    if size == 0 or n_benign < size:
        raise NotEnoughDataError(
            f"No balanced sample can be drawn from {n_benign:,} benign and {n_attacks:,} attack flows."
        )
    return stratified_sample(
        flows, "flow_id", ["route"], size, f"undersample {settings.seed}"
    )
