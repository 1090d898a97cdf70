"""Helpers for skewed data, where a single group may contain a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lit, log2, pmod, xxhash64

# Number of join keys that a salted group is distributed across.
NUM_SALTS = 256
_BANDS_PER_DOUBLING = 16


def salt(*columns: str) -> Column:
    """Hash the columns to a salt in [0, `NUM_SALTS`) that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int")


def with_group_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `first_id`, the smallest `doc_id` of each row's group, and `group_size`.

    Aggregates by group keys and salt, then joins back on both. `df` is read twice, so it should be
    materialized.
    """
    salted = df.withColumn("salt", salt("doc_id"))
    partials = salted.groupBy(*keys, "salt").agg(
        F.min("doc_id").alias("id"), count("*").alias("n")
    )
    group_window = Window.partitionBy(*keys)
    totals = partials.select(
        *keys,
        "salt",
        F.min("id").over(group_window).alias("first_id"),
        F.sum("n").over(group_window).alias("group_size"),
    )
    return salted.join(totals, [*keys, "salt"]).drop("salt")


def select_top_within_budget(
    df: DataFrame, weight: Column, cost: Column, budget: int
) -> DataFrame:
    """Return the rows above the lowest `weight` threshold that keeps total `cost` within `budget`.

    Weights must be positive. The threshold comes from a log-scale histogram to avoid sorting the
    rows. Rows of equal weight are kept or dropped together.
    """
    weight_bin = floor(log2(weight) * _BANDS_PER_DOUBLING)
    histogram = df.groupBy(weight_bin.alias("band")).agg(F.sum(cost)).collect()
    for bin_index, bin_cost in sorted(histogram, reverse=True):
        budget -= bin_cost
        if budget < 0:
            return df.filter(weight_bin > bin_index)
    return df
