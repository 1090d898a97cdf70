"""Exact quantiles and order statistics for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module instead builds
a coarse histogram to find the value range containing each target position. Later passes subdivide
only those ranges until they are small enough to enumerate. Every pass aggregates before it
shuffles, and equal values reduce to a single count, so neither a very large group nor a heavily
repeated value causes task skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowsift.functions.literals import decimal, doubles
from flowsift.runtime.frames import broadcast_if_small, materialize_summary

Levels = Mapping[str, float | Decimal]

# Ranges with up to this many rows are split by distinct value; larger ones into equal-width bins.
LISTABLE_ROWS = 250_000
_PARTS_PER_RANGE = 4096

# The eighth root distributes both scores below 1 and byte counts near 1e9 over at most 16,385
# buckets. Unlike a logarithm it is cheap and exactly monotonic in floating point.
_ROOT_BUCKET = "int(signum(value) * least(sqrt(sqrt(sqrt(abs(value)))), 16D) * 512)"

# Merged sketches can exceed their nominal error, so the requested accuracy is scaled by this factor.
_SKETCH_MARGIN = 4


def percentile_levels(percentiles: Sequence[float]) -> Levels:
    """Convert percentiles to quantile levels named `cut_0`, `cut_1`, etc., without rounding."""
    return {
        f"cut_{i}": Decimal(str(value)) / 100 for i, value in enumerate(percentiles)
    }


def exact_quantiles(
    df: DataFrame, value_expr: str, by: Sequence[str], levels: Levels
) -> DataFrame:
    """Compute quantiles per group, interpolating linearly at sorted position (n - 1) * p.

    Returns the `by` columns, the group size `n` and one column per entry of `levels`. Values must
    be finite and keys non-null. Positions use decimal arithmetic, so an integer position returns
    the exact value and strict comparisons with the quantile handle ties correctly.
    """
    positions, quantile_exprs = {}, []
    for i, (name, level) in enumerate(levels.items()):
        position = f"(n - 1) * {decimal(level)}"
        lower, upper = f"below_{i}", f"above_{i}"
        positions[lower] = f"bigint(floor({position}))"
        positions[upper] = f"bigint(ceil({position}))"
        interpolated = f"{lower} + double({position} % 1) * ({upper} - {lower})"
        quantile_exprs.append(f"least({interpolated}, {upper}) AS {name}")
    return exact_order_statistics(df, value_expr, by, positions).selectExpr(
        *by, "n", *quantile_exprs
    )


def approximate_quantiles(
    df: DataFrame,
    value_expr: str,
    by: Sequence[str],
    levels: Levels,
    rank_error: float,
    also: Sequence[str] = (),
) -> DataFrame:
    """Approximate `exact_quantiles` in one pass, to within n * `rank_error` positions.

    `also` lists additional aggregate expressions to compute in the same pass.
    """
    accuracy = int(_SKETCH_MARGIN / rank_error)
    sketch = f"percentile_approx({value_expr}, {doubles(levels.values())}, {accuracy}) AS sketched"
    grouped = df.groupBy(*by).agg(*map(expr, ["count(*) AS n", *also, sketch]))
    quantile_exprs = [f"sketched[{i}] AS {name}" for i, name in enumerate(levels)]
    return grouped.selectExpr("*", *quantile_exprs).drop("sketched")


def exact_order_statistics(
    df: DataFrame,
    value_expr: str,
    by: Sequence[str],
    positions: Mapping[str, str],
    bucket_expr: str = _ROOT_BUCKET,
) -> DataFrame:
    """Return the values at the given zero-based positions in each group's sort order.

    `positions` maps output names to SQL expressions over the group size `n` and the `by` columns.
    Out-of-range positions return null, and groups with no position in range are omitted.
    `bucket_expr` must be a non-decreasing SQL expression over `value` with bounded cardinality.
    """
    bucketed = df.selectExpr(*by, f"{value_expr} AS value").selectExpr(
        "*", f"{bucket_expr} AS bucket"
    )
    in_range = {
        name: f"({pos} >= start AND {pos} < start + size)"
        for name, pos in positions.items()
    }
    contains_target = " OR ".join(in_range.values())

    ranges = _compute_bucket_ranges(bucketed, by).filter(contains_target)
    is_last_pass = False
    while not is_last_pass:
        ranges = materialize_summary(ranges)
        is_last_pass = ranges.filter(f"NOT {_can_collect_range_expr()}").isEmpty()
        ranges = _split_ranges(bucketed, ranges, by).filter(contains_target)

    agg_exprs = [
        expr(f"max(if({cond}, low, NULL)) AS {name}") for name, cond in in_range.items()
    ]
    return ranges.groupBy(*by, "n").agg(*agg_exprs)


def _compute_bucket_ranges(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one range per group and bucket: bounds `low` and `high`, `size` and `start` offset."""
    window_prefix = (
        f"PARTITION BY {', '.join(by)} ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    return _aggregate_ranges(df, [*by, "bucket"]).selectExpr(
        "*",
        f"sum(size) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS n",
        f"sum(size) OVER ({window_prefix} AND CURRENT ROW) - size AS start",
    )


def _split_ranges(df: DataFrame, ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split small or single-valued ranges by distinct value and the rest into equal-width bins."""
    bin_expr = f"floor((value - low) / (high - low) * {_PARTS_PER_RANGE})"
    binned = (
        df.join(broadcast_if_small(ranges), [*by, "bucket"])
        .filter("value >= low AND value <= high")
        .selectExpr(
            "*",
            f"if({_can_collect_range_expr()}, value, {bin_expr}) AS part",
            "start AS parent",
        )
    )
    # Adding `bucket` to the grouping keys would reuse the join's partitioning and inherit its skew.
    subranges = _aggregate_ranges(
        binned, [*by, "n", "parent", "part"], "min(bucket) AS bucket"
    )
    window = f"PARTITION BY {', '.join(by)}, parent ORDER BY low"
    start = f"parent + sum(size) OVER ({window}) - size AS start"
    return subranges.repartition(*by).selectExpr(
        *by, "bucket", "low", "high", "size", "n", start
    )


def _aggregate_ranges(df: DataFrame, keys: Sequence[str], *also: str) -> DataFrame:
    agg_exprs = ["min(value) AS low", "max(value) AS high", "count(*) AS size", *also]
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def _can_collect_range_expr() -> str:
    return f"(size <= {LISTABLE_ROWS} OR low = high)"
