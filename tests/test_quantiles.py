import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from flowsift.operators import quantiles
from flowsift.operators.quantiles import exact_quantiles, exact_order_statistics
from flowsift.plans import calibration, scaling
from flowsift.plans.calibration_sql import ENSEMBLE_SCORES
from flowsift.plans.cleaning_sql import CLEAN_AND_ROUTE_FLOWS
from flowsift.runtime import frames
from tests.support import physical_plan, read_table, run_sql, to_pandas

QUANTILE_LEVELS = {
    "lowest": 0,
    "tail": 0.005,
    "middle": 0.5,
    "rare": 0.997,
    "highest": 1,
}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(1)
    return {
        "single": np.array([-2.5]),
        "pair": np.array([1.0, 2.0]),
        "constant": np.full(700, 3.0),
        "mostly zero": np.concatenate(
            [np.zeros(600), -np.zeros(396), [1e-300, 1, 2, 3]]
        ),
        "long tails": rng.standard_cauchy(3000) ** 5,
        "narrow": 1e9 + rng.random(3000) * 1e-3,
        "neighbouring doubles": 1 + rng.integers(0, 40, 2000) * 2.0**-52,
        "beyond the buckets": 10.0 ** rng.uniform(10, 30, 500),
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    names = [name for name, samples in groups.items() for _ in samples]
    table = pa.table({"name": names, "x": np.concatenate(list(groups.values()))})
    return frames.stash(spark.createDataFrame(table).repartition(5))


def _rational_quantile(samples, level):
    position = (len(samples) - 1) * Fraction(str(level))
    sorted_samples = sorted(samples)
    lower, upper = (
        Fraction(sorted_samples[round_fn(position)])
        for round_fn in (math.floor, math.ceil)
    )
    return float(lower + position % 1 * (upper - lower))


def _assert_exact_quantiles(result_df, groups):
    rows = {row.name: row for row in result_df.collect()}
    assert rows.keys() == groups.keys()
    for name, samples in groups.items():
        assert rows[name].n == len(samples)
        expected = [
            _rational_quantile(samples, level) for level in QUANTILE_LEVELS.values()
        ]
        np.testing.assert_allclose(
            [rows[name][level] for level in QUANTILE_LEVELS], expected, rtol=1e-14
        )


def test_quantiles_are_exact_without_single_partition_shuffle(values, groups):
    result_df = exact_quantiles(values, "x", ["name"], QUANTILE_LEVELS)
    assert "SinglePartition" not in physical_plan(result_df)
    _assert_exact_quantiles(result_df, groups)


def test_order_statistics_are_exact_when_ranges_exceed_row_limit(
    values, groups, monkeypatch
):
    monkeypatch.setattr(quantiles, "LISTABLE_ROWS", 20)
    rows = exact_order_statistics(
        values, "x", ["name"], {"third": "n div 3", "outside": "n"}
    ).collect()
    expected = {
        name: np.sort(samples)[len(samples) // 3] for name, samples in groups.items()
    }
    assert {row.name: row.third for row in rows} == expected
    assert {row.outside for row in rows} == {None}


def test_quantiles_are_exact_without_broadcast_join(values, groups, nothing_is_small):
    result_df = exact_quantiles(values, "x", ["name"], QUANTILE_LEVELS)
    assert "BroadcastHashJoin" not in physical_plan(result_df)
    _assert_exact_quantiles(result_df, groups)


def test_integer_rank_returns_exact_value(spark):
    # In floating point 100 * 0.29 falls just short of 29.
    df = spark.range(101).selectExpr("id div 1000 AS name", "id * 1e6D AS x")
    assert exact_quantiles(df, "x", ["name"], {"q": 0.29}).first().q == 29e6


def _assert_within_rank_error(estimate, samples, level, rank_error):
    sorted_samples = np.sort(samples)
    last_index = len(samples) - 1
    low = min(max(math.floor(len(samples) * (level - rank_error)) - 1, 0), last_index)
    high = min(math.ceil(len(samples) * (level + rank_error)), last_index)
    assert sorted_samples[low] <= estimate <= sorted_samples[high]


def test_approximate_bounds_are_within_rank_error(spark, data_dir):
    benign = (
        run_sql(data_dir, CLEAN_AND_ROUTE_FLOWS).to_pandas().query("route == 'benign'")
    )
    rows = scaling.approx_winsor_bounds(spark, data_dir).collect()
    assert len(rows) == 27
    for row in rows:
        assert row.benign_flows == len(benign)
        _assert_within_rank_error(row.lower_bound, benign[row.feature], 0.005, 0.0005)
        _assert_within_rank_error(row.upper_bound, benign[row.feature], 0.995, 0.0005)


def test_approximate_profiles_are_within_rank_error(spark, odd_dir):
    scores = read_table(odd_dir, "detector_scores").to_pylist()
    mse_by_group = {}
    for score in scores:
        if None not in score.values() and math.isfinite(
            score["ae_mse"] + score["rf_proba"]
        ):
            mse_by_group.setdefault((score["run_id"], score["label"]), []).append(
                score["ae_mse"]
            )
    rows = calibration.approx_error_profile(spark, odd_dir).collect()
    assert sorted((row.run_id, row.label) for row in rows) == sorted(mse_by_group)
    for row in rows:
        group_mse = mse_by_group[row.run_id, row.label]
        assert (row.n_flows, row.mse_min, row.mse_max) == (
            len(group_mse),
            min(group_mse),
            max(group_mse),
        )
        assert row.mse_mean == pytest.approx(np.mean(group_mse))
        for name, level in {
            "median": 0.5,
            "p90": 0.9,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            _assert_within_rank_error(row[f"mse_{name}"], group_mse, level, 0.001)


def test_approximate_sweep_has_exact_confusion_counts(spark, odd_dir):
    scores = (
        run_sql(odd_dir, ENSEMBLE_SCORES).to_pandas().groupby(["run_id", "strategy"])
    )
    sweep = to_pandas(calibration.approx_threshold_sweep(spark, odd_dir))
    assert len(sweep) == 6 * scores.ngroups
    for row in sweep.itertuples():
        group = scores.get_group((row.run_id, row.strategy))
        benign = group.score[~group.is_attack]
        attacks = group.score[group.is_attack]
        _assert_within_rank_error(row.threshold, benign, row.percentile / 100, 0.0001)
        assert (row.tp, row.fp) == (
            (attacks > row.threshold).sum(),
            (benign > row.threshold).sum(),
        )
        assert (row.tp + row.fn, row.fp + row.tn) == (len(attacks), len(benign))


def test_hot_group_uses_skew_join_when_broadcast_is_unavailable(
    spark, nothing_is_small, small_partitions
):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS host",
        "if(id % 3 = 0, 1 + id * 1e-9D, sin(id)) AS x",
    )
    result_df = exact_quantiles(df, "x", ["host"], {"middle": 0.5})
    medians = {row.host: row.middle for row in result_df.collect()}
    assert (len(medians), medians[-1]) == (
        5001,
        pytest.approx(1 + 44_998.5e-9, abs=1e-14),
    )
    assert "skew=true" in physical_plan(result_df)
