import numpy as np
import pyarrow as pa
import pytest

from flowsift.config import ForestSettings
from flowsift.errors import NotEnoughDataError
from flowsift.operators import quantiles
from flowsift.operators.sampling import (
    stratified_sample,
    flag_stratified_sample,
    undersample,
)
from flowsift.plans import balancing, calibration
from flowsift.plans.balancing_sql import CLASS_BALANCE_PLAN
from flowsift.plans.calibration_sql import ENSEMBLE_SCORES
from flowsift.plans.cleaning_sql import CLEAN_AND_ROUTE_FLOWS
from flowsift.runtime.frames import create_local_dataframe
from tests.support import (
    assert_same_rows,
    copy_tables,
    physical_plan,
    copy_with_shuffled_table,
    run_sql,
    to_pandas,
)


@pytest.fixture(scope="module")
def flows(data_dir):
    return run_sql(data_dir, CLEAN_AND_ROUTE_FLOWS).to_pandas().set_index("flow_id")


def test_flag_stratified_sample_meets_exact_quotas_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "LISTABLE_ROWS", 3)
    df = spark.range(60_000).selectExpr(
        "id", "if(id < 4, 'few', if(id < 9, 'five', 'many')) AS kind"
    )
    flagged_df = flag_stratified_sample(df, "id", ["kind"], "n div 5", "test")
    assert "hashpartitioning" not in physical_plan(flagged_df)
    result = to_pandas(flagged_df)
    assert result.groupby("kind").is_drawn.sum().to_dict() == {
        "few": 0,
        "five": 1,
        "many": 11_998,
    }
    for bucket_ids in (result.id // 6000, result.id % 10):
        np.testing.assert_allclose(
            result.groupby(bucket_ids).is_drawn.mean(), 0.2, atol=0.02
        )


def test_stratified_sample_keeps_all_rows_of_small_strata_and_seeds_are_independent(
    spark,
):
    df = spark.range(10_007).selectExpr("id", "id < 7 AS kind")
    sample_a, sample_b = (
        to_pandas(stratified_sample(df, "id", ["kind"], 1000, seed)) for seed in "ab"
    )
    assert sorted(sample_a.draw_no[sample_a.kind]) == list(range(1, 8))
    assert sorted(sample_a.draw_no[~sample_a.kind]) == list(range(1, 1001))
    assert 70 < len(set(sample_a.id) & set(sample_b.id)) < 145


def test_validation_split_is_exact_and_deterministic(spark, data_dir, flows, tmp_path):
    split = balancing.benign_validation_split(spark, data_dir).toArrow()
    benign_ids = flows.index[flows.route == "benign"]
    assert sorted(split["flow_id"].to_pylist()) == sorted(benign_ids)
    assert split["subset"].to_pylist().count("train") == 85 * len(benign_ids) // 100
    rerun_df = balancing.benign_validation_split(
        spark, copy_with_shuffled_table(data_dir, tmp_path, "flows")
    )
    assert_same_rows(rerun_df, split)


def test_undersample_balances_benign_and_attack_flows(spark, data_dir, flows):
    sample = to_pandas(balancing.balanced_undersample(spark, data_dir))
    assert sample.flow_id.is_unique
    assert list(flows.route[sample.flow_id]) == list(sample.route)
    expected_draw_numbers = list(range(1, (flows.route == "attack").sum() + 1))
    assert sample.groupby("route").draw_no.agg(sorted).to_dict() == {
        "attack": expected_draw_numbers,
        "benign": expected_draw_numbers,
    }


def test_undersample_is_capped_and_reports_class_counts_on_insufficient_data(spark):
    df = spark.range(50).selectExpr(
        "id AS flow_id", "if(id < 20, 'benign', 'attack') AS route"
    )
    assert undersample(df, ForestSettings(sample_rows=20)).count() == 40
    with pytest.raises(NotEnoughDataError, match="20 benign and 30 attack"):
        undersample(df, ForestSettings(sample_rows=21))


def test_stratified_split_matches_class_balance_plan(spark, data_dir, flows, tmp_path):
    expected = run_sql(data_dir, CLASS_BALANCE_PLAN)
    assert set(expected["status"].to_pylist()) == {"rare", "thin", "kept"}
    assert_same_rows(balancing.class_balance_plan(spark, data_dir), expected)

    retained_families = (
        expected.to_pandas().query("status == 'kept'").sort_values("family")
    )
    split = balancing.stratified_split(spark, data_dir).toArrow()
    split_pdf = split.to_pandas()
    assert split_pdf.flow_id.is_unique
    assert list(flows.family[split_pdf.flow_id]) == list(split_pdf.family)
    assert split_pdf.groupby(["class_no", "family", "subset"]).size().to_dict() == {
        (class_no, family_plan.family, subset): row_count
        for class_no, family_plan in enumerate(retained_families.itertuples())
        for subset, row_count in (
            ("train", family_plan.train_rows),
            ("test", family_plan.test_rows),
        )
    }
    assert_same_rows(
        balancing.stratified_split(
            spark, copy_with_shuffled_table(data_dir, tmp_path, "flows")
        ),
        split,
    )


def test_scatter_sample_preserves_source_scores(spark, odd_dir):
    scores = run_sql(odd_dir, ENSEMBLE_SCORES).to_pandas().query("strategy == 'Max'")
    sample = to_pandas(calibration.score_scatter_sample(spark, odd_dir))
    joined_pdf = sample.merge(
        scores, on=["score_id", "run_id", "is_attack"], validate="1:1"
    )
    assert len(joined_pdf) == len(sample) == len(scores)
    np.testing.assert_allclose(joined_pdf.ae_score_x, joined_pdf.ae_score_y)
    for _, draw_numbers in sample.groupby("run_id").draw_no:
        assert sorted(draw_numbers) == list(range(1, len(draw_numbers) + 1))


def test_scatter_sample_uniformly_downsamples_large_run_to_10k_rows(
    spark, tiny_dir, tmp_path
):
    ids = np.arange(30_500)
    scores = {
        "score_id": ids,
        "run_id": ids // 30_000,
        "ae_mse": ids / 7,
        "rf_proba": ids / 1e5,
    }
    scores_table = pa.table(scores | {"label": ["Benign"] * len(ids)})
    input_dir = copy_tables(tiny_dir, tmp_path, detector_scores=scores_table)
    sample = to_pandas(calibration.score_scatter_sample(spark, input_dir))
    assert (
        sample.score_id.is_unique and (sample.rf_proba == sample.score_id / 1e5).all()
    )
    draw_numbers_by_run = sample.groupby("run_id").draw_no.agg(sorted).to_dict()
    assert draw_numbers_by_run == {0: list(range(1, 10_001)), 1: list(range(1, 501))}
    decile_counts = np.bincount(sample.score_id[sample.run_id == 0] // 3000)
    np.testing.assert_allclose(decile_counts, 1000, rtol=0.1)
