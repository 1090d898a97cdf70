"""Tests for loading, exporting and applying model bundles, and for persisted scoring outputs."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from flowsift.errors import InvalidBundleError, MissingInputError
from flowsift.models.scoring import score_flows
from flowsift.plans import bundles, calibration, classification, evaluation, inputs
from flowsift.plans.bundles_sql import EXPORT_BUNDLES, VERIFY_EXPORTED_BUNDLES
from flowsift.plans.evaluation_sql import COMPARE_BUNDLES
from flowsift.runtime import files
from flowsift.sources import tables
from flowsift.sources.model_folder import ModelFolder
from flowsift.sources.registry import get_latest_bundle
from tests.support import (
    assert_same_rows,
    copy_tables,
    physical_plan,
    read_json,
    read_table,
    run_sql,
)


def test_scoring_is_single_pass_and_prunes_columns(spark, tiny_dir, bundle):
    plan = physical_plan(
        score_flows(tables.read_table(spark, tiny_dir, "live_flows"), bundle, "flow_id")
    )
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan and "src_ip" not in plan


@pytest.mark.parametrize(
    ("name", "damage", "error"),
    [
        ("forest_nodes", lambda table: table.slice(0, 0), MissingInputError),
        ("model_bundles", lambda table: table.slice(0, 0), MissingInputError),
        (
            "model_bundles",
            lambda table: table.drop_columns("mse_p99"),
            MissingInputError,
        ),
        (
            "model_layers",
            lambda table: table.filter(pc.field("network") != "decoder"),
            MissingInputError,
        ),
        (
            "model_layers",
            lambda table: table.filter(pc.field("layer_no") != 1),
            InvalidBundleError,
        ),
        (
            "forest_nodes",
            lambda table: table.filter(pc.field("node_no") != 0),
            InvalidBundleError,
        ),
    ],
)
def test_rejects_incomplete_bundle(spark, tiny_dir, tmp_path, name, damage, error):
    input_dir = copy_tables(
        tiny_dir, tmp_path, **{name: damage(read_table(tiny_dir, name))}
    )
    with pytest.raises(error):
        get_latest_bundle(spark, input_dir).load()


def test_model_shapes_must_match_class_and_feature_counts(bundle):
    with pytest.raises(InvalidBundleError, match="classifier has 6 outputs"):
        replace(
            bundle, classifier=replace(bundle.classifier, class_names=("Bot", "DoS"))
        )
    scaler = bundle.detector.scaler
    with pytest.raises(InvalidBundleError, match="encoder"):
        replace(bundle.detector, scaler=replace(scaler, scales=scaler.scales[1:]))


def test_bundles_exceeding_size_limit_are_scored_in_groups(
    spark, tiny_dir, monkeypatch
):
    assert list(map(len, inputs.iter_bundle_groups(spark, tiny_dir))) == [3]
    monkeypatch.setattr(inputs, "GROUP_BYTES", 1)
    assert list(map(len, inputs.iter_bundle_groups(spark, tiny_dir))) == [1, 1, 1]
    comparison_df = evaluation.compare_bundles(spark, tiny_dir)
    assert_same_rows(comparison_df, run_sql(tiny_dir, COMPARE_BUNDLES))
    verification_df = bundles.verify_exported_bundles(spark, tiny_dir)
    assert_same_rows(verification_df, run_sql(tiny_dir, VERIFY_EXPORTED_BUNDLES))


def test_recalibration_is_saved_without_overwriting_original(
    spark, tiny_dir, bundle, workspace
):
    (row,) = evaluation.recalibrate_bundle(spark, tiny_dir, workspace.root).collect()
    folder = ModelFolder(spark, workspace.models.path(f"bundle-{bundle.model_id}"))
    assert folder.load_calibration() == bundle.calibration
    recalibration = folder.load_calibration(evaluation.RECALIBRATION_FILE)
    assert (
        recalibration.strategy.name,
        recalibration.threshold,
        recalibration.profile.p99,
    ) == (
        row.strategy,
        row.threshold,
        row.mse_p99,
    )
    assert len(recalibration.levels) == 6


def test_calibration_saves_results_and_logs_failed_runs(
    spark, odd_dir, workspace, caplog
):
    decisions_df = calibration.calibrate_and_decide(spark, odd_dir, workspace.root)
    assert_same_rows(
        spark.read.parquet(workspace.output("anomalous_attacks")),
        decisions_df.filter("outcome = 'tp'"),
    )
    strategies_df = spark.read.json(workspace.statistics("chosen_strategy"))
    assert (
        spark.read.json(workspace.statistics("precision_levels")).count()
        == 6 * strategies_df.count()
    )
    assert "run_id=3\n" in caplog.text and "run_id=4\n" in caplog.text
    with pytest.raises(ValueError, match="Unknown strategy selection"):
        calibration.best_strategy(spark, odd_dir, ("mean",))


def test_each_run_gets_one_probability_column_per_class(spark, odd_dir, workspace):
    classification.class_predictions(spark, odd_dir, workspace.root)
    assert len(list(Path(workspace.output("predictions")).iterdir())) == 9
    predictions_df = spark.read.parquet(workspace.output("predictions", "run--1"))
    assert predictions_df.columns[-4:] == [
        "prob_A.b `c`",
        "prob_Bot",
        "prob_bot_2",
        "prob_é, {x}=;",
    ]
    assert predictions_df.filter("sample_id = 0").first()[-4:] == (0.5, 0, 0.5, 0)
