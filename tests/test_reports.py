"""Tests that job reports list every excluded item without truncation."""

import pyarrow as pa

from flowsift.plans import balancing, calibration, captures
from tests.support import copy_tables, read_table

EXTRA_ROW_IDS = range(1000, 1200)


def _copy_with_extra_rows(data_dir, target_dir, name, make_overrides):
    """Copy the tables, appending to `name` a variant of its first row per id in `EXTRA_ROW_IDS`."""
    table = read_table(data_dir, name)
    first_row = table.slice(0, 1).to_pylist()[0]
    extra_rows = pa.Table.from_pylist(
        [first_row | make_overrides(i) for i in EXTRA_ROW_IDS], table.schema
    )
    return copy_tables(
        data_dir, target_dir, **{name: pa.concat_tables([table, extra_rows])}
    )


def _read_report(workspace, report_name, *columns):
    return set(
        workspace.spark.read.json(workspace.statistics(report_name))
        .select(*columns)
        .collect()
    )


def test_every_rare_family_is_reported(spark, tiny_dir, tmp_path, workspace):
    input_dir = _copy_with_extra_rows(
        tiny_dir, tmp_path, "flows", lambda i: {"flow_id": -i, "label": f"x{i}"}
    )
    balancing.drop_rare_classes(spark, input_dir, out_dir=workspace.root)
    reported = _read_report(workspace, "removed_families", "family", "n_flows")
    assert reported >= {(f"x{i}", 1) for i in EXTRA_ROW_IDS}


def test_every_skipped_file_is_reported(spark, tiny_dir, tmp_path, workspace):
    def make_unlabeled_file(i):
        return {
            "file_id": i,
            "dataset_year": 2018,
            "file_name": f"{i}.csv",
            "header": "Dst Port",
        }

    input_dir = _copy_with_extra_rows(
        tiny_dir, tmp_path, "capture_files", make_unlabeled_file
    )
    captures.parse_captures(spark, input_dir, workspace.root)
    captures.preprocess_captures(spark, input_dir, workspace.root, years=(2018,))
    for report_workspace in (workspace, workspace.for_year(2018)):
        reported = _read_report(
            report_workspace, "skipped_files", "file_name", "status"
        )
        assert reported >= {(f"{i}.csv", "no_label") for i in EXTRA_ROW_IDS}


def test_every_failed_run_is_reported(spark, tiny_dir, tmp_path, workspace):
    def make_attack_only_run(i):
        return {
            "score_id": -i,
            "run_id": i,
            "label": "Bot",
            "ae_mse": 1.0,
            "rf_proba": 1.0,
        }

    input_dir = _copy_with_extra_rows(
        tiny_dir, tmp_path, "detector_scores", make_attack_only_run
    )
    calibration.best_strategy(spark, input_dir, out_dir=workspace.root)
    assert _read_report(workspace, "runs_without_strategy", "run_id") >= {
        (i,) for i in EXTRA_ROW_IDS
    }
