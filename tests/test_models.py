"""Numerical tests for neural networks and decision trees."""

import copy

import numpy as np
import pyarrow as pa
import pytest
from flowsift.errors import InvalidBundleError
from flowsift.models.forest import Forest

SMALL_NETWORK_PARAMS = {"hidden": (6, 5), "dropout": (0.3, 0.0)}


def test_flow_score_is_independent_of_batch_position(bundle):
    rows = np.random.default_rng(6).normal(size=(1000, 27))
    compute_errors = bundle.detector.autoencoder.errors
    assert (compute_errors(rows[::-1])[::-1] == compute_errors(rows)).all()
    assert compute_errors(rows[777:778])[0] == compute_errors(rows)[777]


def _make_stump(tree_no=4, **overrides):
    root = {
        "feature": "b",
        "split_value": 0.5,
        "left_no": 9,
        "right_no": 3,
        **overrides,
    }
    nodes = [
        {"tree_no": tree_no, "node_no": 9, "benign_rows": 3, "attack_rows": 1},
        {"tree_no": tree_no, **root, "node_no": 0, "benign_rows": 3, "attack_rows": 3},
        {"tree_no": tree_no, "node_no": 3, "benign_rows": 0, "attack_rows": 2},
    ]
    int_columns = (
        "tree_no",
        "node_no",
        "left_no",
        "right_no",
        "benign_rows",
        "attack_rows",
    )
    split_fields = {"feature": pa.string(), "split_value": pa.float64()}
    schema = pa.schema(dict.fromkeys(int_columns, pa.int32()) | split_fields)
    return Forest(pa.Table.from_pylist(nodes, schema), ("a", "b"))


def test_value_equal_to_split_threshold_goes_left():
    rows = np.array([[9, 0.5], [-9, np.nextafter(0.5, 1)]])
    assert list(_make_stump().attack_probability(rows)) == [0.25, 1.0]


@pytest.mark.parametrize("right_no", [None, 8])
def test_missing_child_falls_back_to_parent_prediction(right_no):
    corrupt_tree = _make_stump(right_no=right_no)
    valid_tree = _make_stump(tree_no=5, split_value=1.5)
    forest = Forest(
        pa.concat_tables([corrupt_tree.nodes, valid_tree.nodes]), valid_tree.features
    )
    rows = np.array([[0, 0], [0, 1], [0, 2]])
    assert (forest.incomplete_splits, list(forest.attack_probability(rows))) == (
        1,
        [0.25, 0.375, 0.75],
    )
    assert forest.contributions(rows).tolist() == [[0, -0.25], [0, -0.125], [0, 0.25]]


def test_null_split_value_routes_flows_right():
    assert list(
        _make_stump(split_value=None).attack_probability(np.array([[0, -9]]))
    ) == [1.0]


@pytest.mark.parametrize("damage", [{"feature": "c"}, {"right_no": 0}])
def test_rejects_invalid_trees(damage):
    with pytest.raises(InvalidBundleError):
        _make_stump(**damage).check_shape(["a", "b"])
