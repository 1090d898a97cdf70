"""Tests for distributed training of the neural networks and the random forest."""

import inspect
import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from flowsift.catalog import FEATURES
from flowsift.config import ClassifierSettings
from flowsift.models import epochs
from flowsift.models.epochs import worker_count
from flowsift.plans import scaling
from flowsift.plans.scaling_sql import SCALE_FLOWS
from flowsift.runtime.frames import create_local_dataframe, stash
from tests.support import run_sql, to_pandas

SMALL_CLASSIFIER_SETTINGS = ClassifierSettings(
    hidden=(16,), dropout=(0.0,), batch_size=16, max_epochs=4, learning_rate=0.01
)


@pytest.fixture(scope="module")
def toy_rows(spark):
    points = np.random.default_rng(0).normal(size=(1501, 2))
    ids = np.arange(len(points))
    labels = (points.prod(axis=1) > 0).astype(np.int32)
    table = pa.table(
        {
            "flow_id": ids,
            "vector": list(points),
            "class_no": labels,
            "is_train": ids > 299,
        }
    )
    return stash(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def scaled(data_dir):
    return run_sql(data_dir, SCALE_FLOWS).to_pandas().set_index("flow_id")


@pytest.fixture
def collections(toy_rows, monkeypatch):
    """Record the DataFrame and pickled result size in bytes for each collect or toArrow call."""
    calls, dataframe_cls = [], type(toy_rows)

    def make_spy(action):
        def record_call(df):
            result = action(df)
            calls.append((df, len(pickle.dumps(result))))
            return result

        return record_call

    for method_name in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, method_name, make_spy(getattr(dataframe_cls, method_name))
        )
    return calls


def test_worker_count_scales_sublinearly_with_row_count():
    batch_counts = [7, 100, 10_000, 1_000_000]
    assert [
        worker_count(
            n * SMALL_CLASSIFIER_SETTINGS.batch_size, SMALL_CLASSIFIER_SETTINGS
        )
        for n in batch_counts
    ] == [1, 5, 50, 500]


def test_pca_reconstruction_errors_match_numpy_svd(spark, odd_dir):
    flows = run_sql(odd_dir, SCALE_FLOWS).to_pandas().sort_values("flow_id")
    feature_matrix = flows[list(FEATURES)].to_numpy()
    centred = feature_matrix - feature_matrix[~flows.is_attack].mean(axis=0)
    components = np.linalg.svd(centred[~flows.is_attack], full_matrices=False).Vh[:16]
    errors = to_pandas(scaling.pca_reconstruction_errors(spark, odd_dir)).sort_values(
        "flow_id"
    )
    assert list(errors.is_attack) == list(flows.is_attack)
    np.testing.assert_allclose(
        errors.mse,
        np.square(centred - centred @ components.T @ components).mean(axis=1),
    )
