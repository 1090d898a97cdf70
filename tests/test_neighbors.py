"""Tests for nearest-neighbor search and oversampling against a brute-force reference."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from flowsift.catalog import FEATURES
from flowsift.plans import balancing
from flowsift.plans.balancing_sql import CLASS_BALANCE_PLAN
from flowsift.plans.scaling_sql import SCALED_FLOWS_CTES
from flowsift.runtime.frames import stash
from tests.support import (
    assert_same_rows,
    read_table,
    copy_with_shuffled_table,
    run_sql,
    to_pandas,
)

K = 5


class NeighborGroundTruth:
    """Points indexed by id, with brute-force distances to their nearest same-group neighbors."""

    def __init__(self, ids, groups, vectors):
        self.index = pd.Index(ids)
        self.groups = np.asarray(groups)
        self.vectors = vectors
        self.nearest = np.full((len(vectors), K), np.inf)
        for group in np.unique(self.groups):
            indices = np.flatnonzero(self.groups == group)
            group_vectors = vectors[indices]
            for i in indices:
                diffs = group_vectors - vectors[i]
                squared_distances = np.sort(np.einsum("ij,ij->i", diffs, diffs))[
                    1 : K + 1
                ]
                self.nearest[i, : len(squared_distances)] = np.sqrt(squared_distances)

    @classmethod
    def of(cls, *class_vectors):
        vectors = np.concatenate(class_vectors)
        ids = np.random.default_rng(0).permutation(len(vectors)) - 100
        return cls(
            ids,
            np.repeat(
                np.arange(len(class_vectors), dtype=np.int32),
                list(map(len, class_vectors)),
            ),
            vectors,
        )

    def stored(self, spark, num_partitions=4):
        table = pa.table(
            {
                "class_no": self.groups,
                "flow_id": self.index,
                "vector": list(self.vectors),
            }
        )
        return stash(spark.createDataFrame(table).repartition(num_partitions))

    def check_pairs(self, ids, neighbor_ids):
        """Assert each pair shares a group; return both index arrays and a true-neighbor mask."""
        indices = self.index.get_indexer(ids)
        neighbor_indices = self.index.get_indexer(neighbor_ids)
        assert (
            (indices >= 0).all()
            and (neighbor_indices >= 0).all()
            and (indices != neighbor_indices).all()
        )
        assert (self.groups[indices] == self.groups[neighbor_indices]).all()
        distances = np.linalg.norm(
            self.vectors[indices] - self.vectors[neighbor_indices], axis=1
        )
        return indices, neighbor_indices, distances <= self.nearest[indices, -1] + 1e-9

    def check_neighbors(self, neighbors):
        """Validate a neighbor search result and return the minimum per-group recall."""
        assert not neighbors.duplicated(["flow_id", "neighbor_id"]).any()
        assert not neighbors.duplicated(["flow_id", "neighbor_no"]).any()
        assert len(neighbors) == np.isfinite(self.nearest).sum()
        indices, neighbor_indices, hits = self.check_pairs(
            neighbors.flow_id, neighbors.neighbor_id
        )
        distances = np.linalg.norm(
            self.vectors[indices] - self.vectors[neighbor_indices], axis=1
        )
        np.testing.assert_allclose(neighbors.distance, distances, rtol=1e-9, atol=1e-12)
        assert ((neighbors.distance == 0) == (distances == 0)).all()
        ranked_by_flow = neighbors.sort_values("neighbor_no").groupby("flow_id")
        assert ranked_by_flow.distance.is_monotonic_increasing.all()
        return pd.Series(hits).groupby(self.groups[indices]).mean().min()

    def check_exact(self, neighbors):
        self.check_neighbors(neighbors)
        expected = self.nearest[
            self.index.get_indexer(neighbors.flow_id), neighbors.neighbor_no - 1
        ]
        np.testing.assert_allclose(neighbors.distance, expected, rtol=1e-9, atol=1e-12)


@pytest.fixture(scope="module")
def awkward():
    rng = np.random.default_rng(2)
    duplicates = np.concatenate([np.ones((700, 6)), 1 + rng.normal(size=(1400, 6))])
    ties = rng.integers(0, 3, (900, 6)).astype(float)
    tight_clusters = (
        np.repeat([[5.0] * 6, [-5.0] * 6], 60, axis=0)
        + rng.normal(size=(120, 6)) * 1e-8
    )
    sparse = np.eye(6)[rng.integers(0, 6, 400)] * rng.exponential(size=(400, 1)) ** 4
    return NeighborGroundTruth.of(
        duplicates,
        ties,
        tight_clusters,
        sparse,
        rng.normal(size=(3, 6)),
        np.zeros((1, 6)),
    )


@pytest.fixture(scope="module")
def scaled_attacks(data_dir):
    statement = f"WITH {SCALED_FLOWS_CTES} SELECT flow_id, family, z FROM scaled WHERE is_attack"
    attacks = run_sql(data_dir, statement).to_pandas()
    return attacks.assign(size=attacks.groupby("family").z.transform("size"))


def _build_ground_truth(attacks):
    return NeighborGroundTruth(
        attacks.flow_id, attacks.family, np.stack(attacks.z.to_numpy())
    )


@pytest.fixture(scope="module")
def minorities(scaled_attacks):
    sizes = scaled_attacks["size"]
    return _build_ground_truth(
        scaled_attacks[(sizes >= 50) & (2 * sizes < sizes.max())]
    )


def test_exact_minority_neighbors_match_brute_force(spark, data_dir, minorities):
    neighbors = to_pandas(balancing.smote_neighbors(spark, data_dir))
    minorities.check_exact(neighbors)
    indices = minorities.index.get_indexer(neighbors.flow_id)
    assert list(minorities.groups[indices]) == list(neighbors.family)


def test_approximate_minority_neighbors_meet_recall_target(spark, data_dir, minorities):
    neighbors = to_pandas(balancing.approx_smote_neighbors(spark, data_dir))
    assert minorities.check_neighbors(neighbors) >= 0.9


def test_synthetic_rows_interpolate_neighbors_and_are_deterministic(
    spark, data_dir, scaled_attacks, minorities, tmp_path
):
    table = balancing.smote_synthetic_rows(spark, data_dir).toArrow()
    rows = table.to_pandas()
    target_size = scaled_attacks["size"].max() // 2
    expected_counts = target_size - pd.Series(minorities.groups).value_counts()
    expected_numbers = {
        family: list(range(1, count + 1)) for family, count in expected_counts.items()
    }
    assert rows.groupby("family").synthetic_no.agg(sorted).to_dict() == expected_numbers

    base_indices, neighbor_indices, hits = minorities.check_pairs(
        rows.base_id, rows.neighbor_id
    )
    assert hits.mean() >= 0.9
    assert list(minorities.groups[base_indices]) == list(rows.family)
    start = minorities.vectors[base_indices]
    end = minorities.vectors[neighbor_indices]
    interpolated = start + rows.gap.to_numpy()[:, None] * (end - start)
    np.testing.assert_allclose(rows[list(FEATURES)], interpolated, atol=1e-9)

    rerun_df = balancing.smote_synthetic_rows(
        spark, copy_with_shuffled_table(data_dir, tmp_path, "flows")
    )
    assert_same_rows(rerun_df, table, tolerance=0)


def test_classifier_sets_are_balanced_using_only_training_rows(
    spark, data_dir, scaled_attacks, workspace
):
    samples = to_pandas(
        balancing.build_classifier_sets(spark, data_dir, workspace.root)
    )
    plan = run_sql(data_dir, CLASS_BALANCE_PLAN).to_pandas().query("status == 'kept'")
    for family_plan in plan.itertuples():
        family_samples = samples[samples.family == family_plan.family]
        assert (family_samples.subset == "test").sum() == family_plan.test_rows
        assert (family_samples.subset == "train").sum() == family_plan.balanced_rows
        assert family_samples.is_synthetic.sum() == family_plan.synthetic_rows
        np.testing.assert_allclose(
            family_samples.class_weight, family_plan.class_weight
        )

    real = samples[~samples.is_synthetic]
    synthetic = samples[samples.is_synthetic]
    assert real.flow_id.is_unique and real.neighbor_id.isna().all()
    vectors = np.stack(scaled_attacks.set_index("flow_id").z[real.flow_id].to_numpy())
    np.testing.assert_allclose(real[list(FEATURES)], vectors, atol=1e-9)
    train_ground_truth = _build_ground_truth(
        scaled_attacks[
            scaled_attacks.flow_id.isin(real.flow_id[real.subset == "train"])
        ]
    )
    _, _, hits = train_ground_truth.check_pairs(
        synthetic.flow_id, synthetic.neighbor_id.astype("int64")
    )
    assert hits.mean() >= 0.9

    assert (
        spark.read.parquet(workspace.output("test_set")).count() == plan.test_rows.sum()
    )
    saved_classes = json.loads(Path(workspace.models.path("classes.json")).read_text())
    assert [item["family"] for item in saved_classes] == sorted(plan.family)


def test_balanced_dataset_is_not_oversampled(spark, tiny_dir):
    samples = to_pandas(balancing.build_classifier_sets(spark, tiny_dir))
    assert len(samples) > 0
    assert not samples.is_synthetic.any()
