import numpy as np
import pytest

from flowsift.llm import queries
from flowsift.llm.vantage_tree import VantageTree, Vectors
from flowsift.llm.vector_search import (
    SearchSettings,
    measure_recall,
    find_nearest_neighbors,
)
from flowsift.runtime.frames import create_local_dataframe
from tests.llm.support import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"
EXACT_SEARCH_SETTINGS = SearchSettings(
    relaxation=1, leaf_size=4, shard_rows=100, block_rows=16
)


def found(df):
    rows = sorted(df.collect())
    return [row[:3] for row in rows], [row.score for row in rows]


def brute_force_search(vectors, query_ids):
    neighbors, scores = [], []
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query_id in query_ids:
        similarities = (vectors * vectors[query_id]).sum(axis=1) / (
            norms * norms[query_id]
        )
        top_ids = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable")
            if vec_id != query_id
        ][:5]
        neighbors += [
            (query_id, rank, vec_id) for rank, vec_id in enumerate(top_ids, 1)
        ]
        scores += list(similarities[top_ids])
    return neighbors, pytest.approx(scores, abs=1e-14)


def test_relaxation_one_is_exact_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 4)) * rng.uniform(0.01, 100, (600, 1))
    vectors[::3] = vectors[0]
    df = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    result = find_nearest_neighbors(
        df.filter("vec_id % 10 = 0"), df, EXACT_SEARCH_SETTINGS
    )
    assert found(result) == brute_force_search(vectors, range(0, 600, 10))


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, -np.inf],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (0, [1e300, 0.0]),
        (1, [1e-300, 1e-300]),
        (2, [0.0, 3.0]),
        (2, [-1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    df = create_local_dataframe(spark, rows, SCHEMA)
    neighbors, scores = found(
        find_nearest_neighbors(df.filter("vec_id NOT IN (1, 2)"), df)
    )
    assert neighbors == [(0, 1, 1), (0, 2, 2)]
    assert scores == pytest.approx([0.5**0.5, -1])
    assert find_nearest_neighbors(df, df.limit(0)).count() == 0
    assert find_nearest_neighbors(df.limit(0), df).count() == 0


def test_query_meets_recall_target(spark, data_dir):
    df = queries.read_corpus(spark, data_dir, "embeddings")
    vectors = np.array([row.embedding for row in df.orderBy("vec_id").collect()])
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id in brute_force_search(
            vectors, range(0, len(vectors), 50)
        )[0]
    }
    neighbors, _ = found(queries.nearest_embeddings(spark, data_dir))
    recall = len(
        {(query_id, vec_id) for query_id, _, vec_id in neighbors} & expected
    ) / len(expected)
    assert len(neighbors) == len(expected) and recall >= 0.9
    assert measure_recall(df.filter("vec_id % 50 = 0"), df) == pytest.approx(recall)


def test_recall_is_maintained_when_configured_relaxation_is_too_high(spark):
    vectors = np.random.default_rng(0).normal(size=(12_000, 8))
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id in brute_force_search(vectors, range(0, 12_000, 25))[0]
    }

    def compute_recall(**overrides):
        settings = SearchSettings(relaxation=16, shard_rows=6000, **overrides)
        neighbors, _ = found(
            find_nearest_neighbors(df.filter("vec_id % 25 = 0"), df, settings)
        )
        return len(
            {(query_id, vec_id) for query_id, _, vec_id in neighbors} & expected
        ) / len(expected)

    assert compute_recall(min_recall=0) < 0.8 and compute_recall() > 0.93


def test_relaxation_is_reduced_only_as_needed_for_min_recall():
    def calibrate_relaxation(dimensions, min_recall=0.95):
        values = np.random.default_rng(0).normal(size=(8000, dimensions))
        tree = VantageTree(Vectors.of(np.arange(8000), values), leaf_size=128)
        return tree.safe_relaxation(
            Vectors.of(np.arange(128), values[:128]), 5, 4, min_recall
        )

    assert (
        calibrate_relaxation(64)
        == 4
        > calibrate_relaxation(8)
        > calibrate_relaxation(8, min_recall=1)
        >= 1
    )


def test_relaxation_trades_recall_for_fewer_comparisons():
    values = np.random.default_rng(0).normal(size=(8000, 6))
    tree = VantageTree(Vectors.of(np.arange(8000), values), leaf_size=32)
    query_vectors = Vectors.of(np.arange(200), values[:200])
    exact, relaxed = (
        tree.search(query_vectors, 5, relaxation) for relaxation in (1, 2)
    )
    assert relaxed.comparisons < exact.comparisons / 2 < 200 * 8000 / 4
    assert 0.9 < (relaxed.scores >= exact.scores[:, -1:]).mean() < 1
