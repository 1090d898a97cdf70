import random
from itertools import combinations

import numpy as np
import pytest

from flowsift.llm import near_dedup, queries, ragged
from flowsift.llm.components import connected_components
from flowsift.llm.near_dedup import NearDuplicateSettings, find_near_duplicates
from flowsift.llm.shingles import fast_sketches
from flowsift.runtime.frames import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    column,
    documents,
    apply_random_edits,
    lower_words,
    generate_text,
    read_sample_texts,
)


def brute_force_near_duplicates(texts, percent):
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in map(lower_words, texts)
    ]
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            low, high = sorted((roots[i], roots[j]))
            roots = (
                [low if root == high else root for root in roots]
                if low < high
                else roots
            )
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in enumerate(roots)
    }


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_near_duplicates(read_sample_texts(data_dir), 85)
    assert collect_by_doc_id(queries.near_duplicates(spark, data_dir)) == expected


def test_handles_edge_case_and_long_texts(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 1, 50),
        long_text[: len(long_text) // 2],
        "a " * 99,
    ]
    assert collect_by_doc_id(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 80)


def test_pairs_match_at_similarity_threshold_but_not_below(spark):
    words_a, words_b = ([f"{letter}{i}" for i in range(104)] for letter in "ab")
    texts = [
        " ".join(words) for words in (words_a, words_a[:89], words_b, words_b[:88])
    ]
    result = find_near_duplicates(documents(spark, texts), queries.NEAR_DUPLICATES)
    assert column(result, "component_id") == [0, 0, 2, 3]


@pytest.mark.parametrize("block_bytes", [32_000, 2**21])
def test_skewed_buckets_do_not_miss_duplicates(spark, block_bytes):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 120)
    cluster = [apply_random_edits(base_text, seed, seed % 5) for seed in range(200)]
    # Outliers are too dissimilar to match the base text, but each matches one cluster member.
    outliers = [
        apply_random_edits(text, 1000 + i, 1) for i, text in enumerate(cluster[4::5])
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(seed, 8 + seed % 20)}" for seed in range(100, 160)
    ]
    chain = [generate_text(3, 150)]
    for seed in range(40):
        chain.append(apply_random_edits(chain[-1], 2000 + seed, 2))
    texts = [*cluster, *outliers, *shared_passage_texts, *chain]
    random.Random(0).shuffle(texts)
    settings = NearDuplicateSettings(min_similarity_percent=85, block_bytes=block_bytes)
    assert collect_by_doc_id(
        find_near_duplicates(documents(spark, texts), settings)
    ) == brute_force_near_duplicates(texts, 85)


@pytest.fixture
def tiles(monkeypatch):
    """Record the row count of each tile passed to `confirmed_links`."""
    tile_sizes = []
    original_confirmed_links = near_dedup.confirmed_links

    def record_tile_sizes(assignments_df, **kwargs):
        tile_sizes.extend(
            row["count"] for row in assignments_df.groupBy("tile").count().collect()
        )
        return original_confirmed_links(assignments_df, **kwargs)

    monkeypatch.setattr(near_dedup, "confirmed_links", record_tile_sizes)
    return tile_sizes


@pytest.mark.parametrize("own_words", [25, 45])
def test_templated_pages_scale_linearly(spark, tiles, own_words):
    texts = [
        f"{generate_text(0, 150)} {generate_text(seed, own_words)}"
        for seed in range(1, 2001)
    ]
    result = find_near_duplicates(
        documents(spark, texts), NearDuplicateSettings(block_bytes=20_480)
    )
    assert all(column(result, "kept"))
    # Each document is compared only with its pivot, at most once per band.
    assert sum(tiles) < NearDuplicateSettings().bands * len(texts)


def test_long_texts_with_few_shingles_are_split_across_tiles(spark, tiles):
    texts = ["again " * (20_000 + extra) for extra in range(100)]
    result = find_near_duplicates(
        documents(spark, texts), NearDuplicateSettings(block_bytes=500_000)
    )
    assert set(column(result, "component_id")) == {0} and max(tiles) < 15


def test_large_cluster_scales_linearly_with_bounded_tile_size(spark, tiles):
    settings = NearDuplicateSettings(block_bytes=204_800)
    assignment_counts = []
    for size in (1000, 4000):
        texts = [
            apply_random_edits(generate_text(1, 200), seed, 1) for seed in range(size)
        ]
        result = find_near_duplicates(documents(spark, texts), settings)
        assert set(column(result, "component_id")) == {0}
        assert max(tiles) < 160
        assignment_counts.append(sum(tiles))
        tiles.clear()
    assert assignment_counts[1] < 5 * assignment_counts[0]


@pytest.mark.parametrize("size", [3, 60, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_accurately(size):
    hashes = np.random.default_rng(0).integers(
        2**63, size=(200, size * 4 // 3), dtype=np.uint64
    )
    offsets = ragged.lengths_to_offsets([size] * 200)
    overlapping_sets = hashes[:, :size], hashes[:, -size:]
    left, right = (
        fast_sketches(sets.ravel(), offsets, 128) for sets in overlapping_sets
    )
    assert left.max() < np.iinfo(np.uint64).max
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.15 * (0.25 / 128) ** 0.5


def test_connected_components_of_long_chain_and_star_graph(spark, nothing_is_small):
    chain = random.Random(0).sample(range(1, 200), 199)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
    ]
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    star_roots = dict.fromkeys([*range(1001, 3000), 5000], 1000)
    assert roots == dict.fromkeys(range(2, 200), 1) | star_roots
