"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a bucket. The result is equivalent to verifying every
pair in every bucket, without materializing all the pairs:

1. Documents with identical word sequences are deduplicated to one representative.
2. Each bucket's members are verified against its most central member, the pivot. This connects even
   a very large cluster of near duplicates in linear time.
3. In buckets that still span several components, the shingles unique to a document give an upper
   bound on its similarity to any other. This prunes templated pages, also in linear time.
4. The remaining candidates are split into blocks of bounded size, which are compared in tiles unless
   steps 2 and 3 have shown that they cannot add an edge. No bucket is capped or skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from flowsift.errors import SettingsError
from flowsift.llm import ragged, shingles
from flowsift.llm.components import connected_components, with_root
from flowsift.llm.documents import (
    filter_by_doc_ids,
    deduplicate_by_doc_id,
    prepare_text_tasks,
    slice_batches,
    texts,
)
from flowsift.llm.groups import with_group_stats
from flowsift.llm.tiles import BOTH, LEFT, RIGHT, confirmed_links
from flowsift.llm.units import Units, split_lowercase_words
from flowsift.runtime.frames import broadcast_if_small, stash

_SKETCHES = "doc_id bigint, n_bytes int, n_shingles bigint, wording binary, buckets array<bigint>"
# Each document counts as at least this many bytes, which also limits the documents per block.
_LEAST_BYTES = 2048
_TWO_LABELS = "min(label) < max(label)"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability about (1 - s ** band_rows) ** bands.
    With the defaults, this false negative rate is 8e-5 at 0.8, 2e-7 at 0.85 and 5e-12 at 0.9.
    """

    shingle_words: int = 5
    min_similarity_percent: int = 80
    bands: int = 40
    band_rows: int = 7
    seed: int = 0
    # Average bytes of text on one side of a tile. Affects performance only, never the result.
    block_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.block_bytes) < 1:
            raise SettingsError("Shingles, bands and blocks need a size of at least 1.")
        if not 0 < self.min_similarity_percent <= 100:
            raise SettingsError("min_similarity_percent must lie between 1 and 100.")


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster documents into connected components by word shingle similarity.

    Texts are split on ASCII whitespace, with A to Z lowercased. An edge requires a Jaccard
    similarity of at least `min_similarity_percent` and is always verified on the full shingle sets.
    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest ID in its
    component) and `kept`.

    A text shorter than one shingle counts as a single shingle. Null, empty and blank texts have no
    shingles and never match. Rows with a null `doc_id` are dropped and the rest are deduplicated by
    `doc_id`; other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    prepare_text_tasks(docs.sparkSession)
    corpus = texts(deduplicate_by_doc_id(docs))
    sketches = stash(corpus.mapInArrow(partial(_compute_sketches, settings), _SKETCHES))
    non_empty = sketches.filter("n_shingles > 0")
    hash_groups = with_group_stats(non_empty.select("doc_id", "wording"), ["wording"])
    exact_duplicates = stash(
        hash_groups.filter("doc_id != first_id").selectExpr(
            "doc_id node", "first_id root"
        )
    )
    representatives = non_empty.join(
        broadcast_if_small(exact_duplicates), col("doc_id") == col("node"), "anti"
    )

    members = stash(_find_candidate_buckets(representatives))
    candidate_texts = stash(filter_by_doc_ids(corpus, members))
    verify_tiles = partial(
        confirmed_links,
        texts=candidate_texts,
        width=settings.shingle_words,
        percent=settings.min_similarity_percent,
    )
    non_pivots = stash(_assign_pivots(members))
    pivot_components = connected_components(
        verify_tiles(_build_pivot_tiles(non_pivots, settings.block_bytes))
    )
    unresolved = _filter_buckets(
        _TWO_LABELS, with_root(non_pivots, pivot_components, "doc_id", "label")
    )
    unresolved = _prune_candidates(unresolved, candidate_texts, settings)
    unresolved = _filter_buckets(f"{_TWO_LABELS} AND NOT every(is_distant)", unresolved)
    merged_components = connected_components(
        verify_tiles(_build_pairwise_tiles(unresolved, settings.block_bytes))
    )

    result = sketches.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    for roots in (exact_duplicates, pivot_components, merged_components):
        result = with_root(result, roots, "component_id", "component_id")
    is_representative = expr("doc_id = component_id AS kept")
    return result.select("doc_id", "n_shingles", "component_id", is_representative)


def _compute_sketches(
    settings: NearDuplicateSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketch_size = settings.bands * settings.band_rows
    for batch in slice_batches(batches):
        words = split_lowercase_words(batch["text"])
        hashes, offsets = shingles.shingle_hashes(words, settings.shingle_words)
        sketches = shingles.fast_sketches(hashes, offsets, sketch_size, settings.seed)
        band_keys = shingles.band_keys(sketches, settings.bands).reshape(-1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]),
                "n_shingles": np.diff(offsets),
                "wording": _hash_word_sequences(words),
                "buckets": ragged.list_array(
                    band_keys, np.arange(len(batch) + 1) * settings.bands
                ),
            }
        )


def _hash_word_sequences(words: Units) -> pa.Array:
    """Return the SHA-256 of each text's word sequence, ignoring whitespace differences."""
    word_lists = ragged.list_array(words.vocabulary.take(words.codes), words.offsets)
    normalized_texts = pc.binary_join(word_lists, b" ").to_pylist()
    return pa.array(
        [hashlib.sha256(text).digest() for text in normalized_texts], pa.binary()
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one document.

    The columns are `bucket`, `doc_id`, `n_bytes`, `n_shingles` and `crowd` (the bucket size).
    """
    members = sketches.selectExpr(
        "doc_id", "n_bytes", "n_shingles", "explode(buckets) AS bucket"
    )
    bucket_sizes = stash(
        members.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    return members.join(broadcast_if_small(bucket_sizes), "bucket")


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's `pivot` to its members and drop the pivot's own row.

    The pivot is the member with the largest total size over all its buckets. In a cluster of edited
    copies this is the least edited one, which is similar to most others and is the pivot of most of
    the cluster's buckets.
    """
    centrality = members.groupBy("doc_id").agg(F.sum("crowd").alias("company"))
    pivot_id = min_by("doc_id", struct(-col("company"), "doc_id"))
    pivots = stash(
        members.join(centrality, "doc_id")
        .groupBy("bucket")
        .agg(pivot_id.alias("pivot"))
    )
    return (
        members.join(broadcast_if_small(pivots), "bucket")
        .filter("doc_id != pivot")
        .drop("crowd")
    )


def _build_pivot_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles with a pivot on the left and a block of its distinct candidates on the right."""
    pairs = members.select("pivot", "doc_id", "n_bytes").distinct()
    block_counts = stash(pairs.groupBy("pivot").agg(_blocks_needed(block_bytes)))
    left = block_counts.select(
        "pivot", col("pivot").alias("doc_id"), _explode_blocks("block")
    )
    right = pairs.join(broadcast_if_small(block_counts), "pivot").withColumn(
        "block", _assign_block("blocks")
    )
    return left.unionByName(right.select(left.columns)).select(
        xxhash64("pivot", "block").alias("tile"),
        when(col("doc_id") == col("pivot"), LEFT).otherwise(RIGHT).alias("side"),
        "doc_id",
        col("doc_id").alias("label"),
    )


def _filter_buckets(condition: str, members: DataFrame) -> DataFrame:
    """Keep the members of buckets that satisfy an aggregate condition."""
    members = stash(members)
    buckets = (
        members.groupBy("bucket").agg(expr(condition).alias("holds")).filter("holds")
    )
    return stash(members.join(broadcast_if_small(stash(buckets)), "bucket", "semi"))


def _prune_candidates(
    members: DataFrame, candidate_texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop members that cannot match any other member, and add an `is_distant` flag.

    At threshold t, a document cannot match if more than 1 - t of its shingles are unique to it. It
    is distant if more than (1 - t) / (1 + t) are, and two distant documents cannot match each other.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_lowercase_words(batch["text"])
            hashes, offsets = shingles.shingle_hashes(words, settings.shingle_words)
            doc_ids = batch["doc_id"].take(ragged.parent_indices(offsets))
            yield pa.record_batch({"shingle": hashes.view(np.int64), "doc_id": doc_ids})

    unique_counts = (
        filter_by_doc_ids(candidate_texts, members)
        .mapInArrow(explode_shingles, "shingle bigint, doc_id bigint")
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    threshold_percent = settings.min_similarity_percent
    n_unique = coalesce("own", lit(0))
    scaled_max_unique = (100 - threshold_percent) * col("n_shingles")
    return (
        members.join(unique_counts, "doc_id", "left")
        .filter(100 * n_unique <= scaled_max_unique)
        .withColumn(
            "is_distant", (100 + threshold_percent) * n_unique > scaled_max_unique
        )
    )


def _build_pairwise_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles covering every pair of members in a bucket that could add an edge.

    Each bucket is split into subgroups (the `party` column). Documents with the same label form a
    subgroup if they exceed one block, as do the remaining distant documents. The rest form the
    mixed subgroup, whose key is null. Every block is paired with the blocks of the other subgroups,
    and mixed blocks are also paired with each other and with themselves.
    """
    members = members.withColumn("party", lit(None).cast("string"))
    for subgroup_key in (
        col("label").cast("string"),
        when(col("is_distant"), "distant"),
    ):
        members = _assign_subgroups(members, subgroup_key, block_bytes)
    block_counts = members.groupBy("bucket", "party").agg(_blocks_needed(block_bytes))
    # The collected list has at most one entry per block of shingles in the bucket.
    subgroup_list = sort_array(collect_list(struct("party", "blocks"))).alias("roster")
    bucket_subgroups = stash(block_counts.groupBy("bucket").agg(subgroup_list))

    subgroup = F.filter(
        "roster", lambda entry: entry["party"].eqNullSafe(col("party"))
    )[0]
    block_key = struct("party", _assign_block(subgroup["blocks"]).alias("block"))
    assigned = members.join(broadcast_if_small(bucket_subgroups), "bucket").withColumn(
        "mine", block_key
    )
    block_pairs = (
        assigned.select("bucket", "doc_id", "label", "mine", inline("roster"))
        .filter("coalesce(party != mine.party, true)")
        .select("*", _explode_blocks("block"))
        .withColumn("theirs", struct("party", "block"))
    )
    doc_block = col("mine")
    other_block = col("theirs")
    pair_key = to_json(
        array(least(doc_block, other_block), greatest(doc_block, other_block))
    )
    return block_pairs.select(
        xxhash64("bucket", pair_key).alias("tile"),
        when(doc_block < other_block, LEFT)
        .when(doc_block > other_block, RIGHT)
        .otherwise(BOTH)
        .alias("side"),
        "doc_id",
        "label",
    )


def _assign_subgroups(members: DataFrame, name: Column, block_bytes: int) -> DataFrame:
    """Fill a null `party` with `name` where the resulting subgroup would exceed one block."""
    keyed = members.withColumn("name", when(col("party").isNull(), name))
    block_counts = keyed.groupBy("bucket", "name").agg(_blocks_needed(block_bytes))
    large_subgroups = broadcast_if_small(
        stash(block_counts.filter("blocks > 1 AND name IS NOT NULL"))
    )
    subgroup_key = when(col("blocks") > 1, col("name")).otherwise(col("party"))
    joined = keyed.join(large_subgroups, ["bucket", "name"], "left")
    return stash(joined.withColumn("party", subgroup_key).drop("name", "blocks"))


def _blocks_needed(block_bytes: int) -> Column:
    total_bytes = F.sum(greatest("n_bytes", lit(_LEAST_BYTES)))
    return ceil(total_bytes / block_bytes).alias("blocks")


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _explode_blocks(name: str) -> Column:
    return explode(sequence(lit(0), col("blocks") - 1)).alias(name)
