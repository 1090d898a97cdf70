"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(its `name`). Adjacent ids are then paired and each pair is assigned an id in the same way, level by
level, until each text has a single id. Equal ids imply equal bytes: hashes only determine
partitioning, so collisions cannot cause false matches. Everything here runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flowsift.errors import SettingsError
from flowsift.llm.documents import deduplicate_by_doc_id, texts
from flowsift.llm.groups import salt, with_group_stats
from flowsift.runtime.frames import stash, union_all

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_ODD_SPACING = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
# Number of hash buckets for sorting. An id combines the bucket with the rank within it.
_BUCKETS = 2**20
# Byte budget for the most frequent blocks, which are assigned ids up front to avoid shuffling them.
_HOT_BYTES = 4 * 2**20
_MAX_HOT_BLOCKS = 4096


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical after collapsing ASCII whitespace to single spaces.

    Returns one row per document: `doc_id`, `keep_id` (the smallest id in its group), `group_size`,
    `kept` and `text_sha256` of the normalized text. The digest is informational and is not used
    for grouping. `block_bytes` affects performance only.

    Null and empty texts form one group. Leading and trailing whitespace is not trimmed. Null ids
    are dropped and duplicate ids count once; other columns are ignored. Texts are never truncated,
    and empty input returns no rows.
    """
    if block_bytes < 1:
        raise SettingsError("block_bytes must be at least 1.")
    normalized = regexp_replace("text", _ODD_SPACING, " ").cast("binary").alias("body")
    corpus = texts(deduplicate_by_doc_id(docs))
    bodies = corpus.select("doc_id", normalized)
    hashes = transform(
        _extract_blocks(block_bytes), lambda block: xxhash64(block)
    ).alias("hashes")
    digests = stash(
        bodies.select("doc_id", sha2("body", 256).alias("text_sha256"), hashes)
    )
    hot_blocks = (
        corpus.join(
            broadcast(_find_hot_block_positions(digests, block_bytes)), "doc_id"
        )
        .select(normalized, "places")
        .select(explode(_extract_blocks(block_bytes, col("places"))).alias("block"))
    )
    text_ids = _reduce_to_text_ids(_assign_block_ids(bodies, hot_blocks, block_bytes))
    return (
        with_group_stats(text_ids, ["level", "name"])
        .join(digests, "doc_id")
        .select(
            "doc_id",
            col("first_id").alias("keep_id"),
            "group_size",
            (col("doc_id") == col("first_id")).alias("kept"),
            "text_sha256",
        )
    )


def _extract_blocks(block_bytes: int, indices: Column | None = None) -> Column:
    """Return the blocks of `body` at `indices` (default: all). Empty text has one empty block."""
    if indices is None:
        last_index = greatest(ceil(length("body") / block_bytes) - 1, lit(0))
        indices = sequence(lit(0), last_index.cast("int"))

    def slice_blocks(body: Column) -> Column:
        return transform(
            indices, lambda i: body.substr(i * block_bytes + 1, lit(block_bytes))
        )

    # Bind `body` to a lambda variable to avoid copying the binary column on every access.
    return transform(array("body"), slice_blocks)[0]


def _find_hot_block_positions(digests: DataFrame, block_bytes: int) -> DataFrame:
    """Locate one occurrence of each of the most frequent blocks, as `places` per `doc_id`."""
    return (
        digests.select("doc_id", posexplode("hashes").alias("place", "hash"))
        .groupBy("hash")
        .agg(
            count("*").alias("copies"),
            F.min(struct("doc_id", "place")).alias("example"),
        )
        .filter("copies > 1")
        .orderBy(desc("copies"), "hash")
        .limit(min(_MAX_HOT_BLOCKS, _HOT_BYTES // block_bytes))
        .groupBy("example.doc_id")
        .agg(collect_list("example.place").alias("places"))
    )


def _assign_block_ids(
    bodies: DataFrame, hot_blocks: DataFrame, block_bytes: int
) -> DataFrame:
    """Return one row per block: `doc_id`, `place`, `width` (the text's block count) and `name`.

    Hot blocks get negative ids from a broadcast lookup. To avoid skew, their bytes are dropped
    before the sort and their rows are distributed across all buckets.
    """
    hot_array = hot_blocks.agg(sort_array(collect_set("block")).alias("blocks"))
    hot_lookup = hot_array.select(posexplode("blocks").alias("hot_no", "block"))
    doc_blocks = bodies.select("doc_id", _extract_blocks(block_bytes).alias("blocks"))
    blocks = doc_blocks.withColumn("width", size("blocks")).select(
        "doc_id", "width", posexplode_outer("blocks").alias("place", "block")
    )
    is_hot = col("hot_no").isNotNull()
    bucketed = blocks.join(broadcast(hot_lookup), "block", "left").select(
        "doc_id",
        "place",
        "width",
        "hot_no",
        when(is_hot, _bucket("doc_id", "place"))
        .otherwise(_bucket("block"))
        .alias("bucket"),
        when(~is_hot, col("block")).alias("block"),
    )
    block_id = coalesce(-1 - col("hot_no"), _id_from_rank("block"))
    return bucketed.select("doc_id", "place", "width", block_id.alias("name"))


def _reduce_to_text_ids(names: DataFrame) -> DataFrame:
    """Merge ids pairwise until each text has one `name`, which identifies it within its `level`."""
    levels = [stash(names)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(stash(_assign_pair_ids(levels[-1].filter("width > 1"))))
    return union_all(
        names.filter("width = 1").select("doc_id", lit(level).alias("level"), "name")
        for level, names in enumerate(levels)
    )


def _assign_pair_ids(names: DataFrame) -> DataFrame:
    """Build the next level by assigning an id to each adjacent pair and any unpaired last id."""
    is_left = col("place") % 2 == 0
    pair_cols = [
        shiftright("place", 1).alias("place"),
        expr("(width + 1) >> 1").alias("width"),
    ]
    pairs = (
        names.groupBy("doc_id", *pair_cols)
        .agg(
            F.max(when(is_left, col("name"))).alias("left"),
            # Ids are never 0, so it is a safe sentinel for a missing right element.
            coalesce(F.max(when(~is_left, col("name"))), lit(0)).alias("right"),
        )
        .withColumn("salt", salt("doc_id", "place"))
    )
    join_keys = ["left", "right", "salt"]
    pair_ids = (
        pairs.select(*join_keys)
        .distinct()
        .withColumn("bucket", _bucket("left", "right"))
        .select(*join_keys, _id_from_rank("left", "right").alias("name"))
    )
    return pairs.join(pair_ids, join_keys).select("doc_id", "place", "width", "name")


def _bucket(*columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(_BUCKETS))


def _id_from_rank(*columns: str) -> Column:
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy(*columns))
    return rank.cast("bigint") * _BUCKETS + col("bucket")
