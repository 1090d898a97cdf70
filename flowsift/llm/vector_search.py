"""Approximate nearest-neighbour search by cosine similarity, with a vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so partition sizes stay
bounded however many vectors are similar. Every block searches every shard, and the per-shard top-k
results are merged per query. Nothing is broadcast or collected.

The recall lost to relaxed pruning depends on the data. Each block therefore first runs a sample of
its queries on each shard, compares the results with brute force, and lowers the relaxation if
recall is too low.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from flowsift.errors import SettingsError
from flowsift.llm.vantage_tree import VantageTree, Vectors
from flowsift.runtime.session import ship_package

_NEIGHBOR_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the neighbour count and the trade-off between recall and speed."""

    neighbors: int = 5
    # 1 gives an exact search. At r, each result is at most r times as far as the true neighbour of
    # the same rank. The actual error is far smaller in high dimensions; see `measure_recall`.
    relaxation: float = 4.0
    # The relaxation is lowered for a shard until `probes` sample queries from a block achieve this
    # recall on it. Set to 0 to always use the configured relaxation.
    min_recall: float = 0.95
    probes: int = 128
    leaf_size: int = 128
    shard_rows: int = 16_384
    block_rows: int = 16_384

    def __post_init__(self) -> None:
        sizes = (
            self.neighbors,
            self.probes,
            self.leaf_size,
            self.shard_rows,
            self.block_rows,
        )
        if min(sizes) < 1 or not 1 <= self.relaxation < np.inf:
            raise SettingsError(
                "The relaxation and all sizes must be finite and at least 1."
            )
        if not 0 <= self.min_recall <= 1:
            raise SettingsError("min_recall must lie between 0 and 1.")


def find_nearest_neighbors(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find each query's approximate nearest neighbours. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the cosine similarity as a double.
    Ties are broken by the smaller id. A query never matches its own id, and gets fewer rows if
    there are too few candidates. Only vectors of the same dimension are compared.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Valid rows are deduplicated by id, keeping the smallest vector. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    ship_package(vectors.sparkSession)
    queries, num_blocks = _partition_vectors(queries, settings.block_rows)
    vectors, num_shards = _partition_vectors(vectors, settings.shard_rows)
    query_blocks = queries.select(
        "*", _explode_range(num_shards, "shard")
    ).withColumnRenamed("part", "block")
    vector_shards = vectors.select(
        "*", _explode_range(num_blocks, "block")
    ).withColumnRenamed("part", "shard")
    group_keys = ["dimensions", "shard", "block"]
    candidates = (
        query_blocks.groupBy(*group_keys)
        .cogroup(vector_shards.groupBy(*group_keys))
        .applyInArrow(
            lambda block, shard: _search(block, shard, settings),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= settings.neighbors)


def measure_recall(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> float:
    """Return the search's recall against brute force, or 1 if there are no true neighbours.

    A result that ties with the last true neighbour counts as a hit.
    """
    brute_force = replace(settings, relaxation=1, leaf_size=np.iinfo(np.int64).max)
    ground_truth = find_nearest_neighbors(queries, vectors, brute_force).groupBy(
        "query_id"
    )
    thresholds = ground_truth.agg(
        F.min("score").alias("bar"), F.count("*").alias("wanted")
    )
    results = find_nearest_neighbors(queries, vectors, settings).join(
        thresholds, "query_id"
    )
    per_query = results.groupBy("query_id", "wanted").agg(
        expr("count_if(score >= bar) AS hits")
    )
    hits, expected = per_query.agg(F.sum("hits"), F.sum("wanted")).first()
    return hits / expected if expected else 1.0


def _partition_vectors(df: DataFrame, rows_per_partition: int) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with `dimensions` and `part`, and the partition count."""
    valid_df = df.selectExpr("CAST(vec_id AS bigint) vec_id", "embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    num_rows, num_ids = valid_df.agg(F.count("*"), count_distinct("vec_id")).first()
    if num_ids < num_rows:
        valid_df = valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    num_partitions = max(1, -(-num_ids // rows_per_partition))
    partitioned_df = valid_df.select(
        "vec_id",
        col("embedding").alias("vector"),
        size("embedding").alias("dimensions"),
        pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int").alias("part"),
    )
    return partitioned_df, num_partitions


def _explode_range(count: int, name: str) -> Column:
    return explode(sequence(lit(0), lit(count - 1))).alias(name)


def _search(block: pa.Table, shard: pa.Table, settings: SearchSettings) -> pa.Table:
    if not len(block) or not len(shard):
        return _NEIGHBOR_SCHEMA.empty_table()
    ids, values = _to_sorted_matrix(shard)
    # Ties are broken by the smaller id, so only the first k + 1 copies of a vector can be returned.
    duplicate_rank = (
        pd.Series(ids).groupby(pd.Series([row.tobytes() for row in values])).cumcount()
    )
    eligible = duplicate_rank.to_numpy() <= settings.neighbors
    tree = VantageTree(Vectors.of(ids[eligible], values[eligible]), settings.leaf_size)
    queries = Vectors.of(*_to_sorted_matrix(block))
    probe_idx = np.random.default_rng(0).permutation(len(block))[: settings.probes]
    probes = Vectors.of(queries.ids[probe_idx], queries.values[probe_idx])
    k = settings.neighbors
    relaxation = tree.safe_relaxation(
        probes, k, settings.relaxation, settings.min_recall
    )
    top_k = tree.search(queries, k, relaxation)
    filled = np.isfinite(top_k.scores)
    query_ids = np.repeat(queries.ids, filled.sum(axis=1))
    return pa.table(
        [query_ids, top_k.ids[filled], top_k.scores[filled]], schema=_NEIGHBOR_SCHEMA
    )


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, so the tree does not depend on input row order."""
    table = table.sort_by("vec_id")
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)
