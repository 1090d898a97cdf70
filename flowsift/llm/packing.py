"""Packing of tokenized documents into fixed-length training sequences.

`tokenize_and_chunk` splits documents into token chunks, `pack_chunks` assigns each chunk a sequence
and offset, and `assemble_sequences` builds the sequences. Only the histogram of chunk lengths is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
)

from flowsift.errors import SettingsError
from flowsift.llm import ragged
from flowsift.llm.documents import (
    deduplicate_by_doc_id,
    prepare_text_tasks,
    slice_batches,
    texts,
)
from flowsift.llm.groups import salt
from flowsift.llm.pack_plan import PlacementRun, plan_patterns, iter_placement_runs
from flowsift.llm.pretokens import read_vocabulary_file
from flowsift.llm.tokenizer import load_tokenizer
from flowsift.runtime.frames import broadcast_model, stash

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
_SLOTS_PER_ROW = 256


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into chunks of at most `capacity` tokens.

    `tokenizer_path` points to a `tokenizers` or SentencePiece file. Returns one row per chunk:
    `doc_id`, `start` (token offset within the document), `length`, `doc_tokens` and `token_ids`
    (little-endian unsigned 32-bit integers in one binary value).

    A null or empty text produces one chunk containing only `eos_id`. Rows with a null `doc_id` are
    dropped and the rest are deduplicated by `doc_id`; other columns are ignored. Texts are never
    truncated, and empty input returns no rows.
    """
    if capacity < 1:
        raise SettingsError("A sequence must hold at least one token.")
    spark = docs.sparkSession
    prepare_text_tasks(spark)
    tokenizer_broadcast = broadcast_model(
        spark, read_vocabulary_file(spark, tokenizer_path)
    )

    def chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_broadcast.value)
        for batch in slice_batches(batches):
            token_ids, offsets = tokenizer.token_ids(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = (
                ragged.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                * capacity
            )
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "token_ids": ragged.binary_array(
                        token_ids, ragged.lengths_to_offsets(lengths)
                    ),
                }
            )

    return texts(deduplicate_by_doc_id(docs)).mapInArrow(chunk_documents, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk, keyed by `doc_id` and `start`.

    Sequences are numbered from 0 and filled without gaps, up to a total `length` of `capacity`.
    Chunks of equal length are assigned in an order that depends only on their keys. All input
    columns are preserved, except that existing `sequence_id` and `offset` columns are replaced.
    Raises `SettingsError` if a length is null or not between 1 and `capacity`.
    """
    chunks = chunks.drop("sequence_id", "offset")
    chunk_struct = struct("*").alias("piece")
    salted = stash(
        chunks.select("length", salt("doc_id", "start").alias("salt"), chunk_struct)
    )
    counts = salted.groupBy("length", "salt").count()
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(salted.groupBy(valid_length).count().collect())
    if None in histogram:
        raise SettingsError(f"Every piece needs a length between 1 and {capacity}.")

    # Rank within each salt and then add an offset. This avoids the skew of sorting all chunks of a
    # common length in one task.
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = counts.select(
        "length", "salt", (running_count - col("count")).alias("shift")
    )
    rank_window = Window.partitionBy("length", "salt").orderBy(
        "piece.doc_id", "piece.start"
    )
    ranked = salted.join(rank_offsets, ["length", "salt"]).withColumn(
        "rank", col("shift") + row_number().over(rank_window) - 1
    )
    runs = np.fromiter(
        iter_placement_runs(plan_patterns(histogram, capacity)),
        (np.int64, len(PlacementRun._fields)),
    )
    slots = _explode_slots(
        chunks.sparkSession.createDataFrame(
            pa.table(list(runs.T), PlacementRun._fields)
        )
    )
    # Force a sort-merge join: the slots are exploded from a few literal rows, so the optimizer
    # would underestimate their size and broadcast them.
    assigned = ranked.join(slots.hint("merge"), ["length", "rank"])
    return assigned.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Build one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `lengths` and `token_ids`.

    `doc_ids` and `lengths` describe the chunks in order, for attention masks. `token_ids` is padded
    to `capacity`, unless `n_tokens` is a power of two and therefore already a usable length.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    pad_bytes = lit(pad_id.to_bytes(4, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        rpad(token_ids, (4 * padded_length).cast("int"), pad_bytes).alias("token_ids"),
    )


def _explode_slots(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per slot, splitting and repartitioning them first to avoid skew."""
    slot_ranges = runs.selectExpr(
        "*", f"explode(sequence(0L, packs * copies - 1, {_SLOTS_PER_ROW})) AS first_no"
    )
    last_index_expr = f"least(first_no + {_SLOTS_PER_ROW}, packs * copies) - 1"
    slots = slot_ranges.repartition("length", "first_rank", "first_no").selectExpr(
        "*", f"explode(sequence(first_no, {last_index_expr})) AS no"
    )
    return slots.selectExpr(
        "length",
        "first_rank + no AS rank",
        "first_pack + no DIV copies AS sequence_id",
        "offset + no % copies * length AS offset",
    )
