"""Build a corpus vocabulary table and aggregate its values per document.

Word frequencies are highly skewed, so documents are joined to the vocabulary in two parts. The most
frequent units (the head) are broadcast within a byte budget and summed map-side. The remaining
units (the tail) contain no hot keys and go through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, length, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsift.llm import ragged
from flowsift.llm.documents import prepare_text_tasks, slice_batches
from flowsift.llm.groups import select_top_within_budget
from flowsift.llm.units import Splitter, Units, find_indices
from flowsift.runtime.frames import broadcast_model

HEAD_BYTES = 24 * 2**20
_MAX_HEAD_UNIT_LENGTH = 4096
# A task flushes its buffered counts once they exceed this many bytes.
_COUNT_BUFFER_BYTES = 24 * 2**20

Measure = Callable[[pa.RecordBatch, Units], Mapping[str, np.ndarray]]


def count_units(corpus: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct `unit` in the `text` column, as bytes, with its `occurrences` count."""
    prepare_text_tasks(corpus.sparkSession)

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slice_batches(batches):
            units = split(batch["text"])
            occurrences = np.bincount(units.codes, minlength=len(units.vocabulary))
            yield pa.table({"unit": units.vocabulary, "occurrences": occurrences})

    partial_counts = corpus.select("text").mapInArrow(
        lambda batches: pre_aggregate(count_per_batch(batches), ["unit"]),
        "unit binary, occurrences bigint",
    )
    return partial_counts.groupBy("unit").agg(F.sum("occurrences").alias("occurrences"))


def pre_aggregate(
    counts: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums by `keys` using a bounded buffer. The key columns must come first."""
    buffer: list[pa.Table] = []
    for table in counts:
        buffer.append(table)
        if sum(part.nbytes for part in buffer) > _COUNT_BUFFER_BYTES:
            yield from _sum_by_keys(buffer, keys)
            buffer = []
    if buffer:
        yield from _sum_by_keys(buffer, keys)


def sum_over_units(
    corpus: DataFrame,
    split: Splitter,
    vocabulary: DataFrame,
    measure: Measure,
    metrics_ddl: str,
    head_bytes: int = HEAD_BYTES,
) -> DataFrame:
    """For each `doc_id`, sum the vocabulary's value columns over the units in its text.

    `vocabulary` is a materialised table of `unit`, `occurrences` and numeric value columns.
    Out-of-vocabulary units contribute 0. `measure` computes additional per-document metrics in the
    same pass over the texts, and `metrics_ddl` is their schema.
    """
    spark = corpus.sparkSession
    prepare_text_tasks(spark)
    value_schema = vocabulary.drop("unit", "occurrences").schema
    row_bytes = length("unit") + 4 + 8 * len(value_schema)
    short_units = vocabulary.where(length("unit") <= _MAX_HEAD_UNIT_LENGTH)
    head = select_top_within_budget(
        short_units, col("occurrences"), row_bytes, head_bytes
    ).drop("occurrences")
    head_broadcast = broadcast_model(spark, head.toArrow().combine_chunks())

    metrics_schema = StructType.fromDDL(metrics_ddl)
    key_schema = StructType.fromDDL("doc_id bigint, unit binary, times bigint")
    schema = StructType([*key_schema, *value_schema, *metrics_schema]).toNullable()
    partials = corpus.mapInArrow(
        partial(
            _head_sums_and_tails,
            split,
            head_broadcast,
            measure,
            to_arrow_schema(schema),
        ),
        schema,
    )
    # Per-document summary rows have a null unit, and null keys would all go to one task. Salt them
    # with a join key that is invalid UTF-8 and therefore cannot match any vocabulary entry.
    salted_key = concat(lit(b"\xff"), col("doc_id").cast("string").cast("binary"))
    partials = partials.withColumn("unit", coalesce("unit", salted_key))
    joined = partials.alias("doc").join(vocabulary.alias("tail"), "unit", "left")
    agg_exprs = [
        f"sum(coalesce(doc.{v}, times * tail.{v}, 0)) AS {v}"
        for v in value_schema.names
    ]
    agg_exprs += [f"max(doc.{name}) AS {name}" for name in metrics_schema.names]
    return joined.groupBy("doc_id").agg(*map(expr, agg_exprs))


def _sum_by_keys(tables: list[pa.Table], keys: Sequence[str]) -> list[pa.RecordBatch]:
    table = pa.concat_tables(tables)
    aggregations = [(name, "sum") for name in table.column_names[len(keys) :]]
    summed = table.group_by(keys, use_threads=False).aggregate(aggregations)
    return summed.rename_columns(table.column_names).to_batches()


def _head_sums_and_tails(
    split: Splitter,
    shared: Broadcast[pa.Table],
    measure: Measure,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row of head sums per document, and one count per (document, tail unit) pair."""
    head_units = shared.value["unit"].combine_chunks()
    # Append a 0 so that units missing from the head (index -1) contribute nothing.
    head_values = {
        name: np.append(shared.value[name].to_numpy(), 0)
        for name in shared.value.column_names[1:]
    }
    for batch in slice_batches(batches):
        units = split(batch["text"])
        indices = find_indices(units.vocabulary, head_units)[units.codes]
        sums = {
            name: ragged.segment_sums(column[indices], units.offsets)
            for name, column in head_values.items()
        }
        yield _pad_to_schema(
            schema, {"doc_id": batch["doc_id"], **sums, **measure(batch, units)}
        )

        in_tail = indices < 0
        pairs = (
            ragged.parent_indices(units.offsets)[in_tail] << 32 | units.codes[in_tail]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        doc_ids = batch["doc_id"].take(pairs >> 32)
        tail = units.vocabulary.take(pairs % 2**32)
        yield _pad_to_schema(schema, {"doc_id": doc_ids, "unit": tail, "times": counts})


def _pad_to_schema(
    schema: pa.Schema, columns: Mapping[str, pa.Array | np.ndarray]
) -> pa.RecordBatch:
    """Build a batch matching `schema`, filling missing columns with nulls."""
    num_rows = len(columns["doc_id"])
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
