"""The document table contract shared by all operators, and helpers to read text in Python tasks.

A document table has an integer `doc_id` and a string `text`. Edge cases are handled as follows:

- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
- Texts are never truncated.
- Row-wise operators return a result for every row, regardless of its id.
- Operators that join or group by id call `deduplicate_by_doc_id`, which drops null ids and keeps
  one row per id.
- Other columns are ignored regardless of name, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
)

from flowsift.llm.ragged import split_by_size
from flowsift.runtime.frames import broadcast_if_small, stash
from flowsift.runtime.session import ship_package, tune_session

# Bytes of text a Python task processes at once. Its working arrays are a few dozen times larger.
SLICE_BYTES = 2 * 2**20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, the sanitized `text` and any extra columns."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(doc_id, sanitize_text().alias("text"), *extra_cols)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and keep one row per `doc_id`, choosing the row whose text sorts first.

    The duplicate check reads only the ids, so texts are not shuffled when ids are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.select("doc_id").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = struct("*")
    first_row = min_by(row, struct(sanitize_text(), to_json(row)))
    return docs.groupBy("doc_id").agg(first_row.alias("row")).select("row.*")


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `ids`."""
    return _filter_by_id(docs, ids.select("doc_id").distinct(), "left_semi")


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids`."""
    return _filter_by_id(docs, ids.select("doc_id"), "left_anti")


def assign_fold(num_folds: int) -> Column:
    """Return a zero-based fold: the CRC-32 of `doc_id` as a decimal string, modulo `num_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and limit Arrow batches to about one slice, unless configured.

    The JVM and the Python worker each buffer a few batches off-heap, at 64 MB each by default.
    """
    ship_package(tune_session(spark))
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES * 15 // 16)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `max_bytes` of text; a longer text gets its own slice."""
    for batch in batches:
        for start, end in split_by_size(byte_lengths(batch["text"]), max_bytes):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of the sanitized `text` column as an Arrow UDF."""
    prepare_text_tasks(spark)

    def apply_in_slices(values: pa.Array) -> pa.Array:
        spans = split_by_size(byte_lengths(values), SLICE_BYTES)
        return pa.concat_arrays([func(values[start:end]) for start, end in spans])

    return arrow_udf(apply_in_slices, return_type)(sanitize_text())


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(stash(ids))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)
