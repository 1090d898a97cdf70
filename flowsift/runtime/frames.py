"""Helpers to materialize, broadcast and collect DataFrames, guarded by size checks."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsift.errors import TooLargeError
from flowsift.runtime import files
from flowsift.runtime.scratch import new_scratch_path

SMALL_ROWS = 20_000
SMALL_BYTES = 8 * 2**20
MAX_MODEL_BYTES = 512 * 2**20
_BYTES_WORTH_A_TASK = 256 * 2**10
_SMALLEST_SPLIT_BYTES = 4 * 2**20


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimizer knows its size.

    Each row is a sequence in column order, or a dict keyed by column name (missing keys are null).
    """
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def write_and_reload(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    reloaded = frame.sparkSession.read.schema(frame.schema).parquet(
        files.escape_glob(path)
    )
    return reloaded.selectExpr(*frame.columns) if partition_by else reloaded


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(files.escape_glob(path))


def stash(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage, truncating its lineage."""
    return write_and_reload(
        frame, new_scratch_path(frame.sparkSession, "table"), partition_by
    )


@contextmanager
def persisted(frame: DataFrame) -> Iterator[None]:
    """Persist a DataFrame within the context, so that multiple actions compute it only once."""
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()


def materialize_summary(frame: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Materialize a summary so that it is computed once and the optimizer knows its actual size.

    Small results are kept in driver memory; larger ones are written in full to scratch storage.
    """
    with persisted(frame):
        head = frame.limit(max_rows + 1).toArrow()
        if head.num_rows > max_rows or head.nbytes > SMALL_BYTES:
            return stash(frame)
    return frame.sparkSession.createDataFrame(head, frame.schema)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed or materialized DataFrame if it is small.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(frame) if size_in_bytes(frame) <= SMALL_BYTES else frame


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model to all executors, or raise if it is too large for every task to hold."""
    size = model_size_in_bytes(model)
    if size > MAX_MODEL_BYTES:
        raise TooLargeError(
            f"A model of {size:,} bytes exceeds the bound of {MAX_MODEL_BYTES:,}."
        )
    return spark.sparkContext.broadcast(model)


def model_size_in_bytes(model: object) -> int:
    """Return the serialized size of a model without copying its arrays."""
    buffers: list[pickle.PickleBuffer] = []
    pickled = pickle.dumps(model, protocol=5, buffer_callback=buffers.append)
    return len(pickled) + sum(buffer.raw().nbytes for buffer in buffers)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame to Arrow, raising rather than truncating beyond `max_rows`."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"There are more than {max_rows:,} {description}.")
    return table


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a small file-backed DataFrame to parallelize expensive per-row work.

    Streams, and tables with enough input splits for the cluster, are returned without a shuffle.
    """
    if frame.isStreaming:
        return frame
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size = size_in_bytes(frame)
    num_tasks = min(cores, size // _BYTES_WORTH_A_TASK)
    if (
        num_tasks < 2
        or size >= cores * _SMALLEST_SPLIT_BYTES
        or len(frame.inputFiles()) >= num_tasks
    ):
        return frame
    return frame.repartition(num_tasks)


def size_in_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size: measured if file-backed or materialized, otherwise estimated."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
