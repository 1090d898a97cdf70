"""Parquet streaming sources: watch a directory for new files, or replay an archived table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from flowsift.errors import MissingInputError
from flowsift.jobs.workspace import Workspace
from flowsift.runtime import files
from flowsift.runtime.frames import size_in_bytes, write_and_reload
from flowsift.runtime.session import tune_session
from flowsift.sources.tables import SCHEMAS, read_table, table_path

_MIN_FILE_BYTES = 512 * 2**10
_MAX_FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the table's declared schema.

    Existing files must have all declared columns, or a missing feature would be read as nulls.
    """
    if not files.exists(tune_session(spark), source_dir):
        raise MissingInputError(f"There is no folder {source_dir} to stream from.")
    escaped_path = files.escape_glob(source_dir)
    declared_df = spark.read.schema(SCHEMAS[table_name]).parquet(escaped_path)
    if declared_df.inputFiles():
        missing_columns = sorted(
            set(declared_df.columns) - set(spark.read.parquet(escaped_path).columns)
        )
        if missing_columns:
            raise MissingInputError(
                f"The files in {source_dir} lack the columns {missing_columns}."
            )
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(escaped_path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    workspace: Workspace,
    num_batches: int = 3,
) -> DataFrame:
    """Replay an archived table in micro-batches to backfill a streaming job.

    A table with at least `num_batches` files is streamed in place. Otherwise it is first
    repartitioned into the workspace. This is done only once, because a restarted stream would
    treat rewritten files as new data.
    """
    archive_df = read_table(spark, data_dir, table_name)
    source_dir, num_files = table_path(data_dir, table_name), len(
        archive_df.inputFiles()
    )
    if num_files < num_batches:
        source_dir = workspace.output("replayed", table_name)
        if not files.exists(spark, files.join(source_dir, "_SUCCESS")):
            max_files_by_size = size_in_bytes(archive_df) // (
                num_batches * _MIN_FILE_BYTES
            )
            files_per_batch = max(
                1, min(max_files_by_size, spark.sparkContext.defaultParallelism)
            )
            write_and_reload(
                archive_df.repartition(num_batches * files_per_batch), source_dir
            )
        num_files = sum(
            name.endswith(".parquet") for name in files.list_files(spark, source_dir)
        )
    return read_parquet_stream(
        spark,
        source_dir,
        table_name,
        min(math.ceil(num_files / num_batches), _MAX_FILES_PER_BATCH),
    )
