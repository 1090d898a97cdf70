"""Streaming sinks for appending rows and upserting aggregates."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowsift.runtime.scratch import is_local_mode
from flowsift.sources.keyed_table import KeyedTable

# Late flows are never dropped, so no watermark evicts state. RocksDB keeps it on disk, off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_start_lock = threading.Lock()


def start_append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to a Parquet table. The sink's metadata log gives Spark readers exactly-once output.

    With a `trigger_interval` such as '1 minute', the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return _start_query(df.sparkSession, writer, checkpoint, trigger_interval)


def start_upsert_stream(
    aggregates_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch's updated groups. Values are cumulative, so replay is idempotent."""
    writer = aggregates_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    return _start_query(
        aggregates_df.sparkSession, writer, checkpoint, trigger_interval
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with the state store config temporarily applied to the session.

    The query copies the session config at startup, so the previous values can then be restored.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _start_lock, ExitStack() as stack:
        for key, value in _get_state_store_conf(spark).items():
            previous_value = spark.conf.get(key, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the state store config, capping shuffle partitions at one per core in local mode.

    The cap limits overhead, because every state partition writes files in every micro-batch.
    """
    conf = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_DEFAULTS.items()
    }
    if is_local_mode(spark):
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            spark.sparkContext.defaultParallelism,
        )
        conf[_SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
    return conf
