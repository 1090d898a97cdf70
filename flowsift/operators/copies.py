"""Deduplication by `flow_id`, needed because sensors provide at-least-once delivery."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsift.runtime.session import ship_package


def deduplicate_flows(flows: DataFrame, is_thinned: bool = False) -> DataFrame:
    """Keep one row per `flow_id` in a batch DataFrame or over the lifetime of a stream.

    Spark deduplicates map-side before the shuffle in batch queries, but not in streaming queries.
    Streams are therefore deduplicated within each Arrow batch first, to limit skew from a stuck
    sensor resending the same flow. Set `is_thinned` if that step has already been applied.
    """
    if flows.isStreaming and not is_thinned:
        ship_package(flows.sparkSession)
        flows = flows.mapInArrow(thin_out, flows.schema)
    return flows.dropDuplicates(["flow_id"])


def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by `flow_id`."""
    for batch in batches:
        yield batch.take(np.unique(batch["flow_id"].to_numpy(), return_index=True)[1])
