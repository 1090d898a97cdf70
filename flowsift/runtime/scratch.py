"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

from flowsift.errors import MissingInputError
from flowsift.runtime import files

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_roots_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under `spark.checkpoint.dir` that lasts until the application ends."""
    return files.join(
        _get_or_create_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex[:12]}"
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_or_create_scratch_root(spark: SparkSession) -> str:
    """Return the application's scratch directory, created on first use and deleted on JVM exit."""
    shared_dir = _get_shared_dir(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    with _scratch_roots_lock:
        if key not in _scratch_roots:
            root = files.join(shared_dir, f"flowsift-{uuid.uuid4().hex}")
            fs, hadoop_path = files.get_fs_and_path(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_roots[key] = fs.makeQualified(hadoop_path).toString()
        return _scratch_roots[key]


def _get_shared_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise MissingInputError(
        "Set spark.checkpoint.dir to a folder that all executors share."
    )
