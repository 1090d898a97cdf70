"""Helpers to create and configure Spark sessions."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from flowsift.runtime import files
from flowsift.runtime.scratch import new_scratch_path

Result = TypeVar("Result")

_TUNING_DEFAULTS = {
    # HotSpot does not JIT-compile methods above this bytecode size. A projection over all features
    # exceeds it under whole-stage codegen, and then runs ten times slower than without it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # By default, a skewed join key stays in one task if the next step groups by the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, even a tiny cached summary runs one task per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_MAX_CONCURRENT_JOBS = 8

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("flowsift")
    if master:
        builder = builder.master(master)
    options = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        **(conf or {}),
    }
    return tune_session(builder.config(map=options).getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the performance tuning defaults without overriding user settings."""
    for key, value in _TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, so that concurrent jobs are unaffected."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **conf}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application.

    Skipped if the package was loaded from an archive, as `--py-files` has already distributed it.
    """
    package = Path(__file__).resolve().parents[1]
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, package.name)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently to make use of idle cores.

    Results are returned in the order of `jobs`. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
