"""Reader for raw CSV capture files, stored in one directory per year."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from flowsift.catalog import DEFAULT_CATALOG, Catalog, validate_year
from flowsift.errors import MissingInputError
from flowsift.runtime import files, task_files
from flowsift.runtime.frames import broadcast_if_small, create_local_dataframe
from flowsift.runtime.reporting import log
from flowsift.runtime.scratch import new_scratch_path
from flowsift.runtime.session import tune_session
from flowsift.sources.captures import Captures
from flowsift.sources.tables import SCHEMAS

_MAX_OPEN_FILES = 16
_FILE_SCHEMA = "file_id bigint, dataset_year int, file_name string, header string"


class _CaptureFile(NamedTuple):
    """A capture's header, the path to scan and that path's `_metadata.file_name`.

    If Spark cannot read the capture in place, `path` points to a scratch copy of `original`.
    """

    header: str | None = None
    path: str | None = None
    scan_name: str | None = None
    original: str | None = None


def read_capture_folder(
    spark: SparkSession, raw_dir: str, year: int, catalog: Catalog = DEFAULT_CATALOG
) -> Captures:
    """Read the captures in `<raw_dir>/<year>`, logging and skipping unreadable files.

    Only the listing and the header lines are fetched eagerly; the rest is one splittable scan.
    File IDs are assigned in name order. A scan cannot count lines across splits, so `line_no` is
    unique within a file but is not the actual line number.
    """
    directory = files.join(raw_dir, validate_year(year))
    names = files.list_files(tune_session(spark), directory)
    if not any(name.endswith(".csv") for name in names):
        log.warning("There are no CSV files in %s.", directory)
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        entries = list(
            pool.map(lambda name: _open_capture(spark, directory, name), names)
        )

    listing = [
        (i, year, name, item.header)
        for i, (name, item) in enumerate(zip(names, entries))
    ]
    to_scan = {i: item for i, item in enumerate(entries) if item.header}
    copies = [
        ([item.original], item.path) for item in to_scan.values() if item.original
    ]
    if copies:
        copy_tasks = create_local_dataframe(
            spark, copies, "sources array<string>, target string"
        )
        task_files.for_each_row(copy_tasks, task_files.concatenate)
    captures = Captures.of(
        create_local_dataframe(spark, listing, _FILE_SCHEMA),
        _read_capture_lines(spark, to_scan),
        catalog,
    )
    return replace(captures, headers_in_lines=True)


def _open_capture(spark: SparkSession, directory: str, name: str) -> _CaptureFile:
    if not name.endswith(".csv"):
        return _CaptureFile()
    path = files.join(directory, name)
    try:
        header = files.read_first_line(spark, path).decode(
            "utf-8-sig", errors="replace"
        )
    except (Py4JError, PySparkException, MissingInputError) as error:
        log.warning("Cannot read %s: %s", path, error)
        return _CaptureFile()
    original = None
    if name.startswith(("_", ".")) or ":" in name:
        # Spark skips names starting with "_" or "." as hidden files, and Hadoop fails on colons.
        original = files.qualify_path(spark, path)
        path = f"{new_scratch_path(spark, 'capture')}.csv"
    _, hadoop_path = files.get_fs_and_path(spark, path)
    return _CaptureFile(
        header, path, hadoop_path.toUri().getRawPath().rpartition("/")[2], original
    )


def _read_capture_lines(
    spark: SparkSession, captures: dict[int, _CaptureFile]
) -> DataFrame:
    if not captures:
        return create_local_dataframe(spark, [], SCHEMAS["capture_lines"])
    rows = [(file_id, item.scan_name) for file_id, item in captures.items()]
    file_ids = broadcast_if_small(
        create_local_dataframe(spark, rows, "file_id bigint, scan_name string")
    )
    return (
        spark.read.text([files.escape_glob(item.path) for item in captures.values()])
        .selectExpr("binary(value) AS line_bytes", "_metadata.file_name AS scan_name")
        # Assign IDs directly after the scan so that they are deterministic across task retries.
        .selectExpr("*", "monotonically_increasing_id() AS line_no")
        .join(file_ids, "scan_name")
        .select("file_id", "line_no", "line_bytes")
    )
