"""Small-file I/O and directory listings on any Hadoop-compatible file system.

Tables go through Spark's readers and writers. This module is for what they do not cover: single
JSON documents, model files and the header line of a capture.
"""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

from flowsift.errors import MissingInputError


def join(base: str, *parts: object) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base).rstrip("/"), *map(str, parts)])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_raw_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Like `get_fs_and_path`, but bypass checksum files, whose names cannot contain a colon."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    checksum_fs_class = "org.apache.hadoop.fs.ChecksumFileSystem"
    if is_instance_of(spark.sparkContext._gateway, fs, checksum_fs_class):
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return a file's size in bytes, or 0 if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.exists(hadoop_path) else 0


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted file names (non-recursive), or an empty list if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        item.getPath().getName() for item in fs.listStatus(hadoop_path) if item.isFile()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_first_line(spark: SparkSession, path: str) -> bytes:
    """Read a file's first line, excluding the line terminator."""
    hadoop = spark._jvm.org.apache.hadoop
    line = hadoop.io.Text()
    stream = _open_input_stream(spark, path)
    try:
        hadoop.util.LineReader(stream).readLine(line)
    finally:
        stream.close()
    return bytes(line.copyBytes())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    stream = _open_input_stream(spark, path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file via a temp file and rename, so that `path` never holds a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = get_fs_and_path(spark, path)
    temp_path = hadoop.Path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.exists(target_path) and fs.rename(temp_path, target_path):
        return
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(temp_path, target_path, rename_options)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a single JSON document as UTF-8, preserving full numeric precision."""
    text = json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False)
    write_bytes(spark, path, f"{text}\n".encode())


def _open_input_stream(spark: SparkSession, path: str) -> JavaObject:
    fs, hadoop_path = get_raw_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise MissingInputError(f"{path} is missing.")
    return fs.open(hadoop_path)
