"""Upserts into a plain Parquet table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowsift.runtime import files
from flowsift.runtime.frames import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
    persisted,
)

_MAX_PARTITIONS = 100_000
# Version directories are reused in rotation, so a reader's snapshot survives two further upserts.
_RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key that supports a single writer and concurrent readers.

    Parquet files are immutable, so upserts are copy-on-write: each affected partition is written
    once, as a new version alongside the current one. The `current.json` manifest, which maps each
    partition to its version, is then replaced atomically. Readers see either the old or the new
    snapshot, even if the writer fails partway through.

    `partition` names a non-null date or integer column whose value never changes for a given key.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    partition: str | None = None

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first upsert."""
        return self._load(self._current())

    def upsert(self, changes_df: DataFrame, delete_if: str = "false") -> None:
        """Idempotently update rows whose keys match `changes_df` and insert rows with new keys.

        A change that matches the SQL predicate `delete_if` deletes the row with that key instead.
        """
        current_versions = self._current()
        with persisted(changes_df):
            partitions_df = changes_df.groupBy(expr(self._part)).agg(
                expr(f"every({delete_if})")
            )
            affected_partitions = collect_bounded(
                partitions_df, _MAX_PARTITIONS, "partitions"
            )
            is_delete_only = dict(zip(*affected_partitions.to_pydict().values()))
            if not is_delete_only:
                return
            existing_df = self._load(
                {
                    part: current_versions[part]
                    for part in is_delete_only
                    if part in current_versions
                }
            )
            unchanged_df = existing_df.join(changes_df, list(self.keys), "left_anti")
            new_versions = {
                part: (current_versions.pop(part, -1) + 1) % _RETAINED_VERSIONS
                for part in is_delete_only
            }
            if any(is_delete_only.values()):
                nonempty_partitions = {
                    row.part
                    for row in unchanged_df.selectExpr(self._part).distinct().collect()
                }
                new_versions = {
                    p: v
                    for p, v in new_versions.items()
                    if p in nonempty_partitions or not is_delete_only[p]
                }
            self._write(
                unchanged_df.unionByName(changes_df.filter(f"NOT ({delete_if})")),
                new_versions,
            )
        self._publish(current_versions | new_versions)

    def _write(self, df: DataFrame, versions: Mapping[str, int]) -> None:
        versions_df = create_local_dataframe(
            self.spark, versions.items(), "part string, version int"
        )
        versioned_df = df.selectExpr("*", self._part).join(
            broadcast_if_small(versions_df), "part"
        )
        writer = versioned_df.hint("rebalance", "part").write.partitionBy(
            "part", "version"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._rows
        )

    def _publish(self, versions: Mapping[str, int]) -> None:
        files.write_json(self.spark, self._pointer, versions)

    def _current(self) -> dict[str, int]:
        if not files.exists(self.spark, self._pointer):
            return {}
        return files.read_json(self.spark, self._pointer)

    def _load(self, versions: Mapping[str, int]) -> DataFrame:
        if not versions:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = (
            files.join(self._rows, f"part={p}", f"version={v}")
            for p, v in versions.items()
        )
        return self.spark.read.schema(self.schema).parquet(
            *map(files.escape_glob, paths)
        )

    @property
    def _part(self) -> str:
        return f"string({self.partition or 0}) AS part"

    @property
    def _rows(self) -> str:
        return files.join(self.folder, "rows")

    @property
    def _pointer(self) -> str:
        return files.join(self.folder, "current.json")
