"""Incrementally update the preprocessed flows as capture files are delivered or redelivered."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flowsift.catalog import DEFAULT_CATALOG, Catalog, feature_schema
from flowsift.jobs.preprocess import route_lines
from flowsift.jobs.workspace import Workspace
from flowsift.runtime import files
from flowsift.runtime.frames import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
    read_or_empty,
    materialize_summary,
    write_and_reload,
)
from flowsift.runtime.reporting import log
from flowsift.sources.captures import IS_LOADED, Captures

_LEDGER_SCHEMA = "file_id bigint, dataset_year int, file_name string, delivered_at timestamp, status string"
# Hash the file name for the partition key, since the raw name may be too long or unsafe in a path.
_FILE_KEY = "concat(dataset_year, '-', sha2(file_name, 256)) AS file_key"
_MAX_FILES_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class DeliveredFlows:
    """A table of rows from each file's latest loadable delivery, plus a delivery ledger.

    Each file is keyed by year and name and has its own partition, so a redelivery overwrites only
    that partition. The ledger is written last, so an interrupted batch is reapplied on retry.
    """

    workspace: Workspace
    catalog: Catalog = DEFAULT_CATALOG

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return read_or_empty(self.workspace.spark, self._table, self._schema).drop(
            "file_key"
        )

    def ledger(self) -> DataFrame:
        """Return all processed deliveries, including skipped ones."""
        return read_or_empty(self.workspace.spark, self._ledger, _LEDGER_SCHEMA)

    def apply(self, incoming: Captures, families: DataFrame) -> None:
        """Ingest unprocessed deliveries, regardless of their arrival order or batching."""
        ledger = self.ledger()
        new_deliveries = materialize_summary(
            incoming.files.join(ledger, "file_id", "left_anti")
        )
        if new_deliveries.isEmpty():
            log.info("No new deliveries.")
            return
        latest_deliveries = (
            ledger.unionByName(new_deliveries.select(*ledger.columns))
            .filter(IS_LOADED)
            .groupBy("dataset_year", "file_name")
            .agg(expr("max_by(file_id, struct(delivered_at, file_id)) AS file_id"))
        )
        files_to_load = materialize_summary(
            new_deliveries.join(latest_deliveries, "file_id", "left_semi").selectExpr(
                "*", _FILE_KEY
            )
        )
        if not files_to_load.isEmpty():
            self._replace_files(incoming.restricted_to(files_to_load), families)
        new_deliveries.select(*ledger.columns).hint("rebalance").write.mode(
            "append"
        ).parquet(self._ledger)

    def _replace_files(self, captures: Captures, families: DataFrame) -> None:
        file_lookup = broadcast_if_small(
            captures.files.select("file_id", "file_name", "file_key")
        )
        empty_df = create_local_dataframe(self.workspace.spark, [], self._schema)
        valid_rows = (
            route_lines(captures, families)
            .filter("reason IS NULL")
            .join(file_lookup, "file_id")
        )
        writer = (
            valid_rows.selectExpr(*empty_df.columns)
            .write.mode("overwrite")
            .partitionBy("file_key")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(self._table)

        # Dynamic overwrite skips deliveries with no rows, so clear their stale partitions here.
        file_keys = collect_bounded(
            captures.files.select("file_key"), _MAX_FILES_PER_BATCH, "deliveries"
        )
        stale_rows = (
            read_or_empty(self.workspace.spark, self._table, self._schema)
            .filter(col("file_key").isin(file_keys[0].to_pylist()))
            .join(file_lookup, "file_id", "left_anti")
        )
        for row in stale_rows.select("file_key").distinct().collect():
            write_and_reload(
                empty_df.drop("file_key"),
                files.join(self._table, f"file_key={row.file_key}"),
            )

    @property
    def _table(self) -> str:
        return self.workspace.output("delivered_flows")

    @property
    def _ledger(self) -> str:
        return self.workspace.output("applied_deliveries")

    @property
    def _schema(self) -> str:
        feature_ddl = feature_schema(feature.column for feature in self.catalog)
        return (
            "dataset_year int, file_name string, line_no bigint, file_id bigint, route string, "
            f"family string, {feature_ddl}, file_key string"
        )
