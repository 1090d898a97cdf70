"""Queries that label, clean and route the typed flow archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowsift.catalog import FEATURES
from flowsift.jobs.preprocess import FLOWS_TABLE
from flowsift.jobs.workspace import Workspace
from flowsift.operators.cleaning import clean_features, cleaning_report, with_route
from flowsift.plans.inputs import Archive
from flowsift.runtime.frames import write_and_reload
from flowsift.runtime.reporting import log
from flowsift.sources.routed_csv import read_routed_csv, write_routed_csv
from flowsift.sources.tables import read_catalog, read_table


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw label with its family, route, and flow counts per label and family.

    Labels are aggregated before the family lookup, so each label is mapped only once.
    """
    archive = Archive(spark, data_dir)
    counts = (
        archive.table.groupBy("label").agg(expr("count(*) AS label_flows")).dropna()
    )
    return with_route(archive.with_family(counts)).selectExpr(
        "label",
        "family",
        "route",
        "label_flows",
        "sum(label_flows) OVER (PARTITION BY family) AS family_flows",
    )


def clean_and_route_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean all flows, add family and route, and write the result partitioned by route."""
    path = Workspace.at(spark, out_dir).output(FLOWS_TABLE)
    flows = write_and_reload(
        _load_cleaned_flows(spark, data_dir), path, partition_by=["route"]
    )
    invalid_count = flows.filter("route = 'invalid'").count()
    if invalid_count:
        log.warning(
            "%d flows have an invalid label and belong to neither side.", invalid_count
        )
    return flows


def reload_routed_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned benign and attack flows to CSV and read them back."""
    csv_dir = Workspace.at(spark, out_dir).output("csv")
    catalog = read_catalog(spark, data_dir)
    write_routed_csv(_load_cleaned_flows(spark, data_dir), csv_dir, catalog)
    return read_routed_csv(spark, csv_dir, catalog)


def feature_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputed and clipped value counts and the cleaned range per year and feature."""
    return cleaning_report(read_table(spark, data_dir, "flows"), ["dataset_year"])


def _load_cleaned_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    flows = archive.with_family(archive.everything())
    return clean_features(flows.selectExpr("flow_id", "route", "family", *FEATURES))
