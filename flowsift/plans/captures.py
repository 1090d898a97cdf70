"""Queries that validate, parse and preprocess raw CSV captures."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.catalog import DEFAULT_CATALOG, LABEL_HEADER, YEARS, Catalog
from flowsift.errors import NotEnoughDataError
from flowsift.functions.literals import string, strings
from flowsift.functions.numbers import is_numeric_text
from flowsift.jobs import preprocess
from flowsift.jobs.deliveries import DeliveredFlows
from flowsift.jobs.workspace import Workspace
from flowsift.runtime.frames import (
    broadcast_if_small,
    create_local_dataframe,
    stash,
    union_all,
)
from flowsift.runtime.reporting import log, report_findings
from flowsift.runtime.session import run_concurrently
from flowsift.sources.capture_folders import read_capture_folder
from flowsift.sources.captures import IS_LOADED, Captures
from flowsift.sources.tables import default_families, read_table

_LINE_TYPE_FILTERS = {
    "data_rows": "defect IS NULL",
    "empty_lines": "defect = 'empty_line'",
    "header_lines": "defect = 'header_line'",
    "overlong_lines": "defect = 'overlong_line'",
}
_YEAR_TOTALS_SCHEMA = (
    "dataset_year int, total_samples bigint, benign_samples bigint, attack_samples bigint, "
    "dropped_samples bigint, total_features int"
)


def parse_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the data rows of all loadable files into one typed table, unioned by column name.

    No cleaning is applied: fields that are not finite numbers become null. Unreadable files and
    lines are reported and skipped.
    """
    captures = Captures.from_tables(spark, data_dir)
    workspace = Workspace.at(spark, out_dir)
    captures.report_file_problems(workspace.statistics())
    columns = ["file_id", "line_no", "dataset_year", *captures.features, "label"]
    lines = stash(captures.typed_lines().selectExpr(*columns, "defect"))
    skipped_counts = (
        lines.filter("defect IS NOT NULL").groupBy("file_id", "defect").count()
    )
    report_findings(
        "Counts of skipped lines", skipped_counts, workspace.statistics("skipped_lines")
    )
    return lines.filter("defect IS NULL").drop("defect")


def capture_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's status and, if loadable, its column, line type and distinct label counts."""
    captures = Captures.from_tables(spark, data_dir, DEFAULT_CATALOG)
    agg_exprs = {
        name: f"count_if({condition})" for name, condition in _LINE_TYPE_FILTERS.items()
    }
    agg_exprs["distinct_labels"] = "count(DISTINCT if(defect IS NULL, label, NULL))"
    counts = (
        captures.split_lines()
        .groupBy("file_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
    count_exprs = [
        f"if({IS_LOADED}, coalesce({n}, 0), NULL) AS {n}"
        for n in ["n_columns", *agg_exprs]
    ]
    profile = captures.files.join(counts, "file_id", "left")
    return profile.selectExpr("file_id", "status", *count_exprs)


def capture_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded files and data rows with and without each feature column, per year."""
    captures = Captures.from_tables(spark, data_dir)
    lines_by_file = captures.split_lines().groupBy("file_id")
    row_counts = lines_by_file.agg(F.expr("count_if(defect IS NULL) AS size"))
    agg_exprs = [
        "count_if(is_present) AS files_with",
        "count_if(NOT is_present) AS files_without",
        "sum(if(is_present, size, 0)) AS rows_with",
        "sum(if(is_present, 0, size)) AS rows_without",
    ]
    return (
        captures.files.filter(IS_LOADED)
        .join(row_counts, "file_id", "left")
        .selectExpr("*", "posexplode(wanted_names) AS (feature_no, header_name)")
        .filter("header_name IS NOT NULL")
        .selectExpr(
            "dataset_year",
            f"{strings(captures.features)}[feature_no] AS feature",
            "header_name",
            "array_contains(names, header_name) AS is_present",
            "coalesce(size, 0) AS size",
        )
        .groupBy("dataset_year", "feature", "header_name")
        .agg(*map(F.expr, agg_exprs))
    )


def capture_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per year whether each CSV column is numeric, ignoring blanks, and is a feature."""
    captures = Captures.from_tables(spark, data_dir)
    field_counts = (
        captures.split_lines()
        .filter("defect IS NULL")
        .selectExpr("file_id", "posexplode(fields) AS (position, field)")
        .filter("trim(field) != ''")
        .groupBy("file_id", "position")
        .agg(
            F.expr("count(*) AS filled"),
            F.expr(f"count_if(NOT {is_numeric_text('field')}) AS text"),
        )
    )
    header_columns = (
        captures.files.filter(IS_LOADED)
        .selectExpr("*", "posexplode(names) AS (position, column_name)")
        .filter(f"column_name != {string(LABEL_HEADER)}")
        .filter("position = array_position(names, column_name) - 1")
    )
    agg_exprs = [
        "coalesce(sum(filled), 0) AS filled_fields",
        "coalesce(sum(text), 0) AS text_fields",
        "coalesce(sum(text), 0) = 0 AS is_numeric",
        "any(array_contains(array_compact(wanted_names), column_name)) AS is_selected",
    ]
    return (
        header_columns.join(field_counts, ["file_id", "position"], "left")
        .groupBy("dataset_year", "column_name")
        .agg(*map(F.expr, agg_exprs))
    )


def preprocess_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return row counts per family with yearly totals, and write each year's statistics JSON."""
    captures = Captures.from_tables(spark, data_dir)
    workspace = Workspace.at(spark, out_dir)
    routed_lines = preprocess.route_lines(
        captures, read_table(spark, data_dir, "label_families")
    )
    counts = preprocess.count_lines(routed_lines)

    def save_statistics(year: int) -> dict:
        return preprocess.save_statistics(
            captures, year, counts, workspace.for_year(year)
        )

    statistics = run_concurrently(
        spark, [partial(save_statistics, year) for year in YEARS]
    )
    totals = create_local_dataframe(spark, statistics, _YEAR_TOTALS_SCHEMA)
    return (
        counts.filter("family IS NOT NULL")
        .selectExpr("dataset_year", "family", "lines AS family_samples")
        .join(broadcast_if_small(totals), "dataset_year")
    )


def preprocess_captures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: tuple[int, ...] = YEARS,
) -> DataFrame:
    """Run the preprocessing stage for each year and return its stored benign and attack flows."""
    captures = Captures.from_tables(spark, data_dir)
    families = read_table(spark, data_dir, "label_families")
    job = partial(
        _preprocess_or_warn, families=families, workspace=Workspace.at(spark, out_dir)
    )
    flows = union_all(
        run_concurrently(spark, [partial(job, captures, year) for year in years])
    )
    return flows.selectExpr(
        "file_id", "line_no", "dataset_year", "route", "family", *captures.features
    )


def preprocess_folders(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    years: tuple[int, ...] = YEARS,
    families: DataFrame | None = None,
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Like `preprocess_captures`, but read CSV files from the `<raw_dir>/<year>` directories."""
    workspace = Workspace.at(spark, out_dir)
    families = default_families(spark) if families is None else families

    def preprocess_year_folder(year: int) -> DataFrame:
        captures = read_capture_folder(spark, raw_dir, year, catalog)
        file_names = broadcast_if_small(captures.files.select("file_id", "file_name"))
        flows = _preprocess_or_warn(captures, year, families, workspace).join(
            file_names, "file_id"
        )
        return flows.selectExpr(
            "dataset_year", "file_name", "route", "family", *captures.features
        )

    return union_all(
        run_concurrently(
            spark, [partial(preprocess_year_folder, year) for year in years]
        )
    )


def upsert_redelivered_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert deliveries into a stored table, batched by arrival time, and return the table.

    The result holds the rows of each file's latest loadable delivery. Reruns with the same
    `out_dir` are incremental and read only new deliveries.
    """
    captures = Captures.from_tables(spark, data_dir)
    families = read_table(spark, data_dir, "label_families")
    table = DeliveredFlows(Workspace.at(spark, out_dir), captures.catalog)
    captures.report_file_problems(table.workspace.statistics())

    arrival_ts = "unix_micros(delivered_at)"
    min_ts, max_ts = captures.files.selectExpr(
        f"min({arrival_ts})", f"max({arrival_ts})"
    ).first()
    for batch in range(batches if min_ts is not None else 0):
        cutoff_ts = min_ts + (max_ts - min_ts) * (batch + 1) // batches
        delivered_files = captures.files.filter(f"{arrival_ts} <= {cutoff_ts}")
        table.apply(replace(captures, files=delivered_files), families)
    return table.read()


def _preprocess_or_warn(
    captures: Captures, year: int, families: DataFrame, workspace: Workspace
) -> DataFrame:
    """Preprocess one year; if no file is loadable, log it and return no rows so others can run."""
    try:
        return preprocess.preprocess_year(
            captures, year, families, workspace.for_year(year)
        )[0]
    except NotEnoughDataError as error:
        log.error("%s", error)
        return (
            preprocess.route_lines(captures, families)
            .limit(0)
            .selectExpr("*", "0L AS flow_id")
        )
