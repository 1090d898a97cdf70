"""Input tables, each stored as a `<name>.parquet` file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.catalog import DEFAULT_FAMILIES, Catalog, Feature, feature_schema
from flowsift.errors import MissingInputError
from flowsift.runtime import files
from flowsift.runtime.frames import collect_bounded, create_local_dataframe
from flowsift.runtime.session import tune_session

FEATURE_SCHEMA = feature_schema()

SCHEMAS = {
    # Historical labelled flows, typed but not cleaned. IDs are unique.
    "flows": (
        "flow_id bigint, dataset_year int, src_ip string, dst_ip string, started_at timestamp, "
        f"{FEATURE_SCHEMA}, label string"
    ),
    # Unlabelled flows from sensors. May contain late-arriving records and duplicate IDs.
    "live_flows": (
        "flow_id bigint, sensor_id bigint, src_ip string, dst_ip string, started_at timestamp, "
        f"sent_at timestamp, {FEATURE_SCHEMA}"
    ),
    # One row per CSV file delivery, including the header line.
    "capture_files": (
        "file_id bigint, dataset_year int, file_name string, delivered_at timestamp, header string"
    ),
    # Raw lines of the capture files, excluding the header.
    "capture_lines": "file_id bigint, line_no bigint, line_bytes binary",
    # Selected features and their header names for each dataset year.
    "feature_catalog": "feature string, feature_no int, name_2017 string, name_2018 string",
    # Lookup table from attack label to attack family.
    "label_families": "label string, family string",
    # Past training runs. The next two tables hold their logged detector and classifier outputs.
    "training_runs": (
        "run_id bigint, dataset_year int, started_at timestamp, class_names array<string>"
    ),
    "detector_scores": (
        "score_id bigint, run_id bigint, label string, ae_mse double, rf_proba double"
    ),
    "classifier_logits": "sample_id bigint, run_id bigint, class_no int, logits array<double>",
    # Settings of saved bundles. The next two tables hold their network layers and tree nodes.
    "model_bundles": (
        "model_id bigint, dataset_year int, created_at timestamp, "
        "scaler array<struct<feature: string, lower: double, upper: double, mean: double, "
        "std: double>>, class_names array<string>, strategy string, ae_weight double, "
        "threshold double, tpr double, fpr double, prec double, f1 double, "
        "levels array<struct<percentile: double, threshold: double, prec: double>>, "
        "mse_min double, mse_max double, mse_mean double, mse_std double, mse_median double, "
        "mse_p90 double, mse_p95 double, mse_p99 double"
    ),
    "model_layers": (
        "model_id bigint, network string, layer_no int, weights array<array<double>>, "
        "bias array<double>, norm struct<mean: array<double>, variance: array<double>, "
        "gain: array<double>, shift: array<double>>, relu boolean"
    ),
    "forest_nodes": (
        "model_id bigint, tree_no int, node_no int, feature string, split_value double, "
        "left_no int, right_no int, benign_rows bigint, attack_rows bigint"
    ),
}

# Infer the schema for these tables. With an explicit schema, a missing feature column would be
# read as nulls and silently imputed.
_FEATURE_TABLES = ("flows", "live_flows")
_MAX_FEATURES = 10_000


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables defined in `SCHEMAS`."""
    path = table_path(data_dir, table_name)
    if not files.exists(tune_session(spark), path):
        raise MissingInputError(
            f"The table {table_name} is missing: there is no {path}."
        )
    reader = (
        spark.read
        if table_name in _FEATURE_TABLES
        else spark.read.schema(SCHEMAS[table_name])
    )
    return reader.parquet(files.escape_glob(path))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the `feature_catalog` table, ordered by `feature_no`."""
    catalog_df = read_table(spark, data_dir, "feature_catalog")
    rows = (
        collect_bounded(catalog_df, _MAX_FEATURES, "features")
        .sort_by("feature_no")
        .to_pylist()
    )
    return tuple(
        Feature(row["feature"], row["name_2017"], row["name_2018"]) for row in rows
    )


def default_families(spark: SparkSession) -> DataFrame:
    """Return the built-in attack families as a DataFrame with the `label_families` schema."""
    return create_local_dataframe(
        spark, DEFAULT_FAMILIES.items(), SCHEMAS["label_families"]
    )
