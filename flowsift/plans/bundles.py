"""Queries that summarize, export and verify saved model bundles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from flowsift.functions.literals import array
from flowsift.jobs import export
from flowsift.jobs.workspace import Workspace
from flowsift.models.bundle import Bundle
from flowsift.models.scoring import score_with_bundles
from flowsift.plans.inputs import (
    iter_bundle_groups,
    empty_on_insufficient_data,
    live_flows,
)
from flowsift.runtime.frames import materialize_summary, union_all
from flowsift.runtime.session import run_concurrently
from flowsift.sources.registry import list_bundles
from flowsift.sources.tables import read_table

_TRAINING_METADATA_COLUMNS = ("strategy", "threshold", "tpr", "fpr", "prec", "f1")
_PREDICTION_COLUMNS = ("is_anomaly", "attack_class")
_SCORE_COLUMNS = ("ae_mse", "rf_proba", "ensemble_score", "confidence")
_SCORE_TOLERANCE = "1e-9D"


def bundle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each bundle's model sizes, parameter counts, strategy and training metrics."""
    param_count = (
        "size(flatten(weights)) + size(bias) + if(norm IS NULL, 0, 2 * size(norm.gain))"
    )
    network_aggs = [
        "max_by(size(bias), layer_no) FILTER (WHERE network = 'encoder') AS encoding_dim",
        f"sum({param_count}) FILTER (WHERE network IN ('encoder', 'decoder')) AS ae_parameters",
        f"sum({param_count}) FILTER (WHERE network = 'classifier') AS classifier_parameters",
    ]
    forest_aggs = ["count(DISTINCT tree_no) AS n_trees", "count(*) AS n_nodes"]
    summary_df = read_table(spark, data_dir, "model_bundles")
    for table, agg_exprs in (
        ("model_layers", network_aggs),
        ("forest_nodes", forest_aggs),
    ):
        sizes_df = (
            read_table(spark, data_dir, table)
            .groupBy("model_id")
            .agg(*map(expr, agg_exprs))
        )
        summary_df = summary_df.join(sizes_df, "model_id", "left")

    current_ids = [
        bundle.model_id for bundle in list_bundles(spark, data_dir, newest=1)
    ]
    return summary_df.withColumn(
        "is_current", col("model_id").isin(current_ids)
    ).selectExpr(
        "model_id",
        "is_current",
        "size(scaler) AS input_dim",
        "encoding_dim",
        "size(class_names) AS n_classes",
        "n_trees",
        "n_nodes",
        "ae_parameters",
        "classifier_parameters",
        *_TRAINING_METADATA_COLUMNS,
    )


@empty_on_insufficient_data(
    "model_id bigint, leaf_path string, number_value double, text_value string"
)
def export_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each bundle and read back its inference config, flattened to one row per value."""
    workspace = Workspace.at(spark, out_dir)

    def export_and_read_config(bundle: Bundle) -> DataFrame:
        export_dir = workspace.export(bundle.model_id)
        export.export_bundle(spark, bundle, export_dir)
        config_df = export.read_inference_leaves(spark, export_dir)
        return config_df.selectExpr(f"bigint({bundle.model_id}) AS model_id", "*")

    return union_all(
        config_df
        for group in iter_bundle_groups(spark, data_dir)
        for config_df in run_concurrently(
            spark, [partial(export_and_read_config, bundle) for bundle in group]
        )
    )


@empty_on_insufficient_data(
    "model_id bigint, n_flows bigint, anomalies bigint, mean_ae_mse double, mean_rf_proba double, "
    "mean_score double, mismatches bigint"
)
def verify_exported_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload every bundle, and count the live flows on which the two copies disagree."""
    verify = partial(
        _compare_exported_bundles,
        live_flows(spark, data_dir),
        Workspace.at(spark, out_dir),
    )
    results_df = union_all(map(verify, iter_bundle_groups(spark, data_dir)))
    model_ids_df = read_table(spark, data_dir, "model_bundles").select("model_id")
    count_cols = ["n_flows", "anomalies", "mismatches"]
    return model_ids_df.join(results_df, "model_id", "left").fillna(0, count_cols)


def _compare_exported_bundles(
    flows: DataFrame, workspace: Workspace, originals: list[Bundle]
) -> DataFrame:
    """Compare original and reloaded bundles, scoring with both in one pass to avoid a join."""
    spark = workspace.spark

    def save_and_reload(bundle: Bundle) -> Bundle:
        export.save_bundle(spark, bundle, workspace.export(bundle.model_id))
        return export.load_bundle(spark, workspace.export(bundle.model_id))

    reloaded = run_concurrently(
        spark, [partial(save_and_reload, bundle) for bundle in originals]
    )
    prediction_pairs = array(
        f"struct(verdicts[{i}] AS original, verdicts[{len(originals) + i}] AS copy)"
        for i in range(len(originals))
    )
    mismatch_conditions = [
        *(
            f"copy.{name} IS DISTINCT FROM original.{name}"
            for name in _PREDICTION_COLUMNS
        ),
        *(
            f"abs(copy.{name} - original.{name}) > {_SCORE_TOLERANCE}"
            for name in _SCORE_COLUMNS
        ),
    ]
    agg_exprs = [
        "count(*) AS n_flows",
        "count_if(is_anomaly) AS anomalies",
        "avg(ae_mse) AS mean_ae_mse",
        "avg(rf_proba) AS mean_rf_proba",
        "avg(ensemble_score) AS mean_score",
        "count_if(differs) AS mismatches",
    ]
    return materialize_summary(
        score_with_bundles(flows, originals + reloaded, "flow_id")
        .selectExpr("flow_id", f"inline({prediction_pairs})")
        .selectExpr(
            "flow_id", "copy.*", f"{' OR '.join(mismatch_conditions)} AS differs"
        )
        .dropDuplicates(["model_id", "flow_id"])
        .groupBy("model_id")
        .agg(*map(expr, agg_exprs))
    )
