"""Queries that sample, split and balance flows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.catalog import FEATURES
from flowsift.config import AutoencoderSettings, BalanceSettings, ForestSettings
from flowsift.errors import NotEnoughDataError
from flowsift.functions.literals import strings
from flowsift.jobs.classifier import build_sets, report_removed_families
from flowsift.jobs.workspace import Workspace
from flowsift.operators.class_plan import (
    FamilyCensus,
    count_families,
    plan_classes,
    shortfalls,
)
from flowsift.operators.neighbors import nearest_neighbors
from flowsift.operators.oversampling import Shortfall, synthesize
from flowsift.operators.sampling import train_validation_split, undersample
from flowsift.plans.inputs import Archive, empty_on_insufficient_data
from flowsift.runtime.frames import stash
from flowsift.sources.tables import FEATURE_SCHEMA

_NEIGHBOR_SCHEMA = "flow_id bigint, neighbor_no int, family string, neighbor_id bigint, distance double"


def benign_validation_split(
    spark: SparkSession,
    data_dir: str,
    settings: AutoencoderSettings = AutoencoderSettings(),
) -> DataFrame:
    """Randomly split benign flows into autoencoder training (85%) and validation (15%) sets."""
    split_df = train_validation_split(Archive(spark, data_dir).benign(), settings)
    return split_df.select("flow_id", "subset")


@empty_on_insufficient_data("route string, draw_no int, flow_id bigint")
def balanced_undersample(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Sample equal numbers of benign and attack flows, up to 50,000 each, to train the forest."""
    sample_df = undersample(Archive(spark, data_dir).valid(), settings)
    return sample_df.select("route", "draw_no", "flow_id")


def drop_rare_classes(
    spark: SparkSession,
    data_dir: str,
    settings: BalanceSettings = BalanceSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Drop attack families too small to train on and label-encode the rest in name order."""
    attacks_df = Archive(spark, data_dir).attacks()
    family_counts = count_families(attacks_df, settings)
    report_removed_families(family_counts.rare, Workspace.at(spark, out_dir))
    return family_counts.keep_frequent(attacks_df).select(
        "flow_id", "family", "class_no", "class_flows"
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    settings: BalanceSettings = BalanceSettings(),
    out_dir: str | None = None,
) -> DataFrame:
    """Split each family 80/20 into train and test, dropping those with too few training flows."""
    attacks_df = Archive(spark, data_dir).attacks()
    plan = plan_classes(attacks_df, settings)
    report_removed_families(plan.removed, Workspace.at(spark, out_dir))
    return plan.split(attacks_df).select("flow_id", "family", "class_no", "subset")


def class_balance_plan(
    spark: SparkSession, data_dir: str, settings: BalanceSettings = BalanceSettings()
) -> DataFrame:
    """Return each attack family's status (rare, thin or kept), per-step row counts and weight."""
    return plan_classes(Archive(spark, data_dir).attacks(), settings).families.drop(
        "class_no"
    )


@empty_on_insufficient_data(_NEIGHBOR_SCHEMA)
def smote_neighbors(
    spark: SparkSession, data_dir: str, settings: BalanceSettings = BalanceSettings()
) -> DataFrame:
    """Find the exact five nearest neighbors of each minority-class flow within its family."""
    return _find_minority_neighbors(Archive(spark, data_dir), settings, exact=True)


@empty_on_insufficient_data(_NEIGHBOR_SCHEMA)
def approx_smote_neighbors(
    spark: SparkSession, data_dir: str, settings: BalanceSettings = BalanceSettings()
) -> DataFrame:
    """Approximate `smote_neighbors` for very large families.

    Distances are exact, but a few neighbors may be missed.
    """
    return _find_minority_neighbors(Archive(spark, data_dir), settings, exact=False)


@empty_on_insufficient_data(
    "family string, synthetic_no bigint, base_id bigint, neighbor_id bigint, "
    f"gap double, {FEATURE_SCHEMA}"
)
def smote_synthetic_rows(
    spark: SparkSession, data_dir: str, settings: BalanceSettings = BalanceSettings()
) -> DataFrame:
    """Generate SMOTE samples to bring each minority family up to half the size of the largest."""
    archive = Archive(spark, data_dir)
    family_counts = count_families(archive.attacks(), settings)
    synthetic_counts = shortfalls(family_counts.frequent, settings.target_ratio)
    class_shortfalls = [
        Shortfall(i, family_counts.frequent[name], synthetic_counts[name])
        for i, name in enumerate(synthetic_counts)
    ]
    minority_df = _get_minority_samples(archive, family_counts, settings)
    return synthesize(
        minority_df, len(FEATURES), class_shortfalls, settings
    ).selectExpr(
        f"{strings(family_counts.frequent)}[class_no] AS family",
        "synthetic_no",
        "base_id",
        "neighbor_id",
        "gap",
        *(f"vector[{i}] AS {feature}" for i, feature in enumerate(FEATURES)),
    )


@empty_on_insufficient_data(
    "family string, class_no int, subset string, is_synthetic boolean, class_weight double, "
    f"flow_id bigint, neighbor_id bigint, {FEATURE_SCHEMA}"
)
def build_classifier_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BalanceSettings = BalanceSettings(),
) -> DataFrame:
    """Write and return the balanced training set and the test set for all archived attacks."""
    archive = Archive(spark, data_dir)
    workspace = Workspace.at(spark, out_dir)
    return build_sets(
        archive.attacks(), archive.fit_scaler(), workspace, settings
    ).samples


def _find_minority_neighbors(
    archive: Archive, settings: BalanceSettings, exact: bool
) -> DataFrame:
    family_counts = count_families(archive.attacks(), settings)
    minority_df = _get_minority_samples(archive, family_counts, settings)
    return nearest_neighbors(minority_df, settings.neighbors, exact).selectExpr(
        "flow_id",
        "neighbor_no",
        f"{strings(family_counts.frequent)}[class_no] AS family",
        "neighbor_id",
        "distance",
    )


def _get_minority_samples(
    archive: Archive, family_counts: FamilyCensus, settings: BalanceSettings
) -> DataFrame:
    """Return scaled feature vectors for the frequent families below the target ratio."""
    if not family_counts.frequent:
        raise NotEnoughDataError(
            f"No attack family has {settings.min_family_rows} flows."
        )
    target_count = settings.target_ratio * max(family_counts.frequent.values())
    minority_df = family_counts.keep_frequent(archive.attacks()).filter(
        f"class_flows < {target_count}"
    )
    return stash(archive.fit_scaler().vectorize(minority_df, "class_no", "flow_id"))
