"""Model registry backed by the `model_bundles`, `model_layers` and `forest_nodes` tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from flowsift.errors import MissingInputError, TooLargeError
from flowsift.models.bundle import Bundle, Detector
from flowsift.models.forest import MAX_NODES, Forest
from flowsift.models.network import Autoencoder, Classifier
from flowsift.operators.scaling import FeatureScale, Scaler
from flowsift.runtime.frames import SMALL_BYTES, collect_bounded, size_in_bytes
from flowsift.runtime.reporting import log
from flowsift.sources.model_formats import (
    Document,
    calibration_from_dict,
    network_from_table,
)
from flowsift.sources.tables import read_table

# Models are broadcast, so check their size before collecting them to the driver.
MAX_WEIGHTS = 20_000_000
_MAX_LAYERS = 1000
_MAX_BUNDLES = 1000


@dataclass(frozen=True)
class StoredBundle:
    """A row of `model_bundles` whose models are loaded lazily."""

    spark: SparkSession
    data_dir: str
    settings: Document

    @property
    def model_id(self) -> int:
        """The ID that identifies this bundle in all three registry tables."""
        return self.settings["model_id"]

    def scaler(self) -> Scaler:
        """Load the scaler, including its feature bounds."""
        return Scaler(
            tuple(FeatureScale(**scale) for scale in self._required("scaler"))
        )

    def autoencoder(self) -> Autoencoder:
        """Load the autoencoder from its encoder and decoder layers."""
        return Autoencoder(
            *(network_from_table(self._layers, name) for name in ("encoder", "decoder"))
        )

    def classifier(self) -> Classifier:
        """Load the attack-family classifier."""
        class_names = tuple(self._required("class_names"))
        return Classifier(network_from_table(self._layers, "classifier"), class_names)

    def forest(self) -> Forest:
        """Load the random forest, logging a warning if it has incomplete splits."""
        nodes = collect_bounded(self._own_rows("forest_nodes"), MAX_NODES, "tree nodes")
        if not nodes.num_rows:
            raise MissingInputError(f"The forest of bundle {self.model_id} is missing.")
        forest = Forest(nodes, tuple(self.scaler().features))
        if num_incomplete := forest.incomplete_splits:
            log.warning(
                "The forest of bundle %d has %d incomplete splits.",
                self.model_id,
                num_incomplete,
            )
        return forest

    def load(self) -> Bundle:
        """Load the full bundle, raising an error if a component is missing or incompatible."""
        calibration = calibration_from_dict(self.settings)
        detector = Detector(self.scaler(), self.autoencoder(), self.forest())
        return Bundle(self.model_id, detector, calibration, self.classifier())

    @cached_property
    def _layers(self) -> pa.Table:
        layers_df = self._own_rows("model_layers")
        if size_in_bytes(layers_df) > SMALL_BYTES:
            num_weights = (
                layers_df.selectExpr("sum(size(flatten(weights)))").first()[0] or 0
            )
            if num_weights > MAX_WEIGHTS:
                raise TooLargeError(
                    f"Bundle {self.model_id} has over {MAX_WEIGHTS:,} weights."
                )
        return collect_bounded(layers_df, _MAX_LAYERS, "layers")

    def _own_rows(self, table_name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, table_name)
        return df.filter(f"model_id = {self.model_id}").drop("model_id")

    def _required(self, key: str) -> list:
        if not self.settings[key]:
            raise MissingInputError(f"Bundle {self.model_id} has no {key}.")
        return self.settings[key]


def list_bundles(
    spark: SparkSession, data_dir: str, newest: int | None = None
) -> list[StoredBundle]:
    """List bundles by `created_at`, then `model_id`, both descending; `newest` limits the count."""
    bundles_df = read_table(spark, data_dir, "model_bundles")
    sorted_df = bundles_df.orderBy(desc("created_at"), desc("model_id"))
    selected_df = (sorted_df.limit(newest) if newest else sorted_df).drop("created_at")
    rows = collect_bounded(selected_df, _MAX_BUNDLES, "bundles").to_pylist()
    return [StoredBundle(spark, data_dir, row) for row in rows]


def get_latest_bundle(spark: SparkSession, data_dir: str) -> StoredBundle:
    """Return the latest bundle, which is the one currently deployed."""
    bundles = list_bundles(spark, data_dir, newest=1)
    if not bundles:
        raise MissingInputError(
            "No bundle is deployed: the table model_bundles is empty."
        )
    return bundles[0]
