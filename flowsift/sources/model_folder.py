"""Model artifact storage. Artifacts are Parquet or JSON, so loading cannot run arbitrary code."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from flowsift.errors import TooLargeError
from flowsift.models.bundle import Bundle, Calibration, Detector
from flowsift.models.forest import Forest
from flowsift.models.network import Autoencoder, Classifier
from flowsift.operators.scaling import Scaler
from flowsift.runtime import files, frames
from flowsift.sources import model_formats as formats

SCALER_FILE = "scaler.json"
CALIBRATION_FILE = "calibration.json"
AUTOENCODER_FILE = "autoencoder.parquet"
FOREST_FILE = "forest.parquet"
CLASSIFIER_FILE = "classifier.parquet"

_NAMES_KEY = b"names"


@dataclass(frozen=True)
class ModelFolder:
    """Saves and loads individual bundle artifacts. Loading a missing artifact raises an error."""

    spark: SparkSession
    folder: str

    def path(self, file_name: str) -> str:
        """Return the path of a file in the model directory."""
        return files.join(self.folder, file_name)

    def save_scaler(self, scaler: Scaler) -> None:
        """Save the bounds, means and standard deviations in feature order."""
        files.write_json(
            self.spark, self.path(SCALER_FILE), formats.scaler_to_dict(scaler)
        )

    def load_scaler(self) -> Scaler:
        """Load the saved scaler."""
        return formats.scaler_from_dict(
            files.read_json(self.spark, self.path(SCALER_FILE))
        )

    def save_calibration(
        self, calibration: Calibration | None, file_name: str = CALIBRATION_FILE
    ) -> None:
        """Save the error profile, the selected strategy and its precision levels.

        None is written as an empty object, so new models are never loaded with a stale calibration.
        """
        data = {} if calibration is None else formats.calibration_to_dict(calibration)
        files.write_json(self.spark, self.path(file_name), data)

    def load_calibration(self, file_name: str = CALIBRATION_FILE) -> Calibration:
        """Load the saved calibration."""
        return formats.calibration_from_dict(
            files.read_json(self.spark, self.path(file_name))
        )

    def save_autoencoder(self, autoencoder: Autoencoder) -> None:
        """Save the encoder and decoder layer by layer, which also records the layer sizes."""
        networks = {"encoder": autoencoder.encoder, "decoder": autoencoder.decoder}
        self._write(
            AUTOENCODER_FILE, formats.networks_to_table(networks), list(networks)
        )

    def load_autoencoder(self) -> Autoencoder:
        """Load the saved autoencoder."""
        layers, network_names = self._read(AUTOENCODER_FILE)
        return Autoencoder(
            *(formats.network_from_table(layers, name) for name in network_names)
        )

    def save_forest(self, forest: Forest) -> None:
        """Save the tree nodes and the feature order."""
        self._write(FOREST_FILE, forest.nodes, forest.features)

    def load_forest(self) -> Forest:
        """Load the saved random forest."""
        return Forest(*self._read(FOREST_FILE))

    def save_classifier(self, classifier: Classifier) -> None:
        """Save the classifier's layers and class names."""
        layers = formats.networks_to_table({"classifier": classifier.network})
        self._write(CLASSIFIER_FILE, layers, classifier.class_names)

    def load_classifier(self) -> Classifier:
        """Load the saved classifier."""
        layers, class_names = self._read(CLASSIFIER_FILE)
        return Classifier(formats.network_from_table(layers, "classifier"), class_names)

    def load_bundle(
        self, model_id: int, scaler: Scaler, calibration: Calibration
    ) -> Bundle:
        """Load the three models and validate them as a bundle with `scaler` and `calibration`."""
        detector = Detector(scaler, self.load_autoencoder(), self.load_forest())
        return Bundle(model_id, detector, calibration, self.load_classifier())

    def _write(self, file_name: str, table: pa.Table, names: Sequence[str]) -> None:
        buffer = pa.BufferOutputStream()
        table_with_metadata = table.replace_schema_metadata(
            {_NAMES_KEY: json.dumps(list(names))}
        )
        pq.write_table(table_with_metadata, buffer, compression="zstd")
        files.write_bytes(
            self.spark, self.path(file_name), buffer.getvalue().to_pybytes()
        )

    def _read(self, file_name: str) -> tuple[pa.Table, tuple[str, ...]]:
        path = self.path(file_name)
        _check_model_size(path, files.size(self.spark, path))
        parquet_file = pq.ParquetFile(
            pa.BufferReader(files.read_bytes(self.spark, path))
        )
        row_groups = parquet_file.metadata.to_dict()["row_groups"]
        _check_model_size(
            path,
            8 * sum(c["num_values"] for group in row_groups for c in group["columns"]),
        )
        table = parquet_file.read()
        return table, tuple(json.loads(table.schema.metadata[_NAMES_KEY]))


def _check_model_size(path: str, size_bytes: int) -> None:
    if size_bytes > frames.MAX_MODEL_BYTES:
        raise TooLargeError(
            f"The model {path} takes over {frames.MAX_MODEL_BYTES:,} bytes."
        )
