"""Model serialization: networks as Arrow tables of layers, settings as JSON-serializable dicts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsift.config import CleaningSettings
from flowsift.errors import InvalidBundleError, MissingInputError
from flowsift.functions.scores import Strategy
from flowsift.models.bundle import Calibration, ErrorProfile, PrecisionLevel
from flowsift.models.network import BatchNorm, Layer, Network
from flowsift.operators.scaling import FeatureScale, Scaler
from flowsift.operators.vectors import to_matrix

Document = dict[str, Any]

_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_LAYER_SCHEMA = pa.schema(
    {
        "network": pa.string(),
        "layer_no": pa.int32(),
        "weights": pa.list_(_DOUBLE_LIST_TYPE),
        "bias": _DOUBLE_LIST_TYPE,
        "norm": pa.struct({name: _DOUBLE_LIST_TYPE for name in BatchNorm._fields}),
        "relu": pa.bool_(),
    }
)
_CALIBRATION_NUMERIC_FIELDS = ("threshold", "tpr", "fpr", "prec", "f1")


def networks_to_table(networks: Mapping[str, Network]) -> pa.Table:
    """Serialize named networks to one row per layer, using the `model_layers` column names."""
    rows = [
        {
            "network": name,
            "layer_no": layer_no,
            "weights": list(layer.weights),
            "bias": layer.bias,
            "norm": layer.norm and layer.norm._asdict(),
            "relu": layer.relu,
        }
        for name, network in networks.items()
        for layer_no, layer in enumerate(network.layers)
    ]
    return pa.Table.from_pylist(rows, _LAYER_SCHEMA)


def network_from_table(layers: pa.Table, name: str) -> Network:
    """Deserialize the named network from a table of layers."""
    network_layers = layers.filter(pc.field("network") == name).sort_by("layer_no")
    if not network_layers.num_rows:
        raise MissingInputError(f"The {name} network is missing.")
    columns = (network_layers[column] for column in ("weights", "bias", "norm", "relu"))
    return Network(tuple(_layer_from_arrow(*row) for row in zip(*columns)))


def scaler_to_dict(scaler: Scaler) -> Document:
    """Serialize a scaler to a dict, with its parameters in feature order."""
    return asdict(scaler)


def scaler_from_dict(data: Document) -> Scaler:
    """Deserialize a scaler from the output of `scaler_to_dict`."""
    scales = tuple(FeatureScale(**scale) for scale in data["scales"])
    cleaning = CleaningSettings(**data["cleaning"])
    return Scaler(scales, data["cap_min"], data["cap_max"], cleaning)


def calibration_to_dict(calibration: Calibration) -> Document:
    """Serialize a calibration to a dict keyed by the `model_bundles` column names."""
    return {
        "strategy": calibration.strategy.name,
        "ae_weight": calibration.strategy.ae_weight,
        **{name: getattr(calibration, name) for name in _CALIBRATION_NUMERIC_FIELDS},
        "levels": [level._asdict() for level in calibration.levels],
        **{
            f"mse_{name}": value
            for name, value in calibration.profile._asdict().items()
        },
    }


def calibration_from_dict(data: Document) -> Calibration:
    """Deserialize a calibration from the output of `calibration_to_dict`.

    The error profile is required because scores cannot be interpreted without it.
    """
    profile = [data.get(f"mse_{name}") for name in ErrorProfile._fields]
    if None in profile:
        raise MissingInputError(
            "The error profile of the benign training flows is missing."
        )
    missing_keys = [
        key
        for key in ("strategy", "levels", *_CALIBRATION_NUMERIC_FIELDS)
        if data.get(key) is None
    ]
    if missing_keys:
        raise MissingInputError(f"The detector's settings lack {missing_keys}.")
    return Calibration(
        profile=ErrorProfile(*profile),
        strategy=Strategy(data["strategy"], data.get("ae_weight")),
        levels=tuple(PrecisionLevel(**level) for level in data["levels"]),
        **{name: data[name] for name in _CALIBRATION_NUMERIC_FIELDS},
    )


def _layer_from_arrow(
    weights: pa.Scalar, bias: pa.Scalar, norm: pa.Scalar, relu: pa.Scalar
) -> Layer:
    if len(pc.unique(pc.list_value_length(weights.values))) != 1:
        raise InvalidBundleError("A layer's weights are not a matrix.")
    batch_norm = None
    if norm.is_valid:
        batch_norm = BatchNorm(
            *(np.array(norm[name].values) for name in BatchNorm._fields)
        )
    return Layer(
        to_matrix(weights.values).copy(),
        np.array(bias.values),
        batch_norm,
        relu.as_py(),
    )
