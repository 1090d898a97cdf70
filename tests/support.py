"""Test helpers for building input directories and comparing results."""

import json
import shutil
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from flowsift.config import Settings
from flowsift.sources.tables import SCHEMAS

# For pipeline integration tests; the full-size models are tested separately.
SMALL_MODEL_SETTINGS = Settings().changed(
    autoencoder={"hidden": [32], "dropout": [0.1], "batch_size": 64, "max_epochs": 3},
    forest={"trees": 10, "max_depth": 8},
    classifier={"hidden": [64], "dropout": [0.1], "batch_size": 8, "max_epochs": 4},
)


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def copy_tables(data_dir, target_dir, **replacements):
    """Copy the input tables to `target_dir`, substituting those given in `replacements`."""
    target_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        if name in replacements:
            pq.write_table(replacements[name], target_dir / f"{name}.parquet")
        else:
            shutil.copyfile(
                Path(data_dir) / f"{name}.parquet", target_dir / f"{name}.parquet"
            )
    return str(target_dir)


def copy_with_shuffled_table(data_dir, target_dir, name):
    """Copy the input tables, permuting the rows of table `name` across several part files."""
    table = read_table(data_dir, name)
    (target_dir / f"{name}.parquet").mkdir(parents=True)
    for i, indices in enumerate(
        np.array_split(np.random.default_rng(5).permutation(len(table)), 5)
    ):
        pq.write_table(
            table.take(indices), target_dir / f"{name}.parquet" / f"part-{i}.parquet"
        )
    for other in SCHEMAS.keys() - {name}:
        shutil.copyfile(
            Path(data_dir) / f"{other}.parquet", target_dir / f"{other}.parquet"
        )
    return str(target_dir)


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.from_arrow(read_table(data_dir, name)).create(name)
        return connection.sql(statement).to_arrow_table()


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert DataFrames or Arrow tables match in any row order, with floats within `tolerance`."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = _sort_rows(actual), _sort_rows(expected.cast(schema))
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], tolerance)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_column(name, actual, expected, tolerance):
    assert actual.is_null().equals(expected.is_null()), f"the nulls of {name} differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            tolerance,
            tolerance / 100,
            err_msg=name,
        )
    else:
        mismatches = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows, first {mismatches[0]}"


def roc_auc(is_attack, scores):
    """Return the probability that a random attack scores higher than a random benign flow."""
    n_attacks = is_attack.sum()
    n_benign = (~is_attack).sum()
    return (scores.rank()[is_attack].sum() - n_attacks * (n_attacks + 1) / 2) / (
        n_attacks * n_benign
    )


def read_json(path):
    return json.loads(Path(path).read_text(encoding="utf-8"))
