"""Read and write benign and attack flows as CSV, for tools that do not support Parquet."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from flowsift.catalog import DEFAULT_CATALOG, LABEL_HEADER, Catalog
from flowsift.functions.labels import is_benign
from flowsift.runtime import files
from flowsift.runtime.session import run_concurrently

ROUTES = ("benign", "attack")

# These options preserve whitespace, quotes, backslashes and all kinds of line breaks in labels.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so limit each file to about 100 MB.
_ROWS_PER_FILE = 500_000


def write_routed_csv(
    flows: DataFrame, output_dir: str, catalog: Catalog = DEFAULT_CATALOG
) -> None:
    """Write `benign` and `attack` subdirectories, using the 2018 headers and `family` as label."""
    columns = ["flow_id", *(feature.column for feature in catalog), "family"]

    def write_route(route: str) -> None:
        route_df = (
            flows.filter(f"route = '{route}'")
            .selectExpr(*columns)
            .toDF(*_schema(catalog).names)
        )
        writer = route_df.write.mode("overwrite").options(
            **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
        )
        writer.csv(files.join(output_dir, route))

    run_concurrently(
        flows.sparkSession, [partial(write_route, route) for route in ROUTES]
    )


def read_routed_csv(
    spark: SparkSession, input_dir: str, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Read and union both routes, adding `is_attack`. A header mismatch fails the read."""
    feature_columns = [feature.column for feature in catalog]
    reader = spark.read.schema(_schema(catalog)).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    route_dfs = [
        reader.csv(files.escape_glob(files.join(input_dir, route))) for route in ROUTES
    ]
    return (
        reduce(DataFrame.unionByName, route_dfs)
        .toDF("flow_id", *feature_columns, "family")
        .selectExpr(
            "flow_id",
            "family",
            f"NOT {is_benign('family')} AS is_attack",
            *feature_columns,
        )
    )


def _schema(catalog: Catalog) -> StructType:
    schema = StructType().add("flow_id", LongType())
    for feature in catalog:
        schema.add(feature.name_2018, DoubleType())
    return schema.add(LABEL_HEADER, StringType())
