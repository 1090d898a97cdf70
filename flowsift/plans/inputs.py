"""The views of the input tables that several queries start from."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from flowsift.errors import NotEnoughDataError
from flowsift.functions.labels import is_benign, is_valid
from flowsift.models.bundle import Bundle
from flowsift.operators.cleaning import with_family, with_route
from flowsift.operators.error_profiles import filter_valid_scores
from flowsift.operators.scaling import Scaler, fit_scaler
from flowsift.runtime.frames import (
    create_local_dataframe,
    model_size_in_bytes,
    repartition_if_small,
)
from flowsift.runtime.reporting import log
from flowsift.runtime.session import run_concurrently
from flowsift.sources.registry import list_bundles
from flowsift.sources.tables import read_table

Query = Callable[..., DataFrame]

GROUP_BYTES = 64 * 2**20
_GROUP_BUNDLES = 8
_LOADED_AT_ONCE = 4


class Archive:
    """The labelled `flows` table, by route. The filters are on the label, so they reach the scan.

    With `for_scoring`, a table too small to fill the cluster is spread over it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, for_scoring: bool = False):
        self._spark, self._data_dir = spark, data_dir
        self.table = read_table(spark, data_dir, "flows")
        self._routed = with_route(
            repartition_if_small(self.table) if for_scoring else self.table
        )

    def everything(self) -> DataFrame:
        """All flows with their `route`."""
        return self._routed

    def valid(self) -> DataFrame:
        """The benign and the attack flows."""
        return self._routed.filter(is_valid("label"))

    def benign(self) -> DataFrame:
        """The benign flows."""
        return self._routed.filter(is_benign("label"))

    def attacks(self) -> DataFrame:
        """The attack flows, with their `family`."""
        return self.with_family(self.valid().filter(f"NOT {is_benign('label')}"))

    def with_family(self, flows: DataFrame) -> DataFrame:
        """Add `family` according to the `label_families` table."""
        return with_family(
            flows, read_table(self._spark, self._data_dir, "label_families")
        )

    def fit_scaler(self) -> Scaler:
        """The scaler of all benign flows, years pooled."""
        return fit_scaler(self.benign())


def live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `live_flows` table, repeated deliveries included, ready for scoring."""
    return repartition_if_small(read_table(spark, data_dir, "live_flows"))


def read_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable rows of the `detector_scores` table."""
    return filter_valid_scores(read_table(spark, data_dir, "detector_scores"))


def iter_bundle_groups(spark: SparkSession, data_dir: str) -> Iterator[list[Bundle]]:
    """Every saved bundle, loaded and checked, in groups that may be held and broadcast together.

    A group has at most `GROUP_BYTES` or is a single bundle. Later groups are loaded on demand.
    """
    stored = list_bundles(spark, data_dir)
    if not stored:
        raise NotEnoughDataError("There are no saved bundles.")
    group, held = [], 0
    for some in itertools.batched(stored, _LOADED_AT_ONCE):
        for bundle in run_concurrently(spark, [one.load for one in some]):
            size = model_size_in_bytes(bundle)
            if group and (held + size > GROUP_BYTES or len(group) == _GROUP_BUNDLES):
                yield group
                group, held = [], 0
            group.append(bundle)
            held += size
    yield group


def empty_on_insufficient_data(schema: str) -> Callable[[Query], Query]:
    """Let a query that finds too little to fit on say why and return no rows of this schema."""

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def guarded(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except NotEnoughDataError as error:
                log.warning("%s has no result. %s", query.__name__, error)
                return create_local_dataframe(spark, [], schema)

        return guarded

    return decorate
