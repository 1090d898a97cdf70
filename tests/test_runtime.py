"""Tests for scratch paths, size limits, SQL literals and `KeyedTable`."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from flowsift.errors import MissingInputError, TooLargeError
from flowsift.functions import literals
from flowsift.functions.numbers import deterministic_mean
from flowsift.runtime import files, frames
from flowsift.runtime.reporting import report_findings
from flowsift.runtime.scratch import new_scratch_path
from flowsift.sources.keyed_table import KeyedTable


def test_scratch_paths_are_unique_and_under_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark), "conf", {"spark.checkpoint.dir": str(tmp_path)})
    monkeypatch.delitem(vars(spark), "conf", raising=False)
    path = new_scratch_path(spark, "trial")
    assert path != new_scratch_path(spark, "trial")
    assert path.startswith(f"file:{tmp_path}/flowsift-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "trial")


def test_only_small_summaries_are_held_in_memory(spark):
    assert frames.materialize_summary(spark.range(10)).isLocal()
    large_df = frames.materialize_summary(spark.range(frames.SMALL_ROWS + 5))
    assert large_df.inputFiles() and large_df.count() == frames.SMALL_ROWS + 5


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(frames.collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooLargeError, match="more than 3 things"):
        frames.collect_bounded(spark.range(4), 3, "things")


def test_large_summary_is_computed_once(spark):
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(batch.num_rows)
            yield batch

    materialized_df = frames.materialize_summary(
        spark.range(200_000).mapInArrow(count_rows, "id bigint").distinct()
    )
    assert materialized_df.count() == row_count.value == 200_000


def test_broadcast_rejects_model_over_size_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_MODEL_BYTES", 9000)
    assert len(frames.broadcast_model(spark, np.zeros(1000)).value) == 1000
    with pytest.raises(TooLargeError):
        frames.broadcast_model(spark, [np.zeros(1000), b" " * 1000])


def test_report_writes_all_rows_and_overwrites_previous_report(spark, tmp_path, caplog):
    path = str(tmp_path / "report")
    assert report_findings("Findings", spark.range(1234), path) == 1234
    assert spark.read.json(path).distinct().count() == 1234
    assert report_findings("Nothing", spark.range(0), path) == 0
    assert spark.read.json(path, "id bigint").count() == 0
    assert "Nothing" not in caplog.text and f"1234, all listed in {path}" in caplog.text


@settings(max_examples=40, deadline=None, database=None)
@given(st.text(), st.floats(allow_nan=False, allow_infinity=False))
@example("it's ${spark.master} \\u0041 \\% \n '' \\", 5e-324)
def test_literals_round_trip_through_spark_sql(spark, text, number):
    row = spark.sql(
        f"VALUES ({literals.string(text)}, {literals.double(number)})"
    ).first()
    assert row == (text, number)


def test_deterministic_mean_is_independent_of_partitioning(spark):
    df = spark.range(100_000).selectExpr("abs(sin(id)) AS share")
    (mean,) = {
        df.repartition(n).selectExpr(deterministic_mean("share")).first()[0]
        for n in (1, 7, 13)
    }
    assert mean == pytest.approx(df.selectExpr("avg(share)").first()[0], rel=1e-13)


def test_write_json_overwrites_entire_file(spark, tmp_path):
    path = str(tmp_path / "new folder" / "note.json")
    for document in ({"long": "é" * 1000}, {"third": 1 / 3}):
        files.write_json(spark, path, document)
        assert files.read_json(spark, path) == document
    assert files.list_files(spark, str(tmp_path / "new folder")) == ["note.json"]


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    schema = "key int, total int, day int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], "day")
    table.upsert(
        frames.create_local_dataframe(
            spark, [(1, 10, 0), (2, 20, 0), (3, 30, 1)], schema
        )
    )
    unaffected_paths = set(Path(tmp_path, "rows", "part=1").rglob("*"))

    def interrupt_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "_publish", interrupt_publish)
        table.upsert(
            frames.create_local_dataframe(spark, [(2, 99, 0), (5, 99, 2)], schema)
        )
    snapshot_df = table.read()
    table.upsert(frames.create_local_dataframe(spark, [(2, 21, 0), (4, 40, 2)], schema))

    assert sorted(snapshot_df.collect()) == [(1, 10, 0), (2, 20, 0), (3, 30, 1)]
    assert sorted(table.read().collect()) == [
        (1, 10, 0),
        (2, 21, 0),
        (3, 30, 1),
        (4, 40, 2),
    ]
    assert set(Path(tmp_path, "rows", "part=1").rglob("*")) == unaffected_paths


def test_deleting_all_partition_rows_does_not_restore_stale_version(spark, tmp_path):
    schema = "key int, total int, day int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], "day")
    for total in (3, 2, 1, 0):
        rows = [(1, total, 0), (2, total, 1), *([(3, 3, 1)] if total == 3 else [])]
        table.upsert(
            frames.create_local_dataframe(spark, rows, schema), delete_if="total = 0"
        )
    assert table.read().collect() == [(3, 3, 1)]
