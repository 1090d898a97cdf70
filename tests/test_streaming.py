"""Streams that are stopped, started again and fed late or repeated rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowsift.errors import MissingInputError
from flowsift.plans import streams, streams_sql
from flowsift.sources.keyed_table import KeyedTable
from flowsift.streaming import ingest, monitors
from flowsift.streaming.feeds import replay_table, read_parquet_stream
from tests.support import (
    assert_same_rows,
    read_table,
    copy_with_shuffled_table,
    run_sql,
)


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (streams.stream_score_flows, "live_flows", "flow_id"),
        (streams.stream_feature_drift, "live_flows", "flow_id"),
        (streams.stream_preprocess_captures, "capture_lines", "line_no"),
    ],
)
def test_a_restarted_stream_takes_in_only_what_is_new(
    spark, tiny_dir, tmp_path, workspace, query, table, key
):
    folder = copy_with_shuffled_table(tiny_dir, tmp_path, table)
    query(spark, folder, workspace.root)

    given = read_table(tiny_dir, table)
    late = [{**row, key: -row[key]} for row in given.to_pylist()[:40]]
    repeated = given.to_pylist()[:90] if table == "live_flows" else []
    arrival = Path(folder) / f"{table}.parquet" / "late.parquet"
    pq.write_table(pa.Table.from_pylist(late + repeated, given.schema), arrival)

    expected = run_sql(folder, getattr(streams_sql, query.__name__.upper()))
    assert_same_rows(query(spark, folder, workspace.root), expected)
    assert len(list(Path(workspace.root).glob("streams/*/commits/[0-9]"))) == 4


@pytest.mark.parametrize(
    "query", [streams.stream_hourly_alerts, streams.stream_detection_rates]
)
def test_a_batch_that_fails_after_its_upsert_is_not_counted_twice(
    spark, tiny_dir, workspace, monkeypatch, query
):
    upsert, calls = KeyedTable.upsert, []

    def fail_after_second(table, changes):
        calls.append(upsert(table, changes))
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(KeyedTable, "upsert", fail_after_second)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        query(spark, tiny_dir, workspace.root)
    expected = run_sql(tiny_dir, getattr(streams_sql, query.__name__.upper()))
    assert_same_rows(query(spark, tiny_dir, workspace.root), expected)
    assert len(calls) == 4


def test_files_without_a_declared_column_are_refused(spark, tiny_dir, tmp_path):
    pq.write_table(
        read_table(tiny_dir, "live_flows").drop_columns("dst_port"),
        tmp_path / "a.parquet",
    )
    with pytest.raises(MissingInputError, match="dst_port"):
        read_parquet_stream(spark, str(tmp_path), "live_flows")


@pytest.mark.parametrize("start", [ingest.start_scoring, monitors.start_hourly_alerts])
def test_a_scoring_stream_enters_python_once(
    spark, tiny_dir, bundle, workspace, capsys, start
):
    stream = start(
        replay_table(spark, tiny_dir, "live_flows", workspace, 2), bundle, workspace
    )
    stream.awaitTermination()
    stream.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
