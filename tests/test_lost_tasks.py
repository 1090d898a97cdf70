"""Tests that retrying tasks after a mid-task failure does not change the result."""

import pytest
from pyspark import TaskContext
from flowsift.operators.sampling import stratified_sample
from flowsift.runtime.frames import stash
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    columns = [
        "id AS flow_id",
        "array(sin(id), cos(3 * id)) AS vector",
        "id > 99 AS is_train",
    ]
    return stash(spark.range(600).selectExpr(*columns, "int(sin(id) > 0) AS class_no"))


def test_sample_is_deterministic_under_task_retries(rows):
    def fail_once_after_first_batch(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost for the test")

    flaky_df = rows.mapInArrow(fail_once_after_first_batch, rows.schema)
    samples = [
        stratified_sample(df, "flow_id", ["class_no"], 50, "seed")
        for df in (flaky_df, rows)
    ]
    assert_same_rows(*samples)
