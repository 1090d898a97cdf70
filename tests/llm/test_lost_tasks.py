"""Query results must not change when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from flowsift.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.nearest_embeddings,
        queries.language_model_scores,
        queries.document_languages,
        queries.quality_scores,
        queries.packed_sequences,
    ],
)
def test_result_is_unchanged_when_every_scan_task_fails_once(
    spark, tiny_dir, monkeypatch, query
):
    def fail_once_after_first_batch(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost for the test")

    def read_with_injected_failure(*args, read=queries.read_corpus):
        df = read(*args)
        return df.mapInArrow(fail_once_after_first_batch, df.schema)

    expected = query(spark, tiny_dir).toArrow()
    monkeypatch.setattr(queries, "read_corpus", read_with_injected_failure)
    assert_same_rows(query(spark, tiny_dir), expected, tolerance=1e-6)
