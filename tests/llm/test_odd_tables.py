"""Tests for the edge-case row handling shared by all document operators."""

from collections import Counter

import pytest

from flowsift.llm import queries
from flowsift.llm.documents import deduplicate_by_doc_id
from flowsift.runtime.frames import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ID_KEYED_QUERIES = [
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.token_counts,
    queries.language_model_scores,
    queries.packed_sequences,
]
ROW_WISE_QUERIES = [
    queries.bpe_round_trip,
    queries.document_languages,
    queries.quality_scores,
    queries.document_licenses,
]
EDGE_CASE_ROWS = [
    *(
        (i - 3, text, ["a", "b", None][i % 3], None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (2**62, generate_text(1, 50), "a", "web", 0),
    (100, generate_text(1, 50), "a", "web", 0),
]
EXTRA_ROWS = [
    EDGE_CASE_ROWS[-1],
    (100, "zzz", None, None, None),
    (None, "no id", "a", None, None),
    (None, None, None, None, None),
]


def write_corpus(spark, corpus_dir, docs):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = docs.selectExpr("doc_id", "int(nullif(doc_id % 3, 2)) AS quality")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    plain_df = create_local_dataframe(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).coalesce(
        2
    )
    messy_df = with_conflicting_columns(
        create_local_dataframe(
            spark, EDGE_CASE_ROWS + EXTRA_ROWS, DOCUMENTS_SCHEMA
        ).coalesce(2)
    )
    tables = {"plain": plain_df, "messy": messy_df, "empty": plain_df.limit(0)}
    return {
        name: write_corpus(spark, tmp_path_factory.mktemp(name), docs)
        for name, docs in tables.items()
    }


@pytest.mark.parametrize("query", ID_KEYED_QUERIES)
def test_keyed_queries_ignore_null_ids_duplicate_ids_and_extra_columns(
    spark, folders, query
):
    result = query(spark, folders["messy"]).toArrow()
    assert set(result["doc_id"].to_pylist()) == {row[0] for row in EDGE_CASE_ROWS}
    assert_same_rows(result, query(spark, folders["plain"]), tolerance=1e-5)


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_row_wise_queries_preserve_null_and_duplicate_ids(spark, folders, query):
    rows = query(spark, folders["messy"]).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS + EXTRA_ROWS
    )


@pytest.mark.parametrize("query", ID_KEYED_QUERIES + ROW_WISE_QUERIES)
def test_empty_table_returns_no_rows(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


def test_deduplication_keeps_min_text_per_doc_id(spark):
    rows = [
        (1, "b", "x"),
        (1, "a", "z"),
        (1, "a", "y"),
        (2, None, "x"),
        (None, "c", "x"),
    ]
    docs = create_local_dataframe(spark, rows, "doc_id bigint, text string, row string")
    assert sorted(deduplicate_by_doc_id(docs).collect()) == [
        (1, "a", "y"),
        (2, None, "x"),
    ]


def test_invalid_utf8_is_read_as_replacement_characters(spark, tmp_path):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.range(2).selectExpr(
        "id doc_id", "if(id = 0, string(X'61FF'), 'a�') text"
    )
    corpus_dir = write_corpus(spark, tmp_path, docs)
    assert (
        queries.bpe_round_trip(spark, corpus_dir).drop("doc_id").distinct().count() == 1
    )
