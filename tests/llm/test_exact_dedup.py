import duckdb
import pytest

from flowsift.llm import exact_dedup, queries, queries_sql
from flowsift.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, generate_text
from tests.support import assert_same_rows, physical_plan


def run_reference_query(docs_df):
    with duckdb.connect() as connection:
        connection.from_arrow(docs_df.toArrow()).create("documents")
        return connection.sql(queries_sql.EXACT_DUPLICATES).to_arrow_table()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_query(queries.read_corpus(spark, data_dir))
    assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)


def test_handles_edge_case_long_and_heavily_duplicated_texts(spark):
    long_text = generate_text(1, 700_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", "\n "),
        f"{long_text}.",
        *[generate_text(2, 400)] * 300,
    ]
    docs_df = documents(spark, texts)
    assert_same_rows(find_exact_duplicates(docs_df), run_reference_query(docs_df))


@pytest.mark.parametrize("hot_blocks", [0, 2])
def test_distinct_texts_with_shared_blocks_are_not_duplicates(
    spark, monkeypatch, hot_blocks
):
    monkeypatch.setattr(exact_dedup, "_MAX_HOT_BLOCKS", hot_blocks)
    # A single bucket forces every hash to collide, which must not affect the result.
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 1)
    texts = [f"{number:b}"[1:] for number in range(1, 1024)]
    keep_ids = column(
        find_exact_duplicates(documents(spark, texts * 2), block_bytes=2), "keep_id"
    )
    assert keep_ids == list(range(len(texts))) * 2


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    plans, original_stash = [], exact_dedup.stash
    monkeypatch.setattr(
        exact_dedup,
        "stash",
        lambda df: plans.append(physical_plan(df)) or original_stash(df),
    )
    plans.append(physical_plan(find_exact_duplicates(documents(spark, ["a" * 2000]))))
    assert len(plans) > 3
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow")
        if keyword in " ".join(plans)
    ]
