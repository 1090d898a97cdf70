import pytest

import corpus_pipeline
from flowsift.llm import queries
from flowsift.runtime.frames import create_local_dataframe
from tests.llm.support import apply_random_edits, with_conflicting_columns
from tests.llm.test_odd_tables import DOCUMENTS_SCHEMA, EXTRA_ROWS, EDGE_CASE_ROWS


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_drops_its_target_documents(spark, data_dir, tmp_path):
    docs, labels_df = (
        queries.read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = docs.join(labels_df.filter("quality = 1"), "doc_id", "semi")
    text = (
        high_quality_df.filter("lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
        .first()
        .text
    )
    # Synthetic documents: all-caps spam, text mapped to Cyrillic, a duplicate and a near-duplicate.
    to_cyrillic = str.maketrans("aeiounthrsAEIOUNTHRS", "аэиоунтхрсАЭИОУНТХРС")
    injected_texts = {
        "quality_filter": "!! ".join(text.upper().split()),
        "language_filter": text.translate(to_cyrillic),
        "exact_dedup": text.replace(" ", " \t"),
        "near_dedup": apply_random_edits(text, 1, 2),
    }
    rows = [
        (10**6 + i, variant, None, "web", len(variant))
        for i, variant in enumerate(injected_texts.values())
    ]
    docs.union(create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = {
        name: spark.read.parquet(f"{tmp_path}/out/{name}") for name in injected_texts
    }
    for i, stage_df in enumerate(stage_outputs.values()):
        assert stage_df.columns == docs.columns
        assert ids(stage_df.filter("doc_id >= 1000000")) == {
            row[0] for row in rows[i + 1 :]
        }
    assert (
        len(ids(high_quality_df) - ids(stage_outputs["language_filter"]))
        <= 0.01 * high_quality_df.count()
    )
    assert (
        ids(packed_df)
        == ids(stage_outputs["near_dedup"])
        < ids(stage_outputs["exact_dedup"])
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, tiny_dir, name, stage):
    docs = with_conflicting_columns(
        create_local_dataframe(
            spark, EDGE_CASE_ROWS + EXTRA_ROWS, DOCUMENTS_SCHEMA
        ).coalesce(2)
    )
    result = stage(spark, docs, tiny_dir)
    rows = result.collect()
    assert rows and stage(spark, docs.limit(0), tiny_dir).collect() == []
    if name != "packing":
        assert result.columns == docs.columns and set(rows) <= set(docs.collect())
