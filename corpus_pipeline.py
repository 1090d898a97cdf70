"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the directory containing the corpus tables. Every stage except the last returns a subset
of `docs` with its schema and values unchanged. Edge-case rows are handled as described in
`flowsift.llm.documents`, and every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.llm import queries
from flowsift.llm.documents import deduplicate_by_doc_id, exclude_doc_ids
from flowsift.llm.exact_dedup import find_exact_duplicates
from flowsift.llm.language_id import predict_language
from flowsift.llm.near_dedup import find_near_duplicates
from flowsift.llm.quality import quality_score
from flowsift.runtime import files
from flowsift.runtime.frames import repartition_if_small
from flowsift.runtime.scratch import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    score = quality_score(spark, queries.train_quality_model(spark, sf_dir))
    return repartition_if_small(docs).filter(score >= queries.QUALITY_THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `docs`."""
    docs = repartition_if_small(docs)
    return docs.filter(
        ~predict_language(spark, queries.train_language_identifier(docs))["rejected"]
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the lowest ID and dropping null IDs."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_doc_ids(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster (80% similar); drop null IDs."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_doc_ids(docs, find_near_duplicates(docs).filter("NOT kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return queries.build_packing_manifest(repartition_if_small(docs))


STAGES = [
    ("quality_filter", keep_good_quality),
    ("language_filter", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packing manifest.

    Each stage writes to a new subdirectory named after it, which the next stage reads.
    If `out_dir` is omitted, output goes to a scratch directory removed when the application exits.
    """
    base_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = files.join(base_dir, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(files.escape_glob(path))
    return docs
