"""Queries that run the corpus operators on full tables with production settings.

Every query takes `(spark, data_dir)`. The directory contains these Parquet tables:

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id` and `quality` (1 for high, 0 for low), for a subset of the documents
- `embeddings`: `vec_id`, `embedding`

Queries that train a model hold out one fold of the documents and flag it, so that results can be
evaluated on unseen texts. Tokenizer files are loaded from `tokenizer_dir`, which defaults to the
TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from flowsift.errors import MissingInputError
from flowsift.llm.byte_bpe import encode_texts
from flowsift.llm.documents import assign_fold
from flowsift.llm.exact_dedup import find_exact_duplicates
from flowsift.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from flowsift.llm.license_scan import scan_licenses
from flowsift.llm.lm_scoring import fit_language_model, score_texts
from flowsift.llm.near_dedup import NearDuplicateSettings, find_near_duplicates
from flowsift.llm.packing import tokenize_and_chunk, pack_chunks
from flowsift.llm.quality import QualityModel, fit_quality_model, score_quality
from flowsift.llm.token_counts import count_tokens
from flowsift.llm.vector_search import find_nearest_neighbors
from flowsift.runtime import files
from flowsift.runtime.frames import repartition_if_small
from flowsift.runtime.session import tune_session

NEAR_DUPLICATES = NearDuplicateSettings(min_similarity_percent=85)
QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 4096
END_ID = 2


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, comparing texts after whitespace normalization."""
    return find_exact_duplicates(repartition_if_small(read_corpus(spark, data_dir)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (85% similarity on five-word shingles)."""
    return find_near_duplicates(
        repartition_if_small(read_corpus(spark, data_dir)), NEAR_DUPLICATES
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by cosine for each vector whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbors(vectors.filter("vec_id % 50 = 0"), vectors)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 1,024-token context limit."""
    docs = repartition_if_small(read_corpus(spark, data_dir))
    counts = count_tokens(docs, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    ranks_path = get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return encode_texts(
        repartition_if_small(read_corpus(spark, data_dir)), ranks_path, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 6/7 of the corpus."""
    docs = repartition_if_small(read_corpus(spark, data_dir))
    is_holdout = assign_fold(7) == 2
    model = fit_language_model(docs.filter(~is_holdout))
    return score_texts(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with models trained on 75% of the corpus."""
    docs = repartition_if_small(read_corpus(spark, data_dir))
    return _with_holdout_flag(
        identify_languages(docs, train_language_identifier(docs)),
        _is_language_holdout(),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    docs = repartition_if_small(read_corpus(spark, data_dir))
    scores = score_quality(
        docs, train_quality_model(spark, data_dir), QUALITY_THRESHOLD
    )
    return _with_holdout_flag(scores, _is_quality_holdout())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document declares and the usage they permit."""
    return scan_licenses(read_corpus(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    return build_packing_manifest(
        repartition_if_small(read_corpus(spark, data_dir)), tokenizer_dir
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute `packed_sequences` for `docs`. Checksums replace the token ids before any shuffle."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID).select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS)


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on `docs`, excluding the holdout fold."""
    return fit_language_identifier(docs.filter(~_is_language_holdout()))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labeled documents, excluding the holdout fold."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_quality_holdout())
    docs = read_corpus(spark, data_dir)
    return fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    path = files.escape_glob(files.join(data_dir, f"{table}.parquet"))
    return tune_session(spark).read.parquet(path)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path of a tokenizer file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder of {name}."
        )
    return files.join(directory, name)


def _is_language_holdout() -> Column:
    return assign_fold(4) == 2


def _is_quality_holdout() -> Column:
    return assign_fold(5) == 0


def _with_holdout_flag(results: DataFrame, is_holdout: Column) -> DataFrame:
    return results.select("doc_id", is_holdout.alias("held_out"), *results.columns[1:])
