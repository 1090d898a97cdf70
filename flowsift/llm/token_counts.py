"""Per-document token counts, computed without encoding full documents.

Each distinct pre-token in the corpus is tokenized once. Its token count is then joined to the
per-document pre-token frequencies and summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from flowsift.llm.documents import byte_lengths, deduplicate_by_doc_id, texts
from flowsift.llm.pretokens import read_vocabulary_file
from flowsift.llm.tokenizer import load_tokenizer
from flowsift.llm.units import Units
from flowsift.llm.vocabulary import HEAD_BYTES, count_units, sum_over_units
from flowsift.runtime.frames import broadcast_model, stash


def count_tokens(
    docs: DataFrame, tokenizer_path: str, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` using a `tokenizers` or SentencePiece file.

    No truncation is applied and no BOS or EOS tokens are added. Special token strings in a text
    follow the tokenizer library's default behavior. `head_bytes` limits the broadcast part of the
    join and does not affect the result.

    Null and empty texts have 0 bytes and 0 tokens. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored. Texts of any length are processed in full,
    and empty input returns no rows.
    """
    spark = docs.sparkSession
    definition_bc = broadcast_model(spark, read_vocabulary_file(spark, tokenizer_path))

    def pretokenize(text_array: pa.Array) -> Units:
        return load_tokenizer(definition_bc.value).split(text_array)

    def count_subwords(pretokens: pa.Array) -> pa.Array:
        return pa.array(load_tokenizer(definition_bc.value).count_pieces(pretokens))

    corpus = texts(deduplicate_by_doc_id(docs))
    pretokens = count_units(corpus, pretokenize)
    vocabulary = stash(
        pretokens.withColumn("n_tokens", arrow_udf(count_subwords, "bigint")("unit"))
    )
    totals = sum_over_units(
        corpus,
        pretokenize,
        vocabulary,
        _measure_text_bytes,
        "n_bytes bigint",
        head_bytes,
    )
    return totals.select("doc_id", "n_bytes", "n_tokens")


def _measure_text_bytes(batch: pa.RecordBatch, _: Units) -> dict[str, np.ndarray]:
    return {"n_bytes": byte_lengths(batch["text"])}
