import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from flowsift.llm import queries
from flowsift.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    column,
    documents,
    generate_text,
    read_sample_texts,
    tokenizer_path,
)


def reference_token_counts(texts, path):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return {
        doc_id: {"n_bytes": len(text.encode()), "n_tokens": len(encoding)}
        for doc_id, (text, encoding) in enumerate(zip(texts, encodings))
    }


def test_query_matches_tokenizers_library(spark, data_dir):
    expected = reference_token_counts(
        read_sample_texts(data_dir), tokenizer_path("byte_bpe_50k.json")
    )
    expected = {
        doc_id: row | {"over_limit": row["n_tokens"] > 1024}
        for doc_id, row in expected.items()
    }
    assert collect_by_doc_id(queries.token_counts(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("name", "head_bytes"),
    [
        ("byte_bpe_50k.json", 0),
        ("byte_bpe_50k.json", 20_000),
        ("word_bpe_49k.json", 20_000),
    ],
)
def test_handles_edge_case_and_long_texts_for_any_broadcast_size(
    spark, name, head_bytes
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), *["the " * 50] * 200]
    path = tokenizer_path(name)
    assert collect_by_doc_id(
        count_tokens(documents(spark, texts), path, head_bytes)
    ) == reference_token_counts(texts, path)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    path = f"{tmp_path}/t.json"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(path)
    assert collect_by_doc_id(
        count_tokens(documents(spark, EDGE_CASE_TEXTS), path)
    ) == reference_token_counts(EDGE_CASE_TEXTS, path)


def test_counts_match_sentencepiece_library(spark, tiny_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "a ",
        "a  ",
        "  a \u2581 \u2581\u2581 b",
        *read_sample_texts(tiny_dir),
    ]
    path = tokenizer_path("piece_bpe_32k.model")
    token_ids = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in texts]
    )
    assert column(count_tokens(documents(spark, texts), path), "n_tokens") == list(
        map(len, token_ids)
    )


def test_text_exactly_at_token_limit_is_not_flagged(spark, tmp_path):
    documents(spark, [" a" * 1024, " a" * 1025]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert column(queries.token_counts(spark, str(tmp_path)), "over_limit") == [
        False,
        True,
    ]
