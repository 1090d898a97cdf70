import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowsift.errors import SettingsError
from flowsift.llm import queries
from flowsift.llm.pack_plan import plan_patterns
from flowsift.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    tokenizer_path,
)
from tests.support import assert_same_rows, to_pandas


def reference_token_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def assert_contiguous(chunks, group_col, offset_col):
    chunks = chunks.sort_values([group_col, offset_col])
    assert (
        chunks.groupby(group_col).length.cumsum() - chunks.length == chunks[offset_col]
    ).all()


def test_query_packs_every_token_once_with_little_padding(spark, data_dir):
    expected_ids = reference_token_ids(read_sample_texts(data_dir))
    chunks = to_pandas(queries.packed_sequences(spark, data_dir))
    for chunk in chunks.itertuples():
        doc_token_ids = expected_ids[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            doc_token_ids[chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(doc_token_ids)
    assert list(chunks.groupby("doc_id").length.sum()) == list(map(len, expected_ids))
    assert_contiguous(chunks, "doc_id", "start")
    assert_contiguous(chunks, "sequence_id", "offset")
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert list(sequence_lengths.index) == list(range(len(sequence_lengths)))
    assert sequence_lengths.max() <= 4096 and sequence_lengths.mean() > 0.99 * 4096


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_tokens_of_edge_case_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), " a" * 99, " a" * 100]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, texts), tokenizer_path(name), 100, 2), 100
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100).collect()
    }
    reconstructed = [b""] * len(texts)
    for chunk in packed_df.orderBy("start").collect():
        token_bytes = sequences[chunk.sequence_id].token_ids
        reconstructed[chunk.doc_id] += token_bytes[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
    assert reconstructed == [ids.tobytes() for ids in reference_token_ids(texts, name)]
    assert all(sum(row.lengths) == row.n_tokens <= 100 for row in sequences.values())


@pytest.mark.parametrize(("words", "padding"), [(3, []), (4, [7, 7, 7])])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    chunks_df = tokenize_and_chunk(
        documents(spark, ["a " * words]), tokenizer_path("word_bpe_49k.json"), 8, 2
    )
    (sequence,) = assemble_sequences(pack_chunks(chunks_df, 8), 8, pad_id=7).collect()
    assert np.frombuffer(sequence.token_ids, "<u4")[words:].tolist() == [2, *padding]


def test_skewed_lengths_pack_densely_and_independently_of_partitioning(spark):
    chunks_df = spark.range(9000).selectExpr(
        "id AS doc_id",
        "0L AS start",
        "if(id % 3 = 0, 1 + id % 64, 8) AS length",
        "id AS salt",
    )
    packed_df, repartitioned_df = (
        pack_chunks(chunks_df.repartition(n), 64) for n in (1, 7)
    )
    assert_same_rows(packed_df, repartitioned_df)
    packed = to_pandas(packed_df)
    assert_contiguous(packed, "sequence_id", "offset")
    assert len(packed) == 9000 and (packed.salt == packed.doc_id).all()
    assert packed.groupby("sequence_id").length.sum().between(1, 64).all()
    assert packed.length.sum() > 0.98 * 64 * packed.sequence_id.nunique()


@pytest.mark.parametrize("length", ["0L", "65L", "bigint(NULL)"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(SettingsError):
        pack_chunks(
            spark.range(1).selectExpr("id doc_id", "0L start", f"{length} length"), 64
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=200))
def test_histogram_plan_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 12:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    planned_packs = [
        [length for length, copies in pattern for _ in range(copies)]
        for pattern, count in plan_patterns(Counter(lengths), 12)
        for _ in range(count)
    ]
    assert sorted(map(sum, planned_packs)) == sorted(pack_sizes)
    assert Counter(length for pack in planned_packs for length in pack) == Counter(
        lengths
    )


def test_plan_size_is_bounded_for_a_trillion_chunks():
    histogram = {length: 10**11 // length for length in range(1, 4097)}
    assert len(plan_patterns(histogram, 4096)) <= 2 * 4096
