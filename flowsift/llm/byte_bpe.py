"""Byte-level BPE encoding and decoding from a rank file. Neither requires a shuffle.

A rank file has one line per token: its bytes in Base64, a space and its rank, which is also its id.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from flowsift.errors import SettingsError
from flowsift.llm import ragged
from flowsift.llm.documents import SLICE_BYTES, prepare_text_tasks, slice_batches, texts
from flowsift.llm.pretokens import (
    BYTE_LEVEL_PATTERN,
    read_vocabulary_file,
    split_pretokens,
)
from flowsift.llm.rank_queue import RankQueue, merge_pairs
from flowsift.llm.units import TokenCache
from flowsift.runtime.frames import broadcast_model

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = BYTE_LEVEL_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row's text and return `doc_id` and `token_ids`.

    Each match of `pattern` is encoded independently. Special tokens are treated as ordinary text.
    If `decode` is set, the ids are also decoded to bytes in the same pass, as in `decode_tokens`,
    so the round trip can be verified.

    Null and empty texts produce no tokens. Rows with a null or duplicate `doc_id` are encoded
    normally, and other columns are ignored. Texts are never truncated, and empty input returns no
    rows.
    """
    rank_file = _broadcast_ranks(docs.sparkSession, ranks_path)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode(rank_file, pattern, batches)
        return _decode(rank_file, encoded) if decode else encoded

    return texts(docs).mapInArrow(
        encode_partition, _DECODED_SCHEMA if decode else _ENCODED_SCHEMA
    )


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's tokens and return `doc_id`, `token_ids` and the `decoded` bytes.

    The output is binary because a partial token sequence may end mid-character. `decoded` is null
    if `token_ids` is null or contains a null or unknown id. Other columns are ignored.
    """
    rank_file = _broadcast_ranks(encoded.sparkSession, ranks_path)
    typed = encoded.selectExpr(
        "CAST(doc_id AS bigint)", "CAST(token_ids AS array<int>)"
    )
    return typed.mapInArrow(partial(_decode, rank_file), _DECODED_SCHEMA)


class _Codec:
    def __init__(self, rank_file: bytes):
        self._ranks = _parse_ranks(rank_file)
        by_rank = {rank: token for token, rank in self._ranks.items()}
        # The trailing null is a sentinel for out-of-range ids.
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 2)), pa.binary())
        self._memo = TokenCache(self._merge)

    def encode(self, values: pa.Array, pattern: str) -> pa.Array:
        return ragged.list_array(
            *self._memo.token_ids(split_pretokens(values, pattern))
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        offsets = ragged.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._tokens.take(np.minimum(flat_ids, len(self._tokens) - 1))
        data, byte_offsets = ragged.flatten_bytes(tokens.fill_null(b""))
        num_unknown = ragged.segment_sums(
            tokens.is_null().to_numpy(zero_copy_only=False), offsets
        )
        is_invalid = (num_unknown > 0) | token_ids.is_null().to_numpy(
            zero_copy_only=False
        )
        decoded = ragged.binary_array(data, byte_offsets[offsets])
        return decoded.take(pa.array(np.arange(len(token_ids)), mask=is_invalid))

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        queue = RankQueue(len(self._tokens))
        merged = [
            merge_pairs(pretoken, self._ranks, queue)
            for pretoken in pretokens.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(merged), "<i4")
        return ragged.binary_array(
            ids, ragged.lengths_to_offsets([len(parts) for parts in merged])
        )


# Each worker reuses its most recent codec, including the pre-token merge cache, across tasks.
_load_codec = lru_cache(maxsize=1)(_Codec)


def _parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    fields = rank_file.split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise SettingsError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


def _broadcast_ranks(spark: SparkSession, path: str) -> Broadcast[bytes]:
    rank_file = read_vocabulary_file(spark, path)
    _parse_ranks(rank_file)
    prepare_text_tasks(spark)
    return broadcast_model(spark, rank_file)


def _encode(
    rank_file: Broadcast[bytes], pattern: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = _load_codec(rank_file.value)
    for batch in slice_batches(batches):
        token_ids = codec.encode(batch["text"], pattern)
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})


def _decode(
    rank_file: Broadcast[bytes], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = _load_codec(rank_file.value)
    for batch in batches:
        lengths = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
        for start, end in ragged.split_by_size(lengths, SLICE_BYTES):
            rows = batch[start:end]
            yield rows.append_column("decoded", codec.decode(rows["token_ids"]))
