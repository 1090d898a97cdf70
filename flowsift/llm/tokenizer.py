"""Tokenizer wrappers that encode distinct units of text instead of whole texts."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowsift.llm import ragged
from flowsift.llm.documents import byte_lengths
from flowsift.llm.pretokens import split_byte_level
from flowsift.llm.units import TokenCache, Units, words

_ENCODE_BATCH_BYTES = 2**15
_SPACING_PROBE = " A\tb's  1\n\n2\x0b,\x0c.\r-c "
# SentencePiece encodes a space as U+2581 and prepends one to every text, so the first space after
# a word can be dropped when splitting.
_SPACE_MARK = "▁"
_FIRST_SPACE = re.compile(f" (?<=[^ {_SPACE_MARK}] )(?=.)", re.DOTALL)


class UnitTokenizer(ABC):
    """Base tokenizer that applies no truncation or padding and adds no BOS or EOS tokens.

    Units are the segments of a text that can be encoded independently. If no safe split is known,
    each text is treated as a single unit.
    """

    def __init__(self) -> None:
        self._memo = TokenCache(self._packed_ids)

    @abstractmethod
    def split(self, texts: pa.Array) -> Units:
        """Split texts into units."""

    def count_pieces(self, units: pa.Array) -> np.ndarray:
        """Return the token count of each unit."""
        return np.concatenate(
            [np.zeros(0, np.int64), *(n for _, n in self._in_portions(units))]
        )

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        return self._memo.token_ids(self.split(texts))

    @abstractmethod
    def _encode(self, units: list[str]) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token ids and the token count of each unit."""

    def _in_portions(self, units: pa.Array) -> Iterator[tuple[list[int], np.ndarray]]:
        for start, end in ragged.split_by_size(
            byte_lengths(units), _ENCODE_BATCH_BYTES
        ):
            yield self._encode(units[start:end].cast(pa.string()).to_pylist())

    def _packed_ids(self, units: pa.Array) -> pa.Array:
        batches = [
            ragged.binary_array(np.array(ids, "<i4"), ragged.lengths_to_offsets(counts))
            for ids, counts in self._in_portions(units)
        ]
        return pa.concat_arrays([pa.array([], pa.binary()), *batches])


class _JsonTokenizer(UnitTokenizer):
    """Wraps `tokenizers`. Units are plain byte-level pre-tokens, or words if it drops whitespace."""

    def __init__(self, definition: bytes):
        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())

    def split(self, texts: pa.Array) -> Units:
        if self._is_plain_byte_level():
            return split_byte_level(
                texts, special=tuple(token.content for token in self._added)
            )
        return words(texts) if self._drops_white_space() else _as_single_units(texts)

    def _encode(self, units: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            units, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, int), minlength=len(units)
        )

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        options = (
            json.loads(pre_tokenizer.__getstate__())
            if pre_tokenizer is not None
            else {}
        )
        required_options = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        return (
            self._tokenizer.normalizer is None
            and required_options.items() <= options.items()
            and not any(t.lstrip or t.rstrip or t.single_word for t in self._added)
        )

    def _drops_white_space(self) -> bool:
        return (
            self._tokenizer.pre_tokenizer is not None
            and self._encode([_SPACING_PROBE])[0]
            == self._encode(_SPACING_PROBE.split())[0]
            and all(token.content.split() == [token.content] for token in self._added)
        )


class _SentencePieceTokenizer(UnitTokenizer):
    """Wraps SentencePiece. Units are words with leading spaces, unless a piece can span words."""

    def __init__(self, definition: bytes):
        super().__init__()
        self._model = SentencePieceProcessor(model_proto=definition, num_threads=1)
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        self._keeps_words_apart = (
            all(_SPACE_MARK not in piece.lstrip(_SPACE_MARK) for piece in pieces)
            and self._encode(["a b"])[0] == self._encode(["a", "b"])[0]
        )

    def split(self, texts: pa.Array) -> Units:
        if not self._keeps_words_apart:
            return _as_single_units(texts)
        return Units.of(
            pa.array(map(_FIRST_SPACE.split, texts.to_pylist()), pa.list_(pa.string()))
        )

    def _encode(self, units: list[str]) -> tuple[list[int], np.ndarray]:
        ids = self._model.encode(units)
        return list(chain.from_iterable(ids)), np.fromiter(map(len, ids), np.int64)


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> UnitTokenizer:
    """Load a tokenizer from the contents of a `tokenizers` JSON file or a SentencePiece model.

    Each worker caches its most recent tokenizer, including its encoded units, across tasks.
    """
    is_json = definition.lstrip().startswith(b"{") and definition.rstrip().endswith(
        b"}"
    )
    return (
        _JsonTokenizer(definition) if is_json else _SentencePieceTokenizer(definition)
    )


def _as_single_units(texts: pa.Array) -> Units:
    return Units.of(ragged.list_array(texts, np.arange(len(texts) + 1)))
