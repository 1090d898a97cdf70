"""Vocabulary file loading and pre-tokenization for byte-level BPE."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Regex, normalizers, pre_tokenizers

from flowsift.llm import ragged
from flowsift.llm.units import Units
from flowsift.runtime import files

# Standard byte-level BPE split pattern: contractions, letters, digits, symbols and whitespace.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _DIGIT, _SPACE, _SIGN = range(4)
# All Unicode letters and digits are in the first four planes. U+10FFFF is never assigned.
_SCRIPT_PLANES = range(4 * 2**16)
_SENTINEL_CHAR = "\U0010ffff"


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from local disk or any Hadoop file system. Executors need no copy."""
    return (
        Path(path).read_bytes()
        if Path(path).is_file()
        else files.read_bytes(spark, path)
    )


def split_pretokens(texts: pa.Array, pattern: str = BYTE_LEVEL_PATTERN) -> Units:
    """Split each text into the pre-tokens that match `pattern`."""
    if pattern == BYTE_LEVEL_PATTERN:
        return split_byte_level(texts)
    compiled = regex.compile(pattern)
    if compiled.groups:
        raise ValueError("The split pattern must not have capturing groups.")
    reference_split = pre_tokenizers.Split(
        Regex(pattern), "removed", invert=True
    ).pre_tokenize_str

    def pretokenize(text: str, has_unicode_mismatch: bool) -> list[str]:
        # Prefer `regex`, which is many times faster than the `tokenizers` splitter.
        if has_unicode_mismatch:
            return [pretoken for pretoken, _ in reference_split(text)]
        return compiled.findall(text, concurrent=False)

    mismatches = pc.match_substring_regex(
        texts, f"[{_unicode_mismatch_chars()}{_SENTINEL_CHAR}]"
    )
    pretokens = list(map(pretokenize, texts.to_pylist(), mismatches.to_pylist()))
    return Units.of(pa.array(pretokens, pa.list_(pa.string())))


def split_byte_level(texts: pa.Array, special: tuple[str, ...] = ()) -> Units:
    """Split texts with `BYTE_LEVEL_PATTERN`, first isolating each `special` token as one unit.

    Matches cover the text without gaps, and each boundary depends only on nearby characters, so
    boundary detection is vectorized and avoids allocating a string per match.
    """
    strings = texts.to_pylist()
    code_points = _code_points("".join(strings))
    char_offsets = ragged.lengths_to_offsets([len(text) for text in strings])
    span_starts, span_ends = _special_spans(strings, char_offsets, special)
    is_start = _match_starts(
        code_points, np.concatenate([char_offsets, span_starts, span_ends])
    )
    is_start[ragged.concat_ranges(span_starts + 1, span_ends - span_starts - 1)] = False

    data, byte_offsets = ragged.flatten_bytes(texts)
    # Every UTF-8 byte starts a character, except continuation bytes (high bits 10).
    is_split = (data & 0xC0) != 0x80
    is_split[is_split.copy()] = is_start
    splits = np.append(np.flatnonzero(is_split), len(data))
    encoded = ragged.binary_array(data, splits).dictionary_encode()
    return Units(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(splits, byte_offsets),
    )


def _match_starts(code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a match. Matching never crosses `boundaries`."""
    char_classes = _build_char_class_table()[code_points]
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before other text. A space joins the next match.
    last_whitespace = np.flatnonzero(
        (char_classes == _SPACE) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(suffix, 1):
            candidates = candidates[~is_boundary[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(letter)]
        is_start[candidates + 1], is_start[candidates + 1 + len(suffix)] = False, True
    return is_start[:-1]


def _special_spans(
    strings: list[str], offsets: np.ndarray, special: tuple[str, ...]
) -> np.ndarray:
    """Return special token start and end offsets in the concatenated strings, shaped (2, n)."""
    pattern = regex.compile(
        "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
    )
    spans = [
        (offset + match.start(), offset + match.end())
        for text, offset in zip(strings, offsets)
        if any(token in text for token in special)
        for match in pattern.finditer(text)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, digit, whitespace or symbol."""
    all_chars = "".join(map(chr, _SCRIPT_PLANES))
    char_classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    char_classes[_code_points(_unicode_mismatch_chars())] = _SIGN
    return char_classes


@cache
def _unicode_mismatch_chars() -> str:
    """Return letters and digits in `regex` but not in the older Unicode tables of `tokenizers`."""
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, _SCRIPT_PLANES)))
    newer_chars = "".join(c for c in alphanumerics if unicodedata.category(c) == "Cn")
    return normalizers.Replace(Regex(r"[\p{L}\p{N}]"), "").normalize_str(newer_chars)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
