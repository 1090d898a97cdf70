import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, pre_tokenizers

from flowsift.llm import ragged
from flowsift.llm.pretokens import BYTE_LEVEL_PATTERN, split_byte_level, split_pretokens
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_texts

# An equivalent pattern that is not recognized as the built-in one, forcing the regex fallback.
WRAPPED_BYTE_LEVEL_PATTERN = f"(?:{BYTE_LEVEL_PATTERN})"
SPECIAL_TOKENS = ("<s>", "<s>s")
TEXT_FRAGMENTS = [
    *"'''   stmdrvelSé中1½.<>😀\n\t\x1c\x85\xa0\u3000",
    "'re",
    "'ve",
    "'ll",
    *SPECIAL_TOKENS,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
)


def listed(pretokens):
    flat_tokens = pretokens.vocabulary.take(pretokens.codes).cast(pa.string())
    return ragged.list_array(flat_tokens, pretokens.offsets).to_pylist()


@settings(deadline=None, max_examples=500)
@given(TEXTS_STRATEGY)
def test_byte_level_split_matches_regex_for_each_text(texts):
    pretokens = split_byte_level(pa.array(["cut off '", *texts], pa.string())[1:])
    assert listed(pretokens) == [
        regex.findall(BYTE_LEVEL_PATTERN, text) for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(TEXTS_STRATEGY)
def test_special_tokens_are_split_first_by_longest_match(texts):
    def reference_split(text):
        for part in regex.split("(<s>s|<s>)", text):
            yield from (
                [part]
                if part in SPECIAL_TOKENS
                else regex.findall(BYTE_LEVEL_PATTERN, part)
            )

    pretokens = split_byte_level(pa.array(texts, pa.string()), SPECIAL_TOKENS)
    assert listed(pretokens) == [list(reference_split(text)) for text in texts]


def test_character_classes_match_tokenizers_library():
    surrogates = range(0xD800, 0xE000)
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in surrogates
    )
    splitter = pre_tokenizers.Split(Regex(BYTE_LEVEL_PATTERN), "removed", invert=True)
    expected = [pretoken for pretoken, _ in splitter.pre_tokenize_str(text)]
    assert listed(split_byte_level(pa.array([text]))) == [expected]


def test_custom_patterns_use_regex_fallback(tiny_dir):
    texts = pa.array(
        [text or "" for text in [*EDGE_CASE_TEXTS, *read_sample_texts(tiny_dir)]]
    )
    assert listed(split_pretokens(texts, WRAPPED_BYTE_LEVEL_PATTERN)) == listed(
        split_pretokens(texts)
    )
    assert listed(split_pretokens(pa.array(["a 1234"]), r"\d{1,3}")) == [["123", "4"]]
    with pytest.raises(ValueError):
        split_pretokens(texts, r"(\d)+")
