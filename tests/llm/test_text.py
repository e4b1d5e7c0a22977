"""Tests for vectorized text splitting against plain Python reference implementations."""

import re

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.bpe import SPLIT_PATTERN, pre_tokenize
from orderloom.llm.text import (
    Words,
    to_code_points,
    from_code_points,
    normalize_words,
    split_words,
    iter_text_slices,
)

TEXTS = st.lists(
    st.text(" \n\t\r\x1c\x85\xa0 　aZ1'.st!éè日🙂\x00", max_size=30),
    min_size=1,
    max_size=5,
)
FAST_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def as_lists(words: Words) -> list[list[str]]:
    flat_words = words.distinct.take(words.codes).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]


def sliced(texts: list[str]) -> pa.Array:
    return pa.array(["before", *texts, "after"])[1:-1]


@FAST_SETTINGS
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    assert as_lists(split_words(sliced(texts))) == [
        re.findall("[^\x20\x09-\x0d]+", text) for text in texts
    ]


@FAST_SETTINGS
@given(TEXTS)
def test_pre_tokenize_matches_split_pattern(texts):
    assert as_lists(pre_tokenize(sliced(texts))) == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@FAST_SETTINGS
@given(TEXTS)
def test_code_points_round_trip(texts):
    assert from_code_points(*to_code_points(sliced(texts))).to_pylist() == texts


def test_normalize_words_lowercases_and_strips_punctuation_in_any_script():
    words = normalize_words(
        split_words(pa.array(["“Well-known,” SAID Émile… 42", "", "日本語 ---"]))
    )
    assert as_lists(words) == [
        ["well", "known", "said", "émile", "42"],
        [],
        ["日", "本", "語"],
    ]


def test_slices_are_size_bounded_but_never_split_a_text():
    batches = [
        batch.to_pylist()
        for _, batch in iter_text_slices(pa.array(["ab", "c", "defgh", "", "i"]), 3)
    ]
    assert batches == [["ab", "c"], ["defgh"], ["", "i"]]
