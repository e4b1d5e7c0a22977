"""Cutting columns of text into words, and applying array functions to them in pieces of bounded size."""

import unicodedata
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from orderloom.llm.arrays import (
    iter_bounded_slices,
    from_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_lists,
    to_strings,
)

# Working arrays take some tens of bytes per byte of text, so a task works on this much text at a time.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """The words of several texts: each `distinct` word once, and per position the index, or `code`, of its word.

    `offsets` divides the positions among the texts.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)


def encode_words(words: pa.Array, offsets: np.ndarray) -> Words:
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> Words:
    """The longest runs of characters other than ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words = encode_words(lists.values, lists.offsets.to_numpy().astype(np.int64))
    # White space at either end of a text leaves an empty word there.
    empty = pc.index(words.distinct, "").as_py()
    if empty < 0:
        return words
    gaps = np.flatnonzero(words.codes == empty)
    codes = np.delete(words.codes, gaps)
    distinct = pa.concat_arrays([words.distinct[:empty], words.distinct[empty + 1 :]])
    return Words(
        distinct,
        codes - (codes > empty),
        words.offsets - np.searchsorted(gaps, words.offsets),
    )


def normalize_words(tokens: Words) -> Words:
    """The lower-case runs of letters and digits within tokens. Each Chinese or Japanese character is a word."""
    points, offsets = to_code_points(pc.utf8_lower(tokens.distinct))
    seen = np.flatnonzero(np.bincount(points))
    in_word = np.zeros(seen[-1] + 1 if len(seen) else 0, bool)
    in_word[seen] = [
        unicodedata.category(chr(point))[0] in "LNM" for point in seen.tolist()
    ]
    plain = from_code_points(
        np.where(in_word.take(points), points, np.uint32(0x20)), offsets
    )
    if len(in_word) > 0x3040:
        plain = pc.replace_substring_regex(plain, r"[\p{Han}\p{Hiragana}]", r" \0 ")
    return expand_words(tokens, split_words(plain))


def expand_words(words: Words, parts: Words) -> Words:
    """Replace each word by its `parts`, which are given for the distinct words only."""
    lengths = parts.counts
    if (lengths == 1).all():
        return Words(parts.distinct, parts.codes[words.codes], words.offsets)
    lists = to_lists(parts.codes, parts.offsets).take(words.codes)
    return Words(
        parts.distinct,
        lists.values.to_numpy(),
        lists.offsets.to_numpy()[words.offsets].astype(np.int64),
    )


def split_before_spaces(texts: pa.Array, spaces: bytes = b" \n") -> Words:
    """Cut texts, losing nothing, where one of the `spaces` follows a character that is surely no white space."""
    slices = [_split_before(piece, spaces) for _, piece in iter_text_slices(texts)]
    numbered = pa.concat_arrays(
        [words.distinct for words in slices]
    ).dictionary_encode()
    renumbering = np.split(
        numbered.indices.to_numpy(),
        lengths_to_offsets([len(words.distinct) for words in slices])[1:-1],
    )
    codes = np.concatenate(
        [numbers.take(words.codes) for numbers, words in zip(renumbering, slices)]
    )
    return Words(
        numbered.dictionary,
        codes,
        lengths_to_offsets(np.concatenate([words.counts for words in slices])),
    )


def _split_before(texts: pa.Array, spaces: bytes) -> Words:
    data, bounds = from_strings(texts)
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = _is_in(data[1:], spaces) & (data[:-1] > 0x20)
    # The last byte but one of every white space character beyond ASCII is one of these.
    cuts[2:-1] &= (data[1:-1] < 0x80) | ~_is_in(data[:-2], b"\x80\x81\x9a\xc2")
    cuts[bounds] = True
    edges = np.flatnonzero(cuts)
    return encode_words(to_strings(data, edges), np.searchsorted(edges, bounds))


def split_after_letters(texts: pa.Array, marks: bytes) -> Words:
    """Cut texts, losing nothing, where one of the ASCII `marks` follows an ASCII letter."""
    data, bounds = from_strings(texts)
    cuts = np.zeros(len(data) + 1, bool)
    lower = data[:-1] | 0x20
    cuts[1:-1] = (
        np.isin(data[1:], list(marks)) & (lower >= ord("a")) & (lower <= ord("z"))
    )
    cuts[bounds] = True
    edges = np.flatnonzero(cuts)
    return encode_words(to_strings(data, edges), np.searchsorted(edges, bounds))


def _is_in(data: np.ndarray, members: bytes) -> np.ndarray:
    return reduce(np.logical_or, (data == member for member in members))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of texts as numbers, and their offsets."""
    points = np.frombuffer(
        from_strings(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def from_code_points(points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `code_points`."""
    data = np.frombuffer(
        points.astype(np.uint32, copy=False).tobytes().decode("utf-32-le").encode(),
        np.uint8,
    )
    extra_bytes = (
        np.searchsorted(np.flatnonzero(points >= least), offsets)
        for least in (0x80, 0x800, 0x10000)
    )
    return to_strings(data, offsets + sum(extra_bytes))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """64-bit hashes that are the same in every process."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Consecutive whole texts of at most `limit` bytes together, with their rows. A longer text comes alone."""
    for rows in iter_bounded_slices(from_strings(texts)[1], limit):
        yield rows, texts[rows]


def sanitize_text(text: Column | str) -> Column:
    """A text column as tasks expect it: null is empty, and bytes that aren't UTF-8 are replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Turn a function from an array of texts to an array of results into a function of a Spark column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(piece) for _, piece in iter_text_slices(texts, slice_bytes)]
        )

    apply.__name__ = compute.__name__
    return lambda text: arrow_udf(apply, returns)(sanitize_text(text))
