"""Count tokens under a unigram vocabulary without materializing them.

Aho-Corasick finds every piece that occurs in a word, and Viterbi tracks only the best score and its piece count at
each position. The rules match SentencePiece's unigram encoder:

- ties between paths go to the one whose last piece starts earliest;
- an out-of-vocabulary character is unknown, and scores 10 less than the rarest piece;
- with byte fallback, an unknown character counts as one token per UTF-8 byte; otherwise a run of them counts as one.

Scores are summed per word in double precision. SentencePiece sums in single precision, so results can differ when
path scores are within its rounding error of each other.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from orderloom.llm.arrays import segment_sums
from orderloom.llm.text import (
    encode_words,
    split_before_spaces,
    iter_text_slices,
    sanitize_text,
)

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# Each distinct word is processed once per slice, so larger slices save work.
_SLICE_BYTES = 16 << 20


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their log-probabilities. The optional SentencePiece `model` is used only to normalize text."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    model: bytes | None = None

    @staticmethod
    def from_sentencepiece(path: str) -> "UnigramVocabulary":
        """Load the vocabulary of a SentencePiece model.

        Unigram scores are used as is. A BPE model stores merge ranks instead, which are converted to log-probabilities
        using Zipf's law. Counts then reflect the best unigram segmentation into its pieces, not the BPE merges.
        """
        model = Path(path).read_bytes()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        ids = range(processor.get_piece_size())
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            scores = _zipf_scores(sorted(scores, key=scores.get, reverse=True))
        return UnigramVocabulary(scores, any(map(processor.is_byte, ids)), model)

    def count_tokens(self, text: Column | str) -> Column:
        """Return the number of pieces in the best segmentation of the whole text, or 0 if it is null or empty."""

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count = self.counter()
            for texts in batches:
                yield pa.array(
                    np.concatenate(
                        [
                            count(chunk)
                            for _, chunk in iter_text_slices(texts, _SLICE_BYTES)
                        ]
                    )
                )

        return arrow_udf(count_tokens, "long")(sanitize_text(text))

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Build the automaton and return a function that maps texts to token counts."""
        piece_scores = {
            piece.replace(SPACE_MARKER, " "): score
            for piece, score in self.scores.items()
        }
        count_pieces = _make_viterbi_counter(piece_scores, self.byte_fallback)
        normalize = self._normalizer()
        spans_words = (
            any(re.search("[^ ] ", piece) for piece in piece_scores)
            or " " not in piece_scores
        )

        def count(texts: pa.Array) -> np.ndarray:
            texts = pa.array(
                [
                    normalize(text).replace(SPACE_MARKER, " ")
                    for text in texts.to_pylist()
                ],
                pa.string(),
            )
            words = (
                encode_words(texts, np.arange(len(texts) + 1))
                if spans_words
                else split_before_spaces(texts, b" ")
            )
            counts = np.fromiter(
                map(count_pieces, words.distinct.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            return segment_sums(counts[words.codes], words.offsets)

        return count

    def _normalizer(self) -> Callable[[str], str]:
        if self.model:
            return sentencepiece.SentencePieceProcessor(
                model_proto=self.model
            ).normalize
        return lambda text: text and SPACE_MARKER + text


def _zipf_scores(ranked_pieces: list[str]) -> dict[str, float]:
    """Return Zipf (1 / rank) log-probabilities, rounded to 1/16 so sums are exact in single or double precision."""
    total = sum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
    return {
        piece: -round(16 * math.log(rank * total)) / 16
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def _make_viterbi_counter(
    piece_scores: Mapping[str, float], byte_fallback: bool
) -> Callable[[str], int]:
    automaton = ahocorasick.Automaton()
    for piece, score in piece_scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    known_chars = frozenset(piece for piece in piece_scores if len(piece) == 1)
    unknown_score = min(piece_scores.values()) - UNKNOWN_PENALTY

    def count_pieces(word: str) -> int:
        """Count the pieces in the best segmentation of `word`.

        Matches are ordered by end position, longest first, so a strict comparison implements the tie-breaking rule.
        Entry i describes the best path ending at character i; the last entry, at index -1, is the empty path.
        """
        matches = automaton.iter(word)
        if not known_chars.issuperset(word):
            unknown_matches = [
                (i, (1, unknown_score))
                for i, char in enumerate(word)
                if char not in known_chars
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown_pos = None
        for end, (length, score) in matches:
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                best_scores[end] = path_score
                if score > unknown_score:
                    counts[end] = counts[end - length] + 1
                else:
                    increment = (
                        len(word[end].encode())
                        if byte_fallback
                        else last_unknown_pos != end - 1
                    )
                    counts[end], last_unknown_pos = counts[end - 1] + increment, end
        return counts[len(word) - 1]

    return count_pieces
