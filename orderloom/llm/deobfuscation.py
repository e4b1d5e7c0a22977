"""Noisy-channel decoding of obfuscated words: '1d10t', 'i d i o t' and 'idiooot' all become 'idiot'.

Each input character has a few candidate outputs, each with a cost: itself, a lookalike letter, or deletion. Viterbi
decoding finds the path through this lattice that minimizes channel cost plus surprisal under a character language model.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from orderloom.llm.text import (
    Words,
    to_code_points,
    from_code_points,
    split_words,
    make_text_udf,
    iter_text_slices,
    sanitize_text,
)

# Maps leetspeak characters, and the asterisk used to mask a vowel, to the letters they can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "#": "h",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Cyrillic and Greek homoglyphs of Latin letters.
LOOKALIKES = {
    "а": "a",
    "е": "e",
    "к": "k",
    "м": "m",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "α": "a",
    "ι": "i",
    "ο": "o",
    "υ": "u",
}
# Visible and invisible characters inserted between the letters of a word.
SEPARATORS = " *,-./_~\u00ad\u00b7\u200b\u200c\u200d"

# Channel costs, as negative log-probabilities. Within a word, digits, punctuation and double letters are often
# literal; symbols and longer runs rarely are.
PUNCTUATION_COST = 1.5
SYMBOL_COST = 5.0
SUBSTITUTION_COST = 1.5
SEPARATOR_COST = 2.0
DOUBLING_COST = 7.0
ELONGATION_COST = 1.5

# The model predicts each symbol from the previous three in the word. Symbols use five bits: 0 is a word boundary,
# 1 to 26 are a to z, and all other letters share the remaining five values.
_BITS, _ORDER = 5, 4
_NUM_CONTEXTS = 1 << _BITS * (_ORDER - 1)
_EPSILON_CODE_POINT = 0x110000

# Tokens up to this length are decoded in vectorized batches. Longer ones are too rare to benefit and are decoded individually.
_SHORT_TOKEN = 256
_CHARACTERS_AT_ONCE = 1 << 16
_EDGE_PUNCTUATION = "!\"#%&')*,.:;?[]{}«»‘’“”…"


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map lowercase code points to language model symbols."""
    alphabet = np.arange(int(code_points.max(initial=0)) + 1, dtype=np.uint32)
    symbols = np.where(
        (alphabet >= 97) & (alphabet <= 122), alphabet - 96, 27 + alphabet % 5
    )
    return (
        (symbols * np.char.isalpha(alphabet.view("U1")))
        .astype(np.int32)
        .take(code_points)
    )


@dataclass(frozen=True)
class Deobfuscator:
    """Deobfuscates text with a character language model. `surprisal` holds the cost of each 4-gram's last symbol."""

    surprisal: np.ndarray

    def restore(self, text: Column | str) -> Column:
        """Return deobfuscated tokens, lowercased, trimmed of punctuation and joined by spaces. Null input yields ''."""

        def restore_texts(texts: pa.Array) -> pa.Array:
            tokens = self.restore_tokens(texts)
            return pc.binary_join(
                to_lists(
                    tokens.distinct.cast(pa.string()).take(tokens.codes), tokens.offsets
                ),
                " ",
            )

        return make_text_udf(restore_texts, "string")(text)

    def restore_tokens(self, texts: pa.Array) -> Words:
        """Decode each distinct token once, skipping tokens whose lattice has a single path."""
        tokens = split_words(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(tokens.distinct), _EDGE_PUNCTUATION
        ).cast(pa.large_string())
        tokens = _join_spaced_letters(tokens._replace(distinct=normalized))
        needs_decoding = pa.array(_may_be_obfuscated(tokens.distinct))
        restored = self.decode(tokens.distinct.filter(needs_decoding))
        return tokens._replace(
            distinct=pc.replace_with_mask(tokens.distinct, needs_decoding, restored)
        )

    def decode(self, tokens: pa.Array) -> pa.Array:
        """Return the lowest-cost decoding of each lowercase token, without truncating long tokens."""
        code_points, offsets = to_code_points(tokens)
        lengths = np.diff(offsets)
        decoded = np.empty_like(code_points)
        short_indices = np.flatnonzero((lengths > 0) & (lengths <= _SHORT_TOKEN))
        for batch in iter_bounded_slices(
            lengths_to_offsets(lengths[short_indices]), _CHARACTERS_AT_ONCE
        ):
            positions = concat_ranges(
                offsets[short_indices[batch]], lengths[short_indices[batch]]
            )
            decoded[positions] = self._viterbi(
                code_points[positions],
                lengths_to_offsets(lengths[short_indices[batch]]),
            )
        for token_idx in np.flatnonzero(lengths > _SHORT_TOKEN):
            positions = slice(offsets[token_idx], offsets[token_idx + 1])
            decoded[positions] = self._viterbi_alone(code_points[positions])
        is_emitted = decoded != _EPSILON_CODE_POINT
        return from_code_points(
            decoded[is_emitted], lengths_to_offsets(is_emitted)[offsets]
        )

    def _viterbi(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best candidate for each character, vectorized across tokens. A state is a (token, context) pair."""
        candidates, costs, arc_offsets = build_lattice(code_points, offsets)
        is_epsilon = candidates == _EPSILON_CODE_POINT
        symbols = encode_symbols(np.where(is_epsilon, 0, candidates))
        token = origin = np.arange(len(offsets) - 1)
        context = np.zeros_like(token)
        cost = np.zeros(len(token))
        pos = offsets[:-1]
        backpointers = []
        while len(token):
            fan_out = arc_offsets[pos + 1] - arc_offsets[pos]
            parent = np.repeat(np.arange(len(token)), fan_out)
            arc = concat_ranges(arc_offsets[pos], fan_out)
            token = token[parent]
            pos = pos[parent]
            context = context[parent]
            symbol = symbols[arc]
            ngram = context << _BITS | symbol
            cost = (
                cost[parent]
                + costs[arc]
                + np.where(is_epsilon[arc], 0, self.surprisal[ngram])
            )
            context = np.where(
                is_epsilon[arc], context, np.where(symbol, ngram % _NUM_CONTEXTS, 0)
            )
            is_final = pos + 1 == offsets[token + 1]
            cost[is_final] += self.surprisal[context[is_final] << _BITS]
            context[is_final] = 0

            best = _argmin_per_state(token * _NUM_CONTEXTS + context, cost)
            backpointers.append(
                (origin[parent[best]], arc[best], np.flatnonzero(is_final[best]))
            )
            origin = np.flatnonzero(~is_final[best])
            active = best[origin]
            token = token[active]
            context = context[active]
            cost = cost[active]
            pos = pos[active] + 1

        on_best_path = np.zeros(len(candidates), bool)
        path = np.empty(0, np.int64)
        for parents, arc, final_states in reversed(backpointers):
            path = np.concatenate([path, final_states])
            on_best_path[arc[path]] = True
            path = parents[path]
        return candidates[on_best_path]

    def _viterbi_alone(self, code_points: np.ndarray) -> np.ndarray:
        """Single-token version of `_viterbi`. Tracks the minimum cost and a backpointer for each context."""
        surprisal = memoryview(self.surprisal)
        parents = array("q")
        candidates = array("I")
        states = [(0, 0.0, -1)]
        for arcs in _arcs_by_character(code_points):
            best = {}
            for context, cost, step in states:
                for candidate, symbol, arc_cost in arcs:
                    next_context = context
                    total_cost = cost + arc_cost
                    if candidate != _EPSILON_CODE_POINT:
                        ngram = context << _BITS | symbol
                        next_context = ngram % _NUM_CONTEXTS if symbol else 0
                        total_cost = total_cost + surprisal[ngram]
                    if next_context not in best or total_cost < best[next_context][0]:
                        best[next_context] = total_cost, step, candidate
            states = []
            for context, (cost, step, candidate) in sorted(best.items()):
                states.append((context, cost, len(parents)))
                parents.append(step)
                candidates.append(candidate)

        _, _, step = min(
            states, key=lambda state: state[1] + surprisal[state[0] << _BITS]
        )
        decoded = np.empty_like(code_points)
        for pos in reversed(range(len(code_points))):
            decoded[pos], step = candidates[step], parents[step]
        return decoded


def _arcs_by_character(
    code_points: np.ndarray,
) -> Iterator[list[tuple[int, int, float]]]:
    """Yield the (candidate, symbol, cost) lattice arcs for each character of a single token."""
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        # A character's costs depend on the previous two characters and the next one.
        lookback = min(start, 2)
        window = code_points[start - lookback : start + _CHARACTERS_AT_ONCE + 1]
        candidates, costs, offsets = build_lattice(window, np.array([0, len(window)]))
        symbols = encode_symbols(
            np.where(candidates == _EPSILON_CODE_POINT, 0, candidates)
        )
        arcs = list(zip(candidates.tolist(), symbols.tolist(), costs.tolist()))
        for arc_start, arc_stop in pairwise(
            offsets[lookback : lookback + _CHARACTERS_AT_ONCE + 1].tolist()
        ):
            yield arcs[arc_start:arc_stop]


def _argmin_per_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each state, breaking ties by first occurrence."""
    order = np.argsort(states, kind="stable")
    starts = np.flatnonzero(np.diff(states[order], prepend=-1))
    min_costs = np.repeat(
        np.minimum.reduceat(costs[order], starts), np.diff(starts, append=len(order))
    )
    min_indices = np.flatnonzero(costs[order] == min_costs)
    return order[min_indices[np.searchsorted(min_indices, starts)]]


def build_lattice(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the lattice for a batch of tokens: candidate code points, their costs, and per-character offsets."""
    is_repeat = _is_repeated_char(code_points, offsets)
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_separator = np.isin(code_points, [ord(separator) for separator in SEPARATORS])
    deletable = np.flatnonzero(is_repeat | is_separator)
    deletion_costs = np.select(
        [is_elongated, is_separator], [ELONGATION_COST, SEPARATOR_COST], DOUBLING_COST
    )[deletable]
    is_symbol = np.isin(
        code_points, [ord(char) for char in LEETSPEAK if not char.isdigit()]
    )
    literal_costs = np.select(
        [encode_symbols(code_points) > 0, is_symbol], [0, SYMBOL_COST], PUNCTUATION_COST
    )
    arcs = [
        (np.arange(len(code_points)), code_points, literal_costs),
        (deletable, _EPSILON_CODE_POINT, deletion_costs),
    ]
    for char, letters in (LEETSPEAK | LOOKALIKES).items():
        positions = np.flatnonzero(code_points == ord(char))
        arcs += [
            (positions, ord(letter), SUBSTITUTION_COST)
            for letter in letters
            if len(positions)
        ]
    positions, candidates, costs = map(
        np.concatenate, zip(*(np.broadcast_arrays(*arc) for arc in arcs))
    )
    order = np.argsort(positions, kind="stable")
    return candidates[order], costs[order], lengths_to_offsets(np.bincount(positions))


def _is_repeated_char(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of characters that equal the previous character in the same token."""
    is_repeat = np.zeros(len(code_points) + 1, bool)
    is_repeat[1:-1] = code_points[1:] == code_points[:-1]
    is_repeat[offsets] = False
    return is_repeat[:-1]


def _may_be_obfuscated(tokens: pa.Array) -> np.ndarray:
    """Return a mask of tokens that repeat a letter consecutively or mix Latin letters with ambiguous characters."""
    code_points, offsets = to_code_points(tokens)
    symbols = encode_symbols(code_points)

    def any_per_token(mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(np.append(mask, False), offsets[:-1]) & (
            np.diff(offsets) > 0
        )

    is_ambiguous = np.isin(
        code_points,
        [ord(char) for char in (*LEETSPEAK, *LOOKALIKES, *SEPARATORS)],
        kind="table",
    )
    is_mixed = any_per_token(is_ambiguous) & any_per_token(
        (symbols > 0) & (symbols < 27)
    )
    return is_mixed | any_per_token(
        _is_repeated_char(code_points, offsets) & (symbols > 0)
    )


def _join_spaced_letters(tokens: Words) -> Words:
    """Merge each run of three or more single-character tokens into one space-separated token, and drop empty tokens."""
    lengths = pc.utf8_length(tokens.distinct).to_numpy()
    is_single_char = (lengths == 1)[tokens.codes]
    keep_mask = (lengths > 0)[tokens.codes]
    continues_run = np.zeros(len(is_single_char) + 1, bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[tokens.offsets] = False
    starts = np.flatnonzero(is_single_char & ~continues_run[:-1])
    run_lengths = np.flatnonzero(is_single_char & ~continues_run[1:]) - starts + 1
    starts = starts[run_lengths >= 3]
    run_lengths = run_lengths[run_lengths >= 3]

    letters = to_lists(
        tokens.distinct.take(tokens.codes[concat_ranges(starts, run_lengths)]),
        lengths_to_offsets(run_lengths),
    )
    joined = pc.binary_join(letters, pa.scalar(" ", tokens.distinct.type))
    codes = tokens.codes.copy()
    codes[starts] = len(tokens.distinct) + np.arange(len(starts))
    keep_mask[concat_ranges(starts + 1, run_lengths - 1)] = False
    return Words(
        pa.concat_arrays([tokens.distinct, joined]),
        codes[keep_mask],
        lengths_to_offsets(keep_mask)[tokens.offsets],
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count character n-grams (a context plus the next symbol) within the words of `texts`."""
    tokens = split_words(texts)
    lowercased = pc.utf8_lower(tokens.distinct).cast(pa.string())
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    ngrams = symbols = encode_symbols(code_points)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols > 0
        ngrams = ngrams | (prev_symbols * in_word) << _BITS * lag
    token_freqs = np.repeat(
        np.bincount(tokens.codes, minlength=len(lowercased)), np.diff(offsets)
    )
    return np.bincount(ngrams, token_freqs, _NUM_CONTEXTS << _BITS).astype(np.int64)


def smoothed_surprisal(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to negative log-probabilities using interpolated Witten-Bell smoothing."""
    vocab_size = 1 << _BITS
    counts = counts.astype(np.float32)
    counts[0] = 0
    probs = np.full((1, vocab_size), 1 / vocab_size, np.float32)
    for order in range(_ORDER):
        order_counts = counts.reshape(-1, vocab_size**order, vocab_size).sum(axis=0)
        num_types = np.maximum(
            np.count_nonzero(order_counts, axis=1, keepdims=True), 1
        ).astype(np.float32)
        lower_order_probs = np.tile(probs, (len(order_counts) // len(probs), 1))
        probs = (order_counts + num_types * lower_order_probs) / (
            order_counts.sum(axis=1, keepdims=True) + num_types
        )
    # The probability floor keeps a large corpus from ruling out unseen words. Consecutive word boundaries have zero cost.
    surprisal = -np.log(np.maximum(probs.ravel(), 1e-6))
    surprisal[0] = 0
    return surprisal


def train_deobfuscator(docs: DataFrame, text_column: str = "text") -> Deobfuscator:
    """Train the character language model on all texts. Counts are pre-aggregated to at most 2^20 rows per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_CONTEXTS << _BITS, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"], 4 << 20):
                counts += count_ngrams(texts)
        observed_ngrams = np.flatnonzero(counts)
        yield pa.record_batch(
            {"gram": observed_ngrams, "uses": counts[observed_ngrams]}
        )

    partial_counts = docs.select(sanitize_text(text_column).alias("text")).mapInArrow(
        count_partition, "gram long, uses long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS << _BITS, np.int64)
    counts[totals["gram"].to_numpy()] = totals["uses"].to_numpy()
    return Deobfuscator(smoothed_surprisal(counts))
