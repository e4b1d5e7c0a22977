"""Benchmark decontamination of training documents: BM25 candidate retrieval followed by n-gram overlap verification.

Benchmark items are indexed by word bigrams. Each full document is used as a query, and every item that scores above
its threshold is retrieved. Matching ignores case and punctuation.
"""

import math
import uuid
import warnings
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from orderloom.llm.arrays import lengths_to_offsets, concat_ranges, to_lists
from orderloom.llm.bm25 import BlockMaxIndex, CorpusStats, bm25_weights
from orderloom.llm.text import (
    Words,
    normalize_words,
    split_words,
    make_text_udf,
    sanitize_text,
)
from orderloom.sources.filesystem import Folder
from orderloom.sources.scratch import materialize, new_scratch_path

_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "longest_run": pa.int64(),
    }
)
_MATCHES_SCHEMA = "array<struct<item_id long, score double, question_overlap double, answer_overlap double, longest_run long>>"

# Split points for a single-text item: an explicit answer marker or, as a fallback, the whitespace before the last sentence.
_ANSWER_MARKER = r"(?i:\b(?:answer|solution)|(?m:^)a)\s*:"
_LAST_SENTENCE = r"(?<=[.?!\n])\s*(?=[^\s.?!][^.?!\n]*+[\s.?!]*+$)"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item is leaked if it shares `run_words` consecutive words with the document, or if shared n-grams of length
    `gram_words` cover `min_overlap` of the question, or of the question and answer combined. In both cases at least
    `min_words` words must be covered, since fewer can match by chance. A shorter item must appear in the document in
    full and be longer than `gram_words`.

    A leak's score is that of its best passage. Passages are sliding windows of 2 * `stride` words, `stride` words apart.
    """

    run_words: int = 13
    gram_words: int = 3
    min_overlap: float = 0.7
    min_words: int = 7
    stride: int = 64


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split (item_id, text) rows into (item_id, question, answer).

    The answer is the text after a marker such as 'Answer:', falling back to the last sentence. A single sentence is
    treated as a question with no answer.
    """
    text = col("text")
    parts = when(text.rlike(_ANSWER_MARKER), split(text, _ANSWER_MARKER, 2)).otherwise(
        split(text, _LAST_SENTENCE, 2)
    )
    return benchmark.select(
        "item_id", get(parts, 0).alias("question"), get(parts, 1).alias("answer")
    )


def find_unsearchable_items(
    items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return items with at most `gram_words` words, which are too short to distinguish leaks from chance matches."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(normalize_words(split_words(texts)).counts)

    return items.filter(
        make_text_udf(count_words, "long")(concat_ws(" ", "question", "answer"))
        <= criteria.gram_words
    )


class _PositionalIndex:
    """Positional index of `codes` for the selected `texts`. `offsets` marks text boundaries; -1 codes are skipped."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, texts: np.ndarray):
        positions = concat_ranges(offsets[texts], np.diff(offsets)[texts])
        positions = positions[codes[positions] >= 0]
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        keys = text_indices << 32 | codes[positions]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._places = (positions - offsets[text_indices])[order]

    def find(self, text_idx: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions of the given distinct codes in a text, and each match's index into `codes`."""
        starts, stops = (
            np.searchsorted(self._keys, np.int64(text_idx) << 32 | codes, side)
            for side in ("left", "right")
        )
        positions = self._places[concat_ranges(starts, stops - starts)]
        order = np.argsort(positions)
        return positions[order], np.repeat(np.arange(len(codes)), stops - starts)[order]


class ItemIndex:
    """BM25 index over a table of benchmark items (`item_id`, `question`, `answer`). The texts must not be null.

    If the items are a subset of the benchmark, `get_corpus_stats` returns benchmark-wide statistics for term strings.
    """

    def __init__(
        self,
        items: pa.Table,
        criteria: LeakCriteria,
        get_corpus_stats: Callable[[pa.Array], CorpusStats] | None = None,
    ):
        self._leak = criteria
        self._item_ids = items["item_id"].to_pylist()
        questions, answers = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        self._question_words = normalize_words(split_words(questions)).counts
        self._words = normalize_words(
            split_words(pc.binary_join_element_wise(questions, answers, " "))
        )
        self._run_keys, codes = [], self._words.codes
        for _ in range(criteria.gram_words - 1):
            self._run_keys.append(
                np.unique(_find_bigrams(codes, self._words.offsets)[1])
            )
            codes = _encode_bigrams(codes, self._words.offsets, self._run_keys[-1])
        self._terms, self._grams = self._terms_and_grams(self._words)
        positions = np.flatnonzero(self._terms >= 0)
        terms = self._terms[positions].astype(np.int64)
        item_indices = self._words.owners[positions]
        postings, posting_indices, term_freqs = np.unique(
            terms << 32 | item_indices, return_inverse=True, return_counts=True
        )
        terms = postings >> 32
        posting_items = postings & 0xFFFFFFFF
        corpus_stats = get_corpus_stats and get_corpus_stats(
            _decode_bigrams(self._run_keys[0], self._words)
        )
        weights = bm25_weights(terms, posting_items, term_freqs, corpus_stats)
        self._weights = np.zeros(len(self._terms))
        self._weights[positions] = weights[posting_indices]
        # Normalize weights by each item's threshold so that a single search threshold applies to all items.
        item_weights = np.split(
            (weights / term_freqs)[posting_indices],
            lengths_to_offsets(np.bincount(item_indices, minlength=len(items)))[1:-1],
        )
        self._thresholds = np.array(
            [self._threshold(*item) for item in zip(item_weights, self._question_words)]
        )
        self._index = BlockMaxIndex.of(
            terms, posting_items, weights / self._thresholds[posting_items]
        )

    def _threshold(self, weights: np.ndarray, question_length: int) -> float:
        """Return a lower bound on the score of any text that leaks the item.

        A contiguous match scores at least as much as the item's lowest-weight window. Overlap may be non-contiguous,
        so its bound is the sum of the lowest-weight bigrams.
        """
        criteria = self._leak
        min_covered = max(criteria.min_words, criteria.min_overlap * question_length)
        min_score = np.sort(weights)[
            : math.ceil(min_covered * (criteria.gram_words - 1) / criteria.gram_words)
        ].sum()
        if len(weights) >= criteria.run_words - 1:
            min_score = min(
                min_score,
                np.convolve(weights, np.ones(criteria.run_words - 1), "valid").min(),
            )
        return 0.999 * min_score if len(weights) else 1.0

    def _terms_and_grams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode the bigram and the `gram_words`-gram starting at each position, using -1 if no item contains it."""
        terms = ngrams = _encode_bigrams(words.codes, words.offsets, self._run_keys[0])
        for keys in self._run_keys[1:]:
            ngrams = _encode_bigrams(ngrams, words.offsets, keys)
        return terms, ngrams

    def match_texts(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked items for each text."""
        words = normalize_words(split_words(texts))
        vocab_codes = (
            pc.index_in(words.distinct, self._words.distinct).fill_null(-1).to_numpy()
        )
        terms, ngrams = self._terms_and_grams(
            words._replace(codes=vocab_codes[words.codes])
        )
        text_indices, item_indices = self._retrieve(terms, ngrams, words.offsets)
        terms, ngrams = (
            _PositionalIndex(codes, words.offsets, np.unique(text_indices))
            for codes in (terms, ngrams)
        )
        matches = [[] for _ in range(len(texts))]
        for text_idx, item_idx in sorted(
            zip(text_indices.tolist(), item_indices.tolist())
        ):
            if overlap := self._verify(item_idx, text_idx, ngrams):
                matches[text_idx].append(
                    (
                        self._item_ids[item_idx],
                        self._best_score(item_idx, text_idx, terms),
                        *overlap,
                    )
                )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _retrieve(
        self, terms: np.ndarray, ngrams: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (text, item) pairs whose score reaches the item's threshold.

        Terms outside indexed n-grams are skipped because they cannot contribute to a leak.
        """
        positions = (
            np.flatnonzero(ngrams >= 0)[:, None] + np.arange(self._leak.gram_words - 1)
        ).ravel()
        query_keys = np.unique(
            (np.searchsorted(offsets, positions, "right") - 1) << 32 | terms[positions]
        )
        return self._index.search(query_keys >> 32, query_keys & 0xFFFFFFFF, 1.0)[:2]

    def _verify(
        self, item_idx: int, text_idx: int, ngram_index: _PositionalIndex
    ) -> tuple[float | None, float | None, int] | None:
        """Return (question overlap, answer overlap, longest shared run), or None if the leak criteria are not met."""
        criteria = self._leak
        question_length = self._question_words[item_idx]
        item_ngrams, ngram_ids = np.unique(
            self._grams[slice(*self._words.offsets[item_idx : item_idx + 2])],
            return_inverse=True,
        )
        item_positions = defaultdict(list)
        for pos, ngram_id in enumerate(ngram_ids.tolist()):
            item_positions[ngram_id].append(pos)
        matched_positions = set()
        longest_run = 0
        runs = {}
        prev_pos = -1
        for pos, ngram_id in zip(
            *(column.tolist() for column in ngram_index.find(text_idx, item_ngrams))
        ):
            active_runs, prev_pos = runs if pos == prev_pos + 1 else {}, pos
            runs = {
                item_pos: active_runs.get(item_pos - 1, criteria.gram_words - 1) + 1
                for item_pos in item_positions[ngram_id]
            }
            matched_positions.update(runs)
            longest_run = max(longest_run, *runs.values())
        covered = np.zeros(len(ngram_ids), bool)
        for pos in matched_positions:
            covered[pos : pos + criteria.gram_words] = True
        question = covered[:question_length]
        answer = covered[question_length:]
        meets_min_overlap = any(
            part.sum() >= max(criteria.min_words, criteria.min_overlap * len(part))
            for part in (question, covered)
        )
        if (
            meets_min_overlap
            or longest_run >= criteria.run_words
            or criteria.gram_words < longest_run == len(covered)
        ):
            return (
                *(
                    float(part.mean()) if len(part) else None
                    for part in (question, answer)
                ),
                longest_run,
            )
        return None

    def _best_score(
        self, item_idx: int, text_idx: int, term_index: _PositionalIndex
    ) -> float:
        """Return the item's maximum BM25 score over all passages of the text."""
        span = slice(*self._words.offsets[item_idx : item_idx + 2])
        item_terms, first_positions = np.unique(self._terms[span], return_index=True)
        positions, term_ids = term_index.find(text_idx, item_terms)
        passage_ids = positions // self._leak.stride
        passage_terms = np.unique(
            np.concatenate(
                [
                    passage_ids << 32 | term_ids,
                    np.maximum(passage_ids - 1, 0) << 32 | term_ids,
                ]
            )
        )
        return float(
            np.bincount(
                passage_terms >> 32,
                self._weights[span][first_positions][passage_terms & 0xFFFFFFFF],
            ).max()
        )


def _find_bigrams(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and packed key of each bigram within a text, skipping any that contain -1."""
    is_start = codes >= 0
    is_start[:-1] &= is_start[1:]
    is_start[offsets[offsets > 0] - 1] = False
    positions = np.flatnonzero(is_start)
    return positions, codes[positions].astype(np.int64) << 32 | codes[positions + 1]


def _encode_bigrams(
    codes: np.ndarray, offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Encode the bigram starting at each position as its index in `keys`, or -1. Apply repeatedly for longer n-grams."""
    positions, bigram_keys = _find_bigrams(codes, offsets)
    encoded = np.full(len(codes), -1, np.int32)
    encoded[positions] = (
        pc.index_in(bigram_keys, pa.array(keys)).fill_null(-1).to_numpy()
    )
    return encoded


def _decode_bigrams(bigram_keys: np.ndarray, words: Words) -> pa.Array:
    """Decode bigram keys into two-word strings, which identify terms consistently across tasks."""
    vocab = words.distinct.cast(pa.string())
    return pc.binary_join_element_wise(
        vocab.take(bigram_keys >> 32), vocab.take(bigram_keys & 0xFFFFFFFF), " "
    )


def _terms_of(texts: pa.Array) -> pa.Array:
    words = normalize_words(split_words(texts))
    positions, bigram_keys = _find_bigrams(words.codes, words.offsets)
    return to_lists(
        _decode_bigrams(bigram_keys, words), np.searchsorted(positions, words.offsets)
    )


@dataclass(frozen=True)
class IndexShard:
    """Paths to a shard's items and document frequencies, plus the benchmark-wide item count and mean item length."""

    items_address: str
    terms_address: str
    item_count: int
    mean_length: float
    leak: LeakCriteria

    def match_texts(self, texts: pa.Array) -> pa.Array:
        return _load_index(self).match_texts(texts)

    def totals_for(self, terms: pa.Array) -> CorpusStats:
        term_stats = _read_parquet(self.terms_address)
        doc_freqs = term_stats["holders"].take(
            pc.index_in(terms, term_stats["term"].combine_chunks())
        )
        return CorpusStats(self.item_count, self.mean_length, doc_freqs.to_numpy())


def _read_parquet(uri: str) -> pa.Table:
    return pq.read_table(
        uri.replace("s3a://", "s3://", 1), partitioning=None, use_threads=False
    )


@lru_cache(maxsize=1)
def _load_index(shard: IndexShard) -> ItemIndex:
    """Load a shard's index. Each worker caches its most recent index for reuse across tasks."""
    return ItemIndex(_read_parquet(shard.items_address), shard.leak, shard.totals_for)


def write_index_shards(
    items: DataFrame, criteria: LeakCriteria, index_bytes: int
) -> list[IndexShard]:
    """Write deduplicated items and global document frequencies to scratch space, about `index_bytes` of text per shard."""
    spark = items.sparkSession
    text_cols = (sanitize_text(name).alias(name) for name in ("question", "answer"))
    items = items.select(col("item_id").cast("long"), *text_cols).distinct()
    terms = make_text_udf(_terms_of, "array<string>")(
        concat_ws(" ", "question", "answer")
    )
    items_with_terms = materialize(items.withColumn("terms", terms))
    item_bytes = octet_length("question") + octet_length("answer") + 8
    total_bytes, item_count, mean_length = items_with_terms.select(
        F.sum(item_bytes), count("*"), avg(size("terms"))
    ).first()
    if not mean_length:
        return []

    items_with_terms = items_with_terms.withColumn(
        "shard", pmod(xxhash64(*items.columns), math.ceil(total_bytes / index_bytes))
    )
    postings = items_with_terms.select(
        "shard", explode(array_distinct("terms")).alias("term")
    )
    term_stats = postings.groupBy("term").agg(
        count("*").alias("holders"), collect_set("shard").alias("shards")
    )
    doc_freqs = term_stats.select("term", "holders", explode("shards").alias("shard"))
    item_folder, term_folder = (
        Folder(spark, new_scratch_path(spark, label)) for label in ("items", "terms")
    )
    for df, folder in (
        (items_with_terms.drop("terms"), item_folder),
        (doc_freqs, term_folder),
    ):
        df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder.path)
    return [
        IndexShard(
            item_folder.address_of(name),
            term_folder.address_of(name),
            item_count,
            mean_length,
            criteria,
        )
        for name in sorted(term_folder.names())
        if name.startswith("shard=")
    ]


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    text_column: str = "text",
    output_column: str = "leaks",
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add or replace a column listing the `items` (item_id, question, answer) leaked anywhere in each document.

    Matches are sorted by item ID. Each has its best BM25 `score`, its `question_overlap` and `answer_overlap` (null if
    that part has no words), and its `longest_run`. A null or empty text, or an empty benchmark, yields an empty list.
    Items are deduplicated, and those with a null ID are included. Warns if `find_unsearchable_items` returns any rows.

    Every task loads an index, so each shard covers only `index_bytes` of items. A larger benchmark requires one pass
    over the documents per shard. Term weights are computed over all items, so `index_bytes` doesn't affect the result.
    """
    if num_unsearchable := find_unsearchable_items(items, criteria).count():
        warnings.warn(
            f"{num_unsearchable} items are too short to search for; unsearchable_items lists them",
            stacklevel=2,
        )
    docs = docs.withColumn(output_column, array().cast(_MATCHES_SCHEMA))
    for shard_idx, shard in enumerate(write_index_shards(items, criteria, index_bytes)):
        matches = make_text_udf(shard.match_texts, _MATCHES_SCHEMA, 4 << 20)(
            text_column
        )
        docs = (materialize(docs) if shard_idx else docs).withColumn(
            output_column, sort_array(concat(output_column, matches))
        )
    return docs


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    text_column: str = "text",
) -> DataFrame:
    """Drop rows whose text leaks a benchmark item, preserving all columns. Rows with null text are kept."""
    leaks_column = f"leaks_{uuid.uuid4().hex}"
    return (
        with_leaks(docs, items, criteria, text_column, leaks_column)
        .filter(size(leaks_column) == 0)
        .drop(leaks_column)
    )
