"""An inverted index with BM25 weights and batched block-max WAND search (Ding and Suel, 2011)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

K1 = 1.2
B = 0.75

# Upper bounds and scores are summed in different orders, so allow for rounding error to avoid pruning a match.
_ROUNDING_TOLERANCE = 1e-6


class CorpusStats(NamedTuple):
    """Corpus-level statistics: item count, mean item length in terms, and document frequency per term (`holders`)."""

    items: int
    mean_length: float
    holders: np.ndarray


def bm25_weights(
    terms: np.ndarray,
    items: np.ndarray,
    counts: np.ndarray,
    stats: CorpusStats | None = None,
) -> np.ndarray:
    """Compute the BM25 weight of each posting, given distinct (term, item) pairs and their term frequencies.

    If `stats` is omitted, the given items are treated as the entire corpus.
    """
    lengths = np.bincount(items, counts)
    stats = stats or CorpusStats(
        len(lengths), counts.sum() / max(len(lengths), 1), np.bincount(terms)
    )
    doc_freqs = stats.holders[terms]
    idf = np.log1p((stats.items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (
        idf
        * counts
        * (K1 + 1)
        / (counts + K1 * (1 - B + B * lengths[items] / stats.mean_length))
    )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by `keys` (term << 32 | item) and terminated by a sentinel that matches no term.

    Each posting stores the maximum weight of its term, the maximum weight of its block, and its block's last item.
    """

    keys: np.ndarray
    weights: np.ndarray
    term_max: np.ndarray
    block_max: np.ndarray
    block_last: np.ndarray

    @staticmethod
    def of(
        terms: np.ndarray, items: np.ndarray, weights: np.ndarray, block_size: int = 32
    ) -> "BlockMaxIndex":
        order = np.lexsort((items, terms))
        keys = np.append(terms[order] << 32 | items[order], 1 << 62)
        weights = np.append(weights[order], 0)
        term_starts, term_idx = _find_runs(keys >> 32)
        block_starts, block_idx = _find_runs(
            term_idx << 32
            | (np.arange(len(keys)) - term_starts[term_idx]) // block_size
        )
        return BlockMaxIndex(
            keys,
            weights,
            term_max=np.maximum.reduceat(weights, term_starts)[term_idx],
            block_max=np.maximum.reduceat(weights, block_starts)[block_idx],
            block_last=np.maximum.reduceat(keys & 0xFFFFFFFF, block_starts)[block_idx],
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return (queries, items, scores) for matches scoring at least `threshold`, given distinct (query, term) pairs.

        Each pair has a cursor into its term's posting list, and all queries advance in lockstep. A query's pivot is
        the first item whose term-level upper bound reaches the threshold. The pivot is scored if its block-level
        upper bound does too; otherwise the cursors skip past the earliest-ending block, or to the next cursor if sooner.
        """
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        cursors = np.searchsorted(self.keys, terms << 32)
        while (active := np.flatnonzero(self.keys[cursors] >> 32 == terms)).size:
            order = active[
                np.argsort(
                    queries[active] << 32 | self.keys[cursors[active]] & 0xFFFFFFFF
                )
            ]
            queries, terms, cursors = queries[order], terms[order], cursors[order]
            items, (starts, query_idx) = self.keys[cursors] & 0xFFFFFFFF, _find_runs(
                queries
            )
            upper_bounds = np.cumsum(self.term_max[cursors])
            upper_bounds -= (upper_bounds - self.term_max[cursors])[starts][query_idx]
            pivots = np.minimum.reduceat(
                np.where(
                    upper_bounds >= threshold - _ROUNDING_TOLERANCE, items, 1 << 32
                ),
                starts,
            )[query_idx]

            has_pivot = pivots < 1 << 32
            queries, terms, cursors, items, pivots = (
                array[has_pivot] for array in (queries, terms, cursors, items, pivots)
            )
            if not len(queries):
                break
            (starts, query_idx), before_pivot = _find_runs(queries), items < pivots
            cursors[before_pivot] = np.searchsorted(
                self.keys, terms[before_pivot] << 32 | pivots[before_pivot]
            )
            in_prefix = (items <= pivots) & (self.keys[cursors] >> 32 == terms)
            is_candidate = (
                np.add.reduceat(self.block_max[cursors] * in_prefix, starts)
                >= threshold - _ROUNDING_TOLERANCE
            )
            to_score = np.flatnonzero(
                is_candidate[query_idx] & (self.keys[cursors] == terms << 32 | pivots)
            )
            scores = np.bincount(
                query_idx[to_score], self.weights[cursors[to_score]], len(starts)
            )
            hits = scores >= threshold
            results.append((queries[starts[hits]], pivots[starts[hits]], scores[hits]))

            next_candidates = np.select(
                [in_prefix, items > pivots],
                [self.block_last[cursors] + 1, items],
                0xFFFFFFFF,
            )
            targets = np.where(
                is_candidate,
                pivots[starts] + 1,
                np.minimum.reduceat(next_candidates, starts),
            )[query_idx]
            cursors[in_prefix] = np.searchsorted(
                self.keys, terms[in_prefix] << 32 | targets[in_prefix]
            )
        return tuple(map(np.concatenate, zip(*results)))


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of each run of equal values and the run index of each value."""
    is_run_start = np.concatenate([[True], values[1:] != values[:-1]])
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1
