"""Toxicity scoring for text after deobfuscating leetspeak, spacing and repetition.

The model is a sparse logistic regression on lexical cues: words and word prefixes that are far more frequent in
labelled toxic texts than in clean ones. Each cue has a presence feature and a density feature. Weights are
non-negative, so padding with harmless text cannot cancel out an insult.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, greatest, lit, log

from orderloom.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sigmoid,
    take_lists,
    to_lists,
)
from orderloom.llm.deobfuscation import Deobfuscator, train_deobfuscator
from orderloom.llm.sampling import bounded_sample, uniform_hash
from orderloom.llm.text import (
    Words,
    encode_words,
    normalize_words,
    make_text_udf,
    iter_text_slices,
    sanitize_text,
)
from orderloom.sources.scratch import materialize, scratch_scope

STEM_LENGTHS = (3, 4, 5, 6, 7)

# Minimum toxic-to-clean frequency ratio and likelihood-ratio statistic for a stem to qualify as a cue.
MIN_LIFT = 4.0
MIN_EVIDENCE = 12.0

# Cap on occurrences counted per text. Abusive terms tend to repeat, which separates them from rare words even in
# small samples, but a single text must not be enough to create a cue.
USES_PER_TEXT = 3

_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with two `weights` per cue. A cue with a trailing space matches a whole word."""

    deobfuscator: Deobfuscator
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts score like texts with no cues."""
        return make_text_udf(
            lambda texts: pa.array(self.score_texts(texts)), "double", _SLICE_BYTES
        )(text)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = extract_cue_features(
            normalize_words(self.deobfuscator.restore_tokens(texts)), self.cues
        )
        return sigmoid(
            self.bias + np.bincount(rows, values * self.weights[features], len(texts))
        )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows scoring below `threshold`, with all their columns. Duplicate rows are kept or dropped together."""
    return docs.filter(model.score(text_column) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text) and `labels` (doc_id, toxic: 0 or 1). Other columns are ignored.

    The character model is trained on all documents. The classifier uses at most `max_training_rows` labelled ones,
    deduplicated by text. Null ids and labels are dropped, and conflicting labels resolve to toxic.
    If either class has no examples, no cues are selected and every text scores below 0.5.
    """
    deobfuscator = train_deobfuscator(docs)
    doc_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic"))
    )
    doc_labels = doc_labels.toDF("doc_id", "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with scratch_scope(docs.sparkSession):
        # Safe to broadcast: the sample has at most `max_training_rows` pairs of integers.
        sample = broadcast(
            bounded_sample(materialize(doc_labels), max_training_rows, "doc_id")
        )
        texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
            sample, "doc_id"
        )
        examples = materialize(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))
        cues = _select_cues(examples, deobfuscator, max_cues)

        def featurize(texts: pa.Array) -> pa.Array:
            rows, features, values = extract_cue_features(
                normalize_words(deobfuscator.restore_tokens(texts)), cues
            )
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
            return pa.StructArray.from_arrays(
                [to_lists(features, offsets), to_lists(values, offsets)],
                ["at", "value"],
            )

        features_col = make_text_udf(
            featurize, "struct<at: array<long>, value: array<double>>", _SLICE_BYTES
        )("text")
        dataset = examples.select(
            uniform_hash("text").alias("lot"), "toxic", features_col.alias("cues")
        )
        # Sort so that floating-point sums, and therefore the weights, are reproducible on any cluster.
        dataset = dataset.select("lot", "toxic", "cues.*").toArrow().sort_by("lot")

    (features, offsets), (values, _) = from_lists(dataset["at"]), from_lists(
        dataset["value"]
    )
    weights, bias = fit_logistic(
        offsets_to_parent_indices(offsets),
        features,
        values,
        dataset["toxic"].to_numpy(),
        2 * len(cues),
    )
    return ToxicityModel(deobfuscator, cues, weights, bias)


def extract_stems(words: pa.Array) -> Words:
    """Return each word's prefixes of `STEM_LENGTHS` characters, plus the whole word with a trailing space."""
    words = words.cast(pa.string())
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.flatnonzero(lengths >= length) for length in STEM_LENGTHS]
    stems = [
        pc.utf8_slice_codeunits(words.take(idx), 0, length)
        for idx, length in zip(word_indices, STEM_LENGTHS)
    ]
    stems = pa.concat_arrays([*stems, pc.binary_join_element_wise(words, "", " ")])
    word_indices = np.concatenate([*word_indices, np.arange(len(words))])
    encoded = encode_words(stems, lengths_to_offsets(np.bincount(word_indices)))
    return encoded._replace(
        codes=encoded.codes[np.argsort(word_indices, kind="stable")]
    )


def _count_parts_per_text(
    words: Words, parts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the occurrences of each (text, part) pair, given a list of parts for each distinct word."""
    positions = np.flatnonzero((np.diff(offsets) > 0)[words.codes])
    part_ids, part_offsets = take_lists(parts, offsets, words.codes[positions])
    text_indices = np.repeat(
        np.searchsorted(words.offsets, positions, "right") - 1, np.diff(part_offsets)
    )
    pairs, counts = np.unique(text_indices << 32 | part_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def extract_cue_features(
    words: Words, cues: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix in COO format, as (rows, features, values) sorted by row."""
    stems = extract_stems(words.distinct)
    matches = pc.index_in(stems.distinct, cues).fill_null(-1).to_numpy()[stems.codes]
    rows, cue_ids, counts = _count_parts_per_text(
        words, matches[matches >= 0], lengths_to_offsets(matches >= 0)[stems.offsets]
    )
    presence = np.sqrt(np.minimum(counts, 4))
    # Density never exceeds presence, so regularization favors it only for cues that also occur in clean texts.
    density = 0.5 * np.sqrt(np.minimum(200 * counts / words.counts[rows], 4))
    features = np.column_stack([2 * cue_ids, 2 * cue_ids + 1])
    return (
        np.repeat(rows, 2),
        features.ravel(),
        np.column_stack([presence, density]).ravel(),
    )


def count_stems(words: Words, toxic: np.ndarray) -> pa.RecordBatch:
    """Count each stem's occurrences in toxic and in clean texts, capped at `USES_PER_TEXT` per text."""
    stems = extract_stems(words.distinct)
    rows, stem_ids, counts = _count_parts_per_text(words, stems.codes, stems.offsets)
    totals = np.bincount(
        2 * stem_ids + toxic[rows],
        np.minimum(counts, USES_PER_TEXT),
        2 * len(stems.distinct),
    )
    clean, toxic = totals.astype(np.int64).reshape(-1, 2).T
    return pa.record_batch({"stem": stems.distinct, "toxic": toxic, "clean": clean})


def _select_cues(
    examples: DataFrame, deobfuscator: Deobfuscator, max_cues: int
) -> pa.Array:
    """Select the stems overrepresented in toxic texts, ranked by likelihood-ratio (G-test) statistic."""
    n_toxic, n_texts = examples.select(count_if(col("toxic") > 0), count("*")).first()
    if not 0 < n_toxic < n_texts:
        return pa.array([], pa.string())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield count_stems(
                    normalize_words(deobfuscator.restore_tokens(chunk)),
                    batch["toxic"][rows].to_numpy() > 0,
                )

    partial_counts = examples.mapInArrow(
        count_partition, "stem string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = col("toxic")
    clean = col("clean")
    toxic_rate = n_toxic / n_texts
    g_stat = 2 * sum(
        observed * log(greatest(observed, lit(1)) / ((toxic + clean) * expected_rate))
        for observed, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    is_overrepresented = (toxic > USES_PER_TEXT) & (
        toxic * (1 - toxic_rate) >= MIN_LIFT * clean * toxic_rate
    )
    candidates = counts.filter(is_overrepresented & (g_stat >= MIN_EVIDENCE))
    return (
        candidates.orderBy(g_stat.desc(), "stem")
        .limit(max_cues)
        .toArrow()["stem"]
        .combine_chunks()
        .cast(pa.string())
    )


def fit_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    l1: float = 0.1,
    l2: float = 0.1,
    n_iterations: int = 250,
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression on a sparse matrix, with non-negative weights and a negative bias.

    Uses Rprop: each coefficient has its own step size, which grows while the sign of its gradient is unchanged.
    """
    rows = np.concatenate([rows, np.arange(len(labels))])
    features = np.concatenate([features, np.full(len(labels), n_features)])
    values = np.concatenate([values, np.full(len(labels), -1.0)])
    lower_bounds = np.append(np.zeros(n_features), 1.0)
    penalty_mask = np.append(np.ones(n_features), 0.0)
    weights = lower_bounds.copy()
    step_sizes = np.full(n_features + 1, 0.02)
    prev_sign = np.zeros(n_features + 1)
    for _ in range(n_iterations):
        errors = sigmoid(np.bincount(rows, values * weights[features], len(labels))) - (
            labels > 0
        )
        grad_sign = np.sign(
            np.bincount(features, values * errors[rows], n_features + 1)
            + penalty_mask * (l1 + l2 * weights)
        )
        grad_sign[(weights <= lower_bounds) & (grad_sign > 0)] = 0
        step_sizes = np.clip(
            step_sizes
            * np.select(
                [grad_sign * prev_sign > 0, grad_sign * prev_sign < 0], [1.2, 0.5], 1
            ),
            1e-4,
            0.1,
        )
        prev_sign = np.where(grad_sign * prev_sign < 0, 0, grad_sign)
        weights = np.maximum(weights - step_sizes * prev_sign, lower_bounds)
    return weights[:-1], -float(weights[-1])
