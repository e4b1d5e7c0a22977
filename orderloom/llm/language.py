"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits the
centroids of each language, so short texts, prose and lists each get their own. A text is rejected if it is further
from the nearest centroid than nearly all members of that centroid's cluster.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col

from orderloom.llm.arrays import from_lists, to_lists
from orderloom.llm.sampling import uniform_hash
from orderloom.llm.text import make_text_udf, sanitize_text
from orderloom.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 15

# A centroid's rejection threshold is the margin times the 1st percentile of its members' similarities.
REJECTION_QUANTILE = 0.01
REJECTION_MARGIN = 0.5

_NUM_FEATURES = 1 << FEATURE_BITS
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "nearest_lang": pa.string(), "similarity": pa.float64()}
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier. `centroids` has one column per entry of `languages` and `least_similarity`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    least_similarity: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of `nearest_lang`, its cosine `similarity`, and `lang` ('und' if the text is rejected).

        If the text is null or has no letters, or the model has no languages, both language fields are 'und' and
        the similarity is 0. Ties go to the language that sorts first.
        """
        schema = "struct<lang: string, nearest_lang: string, similarity: double>"
        return make_text_udf(self.identify_texts, schema, 16 << 20)(text)

    def identify_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._nearest(*vector)
                for vector in compute_tfidf_vectors(texts, self.idf)
            ],
            _RESULT_TYPE,
        )

    def _nearest(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[str, str, float]:
        if not len(features) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0
        similarities = weights @ self.centroids.take(features, axis=0)
        best = similarities.argmax()
        nearest = self.languages[best]
        accepted = similarities[best] >= self.least_similarity[best]
        return (
            nearest if accepted else UNDETERMINED,
            nearest,
            min(float(similarities[best]), 1.0),
        )


def count_hashed_ngrams(texts: pa.Array | pa.ChunkedArray) -> Iterator[SparseVector]:
    """Yield each text's hashed character n-grams and their counts. Non-letters only mark word boundaries."""
    char_map = np.arange(0x110000, dtype=np.uint32)
    char_map[~np.char.isalpha(char_map.view("U1"))] = 0x20
    for text in texts:
        code_points = char_map.take(
            np.frombuffer(f" {text.as_py().lower()} ".encode("utf-32-le"), np.uint32)
        )
        is_letter = code_points != 0x20
        code_points = code_points[
            np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        ]
        if len(code_points) == 1:
            yield np.empty(0, np.int64), np.empty(0, np.int64)
            continue
        hashes = [code_points * np.uint32(0x9E3779B1)]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes.append(
                (hashes[-1][:-1] ^ code_points[offset:]) * np.uint32(0x85EBCA6B)
            )
        hashes[0] = hashes[0][code_points != 0x20]
        counts = np.bincount(np.concatenate(hashes) >> 32 - FEATURE_BITS)
        features = np.flatnonzero(counts > 0)
        yield features, counts[features]


def compute_tfidf_vectors(
    texts: pa.Array | pa.ChunkedArray, idf: np.ndarray
) -> Iterator[SparseVector]:
    """Yield an L2-normalized TF-IDF vector for each text.

    There is no sublinear TF scaling, so each language in a bilingual text is weighted by its share of the text.
    """
    for features, counts in count_hashed_ngrams(texts):
        weights = counts.astype(np.float32) * idf[features]
        yield features, weights / (np.sqrt(weights @ weights) or 1)


def spherical_k_means(
    vectors: Sequence[SparseVector], k: int, iterations: int = 6
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to k unit-norm centroids, one per row, and the minimum similarity that each accepts.

    Initialization is deterministic: vectors are split into k groups by feature count. Empty clusters are dropped.
    """
    feature_counts = [len(features) for features, _ in vectors]
    labels = np.argsort(np.argsort(feature_counts, kind="stable")) * k // len(vectors)
    for _ in range(iterations):
        centroids = np.zeros((k, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(labels, vectors):
            centroids[cluster][features] += weights
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        centroids_t = np.ascontiguousarray(centroids.T)
        similarities = np.array(
            [
                weights @ centroids_t.take(features, axis=0)
                for features, weights in vectors
            ]
        )
        labels = similarities.argmax(axis=1)
    non_empty = np.unique(labels)
    quantiles = [
        np.quantile(similarities[labels == cluster, cluster], REJECTION_QUANTILE)
        for cluster in non_empty
    ]
    return centroids[non_empty], REJECTION_MARGIN * np.array(quantiles, np.float64)


def train_language_model(
    examples: DataFrame,
    centroids_per_language: int = 6,
    max_rows_per_language: int = 2000,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns. Rows with no language or no letters are not clustered.

    Document frequencies are computed over all labelled examples. Each language is clustered in its own task, on a
    sample of at most `max_rows_per_language` distinct texts. The model takes 128 kB per centroid.
    """
    examples = examples.select("lang", sanitize_text("text").alias("text")).filter(
        col("lang").isNotNull()
    )
    idf = _inverse_document_frequencies(examples)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("lot")["text"][:max_rows_per_language]
        vectors = [
            vector for vector in compute_tfidf_vectors(texts, idf) if len(vector[0])
        ]
        # A centroid fitted to very few texts would reject almost any other text.
        k = min(centroids_per_language, 1 + len(vectors) // 25)
        centroids, thresholds = (
            spherical_k_means(vectors, k)
            if vectors
            else (np.empty(0, np.float32), np.empty(0))
        )
        columns = {
            "centroid": to_lists(
                centroids.ravel(), np.arange(len(thresholds) + 1) * _NUM_FEATURES
            ),
            "least": thresholds,
        }
        return pa.table({"lang": sample["lang"][: len(thresholds)], **columns})

    with scratch_scope(examples.sparkSession):
        hashed = examples.withColumn("lot", uniform_hash("text"))
        sizes = materialize(
            hashed.groupBy("lang").agg(approx_count_distinct("lot").alias("texts"))
        )
        sample = (
            hashed.join(sizes, "lang")
            .filter(col("lot") * col("texts") < 1.5 * max_rows_per_language)
            .distinct()
        )
        fitted = sample.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, centroid array<float>, least double"
        )
        fitted = fitted.toArrow().sort_by("lang")
    centroids = np.ascontiguousarray(
        from_lists(fitted["centroid"])[0].reshape(-1, _NUM_FEATURES).T
    )
    return LanguageModel(
        idf, centroids, fitted["lang"].to_pylist(), fitted["least"].to_numpy()
    )


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count document frequencies in a partition. The entry after the last feature holds the document count."""
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for features, _ in count_hashed_ngrams(batch["text"]):
                doc_freqs[features] += 1
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": seen, "texts": doc_freqs[seen]})

    partial_counts = examples.select("text").mapInArrow(
        count_partition, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.ones(_NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] += totals["texts"].to_numpy()
    return (1 + np.log(doc_freqs[-1] / doc_freqs[:-1])).astype(np.float32)
