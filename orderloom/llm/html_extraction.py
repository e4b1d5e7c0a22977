"""Extract the main text of web pages by classifying their leaf blocks with a bidirectional LSTM.

Each block's feature vector encodes its tag path, hashed bag of words, length and position in the DOM tree. The network
is trained on pages whose markup clearly separates article from boilerplate, and on synthetic layouts. Bidirectional
context over the whole page lets it classify blocks that have no informative markup.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from orderloom.llm.arrays import lengths_to_offsets
from orderloom.llm.html_blocks import (
    ROLE_WORDS,
    TRAITS,
    Block,
    extract_leaf_blocks,
    trait_mask,
)
from orderloom.llm.html_layouts import SyntheticPageGenerator
from orderloom.llm.lstm import UNKNOWN, BiLstm
from orderloom.llm.sampling import bounded_sample
from orderloom.llm.text import hash_strings, split_words, make_text_udf, sanitize_text

WORD_BUCKETS = 32
NUM_FEATURES = len(TRAITS) + WORD_BUCKETS + 9

# Maximum sequence length for backpropagation, in blocks. Longer training pages are split into multiple windows.
TRAINING_WINDOW = 128

_BOILERPLATE_MASK = trait_mask(
    *(
        "aside",
        "button",
        "dialog",
        "footer",
        "form",
        "header",
        "label",
        "menu",
        "nav",
        "select",
        ".hidden",
    ),
    *(f".{role}" for role in ROLE_WORDS if role != "content"),
)
# Main-content indicators, from most to least reliable.
_CONTENT_MASKS = (trait_mask("article"), trait_mask("main"), trait_mask(".content"))
_HEADLINE_MASK = trait_mask("h1")


@dataclass(frozen=True)
class MainTextExtractor:
    network: BiLstm

    def extract(self, html: Column | str) -> Column:
        """Extract the article blocks from a full page, joined by single spaces in document order.

        Returns '' if the page is null, empty or has no article. Malformed HTML is parsed on a best-effort basis.
        """
        return make_text_udf(self.extract_texts, "string")(html)

    def extract_texts(self, pages: pa.Array) -> pa.Array:
        blocks = [extract_leaf_blocks(page) for page in pages.to_pylist()]
        probs = self.network.predict(vectorize_blocks(blocks))
        article_texts = (
            (block.text for block, keep in zip(page_blocks, page_probs >= 0.5) if keep)
            for page_blocks, page_probs in zip(blocks, probs)
        )
        return pa.array(map(" ".join, article_texts), pa.string())


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
    """Return a feature matrix for each page, with one row per block and `NUM_FEATURES` columns."""
    blocks = [block for page in pages for block in page]
    paths = np.array([block.path for block in blocks], np.uint64)
    words = split_words(pa.array([block.text for block in blocks], pa.large_string()))
    buckets = (hash_strings(words.distinct) % WORD_BUCKETS).astype(np.int64)[
        words.codes
    ]
    bucket_counts = np.bincount(
        words.owners * WORD_BUCKETS + buckets, minlength=len(blocks) * WORD_BUCKETS
    )
    columns = [
        np.unpackbits(
            paths.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=len(TRAITS),
            bitorder="little",
        ),
        bucket_counts.reshape(-1, WORD_BUCKETS) / (words.counts[:, None] + 4),
        np.log1p(np.minimum(words.counts, 100)) / 2 - 1,
        [min(len(block.text), 400) / 400 for block in blocks],
        [block.link_share for block in blocks],
        [block.text[-1] in ".!?。" for block in blocks],
        np.reshape(
            [features for page in pages for features in _extract_tree_features(page)],
            (-1, 5),
        ),
    ]
    return np.split(
        np.column_stack(columns).astype(np.float32),
        lengths_to_offsets(list(map(len, pages)))[1:-1],
    )


def _extract_tree_features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield DOM features for each block.

    The features are whether it is a sibling of the previous block and of the next, the scaled number of elements
    opened before it, its sibling group's fraction of the page's non-link text, and whether it is inside the most
    recent headline's parent.
    """
    sibling_flags = [
        False,
        *(
            curr.depth == prev.depth and curr.shared >= curr.depth - 1
            for prev, curr in pairwise(blocks)
        ),
        False,
    ]
    group_ids = list(accumulate(not is_sibling for is_sibling in sibling_flags))
    non_link_chars = Counter()
    for block, group_id in zip(blocks, group_ids):
        non_link_chars[group_id] += len(block.text) * (1 - block.link_share)
    total_chars = non_link_chars.total() + 1
    headline_depth = None
    for block, group_id, (has_prev_sibling, has_next_sibling) in zip(
        blocks, group_ids, pairwise(sibling_flags)
    ):
        if block.path & _HEADLINE_MASK:
            headline_depth = block.depth
        elif headline_depth and block.shared < headline_depth - 1:
            headline_depth = None
        opened_elements = min(block.depth - block.shared, 4) / 2
        yield has_prev_sibling, has_next_sibling, opened_elements, non_link_chars[
            group_id
        ] / total_chars, headline_depth is not None


def infer_markup_labels(blocks: Sequence[Block]) -> np.ndarray:
    """Infer a weak label for each block from its markup: 1 for article, 0 for boilerplate, `UNKNOWN` if ambiguous."""
    paths = np.array([block.path for block in blocks], np.uint64)
    is_candidate = (paths & _BOILERPLATE_MASK) == 0
    labels = np.where(is_candidate, UNKNOWN, 0)
    for content_mask in _CONTENT_MASKS:
        if (in_content := is_candidate & (paths & content_mask > 0)).any():
            # Link lists inside an article and headlines outside it could be either content or boilerplate.
            is_ambiguous = np.where(
                in_content,
                [block.link_share > 0.8 for block in blocks],
                paths & _HEADLINE_MASK > 0,
            )
            return np.where(is_ambiguous, labels, in_content)
    return labels


def train_extractor(
    pages: DataFrame,
    html_column: str = "html",
    max_pages: int = 400,
    num_synthetic_pages: int = 1200,
    epochs: int = 8,
) -> MainTextExtractor:
    """Train the network on up to `max_pages` pages labelled from their markup, plus `num_synthetic_pages` generated ones.

    Regardless of page length, the sampled pages contribute at most 2 * `max_pages` windows of `TRAINING_WINDOW` blocks.
    If `pages` is empty, only the synthetic pages are used.
    """

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch["html"]):
            blocks = extract_leaf_blocks(page.as_py())
            rows = np.column_stack(
                [infer_markup_labels(blocks), *vectorize_blocks([blocks])]
            ).astype(np.float32)
            windows = [
                rows[start : start + TRAINING_WINDOW].tobytes()
                for start in range(0, len(rows), TRAINING_WINDOW)
            ]
            yield pa.record_batch({"window": pa.array(windows, pa.binary())})

    sample = bounded_sample(
        pages.select(sanitize_text(html_column).alias("html")), max_pages, "html"
    )
    windows = (
        sample.mapInArrow(featurize_partition, "window binary")
        .limit(2 * max_pages)
        .toArrow()["window"]
        .unique()
    )
    examples = [
        np.frombuffer(window.as_py(), np.float32).reshape(-1, 1 + NUM_FEATURES)
        for window in windows
    ]
    features, labels = generate_synthetic_examples(num_synthetic_pages)
    features += [example[:, 1:] for example in examples]
    labels += [example[:, 0] for example in examples]
    return MainTextExtractor(BiLstm(NUM_FEATURES).fit(features, labels, epochs))


def generate_synthetic_examples(
    num_pages: int,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Generate block features and labels for synthetic pages. The words are random, so only structure can be learned."""
    rng = np.random.default_rng(0)
    words = [
        "".join(rng.choice(list("abcdeghilmnoprstu"), length))
        for length in rng.integers(2, 10, 1000)
    ]
    generator = SyntheticPageGenerator(words, seed=0)
    pages = [
        (extract_leaf_blocks(html), article)
        for html, article in (generator.compose() for _ in range(num_pages))
    ]
    labels = [
        np.array([block.text in article for block in blocks])
        for blocks, article in pages
    ]
    return vectorize_blocks([blocks for blocks, _ in pages])[:num_pages], labels
