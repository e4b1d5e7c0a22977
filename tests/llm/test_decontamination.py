"""Tests for BM25 retrieval against exhaustive scoring, and for leak detection on synthetic benchmark items."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderloom.llm.bm25 import BlockMaxIndex, bm25_weights
from orderloom.llm.decontamination import (
    drop_contaminated,
    split_items,
    find_unsearchable_items,
    with_leaks,
)
from orderloom.llm.queries import benchmark_leaks, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_df,
    collect_column,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, question string, answer string"


def test_weights_match_bm25_formula():
    weights = bm25_weights(
        terms=np.array([0, 1, 1]), items=np.array([0, 0, 1]), counts=np.array([2, 1, 1])
    )
    assert weights[0] == pytest.approx(
        math.log(1 + 1.5 / 1.5) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    )


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 4.0), (4, 7.0), (32, 5.0), (4, 0.01), (4, 1000.0)]
)
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    counts = rng.poisson(1 / np.arange(1, 61)[:, None], (60, 300))
    terms, items = np.nonzero(counts)
    weights = np.zeros(counts.shape)
    weights[terms, items] = bm25_weights(terms, items, counts[terms, items])
    queries = rng.random((80, 60)) < 0.15

    index = BlockMaxIndex.of(terms, items, weights[terms, items], block_size)
    hits = sorted(zip(*index.search(*np.nonzero(queries), threshold)))
    scores = queries @ weights
    assert [row[:2] for row in hits] == list(zip(*np.nonzero(scores >= threshold)))
    assert np.allclose([row[2] for row in hits], scores[scores >= threshold])


@pytest.mark.parametrize("index_bytes", [4 << 20, 4000])
def test_detects_leaks_at_any_offset_and_ignores_chance_overlap(spark, index_bytes):
    generator = TextGenerator(1)
    items = [(item_id, generator.text(40), generator.text(6)) for item_id in range(30)]
    items += [
        (30, generator.text(8), None),
        (31, generator.text(500), ""),
        (32, None, None),
        (33, "ba le", "no"),
        items[0],
    ]
    question, answer = items[0][1:]
    cases = {
        f"{question} {answer}": [0],
        question.upper().replace(" ", ",\n"): [0],
        generator.edited(question, 4): [0],
        " ".join(question.split()[11:24]): [0],
        " ".join(items[31][1].split()[300:313]): [31],
        f"{items[30][1]} {items[2][1]}": [2, 30],
        " ".join(question.split()[:10]): [],
        " ".join(sorted(question.split())): [],
        f"{answer} ba le no": [],
    }
    texts = [
        f"{generator.text(offset)} x {snippet} x {generator.text(30)}"
        for offset in (0, 57, 120, 9000)
        for snippet in cases
    ]
    docs_df = create_documents_df(spark, texts).withColumn("leaks", lit("stale"))
    leaks = collect_column(
        with_leaks(
            docs_df, create_df(spark, ITEMS_SCHEMA, items), index_bytes=index_bytes
        ),
        "leaks",
    )
    assert [[match["item_id"] for match in matches] for matches in leaks] == list(
        cases.values()
    ) * 4
    overlaps = [
        (
            matches[0]["question_overlap"],
            matches[0]["answer_overlap"],
            matches[0]["longest_run"],
        )
        for matches in leaks[:2]
    ]
    assert overlaps == [(1, 1, 46), (1, 0, 40)]


def test_detects_leak_when_rarest_words_are_replaced(spark):
    template = "what is the distance from {} measured along the main road"
    items = [
        (item_id, template.format(f"town{item_id} center{item_id}"), "far")
        for item_id in range(40)
    ]
    docs_df = create_documents_df(
        spark, [template.format("another place"), "what is the distance from here"]
    )
    leaks = collect_column(
        with_leaks(docs_df, create_df(spark, ITEMS_SCHEMA, items)), "leaks"
    )
    assert [[match["item_id"] for match in matches] for matches in leaks] == [
        list(range(40)),
        [],
    ]


def test_short_items_require_full_contiguous_match(spark):
    items = [
        (0, "Capital of France?", "Paris"),
        (1, "Who wrote Moby Dick?", "Herman Melville"),
    ]
    texts = [
        "so: capital of France - Paris!",
        "who wrote moby dick herman melville did",
        "capital of France, or Paris",
    ]
    texts.append("who wrote moby dick is asked of dick herman melville")
    leaks = collect_column(
        with_leaks(
            create_documents_df(spark, texts), create_df(spark, ITEMS_SCHEMA, items)
        ),
        "leaks",
    )
    assert [[match["item_id"] for match in matches] for matches in leaks] == [
        [0],
        [1],
        [],
        [],
    ]


def test_reports_items_too_short_to_search(spark):
    items_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [(0, "Capital of France?", "Paris"), (1, "Is it?", "No"), (2, None, None)],
    )
    assert collect_sorted_rows(find_unsearchable_items(items_df), "item_id") == [
        (1,),
        (2,),
    ]
    with pytest.warns(UserWarning, match="2 items are too short"):
        with_leaks(create_documents_df(spark, ["is it no"]), items_df)


def test_detects_item_quoted_in_scattered_fragments(spark):
    generator = TextGenerator(3)
    items = [(item_id, generator.text(30), generator.text(4)) for item_id in range(20)]

    def scatter_fragments(question, count):
        return " ".join(
            f"{' '.join(question.split()[3 * n : 3 * n + 3])} x {generator.text(200)} x"
            for n in range(count)
        )

    docs_df = create_documents_df(
        spark,
        [
            scatter_fragments(question, count)
            for count in (7, 5)
            for _, question, _ in items
        ],
    )
    leaks = collect_column(
        with_leaks(docs_df, create_df(spark, ITEMS_SCHEMA, items)), "leaks"
    )
    assert [[match["item_id"] for match in matches] for matches in leaks] == [
        [item_id] for item_id in range(20)
    ] + [[]] * 20


def test_scores_use_global_statistics_regardless_of_index_sharding(spark):
    generator = TextGenerator(4)
    items = [
        (item_id, f"which of these is {generator.text(8 + item_id)}", generator.text(3))
        for item_id in range(24)
    ]
    texts = [f"{question} {answer}" for _, question, answer in items]
    bigram_counts = [Counter(pairwise(text.split())) for text in texts]
    term_ids = {
        bigram: term_id for term_id, bigram in enumerate(set().union(*bigram_counts))
    }
    postings = np.array(
        [
            (term_ids[bigram], item, counts[bigram])
            for item, counts in enumerate(bigram_counts)
            for bigram in counts
        ]
    ).T
    expected = np.bincount(postings[1], bm25_weights(*postings))
    for index_bytes in (1 << 20, 1500):
        leaks_df = with_leaks(
            create_documents_df(spark, texts),
            create_df(spark, ITEMS_SCHEMA, items + items[:5]),
            index_bytes=index_bytes,
        )
        assert [
            match["score"] for [match] in collect_column(leaks_df, "leaks")
        ] == pytest.approx(expected)


def test_matches_do_not_span_documents_and_edge_case_rows_are_preserved(spark):
    words = TextGenerator(2).words(20)
    texts = [
        " ".join(words[:10]),
        " ".join(words[10:]),
        *EDGE_CASE_TEXTS,
        " ".join(words),
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"leaks": lit(1), "question": lit("mine")}
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, ITEMS_SCHEMA, [(None, " ".join(words), None)])
    )
    assert (
        clean_df.columns == docs_df.columns
        and collect_column(clean_df, "text") == texts[:-1]
    )
    for items_without_terms in ([], [(1, "?", "word")]):
        assert drop_contaminated(
            docs_df, create_df(spark, ITEMS_SCHEMA, items_without_terms)
        ).count() == len(texts)


def test_splits_items_at_answer_marker_or_last_sentence(spark):
    texts = [
        "Why so? Think. Answer: because. Yes.",
        "One. Two three!\nFour five.",
        "Only one.",
        None,
    ]
    assert collect_sorted_rows(
        split_items(create_df(spark, "item_id long, text string", enumerate(texts)))
    ) == [
        (0, "Why so? Think. ", " because. Yes."),
        (1, "One. Two three!", "Four five."),
        (2, "Only one.", None),
        (3, None, None),
    ]


def test_detects_exactly_the_injected_items_in_sample_data(spark, sample_dir):
    def normalize_whitespace(text):
        return " ".join(text.split())

    items = collect_sorted_rows(read_table(spark, sample_dir, "benchmark"))
    texts = map(
        normalize_whitespace,
        collect_column(read_table(spark, sample_dir, "documents"), "text"),
    )
    expected = [
        ",".join(
            str(item_id)
            for item_id, item in items
            if normalize_whitespace(item) in text
        )
        for text in texts
    ]
    assert collect_column(
        benchmark_leaks(spark, sample_dir), "items"
    ) == expected and any(expected)
