"""Tests for SetSketch and near-duplicate grouping against a brute-force reference."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderloom.llm.arrays import lengths_to_offsets, splitmix64_hash
from orderloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from orderloom.llm.queries import near_duplicate_components
from orderloom.llm.set_sketch import (
    JointEstimate,
    SetSketcher,
    estimate_cardinality,
    merge,
)
from orderloom.sqlspec import read_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_df,
    run_sql,
)
from tests.support import collect_sorted_rows


def brute_force_clusters(texts, shingle_size, threshold_pct=80):
    def get_shingles(text):
        words = re.findall(b"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets, components = list(map(get_shingles, texts)), list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and components[a] != components[b]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component_id == max_id else component_id
                for component_id in components
            ]
    return [
        (doc_id, len(shingle_set), components[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def build_sketches(*ranges):
    return SetSketcher(200).sketch(
        splitmix64_hash(np.concatenate(ranges)),
        lengths_to_offsets(list(map(len, ranges))),
    )


def test_merged_sketch_equals_union_sketch_and_estimates_cardinality():
    left, right, union, empty = build_sketches(
        np.arange(3000), np.arange(2000, 9000), np.arange(9000), np.arange(0)
    )
    assert (merge(left, right) == union).all() and (merge(left, empty) == left).all()
    assert estimate_cardinality(union) == pytest.approx(9000, rel=0.2)


@pytest.mark.parametrize(("shared", "plausible"), [(800, 1.0), (550, 0.0)])
def test_joint_estimates_are_unbiased_and_prune_only_dissimilar_pairs(
    shared, plausible
):
    starts = 10_000 * np.arange(300)
    left = build_sketches(*(start + np.arange(880) for start in starts))
    right = build_sketches(*(start + 880 - shared + np.arange(920) for start in starts))
    estimate = JointEstimate(left, right, np.full(300, 880), np.full(300, 920))
    jaccard = estimate.most_likely()
    assert (
        jaccard.mean() == pytest.approx(shared / (1800 - shared), abs=0.006)
        and jaccard.std() < 0.04
    )
    assert all(
        (
            estimate.log_likelihood(jaccard) >= estimate.log_likelihood(jaccard + delta)
        ).all()
        for delta in (-0.003, 0.003)
    )
    assert estimate.may_reach(0.8).mean() == plausible


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(shingle_words=3, threshold=0.7, tile=12)],
)
def test_groups_match_brute_force(spark, as_on_a_cluster, monkeypatch, similarity):
    monkeypatch.setattr("orderloom.llm.near_duplicates._SHINGLES_PER_SHARD", 2000)
    generator = TextGenerator(1)
    texts = [
        generator.edited(base, generator.randint(0, 7))
        for base in [generator.text(100)] * 70 + [generator.text(60)] * 20
    ]
    edit_chain = [generator.text(150)]
    for _ in range(15):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    boilerplate = generator.text(50)
    long_text = generator.text(20_000)
    texts += [
        *edit_chain,
        *(f"{boilerplate} {generator.text(25)}" for _ in range(30)),
        long_text,
        generator.edited(long_text, 50),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "É",
        "é",
        *["one of many copies"] * 40,
    ]
    generator.shuffle(texts)
    expected = brute_force_clusters(
        texts, similarity.shingle_words, round(100 * similarity.threshold)
    )
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(create_documents_df(spark, texts), similarity)
        )
        == expected
    )


def test_skips_pairwise_comparison_for_documents_sharing_only_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr("orderloom.llm.near_duplicates.JointEstimate", None)
    generator = TextGenerator(2)
    boilerplate = generator.text(150)
    docs_df = create_documents_df(
        spark, [f"{boilerplate} {generator.text(50)}" for _ in range(200)]
    )
    groups_df = find_near_duplicate_groups(docs_df, SimilarityConfig(tile=1))
    assert collect_sorted_rows(groups_df, "component_id") == [
        (doc_id,) for doc_id in range(200)
    ]


def test_deduplicates_pair_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(40)]
    at_threshold = [words[:14], words[:12]]
    below_threshold = [words[20:38], words[20:35]]
    rows = [
        (i, " ".join(doc_words))
        for i, doc_words in enumerate(at_threshold + below_threshold)
    ]
    rows += [
        rows[0],
        (None, rows[0][1]),
        (None, None),
        (-(2**63), None),
        (2**63 - 1, None),
    ]
    docs_df = create_df(spark, "doc_id long, text string", rows).select(
        lit(7).alias("component_id"), "text", "doc_id"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "component_id") == [
        (n, 7) for n in (None, None, -(2**63), 0, 2, 3, 2**63 - 1)
    ]


def test_sample_groups_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, read_sql("near_duplicate_components"))
    assert collect_sorted_rows(near_duplicate_components(spark, sample_dir)) == expected
