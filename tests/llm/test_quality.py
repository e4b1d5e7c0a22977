"""Tests for text quality metrics and risk-controlled thresholds. The low-quality texts are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from orderloom.llm import quality
from orderloom.llm.queries import quality_verdicts, read_table
from orderloom.sqlspec import read_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_df,
    run_sql,
    write_corpus,
)
from tests.support import collect_sorted_rows

BASE_COLUMNS = ["doc_id", *quality.COUNTS[:5], "base_failed"]


def create_metrics_df(spark, rows):
    """Create metrics for 1,000-character documents from (stratum, symbol count, quality label) rows."""
    indexed_rows = ((doc_id, *row) for doc_id, row in enumerate(rows))
    rows = create_df(
        spark, "doc_id long, stratum string, n_symbols long, quality int", indexed_rows
    )
    default_counts = dict.fromkeys(set(quality.COUNTS) - {"n_symbols"}, 0) | {
        "n_words": 200,
        "word_chars": 1000,
    }
    return rows.withColumns(
        {name: lit(count) for name, count in default_counts.items()}
    )


def test_edge_case_metrics_match_sql_and_only_base_rules_apply_without_labels(
    spark, tmp_path
):
    generator = TextGenerator(1)
    repetitive_texts = [
        " ".join(
            generator.choices(
                ["a", "b", "c\n", "#<>", "d\n \n"], k=generator.randint(1, 90)
            )
        )
        for _ in range(60)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=enumerate(
            [*EDGE_CASE_TEXTS, *repetitive_texts, generator.text(30_000).upper()]
        ),
    )
    results = collect_sorted_rows(
        quality_verdicts(spark, data_dir), *BASE_COLUMNS, "kept"
    )
    assert [row[:-1] for row in results] == run_sql(data_dir, read_sql("text_measures"))
    assert all(base_failed != kept for *_, base_failed, kept in results)


def test_sample_metrics_match_sql_and_filtering_matches_labels(spark, sample_dir):
    results_df = quality_verdicts(spark, sample_dir)
    assert collect_sorted_rows(results_df, *BASE_COLUMNS) == run_sql(
        sample_dir, read_sql("text_measures")
    )
    labelled_df = results_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_per_stratum_thresholds_retain_high_quality_documents(spark):
    rng = np.random.default_rng(1)

    def generate_rows(stratum, count, mean, label):
        return [
            (stratum, max(int(n_symbols), 0), label)
            for n_symbols in rng.normal(mean, 40, count)
        ]

    edge_case_rows = (
        generate_rows("rare", 10, 50, 1)
        + generate_rows(None, 10, 50, 1)
        + [("prose", 0, None)]
    )
    positive_rows = generate_rows("prose", 3000, 50, 1) + generate_rows(
        "code", 400, 300, 1
    )
    calibration_df = create_metrics_df(
        spark, positive_rows + generate_rows("prose", 4000, 330, 0) + edge_case_rows
    )
    thresholds = quality.calibrate(calibration_df.union(calibration_df))
    strata = {row.stratum: row for row in thresholds.strata.collect()}
    assert strata["prose"].rung > strata["code"].rung > strata[None].rung == 0
    assert (
        strata["code"].good < 400
        and max(row.upper_bound for row in strata.values()) <= 0.05
    )

    positive_rows = generate_rows("prose", 3000, 50, 1) + generate_rows(
        "code", 3000, 300, 1
    )
    held_out_df = create_metrics_df(
        spark, positive_rows + generate_rows("prose", 3000, 330, 0) + edge_case_rows
    )
    results_df = thresholds.judge(
        held_out_df.withColumns({"kept": lit("stale"), "rung": lit(-1), "row": lit(7)})
    )
    rate_rows = (
        results_df.groupBy("stratum", "quality", "rung", "row")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    pass_rates = {
        (stratum, label): rate
        for stratum, label, *passthrough, rate in rate_rows
        if passthrough == [-1, 7]
    }
    assert (
        min(pass_rates["prose", 1], pass_rates["code", 1]) >= 0.95
        and pass_rates["prose", 0] < 0.05
    )
    assert pass_rates["rare", 1] == pass_rates[None, 1] == 1


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (3, 40), (17, 900), (5, 5)])
def test_binomial_bounds_are_exact(failures, trials):
    def cdf(rate):
        return sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(failures + 1)
        )

    assert quality.binomial_cdf(failures, trials, 0.05) == pytest.approx(cdf(0.05))
    bound = quality.binomial_upper_bound(failures, trials, 0.01)
    assert bound == 1 if failures == trials else cdf(bound) == pytest.approx(0.01)
