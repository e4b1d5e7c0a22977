"""Tests for each pipeline stage and for every query on empty tables. Insults and credentials are synthetic."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import lit

import corpus_pipeline
from orderloom.llm import bpe, queries
from orderloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_column,
    write_corpus,
)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    generator = TextGenerator(1)
    benchmark_item = f"{generator.text(30)}. {generator.text(8)}."
    texts = dict(
        enumerate([*(generator.text(80) for _ in range(150)), *EDGE_CASE_TEXTS])
    )
    toxic = {
        n: generator.with_inserts(generator.text(80), ["idiot", "m0r0n"])
        for n in range(200, 240)
    }
    duplicates = {300: texts[0], 301: generator.edited(texts[1], 1)}
    contaminated = {400: f"{generator.text(100)} {benchmark_item}"}
    texts |= (
        toxic
        | duplicates
        | contaminated
        | {500: "log in with password=9c1e77b04fa2d6e358 please"}
    )
    labels = [(n, None, int(n in toxic)) for n in [*range(150), *range(200, 230)]]
    data_dir = write_corpus(
        tmp_path,
        documents=[*texts.items(), (2, texts[2])],
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )

    docs_df = queries.read_table(spark, data_dir, "documents")
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("score", "component_id", "item_id", "row", "ids")}
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), expected_dropped in zip(
        filters, [toxic, duplicates, contaminated, {}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(collect_column(docs_df, "doc_id")) - set(
            collect_column(filtered_df, "doc_id")
        ) == set(expected_dropped)
        docs_df = filtered_df

    texts[500] = "log in with password=[REDACTED] please"
    expected_texts = [
        text for n, text in texts.items() if n not in toxic | duplicates | contaminated
    ]
    assert collect_column(docs_df, "n_chars") == [
        *[None] * (len(expected_texts) - 1),
        len(texts[500]),
    ]
    decoded_df = bpe.decode(
        tokenize(spark, docs_df, data_dir), queries.load_multilingual_vocabulary()
    )
    assert collect_column(decoded_df, "decoded") == [
        (text or "").encode() for text in expected_texts
    ]


def test_empty_tables_return_empty_results(spark, tmp_path):
    jobs = [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.unigram_token_counts,
        queries.secret_findings,
        queries.quality_verdicts,
        queries.document_languages,
        queries.page_main_texts,
        queries.near_duplicate_components,
        queries.token_file_contents,
        queries.bpe_round_trip,
        queries.benchmark_leaks,
    ]
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(lambda job: job(spark, data_dir).collect(), jobs)) == [
            []
        ] * len(jobs)
