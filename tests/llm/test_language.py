"""Tests for language identification, using synthetic languages and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from orderloom.llm.language import train_language_model
from orderloom.llm.queries import document_languages, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    create_documents_df,
    create_df,
    collect_column,
)

HISSING = ("zsa", "ächt", "qui", "yx", "oux")
IN_CYRILLIC = ("жа", "ло", "ми", "тор")
UNSEEN = ("αλ", "φα", "γο", "ψη")


@pytest.fixture(scope="module")
def examples(spark):
    generator = TextGenerator(1)
    language_specs = [("aa", SYLLABLES), ("bb", HISSING), ("bb", IN_CYRILLIC)] * 60
    rows = [
        (lang, generator.text(generator.randint(10, 200), syllables))
        for lang, syllables in language_specs
    ]
    edge_case_rows = [
        (None, generator.text(50, UNSEEN)),
        ("aa", None),
        ("digits", "12345"),
        *[rows[0]] * 300,
    ]
    return create_df(spark, "lang string, text string", rows + edge_case_rows)


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples)


def test_multi_script_language_has_centroids_for_each_script(spark, examples, model):
    generator = TextGenerator(2)
    texts = [
        generator.text(40, syllables) for syllables in (SYLLABLES, HISSING, IN_CYRILLIC)
    ]
    texts += [
        generator.text(40).upper(),
        f"{generator.text(5, HISSING)} {generator.text(30_000)}",
    ]
    predictions = collect_column(
        create_documents_df(spark, texts), model.identify("text")
    )
    assert [prediction["lang"] for prediction in predictions] == [
        "aa",
        "bb",
        "bb",
        "aa",
        "aa",
    ]
    baseline = collect_column(
        create_documents_df(spark, texts),
        train_language_model(examples, 1).identify("text"),
    )
    assert all(
        predictions[n]["similarity"] > baseline[n]["similarity"] + 0.15 for n in (1, 2)
    )
    assert set(model.languages) == {"aa", "bb"} and np.allclose(
        np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4
    )


def test_rejects_unknown_language_by_centroid_distance(spark, model):
    [prediction] = collect_column(
        create_documents_df(spark, [TextGenerator(3).text(80, UNSEEN)]),
        model.identify("text"),
    )
    assert prediction["lang"] == "und" and prediction["nearest_lang"] in ("aa", "bb")


def test_nearest_language_is_undetermined_only_for_texts_without_letters(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS,
        collect_column(
            create_documents_df(spark, EDGE_CASE_TEXTS), model.identify("text")
        ),
        strict=True,
    ):
        assert (prediction["nearest_lang"] != "und") == any(
            map(str.isalpha, text or "")
        )
        assert 0 <= prediction["similarity"] <= 1


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = train_language_model(
        create_df(
            spark, "lang string, text string", [("b", "same text"), ("a", "same text")]
        )
    )
    assert collect_column(
        create_documents_df(spark, ["same text"]), tied_model.identify("text")["lang"]
    ) == ["a"]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    held_out_df = document_languages(spark, sample_dir).filter("held_out")
    is_correct = (col("lang_pred") == col("lang")) & ~col("rejected")
    labelled_df = held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    assert labelled_df.select(avg(is_correct.cast("int"))).first()[0] > 0.97
