"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from orderloom.llm.deobfuscation import build_lattice, encode_symbols
from orderloom.llm.queries import read_table, toxicity_scores
from orderloom.llm.text import to_code_points
from orderloom.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_df,
    collect_column,
)

INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    texts = [
        generator.with_inserts(
            generator.text(60), generator.choices(INSULTS, k=2 * (n % 5 == 0))
        )
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    return train_toxicity(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS),
        create_df(spark, "doc_id long, toxic int", labels),
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    cases = {
        "You 1d10t!": "you idiot",
        "$tup1d w0rthle$$ m*ron": "stupid worthless moron",
        "i d i o t": "idiot",
        "l 0 s 3 r m o r o n": "loser moron",
        "s.t.u.p.i.d lo-ser": "stupid loser",
        "stuuuuupid loooserrrr": "stupid loser",
        "mоrоn id​iot": "moron idiot",
        "Baden, 2024 (sic)... minno": "baden 2024 (sic minno",
        None: "",
    }
    assert collect_column(
        create_documents_df(spark, cases), model.deobfuscator.restore("text")
    ) == list(cases.values())


def test_restores_insult_at_any_offset_in_long_letter_spaced_text(model):
    filler = "".join(TextGenerator(4).words(200))
    texts = [
        separator.join(f"{filler[:offset]}worthless{filler[:9]}")
        for separator in " ."
        for offset in range(20, 300)
    ]
    assert sum(
        "worthless" in text
        for text in model.deobfuscator.decode(pa.array(texts)).to_pylist()
    ) == len(texts)


def test_decoding_is_independent_of_batch_size(model, monkeypatch):
    generator = TextGenerator(5)
    tokens = pa.array(
        [
            "".join(
                generator.choices([*"idlo10$* .t", "ooo"], k=generator.randint(0, 80))
            )
            for _ in range(100)
        ]
    )
    expected = model.deobfuscator.decode(tokens)
    monkeypatch.setattr("orderloom.llm.deobfuscation._SHORT_TOKEN", 0)
    monkeypatch.setattr("orderloom.llm.deobfuscation._CHARACTERS_AT_ONCE", 7)
    assert model.deobfuscator.decode(tokens) == expected


def test_viterbi_finds_minimum_cost_path(model):
    def compute_surprisal(code_points):
        total, context = 0.0, 0
        for symbol in [*encode_symbols(np.array(code_points, np.uint32)).tolist(), 0]:
            total += model.deobfuscator.surprisal[context << 5 | symbol]
            context = (context << 5 | symbol) % 2**15 if symbol else 0
        return total

    generator = TextGenerator(2)
    tokens = [
        "".join(generator.choices("idlo10$* .t", k=generator.randint(1, 6)))
        for _ in range(60)
    ]
    for token, decoded in zip(
        tokens, model.deobfuscator.decode(pa.array(tokens)).to_pylist()
    ):
        candidates, costs, offsets = build_lattice(*to_code_points(pa.array([token])))
        min_costs = {}
        for path in product(*map(range, offsets, offsets[1:])):
            path_code_points = [
                code_point
                for code_point in candidates[list(path)].tolist()
                if code_point < 0x110000
            ]
            text = "".join(map(chr, path_code_points))
            min_costs[text] = min(
                min_costs.get(text, np.inf),
                costs[list(path)].sum() + compute_surprisal(path_code_points),
            )
        assert min_costs[decoded] == pytest.approx(min(min_costs.values()), abs=1e-4)


def test_obfuscated_insults_score_like_plain_insults_even_at_end_of_long_text(
    spark, model
):
    generator = TextGenerator(3)
    clean_text = generator.text(80)
    long_text = generator.text(30_000)
    texts = [
        clean_text,
        long_text,
        f"{clean_text} idiot loser",
        f"{clean_text} 1d10t l o s e r",
        f"{long_text} m0r0n stuuupid idiot l0ser",
    ]
    scores = collect_column(create_documents_df(spark, texts), model.score("text"))
    assert [score >= 0.5 for score in scores] == [False, False, True, True, True]
    assert scores[2] == pytest.approx(scores[3])


def test_drop_toxic_preserves_edge_case_rows_and_input_columns(spark, model):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, "stupid idiot"]
    ).withColumns({"score": lit("mine"), "toxic": lit(1)})
    filtered_df = drop_toxic(docs_df.union(docs_df), model)
    assert filtered_df.columns == docs_df.columns
    assert collect_column(filtered_df, "text") == [
        text for text in EDGE_CASE_TEXTS for _ in range(2)
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_predicts_non_toxic_when_training_labels_lack_a_class(spark, labels):
    docs_df = create_documents_df(spark, ["idiot", "moron"])
    fallback_model = train_toxicity(
        docs_df, create_df(spark, "doc_id long, toxic int", labels)
    )
    assert max(collect_column(docs_df, fallback_model.score("text"))) < 0.5


def test_held_out_predictions_match_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = {
        (toxic, predicted): n
        for toxic, predicted, n in held_out_df.groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix.get((1, 0), 0)
    assert confusion_matrix[0, 0] >= 200 * confusion_matrix.get((0, 1), 0)
