"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import re

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from orderloom.llm import bpe
from orderloom.llm.queries import (
    bpe_round_trip,
    load_multilingual_vocabulary,
    read_table,
)
from orderloom.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_df,
    collect_column,
)
from tests.support import collect_sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def to_tiktoken_encoding(vocabulary: bpe.BpeVocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.mark.parametrize("seed", range(5))
def test_encode_word_matches_tiktoken_for_random_ranks(seed):
    generator = TextGenerator(seed)
    tokens = dict.fromkeys(
        bytes(generator.choices(b"ab", k=generator.randint(2, 6))) for _ in range(40)
    )
    vocab = bpe.BpeVocabulary(
        BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    )
    words = [
        "".join(generator.choices("ab", k=generator.randint(1, 60))) for _ in range(300)
    ]
    assert [vocab.encode_word(word.encode()) for word in words] == list(
        map(to_tiktoken_encoding(vocab).encode_ordinary, words)
    )


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, block_bytes):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, TextGenerator(1).text(3000)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    docs_df = create_df(spark, "doc_id long, text string", rows).withColumn(
        "block", lit("mine")
    )
    encoded_df = bpe.encode(docs_df, vocabulary, block_bytes).withColumn(
        "position", col("ids")
    )
    reference = to_tiktoken_encoding(vocabulary)
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(bpe.decode(encoded_df, vocabulary)) == sorted(
        expected, key=lambda row: (row[0] is not None, row[0])
    )


def test_decode_handles_unknown_and_null_ids(spark):
    token_ids = [
        None,
        [],
        [97, None, 999, 98],
        [99] * 5000,
        *([byte] * 9 for byte in range(60)),
    ]
    encoded_df = create_df(
        spark, "doc_id long, ids array<int>, decoded int", enumerate(token_ids)
    )
    expected = [b"", b"", "a��b".encode(), *map(bytes, token_ids[3:])]
    assert (
        collect_column(bpe.decode(encoded_df, bpe.BpeVocabulary(BYTE_RANKS)), "decoded")
        == expected
    )


@pytest.mark.parametrize("generated_code", ["true", "false"])
def test_decode_handles_boundary_array_lengths(spark, generated_code):
    generator = TextGenerator(2)
    payloads = [
        generator.randbytes(size)
        for size in (1, 7, 8, 9, 1023, 1024, 1025, 2048, 100_001)
    ]
    encoded_df = create_df(
        spark, "doc_id long, ids array<int>", enumerate(map(list, payloads))
    )
    encoded_df = encoded_df.withColumns({"start": lit(1), "opens": lit(2)})
    with session_settings(spark, {"spark.sql.codegen.wholeStage": generated_code}):
        decoded = collect_sorted_rows(
            bpe.decode(encoded_df, bpe.BpeVocabulary(BYTE_RANKS))
        )
    assert decoded == [
        (doc_id, 1, 2, payload) for doc_id, payload in enumerate(payloads)
    ]


def test_only_words_and_token_ids_are_shuffled(spark, vocabulary, capsys):
    bpe.decode(
        bpe.encode(create_documents_df(spark, ["some text"]), vocabulary), vocabulary
    ).explain()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out) == [
        "block",
        "word",
    ]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="all 256 bytes"):
        bpe.BpeVocabulary({b"a": 0})


def test_sample_digests_match_tiktoken(spark, samples, vocabulary):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = str(samples / "sf0.001")
    texts = collect_column(read_table(spark, data_dir, "documents"), "text")
    encoded = map(to_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    expected = [
        (len(ids), compute_digest(",".join(map(str, ids))), compute_digest(text))
        for ids, text in zip(encoded, texts)
    ]
    assert [
        row[1:] for row in collect_sorted_rows(bpe_round_trip(spark, data_dir))
    ] == expected
