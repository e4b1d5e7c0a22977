"""Tests for binary token files against the reference tokenizer run on each full text."""

import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from orderloom.llm.queries import read_table, token_file_contents, get_tokenizer_path
from orderloom.llm.token_files import (
    Shard,
    TokenizerSpec,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    create_df,
    collect_column,
)
from tests.support import collect_sorted_rows


def get_reference_token_ids(spec: TokenizerSpec, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(spec.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, spec.end_id]
        for text in texts
    ]


def get_start_offsets(ids: list[list[int]]) -> list[int]:
    return list(accumulate(map(len, ids), initial=0))[:-1]


@pytest.fixture(scope="module")
def spec():
    return TokenizerSpec.from_file(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


def test_shards_round_trip_all_token_ids_in_order(
    spark, as_on_a_cluster, spec, tmp_path
):
    generator = TextGenerator(1)
    output_dir = str(tmp_path / "my [tokens] 100%")
    texts = [
        *EDGE_CASE_TEXTS,
        *(generator.text(generator.randint(1, 300)) for _ in range(60)),
        generator.text(20_000),
    ]
    rows = [(2**40 * (i - 30), text) for i, text in enumerate(texts)]
    rows.insert(20, rows[20])
    docs_df = create_df(
        spark,
        "doc_id long, text string",
        generator.sample([*rows, (None, "no place")], len(rows) + 1),
    )
    manifest_df = write_token_files(
        docs_df.withColumn("number", lit(1)), output_dir, spec, tokens_per_shard=3000
    )

    ids = get_reference_token_ids(spec, [text for _, text in rows])
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == list(
        zip((doc_id for doc_id, _ in rows), get_start_offsets(ids), ids)
    )
    shards = manifest_df.orderBy("number").collect()
    shard_arrays = [
        np.memmap(f"{output_dir}/{shard.shard}.bin", "<u2", "r") for shard in shards
    ]
    assert len(shards) > 4 and np.concatenate(shard_arrays).tolist() == sum(ids, [])
    assert [shard.base for shard in shards] == get_start_offsets(shard_arrays)
    assert Shard(output_dir, shards[-1].shard, shards[-1].dtype)[-1].tolist() == ids[-1]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, spec)


def test_ignores_failed_attempt_files_and_stores_large_ids_as_uint32(
    spark, spec, tmp_path
):
    # Simulate a truncated shard left by a failed write attempt.
    (tmp_path / "lost.bin").write_bytes(b"\x01")
    uint32_spec = TokenizerSpec(spec.definition, end_id=70_000)
    assert collect_sorted_rows(
        write_token_files(
            create_documents_df(spark, ["a b"]), str(tmp_path), uint32_spec
        ),
        "dtype",
    ) == [("<u4",)]
    assert collect_column(
        read_token_files(spark, str(tmp_path)), "ids"
    ) == get_reference_token_ids(uint32_spec, ["a b"])


def test_normalizing_tokenizer_encodes_full_texts():
    spec = TokenizerSpec.from_file(
        get_tokenizer_path("word_bpe_49k.json"), end_id=49407
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    ids, offsets = spec.encoder()(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == get_reference_token_ids(spec, texts)


def test_encodes_word_once_regardless_of_trailing_punctuation(spec, monkeypatch):
    texts = ["the loom, loom. loom! loom? loom"]
    recorded_inputs = []
    original_encode = Tokenizer.encode_batch_fast

    def encode_spy(tokenizer, batch, *args, **kwargs):
        recorded_inputs.extend(
            (word, tokenizer.pre_tokenizer.use_regex)
            for word in batch[0]
            if "loom" in word
        )
        return original_encode(tokenizer, batch, *args, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    assert [spec.encoder()(pa.array(texts))[0].tolist()] == get_reference_token_ids(
        spec, texts
    )
    assert recorded_inputs == [(" loom", False)]


@pytest.mark.parametrize("added", [[], ["s.Z"], ["sZ"]])
def test_word_splitting_preserves_contractions_and_added_tokens(spec, added):
    tokenizer = Tokenizer.from_str(spec.definition)
    tokenizer.add_tokens(added)
    extended_spec = TokenizerSpec(tokenizer.to_str(), spec.end_id)
    fragments = [
        "s",
        "Z",
        "'",
        "ll",
        ".",
        " ",
        "\n",
        "7",
        "é",
        "×",
        "я",
        "語",
        "\xa0",
        "<|endoftext|>",
    ]
    encode = extended_spec.encoder()
    for texts in (
        list(map("".join, product(fragments, repeat=4))),
        [""],
        ["word"],
        ["?"],
    ):
        ids, offsets = encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == get_reference_token_ids(extended_spec, texts)


def test_sample_checksums_match_reference_tokenizer(spark, samples, spec):
    data_dir = str(samples / "sf0.001")
    ids = get_reference_token_ids(
        spec, collect_column(read_table(spark, data_dir, "documents"), "text")
    )
    expected = [
        (start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for start, doc_tokens in zip(get_start_offsets(ids), ids)
    ]
    assert [
        row[1:] for row in collect_sorted_rows(token_file_contents(spark, data_dir))
    ] == expected
