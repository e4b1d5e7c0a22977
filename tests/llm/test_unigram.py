"""Compare token counts with SentencePiece's unigram encoder using the same pieces and scores."""

import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from orderloom.llm.queries import read_table, get_tokenizer_path, unigram_token_counts
from orderloom.llm.unigram import UnigramVocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    collect_column,
)


def to_sentencepiece_model(vocabulary: UnigramVocabulary) -> bytes:
    """Serialize the vocabulary as a SentencePiece unigram model that preserves whitespace."""

    def encode_field(tag: int, content: bytes) -> bytes:
        return bytes([tag, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            0x0A,
            encode_field(0x0A, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in vocabulary.scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6)
        for byte in range(256 * vocabulary.byte_fallback)
    ]
    trainer_spec = encode_field(
        0x12, bytes([0x18, 1, 0x98, 0x02, vocabulary.byte_fallback])
    )
    return (
        b"".join(pieces)
        + trainer_spec
        + encode_field(
            0x1A, encode_field(0x0A, b"identity") + bytes([0x18, 1, 0x20, 0])
        )
    )


def get_reference_token_counts(vocabulary: UnigramVocabulary, texts: list) -> list[int]:
    processor = SentencePieceProcessor(model_proto=to_sentencepiece_model(vocabulary))
    return [len(processor.encode(text or "")) for text in texts]


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )


def test_document_token_counts_match_sentencepiece(spark, sample_dir, vocabulary):
    texts = collect_column(read_table(spark, sample_dir, "documents"), "text")
    assert collect_column(
        unigram_token_counts(spark, sample_dir), "n_tokens"
    ) == get_reference_token_counts(vocabulary, texts)


def test_edge_case_token_counts_match_sentencepiece(spark, vocabulary):
    counts = collect_column(
        create_documents_df(spark, EDGE_CASE_TEXTS), vocabulary.count_tokens("text")
    )
    assert counts == get_reference_token_counts(vocabulary, EDGE_CASE_TEXTS) and counts[
        :2
    ] == [0, 0]


@pytest.mark.parametrize("seed", range(12))
def test_tie_breaking_and_unknown_characters_match_sentencepiece(seed):
    rng = TextGenerator(seed)
    alphabet = "abc▁" if seed % 3 == 0 else "abc"
    random_pieces = (
        rng.choice(["", "▁"]) + "".join(rng.choices(alphabet, k=rng.randint(1, 4)))
        for _ in range(25)
    )
    # Scores proportional to length make most segmentations tie. 'é' is in the vocabulary only within a longer piece.
    scores = {
        piece: -0.5 * (len(piece) + rng.randint(0, 1))
        for piece in ["▁", "aé", *random_pieces]
    }
    random_vocabulary = UnigramVocabulary(scores, byte_fallback=seed % 2 == 0)
    texts = [
        "".join(rng.choices("aaabbbccc  é☃", k=rng.randint(0, 40))) for _ in range(300)
    ]
    assert random_vocabulary.counter()(
        pa.array(texts)
    ).tolist() == get_reference_token_counts(random_vocabulary, texts)


def test_loading_unigram_model_preserves_scores(tmp_path):
    scores = {"▁": -1.25, "a": -2.5, "▁a": -3.0}
    (tmp_path / "own.model").write_bytes(
        to_sentencepiece_model(UnigramVocabulary(scores))
    )
    assert (
        UnigramVocabulary.from_sentencepiece(str(tmp_path / "own.model")).scores
        == scores
    )
