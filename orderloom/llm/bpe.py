"""Distributed byte-level BPE that encodes each distinct word in the corpus only once.

1. Documents are grouped into dictionary-encoded blocks. Each block stores its distinct pre-tokens (words) and, for
   every position in its documents, the dictionary index (slot) of the word at that position.
2. Words are exploded with their block and slot, then shuffled by word. Even frequent words have only one row per block.
3. Each distinct word is encoded, and its token ids are sent to every block that contains it.
4. The token ids are joined back to the blocks and reassembled in document order.

Blocks are bucketed, so the per-position slots, which make up most of the data, are never shuffled.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from orderloom.llm.arrays import (
    iter_bounded_slices,
    from_lists,
    from_strings,
    lengths_to_offsets,
    take_lists,
    to_lists,
    to_strings,
)
from orderloom.llm.text import (
    Words,
    encode_words,
    expand_words,
    split_before_spaces,
    iter_text_slices,
    sanitize_text,
)
from orderloom.sources.frames import create_small_df
from orderloom.sources.scratch import materialize, materialize_in_buckets

# Pre-tokenization pattern used by GPT-2 and compatible vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabularies are sent to every executor, so their size is capped. The largest public ones are a tenth of this limit.
MAX_VOCABULARY_BYTES = 32 << 20

_BLOCKS_SCHEMA = "block long, doc_ids array<long>, n_words array<long>, slots binary, words array<string>"
_WORD_IDS_SCHEMA = "block long, slots array<int>, lengths array<int>, ids binary"
_WORDS_PER_BATCH = 1 << 18

# Sending a row to Python costs far more than a join, so each row packs this many tokens, with one join per token.
_TOKENS_PER_ROW = 8
# Generated code passes arrays by reference. Where Spark copies them instead, this chunk size bounds each copy.
_TOKENS_PER_CHUNK = 1024


@dataclass(frozen=True)
class BpeVocabulary:
    """Maps tokens to merge ranks, which also serve as token ids. Must include all 256 single-byte tokens."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        if sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError("the vocabulary is too large to send to every executor")

    @staticmethod
    def from_rank_file(path: str) -> "BpeVocabulary":
        """Load a tiktoken file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return BpeVocabulary(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Merge adjacent pairs, lowest rank first and leftmost on ties. A heap keeps this near-linear for long words."""
        get_rank, size = self.ranks.get, len(word)
        if word in self.ranks:
            return [self.ranks[word]]
        # The token starting at i ends at ends[i], and the token ending at i starts at starts[i].
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        pairs = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(word[pos : pos + 2])) is not None
        ]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = ends[start]
            if middle and ends[middle] == end:
                ends[start], ends[middle], starts[end] = end, 0, start
                if start and (rank := get_rank(word[starts[start] : end])) is not None:
                    heapq.heappush(pairs, (rank, starts[start], end))
                if (
                    end < size
                    and (rank := get_rank(word[start : ends[end]])) is not None
                ):
                    heapq.heappush(pairs, (rank, start, ends[end]))
        return [
            get_rank(word[start:end]) for start, end in enumerate(ends[:size]) if end
        ]


def pre_tokenize(texts: pa.Array) -> Words:
    """Apply `SPLIT_PATTERN` once per distinct segment, which is safe as no match spans the start of a whitespace run."""
    segments = split_before_spaces(texts)
    split = regex.compile(SPLIT_PATTERN).findall
    pre_tokens = [pa.array([], pa.list_(pa.string()))]
    for _, distinct_segments in iter_text_slices(segments.distinct, 1 << 18):
        pre_tokens.append(
            pa.array(
                map(split, distinct_segments.to_numpy(zero_copy_only=False)),
                pre_tokens[0].type,
            )
        )
    pre_tokens = pa.concat_arrays(pre_tokens)
    return expand_words(
        segments,
        encode_words(pre_tokens.values, pre_tokens.offsets.to_numpy().astype(np.int64)),
    )


def encode(
    docs_df: DataFrame, vocabulary: BpeVocabulary, block_bytes: int = 32 << 20
) -> DataFrame:
    """Tokenize `docs_df` (doc_id, text), returning `doc_id` and the `ids` of the full text, without special tokens.

    Null or empty text produces an empty list. Null and duplicate document ids are preserved; other columns are ignored.
    """
    dtype = np.min_scalar_type(max(vocabulary.ranks.values()))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], block_bytes):
                yield _block(
                    next(block_ids), batch["doc_id"][row_slice], pre_tokenize(texts)
                )
        # Later stages reuse this worker, and Arrow would otherwise retain the memory allocated for the largest block.
        pa.default_memory_pool().release_unused()

    def encode_distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_word, last_ids = None, None
        for batch in batches:
            words = batch["word"].cast(pa.large_binary()).dictionary_encode()
            distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
            encoded = [
                last_ids if word == last_word else vocabulary.encode_word(word)
                for word in distinct_words
            ]
            last_word, last_ids = distinct_words[-1], encoded[-1]
            ids = np.fromiter(chain.from_iterable(encoded), dtype)
            yield _group_ids_by_block(
                batch,
                words.indices.to_numpy(),
                ids,
                lengths_to_offsets(list(map(len, encoded))),
            )

    def reassemble(block: pa.Table, word_ids: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_assemble_documents(block, word_ids, dtype))

    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    blocks_df = materialize_in_buckets(
        texts_df.mapInArrow(build_blocks, _BLOCKS_SCHEMA), "block"
    )
    words_df = blocks_df.select("block", posexplode("words").alias("slot", "word"))
    word_ids_df = (
        words_df.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(encode_distinct, _WORD_IDS_SCHEMA)
    )
    cogrouped = (
        blocks_df.drop("words").groupBy("block").cogroup(word_ids_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(reassemble, "doc_id long, ids array<int>")


def _block(block_id: int, doc_ids: pa.Array, words: Words) -> pa.RecordBatch:
    """Pack documents into a single block row. Frequent words get low slots so that the high bytes compress well."""
    word_counts = pa.table(
        {
            "uses": np.bincount(words.codes, minlength=len(words.distinct)),
            "word": words.distinct,
        }
    )
    order = pc.sort_indices(
        word_counts, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    byte_planes = (
        np.argsort(order).astype("<u4")[words.codes].view(np.uint8).reshape(-1, 4).T
    )
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": to_lists(doc_ids, [0, len(doc_ids)]),
            "n_words": to_lists(words.counts, [0, len(doc_ids)]),
            "slots": [zstandard.compress(byte_planes.tobytes(), 1)],
            "words": to_lists(words.distinct.take(order), [0, len(order)]),
        }
    )


def _group_ids_by_block(
    batch: pa.RecordBatch,
    word_indices: np.ndarray,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    """Look up the token ids for each (block, slot) entry and combine them into one row per block before the shuffle."""
    order = np.argsort(batch["block"].to_numpy(), kind="stable")
    block_ids, sizes = np.unique(batch["block"].to_numpy(), return_counts=True)
    block_offsets, (ids, offsets) = lengths_to_offsets(sizes), take_lists(
        ids, offsets, word_indices[order]
    )
    return pa.record_batch(
        {
            "block": block_ids,
            "slots": to_lists(batch["slot"].take(order), block_offsets),
            "lengths": to_lists(np.diff(offsets).astype(np.int32), block_offsets),
            "ids": to_strings(
                ids, offsets[block_offsets] * ids.itemsize, pa.large_binary()
            ).cast(pa.binary()),
        }
    )


def _assemble_documents(
    block: pa.Table, word_ids: pa.Table, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    doc_ids = block["doc_ids"][0].values
    doc_offsets = lengths_to_offsets(block["n_words"][0].values.to_numpy())
    byte_planes = np.frombuffer(
        zstandard.decompress(block["slots"][0].as_py()), np.uint8
    ).reshape(4, -1)
    ids = from_strings(word_ids["ids"].combine_chunks())[0].view(dtype).astype(np.int32)
    unsorted_ids = to_lists(ids, lengths_to_offsets(from_lists(word_ids["lengths"])[0]))
    ids_by_slot = unsorted_ids.take(np.argsort(from_lists(word_ids["slots"])[0]))
    for row_slice in iter_bounded_slices(doc_offsets, _WORDS_PER_BATCH):
        positions = doc_offsets[row_slice.start : row_slice.stop + 1]
        ordered_ids = ids_by_slot.take(
            np.column_stack(byte_planes[:, positions[0] : positions[-1]])
            .view("<u4")
            .ravel()
        )
        offsets = ordered_ids.offsets.to_numpy()[positions - positions[0]]
        yield pa.record_batch(
            {"doc_id": doc_ids[row_slice], "ids": to_lists(ordered_ids.values, offsets)}
        )


def decode(
    df: DataFrame,
    vocabulary: BpeVocabulary,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Replace a column of token ids with its decoded bytes. Other columns are kept, except an existing `output_column`.

    A null or empty list decodes to empty bytes. A null or out-of-vocabulary id decodes to U+FFFD.

    Ids are exploded and joined to a lookup table of token bytes. The table is broadcast, so each row's tokens stay
    contiguous and in order, and can be reassembled without a shuffle.
    """
    vocab_df = materialize(
        create_small_df(
            df.sparkSession, {"bytes": "binary", "id": "int"}, vocabulary.ranks.items()
        )
    )
    passthrough_df = df.drop(ids_column, output_column)
    packed_df = df.select(
        struct(*passthrough_df, lit(0).alias(output_column)).alias("opens"),
        col(ids_column).alias("ids"),
    )
    chunks_df = _explode_chunks(packed_df, _TOKENS_PER_CHUNK)
    chunks_df = chunks_df.select(
        "opens", F.slice("ids", col("start") + 1, _TOKENS_PER_CHUNK).alias("ids")
    )
    tokens_df = _explode_chunks(chunks_df, _TOKENS_PER_ROW)
    token_bytes = []
    for offset in range(_TOKENS_PER_ROW):
        bytes_column = f"bytes_{offset}"
        join_key = f"id_{offset}"
        pos = col("start") + offset
        tokens_df = tokens_df.join(
            broadcast(vocab_df.toDF(bytes_column, join_key)),
            get("ids", pos) == col(join_key),
            "left",
        )
        token_bytes.append(
            coalesce(
                bytes_column,
                when(F.size("ids") > pos, lit("\ufffd".encode())),
                lit(b""),
            )
        )
    decoded_df = tokens_df.select("opens", concat(*token_bytes).alias("bytes"))
    return decoded_df.mapInArrow(
        _merge_chunks,
        passthrough_df.withColumn(output_column, lit(None).cast("binary")).schema,
    )


def _explode_chunks(df: DataFrame, chunk_size: int) -> DataFrame:
    """Emit one row per chunk of `ids` (at least one) with its `start` offset. Only the first chunk keeps `opens`."""
    starts = sequence(lit(0), greatest(F.size("ids") - 1, lit(0)), lit(chunk_size))
    exploded_df = df.withColumn("start", explode_outer(starts))
    return exploded_df.withColumn("opens", when(col("start") == 0, col("opens")))


def _merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge chunks into rows, buffering across batches. A non-null `opens` starts a row and holds its other columns."""

    def assemble_rows(chunks: pa.RecordBatch) -> pa.RecordBatch:
        (data, offsets), rows = (
            from_strings(chunks["bytes"]),
            chunks["opens"].drop_null(),
        )
        starts = np.append(
            pc.indices_nonzero(chunks["opens"].is_valid()).to_numpy().astype(np.int64),
            len(chunks),
        )
        decoded = to_strings(data, offsets[starts], pa.large_binary()).cast(pa.binary())
        return pa.record_batch(
            [*rows.flatten()[:-1], decoded], names=[field.name for field in rows.type]
        )

    buffered = []
    for batch in batches:
        if buffered and batch["opens"].null_count < len(batch):
            next_row_start = pc.index(batch["opens"].is_valid(), True).as_py()
            yield assemble_rows(pa.concat_batches([*buffered, batch[:next_row_start]]))
            buffered, batch = [], batch[next_row_start:]
        buffered.append(batch)
    if buffered:
        yield assemble_rows(pa.concat_batches(buffered))
