"""Read and write token ids as flat binary files that a training loop can memory-map.

    <folder>/<shard>.bin   concatenated token ids of the shard's documents: little-endian, unsigned, 16 or 32 bits
    <folder>/<shard>.idx   n + 1 unsigned 64-bit offsets: document i is ids[idx[i]:idx[i + 1]]
    <folder>/<shard>.doc   the n signed 64-bit document ids
    <folder>/manifest      a Parquet table of the shards, ordered by `number`

Documents are sorted by id across shards. A shard's `base` is the total token count of all preceding shards and
converts its offsets to global ones. Each task attempt writes to unique file names, and the manifest is written last
and lists only attempts that Spark committed, so a lost executor leaves orphaned files at worst.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from orderloom.llm.arrays import (
    iter_bounded_slices,
    from_strings,
    lengths_to_offsets,
    to_lists,
    to_strings,
)
from orderloom.llm.text import (
    Words,
    split_after_letters,
    split_before_spaces,
    iter_text_slices,
    sanitize_text,
)
from orderloom.operators.ordered import prepare_ordered_rows
from orderloom.sources.filesystem import Folder, escape_glob
from orderloom.sources.scratch import materialize

_SHARDS_SCHEMA = "number long, shard string, dtype string, first_doc_id long, n_docs long, n_tokens long"
_SLICE_BYTES = 24 << 20
_WORDS_PER_CALL = 2000
_TOKENS_PER_READ = 1 << 21

# The byte-level pre-tokenizer never splits these words. The ranges contain only letters in every Unicode version.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ſά-ώА-яё\x{4E00}-\x{9FA5}]+$"

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenizerSpec:
    """The JSON definition of a Hugging Face `tokenizers` tokenizer and its end-of-document token id."""

    definition: str
    end_id: int

    @staticmethod
    def from_file(path: str, end_id: int) -> "TokenizerSpec":
        return TokenizerSpec(Path(path).read_text(encoding="utf-8"), end_id)

    def encoder(self) -> Encoder:
        """Build a function that maps texts to token ids, in the narrowest dtype that fits, and per-text offsets."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        token_byte_lengths = np.zeros(
            max(self.end_id, *vocabulary.values()) + 1, np.int32
        )
        token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        dtype = np.dtype("<u2" if len(token_byte_lengths) <= 1 << 16 else "<u4")

        no_split_tokenizer = Tokenizer(tokenizer.model)
        no_split_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Only added tokens can span a letter-to-punctuation boundary, and they treat '_' as a word character.
        delimiters = "".join(set(punctuation).difference("_", *added_tokens)).encode()
        plain_word_tokenizer = (
            tokenizer if any(map(str.isalpha, added_tokens)) else no_split_tokenizer
        )

        def tokenize(text: str | list[str], backend: Tokenizer) -> np.ndarray:
            [encoding] = backend.encode_batch_fast(
                [text], isinstance(text, list), add_special_tokens=False
            )
            return np.array(encoding.ids, dtype)

        def tokenize_words(words: pa.Array, backend: Tokenizer) -> pa.Array:
            batches = np.array_split(
                words.to_numpy(zero_copy_only=False), 1 + len(words) // _WORDS_PER_CALL
            )
            ids = np.concatenate(
                [tokenize(batch.tolist(), backend) for batch in batches]
            )
            offsets = np.searchsorted(
                lengths_to_offsets(token_byte_lengths[ids]), from_strings(words)[1]
            )
            return pa.LargeListArray.from_arrays(offsets, ids)

        def encode_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids = [tokenize(text.as_py(), tokenizer) for text in texts]
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

        def encode_by_distinct_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words = split_before_spaces(texts)
            segments = split_after_letters(words.distinct, delimiters)
            is_plain = pc.match_substring_regex(
                segments.distinct, _PLAIN_WORD
            ).to_numpy(zero_copy_only=False)
            plain_ids = tokenize_words(
                segments.distinct.filter(is_plain), plain_word_tokenizer
            )
            other_ids = tokenize_words(segments.distinct.filter(~is_plain), tokenizer)
            indices = (
                np.where(
                    is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
                )
                - 1
            )
            ids, offsets = _concat_word_ids(
                segments, pa.concat_arrays([plain_ids, other_ids]).take(indices)
            )
            return _concat_word_ids(words, pa.LargeListArray.from_arrays(offsets, ids))

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, offsets = (
                encode_by_distinct_word
                if _encodes_word_by_word(tokenizer)
                else encode_by_text
            )(texts)
            return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

        return encode


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: TokenizerSpec) -> Encoder:
    """Return the encoder, cached so that each Python worker builds it once for all its tasks."""
    return tokenizer.encoder()


def _concat_word_ids(
    words: Words, ids_by_word: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Assemble token ids and offsets for the texts split into `words`, given one id list per distinct word."""
    id_lists = ids_by_word.take(words.codes)
    return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[words.offsets]


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether encoding each word with its leading whitespace gives the same ids as encoding the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            getattr(tokenizer.model, attr, "")
            for attr in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token.content.isascii() and token.content.split() == [token.content]
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerSpec,
    tokens_per_shard: int = 1 << 28,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into a new folder accessible to all executors and return its manifest.

    Null text is treated as empty and produces only the end-of-document token. Rows with duplicate ids are all
    written, ordered by text hash. Rows with a null id cannot be ordered and are dropped. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if target.holds("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    folder_uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _encode_batches(
            batches, tokenizer, min(tokens_per_shard, _SLICE_BYTES)
        )
        for shard_number, first_chunk in enumerate(
            chunks, TaskContext.get().partitionId() << 32
        ):
            entry = _write_shard(
                folder_uri, chain([first_chunk], chunks), tokens_per_shard
            )
            yield pa.RecordBatch.from_pylist([{"number": shard_number, **entry}])

    valid_docs = docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    ).dropna(subset="doc_id")
    shards = valid_docs.orderBy("doc_id", xxhash64("text")).mapInArrow(
        write_partition, _SHARDS_SCHEMA
    )
    # Range partitioning reads its input twice, so materialize it to avoid writing the files twice.
    ordered = prepare_ordered_rows(materialize(shards), [], ["number"])
    ordered.running(sums={"base": col("n_tokens")}, inclusive=False).rows.write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerSpec, max_bytes: int
) -> Iterator[tuple]:
    encode = _get_encoder(tokenizer)
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], max_bytes):
            yield batch["doc_id"][rows].to_numpy(), *encode(texts)


def _write_shard(folder: str, chunks: Iterator[tuple], tokens_per_shard: int) -> dict:
    """Write encoded chunks to a new shard until it reaches `tokens_per_shard`, and return its manifest entry."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    name = uuid.uuid4().hex
    n_docs = 0
    n_tokens = 0
    first_doc_id = None
    with ExitStack() as stack:
        streams = (
            fs.open_output_stream(f"{path}/{name}.{suffix}")
            for suffix in ("bin", "idx", "doc")
        )
        ids_file, offsets_file, docs_file = map(stack.enter_context, streams)
        offsets_file.write(np.zeros(1, "<u8"))
        for doc_ids, ids, offsets in chunks:
            first_doc_id = first_doc_id if n_docs else int(doc_ids[0])
            ids_file.write(ids)
            offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
            docs_file.write(doc_ids.astype("<i8"))
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(ids)
            if n_tokens >= tokens_per_shard:
                break
    return {
        "shard": name,
        "dtype": ids.dtype.str,
        "first_doc_id": first_doc_id,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith(("file:", "/")):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class Shard:
    """Random-access shard reader, usable outside Spark. Local files are memory-mapped; others use range reads."""

    def __init__(self, folder: str, name: str, dtype: str):
        fs, path = _resolve_filesystem(folder)
        self._ids = fs.open_input_file(f"{path}/{name}.bin")
        self._dtype = np.dtype(dtype)
        self.offsets = np.frombuffer(
            fs.open_input_file(f"{path}/{name}.idx").read_buffer(), "<i8"
        )
        self.doc_ids = np.frombuffer(
            fs.open_input_file(f"{path}/{name}.doc").read_buffer(), "<i8"
        )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens(self.offsets[:-1][index], self.offsets[1:][index])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in [start, stop). The range may cross document boundaries."""
        self._ids.seek(start * self._dtype.itemsize)
        return np.frombuffer(
            self._ids.read_buffer((stop - start) * self._dtype.itemsize), self._dtype
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARDS_SCHEMA}, base long").parquet(
        escape_glob(f"{folder}/manifest")
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its global token offset) and its token `ids`.

    `ids` is an array, or packed little-endian unsigned 32-bit integers if `as_bytes` is set.
    """
    folder_uri = Folder(spark, folder).uri()

    def to_ids_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return (
            to_strings(ids, 4 * offsets, pa.large_binary()).cast(pa.binary())
            if as_bytes
            else to_lists(ids, offsets)
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard(folder_uri, entry["shard"], entry["dtype"])
            for rows in iter_bounded_slices(shard.offsets, _TOKENS_PER_READ):
                offsets = shard.offsets[rows.start : rows.stop + 1]
                ids = to_ids_column(
                    shard.tokens(offsets[0], offsets[-1]).astype("<i4"),
                    offsets - offsets[0],
                )
                starts = entry["base"] + offsets[:-1]
                yield pa.record_batch(
                    {"doc_id": shard.doc_ids[rows], "start": starts, "ids": ids}
                )

    manifest = read_manifest(spark, folder)
    partitioned = manifest.repartition(max(manifest.count(), 1))
    return partitioned.mapInArrow(
        read_shards,
        f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
    )
