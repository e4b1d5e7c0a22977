"""Helpers for building small synthetic corpora for the text operator tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

SYLLABLES = (
    "ba",
    "den",
    "for",
    "gi",
    "ka",
    "le",
    "min",
    "no",
    "pra",
    "ru",
    "sel",
    "ti",
    "ver",
    "wo",
)

# Edge cases for a text column: null, blank, Unicode, control characters, and very long or repetitive values.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "12345 !!! ???",
    "  two  spaces\n\nand lines \n ",
    "it's  they'll 'S don't\t'\n're",
    "no break   em   \n line\u0085 next　 wide \x1c \x1f\n",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ straße é é ñ",
    "日本語のテキスト、句読点。 🙂👩‍👩‍👧 ☃☃\U0010fffd\U0010fffd",
    "nul\x00byte \x00 � ▁mark▁",
    "end <|endoftext|> start",
    "a" * 30_000,
    " " * 3000 + "far",
    "same same same same same same\nsame same\nsame same",
]

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


class TextGenerator(random.Random):
    """Random generator of synthetic text."""

    def words(self, count: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
        return [
            "".join(self.choices(syllables, k=self.randint(1, 3))) for _ in range(count)
        ]

    def text(self, num_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
        return " ".join(self.words(num_words, syllables))

    def with_inserts(self, text: str, inserts: Iterable[str]) -> str:
        words = text.split()
        for insert in inserts:
            words.insert(self.randint(0, len(words)), insert)
        return " ".join(words)

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.getrandbits(30)}"
        return " ".join(words)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def collect_column(df: DataFrame, column: Column | str) -> list:
    """Collect a column's values into a list, ordered by doc_id."""
    return (
        df.select("doc_id", column)
        .toDF("doc_id", "value")
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the four corpus tables as Parquet. Omitted tables are empty and omitted trailing columns are null."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return sorted(connection.sql(query).fetchall())
