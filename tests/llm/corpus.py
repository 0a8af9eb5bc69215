"""Small synthetic corpora and helpers shared by the training-data operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.texts import Texts, iter_text_slices
from clickledger.sources.tables import create_inline_table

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
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "!!!",
    "\0",
    "ÉCOLE école\u00a0İ 😀 \ufeffx\u2028y",
    "x" * 70_000,
]

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ré sü".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words, about 10% of which are followed by a full stop."""
    return " ".join(word + "." * (rng.random() < 0.1) for word in words(rng, num_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential ids starting at 0."""
    return make_df(spark, list(enumerate(texts)))


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to two partitions."""
    return create_inline_table(spark, rows, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add constant columns whose names collide with columns that an operator creates."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("mine")))


def make_text_batch(texts: Sequence[str | None]) -> Texts:
    """Build a ``Texts`` batch like the one a Spark task would process."""
    return next(iter_text_slices(pa.array(texts, pa.string()), 1 << 30))


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables to ``folder``. Omitted tables are empty, and short rows are padded with nulls."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        parquet.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns.items())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
