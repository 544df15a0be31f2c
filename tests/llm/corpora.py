"""Small test corpora. All texts, names, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showshelf.llm.corpus import SCHEMAS
from showshelf.runtime import create_small_dataframe

# Covers null and blank text, unusual whitespace, non-ASCII characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "A\x0bb\x0cC",
    "É é É 😀\x00\x1f",
    "z" * 70_000,
]


def generate_text(seed: int, num_words: int = 60, vocab_size: int = 5000) -> str:
    """Generate a reproducible text of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def words_of(text: str | None) -> list[str]:
    """Tokenize text in pure Python, lowercasing ASCII letters and splitting on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of id, text and optionally language and source."""
    padded = ((*row, None, None)[:4] for row in rows)
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded
    ]
    return create_small_dataframe(
        spark, rows_with_length, SCHEMAS["documents"]
    ).repartition(2)


def build_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return docs.withColumns(dict.fromkeys(names, F.lit("mine")))


def run_corpus_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the documents in ``folder``."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.execute(
            f"CREATE VIEW documents AS FROM '{Path(folder) / 'documents.parquet'}'"
        )
        return connection.sql(sql).to_arrow_table()
