"""Helpers for generating synthetic texts and building test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !!",
    "  two  spaces\r\nand\ta tab\n\n",
    "Ünï cödé 漢字 🙂 é ́ no break ▁mark \x00nul \x1cΣ",
    "<|endoftext|> in<|startoftext|>side it's",
    "y" * 70 + "z " + "y" * 71,
]

_SYLLABLES = (
    "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu ma me mi mo mu".split()
)


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    num_words: int, seed: object, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate a text of random synthetic words, in which shorter words recur more often."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng = random.Random(str(seed))
    parts = text.split(" ")
    for index in rng.sample(range(len(parts)), num_edits):
        parts[index] = f"new{rng.randrange(10**6)}"
    return " ".join(parts)


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit(name) for name in column_names.split()})


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in ("documents", "labels", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(query).to_arrow_table()
