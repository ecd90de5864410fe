"""Builders for small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Word  WORD\nword",
    "ÉTÉ été Ünï 語彙 😀 \x00 end",
    "1234 ... !!!",
    "x" * 5000,
]


def make_random_text(num_words: int, seed: int) -> str:
    """Generate pseudo-word text that shares no 5-gram with text from another seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Odd texts, a very long one, a repeated row, a null id and a negative one."""
    long_text = make_random_text(30_000, seed=first_id)
    duplicate_rows = [(first_id - 1, "a repeated row")] * 2
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *duplicate_rows,
        (None, "without an id"),
        (-5, long_text),
    ]


def with_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal or output columns, plus a dotted name."""
    return docs_df.select(
        "*", *(lit("mine").alias(name) for name in (*names, "odd.name"))
    )


def read_sample_table(folder: str, table: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def tokenize_ascii(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
