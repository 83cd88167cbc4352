"""Small test corpora. All texts, words and names are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidetable.scratch import literal_table
from tidetable.sources.catalog import table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """row hash content place group slice draw position size weight target taken score
    count kept node value start length ids text_key _salt _word _bits a.b""".split()
)


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ré",
        "su",
        "ta",
        "vo",
        "zü",
        "pe",
        "dra",
        "gon",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_corpus(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return literal_table(spark, full_rows, SCHEMA)


def numbered(spark, texts: Iterable[str | None]) -> DataFrame:
    return make_corpus(spark, enumerate(texts))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n", "en", "web"),
    (4, generate_text("twice", 90), "de", "books"),
    (4, generate_text("twice", 90), "de", "books"),
    (None, generate_text("twice", 90), None, "books"),
    (None, generate_text("nameless", 70), "fr", None),
    (-(2**63), "😀 \x00 <|endoftext|>", "en", ""),
    (2**63 - 1, generate_text("long", 60_000), "en", "web"),
]


def make_edge_case_corpus(spark) -> DataFrame:
    """Build a corpus with nulls, empty and long texts, a duplicate row and column name clashes."""
    return make_corpus(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def split_into_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
