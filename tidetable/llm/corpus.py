"""Corpus readers and column expressions shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from tidetable.sources.catalog import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: ``doc_id`` and ``toxic`` (0 or 1)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid column name collisions."""
    return struct("*").alias("row")


def content_hash(text: Column) -> Column:
    """Return the SHA-256 hash of ``text``, truncated to 128 bits (16 bytes)."""
    return unhex(substring(sha2(text, 256), 1, 32))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # lower() is many times faster than translate(), but only correct here for pure ASCII text.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
