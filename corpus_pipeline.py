"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage and the data directory. All
stages except the last return input rows unmodified, including any extra columns. Null text is
treated as an empty string, and empty input produces empty output. See the underlying operators
for how null IDs, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidetable.llm.corpus import read_documents
from tidetable.llm.exact_dedup import drop_exact_duplicates
from tidetable.llm.jobs import VOCABULARY_FILE, toxicity_model, build_training_mixture
from tidetable.llm.near_dedup import drop_near_duplicates
from tidetable.llm.packing import pack_documents
from tidetable.llm.tokenizing import Vocabulary
from tidetable.scratch import intermediate_tables, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of texts linked by 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the training mixture, emitting each document zero, one or two times."""
    return build_training_mixture(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and split it into chunks with positions in 1024-token sequences."""
    return pack_documents(docs, Vocabulary.load(VOCABULARY_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with intermediate_tables(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
