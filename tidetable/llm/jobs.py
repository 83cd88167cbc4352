"""Jobs that run the corpus operators on a data directory's ``documents`` with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, octet_length

from tidetable.llm.corpus import (
    content_hash,
    lower_ascii,
    read_documents,
    read_labels,
    text_or_empty,
)
from tidetable.llm.exact_dedup import exact_duplicate_groups
from tidetable.llm.fingerprints import Winnowing
from tidetable.llm.mixing import Mixture, assign_round_robin_weights
from tidetable.llm.near_dedup import near_duplicate_groups
from tidetable.llm.packing import assemble_sequences, pack_documents
from tidetable.llm.pii import replace_personal_data
from tidetable.llm.sharding import assign_shards, build_group_edges, save_shards
from tidetable.llm.shingles import Similarity
from tidetable.llm.substring_dedup import remove_repeated_passages
from tidetable.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deletion_deltas,
    inserted,
)
from tidetable.llm.tokenizing import Vocabulary
from tidetable.llm.toxicity import ToxicityModel
from tidetable.scratch import materialize
from tidetable.sources.output import JobOutput

VOCABULARY_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 24

# Size of the length prefix that precedes the text in a stored record.
RECORD_HEADER_BYTES = 8


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_labels(spark, data_dir).filter(~is_held_out())
    return ToxicityModel.fit(read_documents(spark, data_dir), labels)


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus, with round-robin weights 5, 2, 1 and at most 2 epochs."""
    return Mixture(
        assign_round_robin_weights(docs, (5, 2, 1)),
        scale=1.5,
        max_repeats=2,
        block_tokens=32,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document, and report the removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 1024-token sequences and its token id checksum."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE, tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    sequence_tokens: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the padded token ids and the document pieces of each training sequence."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE, tokenizer_dir)
    pieces = pack_documents(
        read_documents(spark, data_dir), vocabulary, sequence_tokens
    )
    return assemble_sequences(pieces, sequence_tokens)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = toxicity_model(spark, data_dir).score(read_documents(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def updated_token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: int = 0,
    remove: bool = False,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add the documents to the saved token totals, or subtract them if ``remove`` is set.

    Increment ``batch`` for each new load; rerunning a batch is a no-op. Writes ``token_rollup``
    and returns the updated totals.
    """
    rollup = TokenRollup(spark, JobOutput(spark, output_dir).table("token_rollup").path)
    vocabulary = Vocabulary.load(VOCABULARY_FILE, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), vocabulary)
    rollup.commit(batch, deletion_deltas(counts) if remove else inserted(counts))
    return rollup.totals()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical ignoring ASCII case, keeping the largest id in each group."""
    return exact_duplicate_groups(
        read_documents(spark, data_dir), lower_ascii, keep="largest"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster texts whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), Similarity(threshold=0.85)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, co-locating identical texts."""
    records = materialize(
        read_documents(spark, data_dir).select(
            "doc_id",
            (octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
                "size"
            ),
            crc32(text_or_empty()).alias("text_crc32"),
            content_hash(text_or_empty()).alias("hash"),
        )
    )
    return assign_shards(
        records.drop("hash"), build_group_edges(records, "hash"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def shard_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = NUM_SHARDS,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Write the documents to balanced shards and return each file's first slot and row count.

    Identical texts are co-located. Writes ``shards``.
    """
    docs = read_documents(spark, data_dir)
    hashes = materialize(
        docs.select("doc_id", content_hash(text_or_empty()).alias("hash"))
    )
    sharded = assign_shards(docs, build_group_edges(hashes, "hash"), shards)
    table = save_shards(
        sharded, JobOutput(spark, output_dir).path("shards"), rows_per_file
    )
    by_file = table.read().groupBy("shard", "part")
    return by_file.agg(F.min("slot").alias("first_slot"), count("*").alias("n_rows"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winnowed hashes of each document, with their positions."""
    return Winnowing().fingerprint_documents(read_documents(spark, data_dir))


def pseudonymized_texts(
    spark: SparkSession, data_dir: str, key: str = "for trials only"
) -> DataFrame:
    """Replace the PII in each text with surrogate values. Pass a secret ``key`` for real data."""
    return replace_personal_data(read_documents(spark, data_dir), key)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for the training mixture, with its source's target."""
    docs = read_documents(spark, data_dir)
    selected = build_training_mixture(docs).select(docs)
    return selected.select("doc_id", "size", "source_size", "target", "taken", "source")
