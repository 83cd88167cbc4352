from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import inline, lit

from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    session_settings,
    collect_tuples,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    numbered,
    make_edge_case_corpus,
    read_stored_rows,
    split_into_words,
)
from tidetable.llm import jobs
from tidetable.llm.mixing import Mixture, assign_round_robin_weights
from tidetable.scratch import literal_table

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = sizes.keys() - capped
        tokens_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in uncapped
            if weights[s] * tokens_per_weight > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, weights[source] * tokens_per_weight)
                for source in sizes
            }
        capped |= newly_capped


def test_job_meets_redistributed_targets(spark, sample_dir):
    documents = read_stored_rows(sample_dir)
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += len(split_into_words(row["text"]))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5 * sizes.total())
    mix_df = jobs.source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mix_df))
    rows = collect_tuples(mix_df)
    sampled_by_source = Counter()
    expected = [
        (
            row["doc_id"],
            len(split_into_words(row["text"])),
            sizes[row["source"]],
            targets[row["source"]],
        )
        for row in documents
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for _, size, source_size, target, sampled_words, source in rows:
        assert (size if target > source_size + 64 else 0) <= sampled_words <= 2 * size
        sampled_by_source[source] += sampled_words
    assert dict(sampled_by_source) == pytest.approx(targets, abs=64)


def test_quotas_match_sequential_block_allocation(spark):
    targets = {None: 70.0, "a": 5300.0, "b": 2400.0, "c": 2400.0, "d": 9.0}
    allocated, expected = Counter(), Counter()
    for shard in range(4):
        while allocated.total() < 102 * (shard + 1) // 4:
            next_source = max(
                targets,
                key=lambda source: targets[source] / (2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            expected[next_source, shard] += 1
    targets_df = literal_table(spark, targets.items(), "source string, target double")
    quotas_df = (
        Mixture(targets_df, block_tokens=100, shards=4)
        .quotas(targets_df)
        .where("blocks != 0")
    )
    assert_rows_equal(
        quotas_df.drop("first_block"),
        [(*key, blocks) for key, blocks in expected.items()],
    )


def test_shards_are_balanced_and_sampling_is_deterministic_per_seed(
    spark, as_on_a_cluster
):
    docs = spark.range(900).selectExpr("id AS doc_id", "string(id % 3) AS source")
    weights_df = literal_table(
        spark, [("0", 2.0), ("0", 1.0), ("1", 1.0), ("other", 9.0)], WEIGHTS_SCHEMA
    )

    def sample_portions(docs, seed: int) -> list[tuple]:
        mix_df = Mixture(weights_df, 0.4, block_tokens=25, shards=3, seed=seed).select(
            docs, lit(10)
        )
        return sorted(
            collect_tuples(mix_df.select("source", "doc_id", inline("portions")))
        )

    baseline = sample_portions(docs, 0)
    token_counts = Counter()
    for source, _, shard, _, _, n in baseline:
        token_counts[source, shard] += n
    assert token_counts == {
        (s, shard): n for s, n in (("0", 900), ("1", 300)) for shard in range(3)
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            sample_portions(docs.repartition(3), 0)
            == baseline
            != sample_portions(docs, 1)
        )


def test_edge_case_rows_respect_max_repeats(spark):
    docs = make_edge_case_corpus(spark)
    weights_df = assign_round_robin_weights(docs, (5, 2, 1))
    assert_rows_equal(
        weights_df, [("", 5.0), ("books", 2.0), ("web", 1.0), (None, 5.0)]
    )
    mixed_df = Mixture(weights_df, scale=9, max_repeats=2, block_tokens=1).apply(docs)
    non_blank_rows = [
        row
        for row, (_, text, *_) in zip(collect_tuples(docs), EDGE_CASE_ROWS)
        if split_into_words(text)
    ]
    assert mixed_df.dtypes == docs.dtypes
    assert_rows_equal(mixed_df, non_blank_rows * 2)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_or_empty_texts_sample_no_tokens(spark, texts):
    docs = numbered(spark, texts)
    mix_df = jobs.build_training_mixture(docs).select(docs)
    assert_rows_equal(
        mix_df[["size", "source_size", "target", "taken"]],
        [(0, 0, 0.0, 0)] * len(texts),
    )
