from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, saved, collect_tuples
from tests.llm.corpora import numbered, make_edge_case_corpus, read_stored_rows
from tidetable.llm import jobs
from tidetable.llm.sharding import (
    assign_shards,
    build_group_edges,
    compute_move_quotas,
    save_shards,
)
from tidetable.scratch import literal_table


def check_shard_assignments(assignments, num_shards: int) -> dict[int, int]:
    """Assert that shards are balanced and slots are contiguous, and return the shard per doc ID."""
    rows = collect_tuples(assignments.select(["doc_id", "shard", "slot"]))
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted(row[1:] for row in rows) == expected_slots
    return {doc_id: shard for doc_id, shard, _ in rows}


def test_sharding_job_colocates_duplicate_texts(spark, sample_dir):
    assignments = jobs.balanced_shards(spark, sample_dir).toArrow()
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_stored_rows(sample_dir)
    }
    shards_by_text = defaultdict(set)
    for doc_id, size, checksum, balance_rule, shard, _, growth in collect_tuples(
        assignments
    ):
        text = texts[doc_id]
        assert (size, checksum, balance_rule, growth) == (
            len(text) + 8,
            zlib.crc32(text),
            "rows",
            None,
        )
        shards_by_text[text].add(shard)
    assert check_shard_assignments(assignments, 24).keys() == texts.keys() and set(
        map(len, shards_by_text.values())
    ) == {1}


def test_shard_files_have_consecutive_slots_and_full_texts(spark, tiny_dir, tmp_path):
    manifest = collect_tuples(
        jobs.shard_files(spark, tiny_dir, str(tmp_path), shards=3, rows_per_file=25)
    )
    for shard, part, first_slot, n_rows in manifest:
        [path] = tmp_path.glob(f"shards/*/shard={shard}/part={part}/*.parquet")
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert first_slot == 25 * part and slots == list(
            range(first_slot, first_slot + n_rows)
        )
    shards_df = saved(spark, tmp_path, "shards")
    documents = [(row["doc_id"], row["text"]) for row in read_stored_rows(tiny_dir)]
    assert_rows_equal(shards_df[["doc_id", "text"]], documents)
    assert len(check_shard_assignments(shards_df, 3)) == sum(
        n_rows for *_, n_rows in manifest
    )


def test_swaps_between_full_shards_reduce_edge_cut(spark):
    rng = random.Random(4)
    edges = [(a, a - a % 8 + rng.randrange(8)) for a in range(400) for _ in range(3)]
    docs = spark.range(400).toDF("doc_id")
    edges_df = literal_table(spark, edges, "a long, b long")

    def count_cut_edges(rounds: int) -> int:
        shard_by_doc = check_shard_assignments(
            assign_shards(docs, edges_df, 4, rounds), 4
        )
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges)

    assert count_cut_edges(5) < 0.4 * count_cut_edges(0)


def test_oversized_group_fills_a_shard(spark, as_on_a_cluster):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', NULL) AS site"
    )
    shard_by_doc = check_shard_assignments(
        assign_shards(docs, build_group_edges(docs, "site"), 5), 5
    )
    assert sum(shard_by_doc[n] == shard_by_doc[0] for n in range(0, 6000, 3)) == 1200


def test_move_quotas_respect_shard_capacity():
    rng = np.random.default_rng(0)
    for scale in (3, 100, 10**11):
        requested_moves = rng.integers(0, scale, (6, 6))
        free_capacity = rng.integers(0, scale, 6)
        quotas = compute_move_quotas(requested_moves, free_capacity)
        assert (0 <= quotas).all() and (quotas <= requested_moves).all()
        assert (quotas.sum(axis=0) - quotas.sum(axis=1) <= free_capacity).all()
        assert (
            compute_move_quotas(requested_moves, requested_moves.sum(axis=0))
            == requested_moves
        ).all()


def test_edge_case_rows_and_irregular_edges(spark, tmp_path):
    docs = make_edge_case_corpus(spark).selectExpr("*", "'old' AS shard")
    edges = [(1, 2), (2, 1), (3, 3), (4, 3), (None, 1), (77, 1)]
    assignments = assign_shards(docs, literal_table(spark, edges, "a long, b long"), 4)
    assert assignments.columns == [*docs.columns, "slot"]
    shard_by_doc = check_shard_assignments(assignments, 4)
    assert shard_by_doc[1] == shard_by_doc[2]
    table = save_shards(assignments.selectExpr("*", "'old' AS part"), str(tmp_path))
    assert_rows_equal(
        table.read().drop("shard", "slot", "part"), collect_tuples(docs.drop("shard"))
    )


def test_empty_input_and_invalid_arguments(spark, tmp_path):
    docs = numbered(spark, [])
    assignments = assign_shards(docs, build_group_edges(docs, "text"), 3)
    assert (
        assignments.isEmpty()
        and save_shards(assignments, str(tmp_path)).read().isEmpty()
    )
    with pytest.raises(ValueError, match="at least one row"):
        save_shards(assignments, str(tmp_path), 0)
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(docs, docs, 0)
