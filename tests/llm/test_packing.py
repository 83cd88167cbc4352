from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    numbered,
    make_edge_case_corpus,
    read_stored_rows,
)
from tidetable.llm import jobs
from tidetable.llm.cutting_stock import (
    find_best_patterns,
    plan_patterns,
    solve_relaxation,
)
from tidetable.llm.packing import assemble_sequences, pack_documents


def check_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous and return each sequence's token count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(pieces[["sequence_id", "offset", "length"]])
    ):
        assert (
            offset == sequence_lengths[sequence_id] and 0 < length <= capacity - offset
        )
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(max_examples=200)
@given(st.lists(st.text(" \n\t 　'sa1é.😀", max_size=14), min_size=1))
def test_wordwise_encoding_matches_full_text_encoding(vocabulary, token_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert vocabulary.wordwise
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(token_ids, texts)
    )


def test_encoders_agree_across_unicode_ranges(vocabulary, token_ids):
    characters = map(
        chr, [*range(0x520), *range(0x1FF0, 0x2080), 0x4E00, 0x9FA5, 0xAC00, 0xD7A3]
    )
    texts = [f"a{c}b {c}{c} 1{c}.{c}'s\n{c}x" for c in characters] + [
        "x" * 5000,
        " " * 5000,
    ]
    ids, _ = vocabulary.encode(pa.array(texts))
    assert ids.tolist() == [token for text in texts for token in token_ids(text)]


def test_knapsack_matches_brute_force():
    sizes = np.array([3, 4, 7, 9])
    prices = np.array([0.1, 0.19, -0.2, 0.45])
    patterns = [
        p for p in map(np.array, product(range(7), repeat=4)) if p @ sizes <= 20
    ]
    for required_index, best in enumerate(find_best_patterns(sizes, prices, 20)):
        assert best @ sizes <= 20 and best[required_index]
        assert best @ prices == pytest.approx(
            max(p @ prices for p in patterns if p[required_index])
        )


def test_lp_relaxation_reaches_textbook_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)
    assert (
        sum(count for _, count in plan_patterns(dict(zip(sizes, demand)), 100)) == 453
    )


@pytest.mark.parametrize("capacity", [1, 7, 1000, 1024, 4099])
def test_plan_patterns_assigns_each_piece_exactly_once(capacity):
    rng = random.Random(capacity)
    histogram = {
        rng.randint(1, capacity): rng.choice([1, 9, 10**4, 10**11]) for _ in range(400)
    }
    assigned_counts = Counter()
    for lengths, count in plan_patterns(histogram, capacity):
        assert sum(lengths) <= capacity and count > 0
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == histogram


def test_packing_job_packs_each_token_once_with_low_padding(
    spark, sample_dir, token_ids
):
    pieces = jobs.packed_pieces(spark, sample_dir).toArrow()
    ids_by_doc = {
        row["doc_id"]: [*token_ids(row["text"]), 0]
        for row in read_stored_rows(sample_dir)
    }
    packed_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(
        collect_tuples(pieces)
    ):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        np.mean(check_sequence_lengths(spark.createDataFrame(pieces), 1024))
        > 0.99 * 1024
    )


def test_splits_documents_only_when_padding_exceeds_limit(
    spark, vocabulary, as_on_a_cluster
):
    docs = numbered(spark, [" a" * 9] * 80)
    unsplit_df = pack_documents(docs, vocabulary, 16, max_padding=1.0)
    assert check_sequence_lengths(unsplit_df, 16) == [10] * 80
    dense_df = pack_documents(docs, vocabulary, 16)
    assert check_sequence_lengths(dense_df, 16) == [16] * 50
    assert_rows_equal(
        pack_documents(docs.repartition(3), vocabulary, 16), collect_tuples(dense_df)
    )


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary, token_ids):
    pieces = pack_documents(make_edge_case_corpus(spark), vocabulary, 512, end_id=7)
    actual = Counter()
    for _, ids, sequence_pieces in collect_tuples(
        assemble_sequences(pieces, 512, pad_id=9)
    ):
        ids = np.frombuffer(ids, "<u4").tolist()
        for piece in sequence_pieces:
            piece_ids = ids[piece["offset"] : piece["offset"] + piece["length"]]
            actual.update(
                (piece["doc_id"], *token)
                for token in enumerate(piece_ids, piece["start"])
            )
        assert len(ids) == 512 and set(
            ids[sum(piece["length"] for piece in sequence_pieces) :]
        ) <= {9}
    docs_with_eos = [
        (doc_id, [*token_ids(text or ""), 7]) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, *token) for doc_id, ids in docs_with_eos for token in enumerate(ids)
    )


def test_empty_input(spark, vocabulary):
    assert pack_documents(numbered(spark, []), vocabulary).isEmpty()
