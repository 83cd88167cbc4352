from __future__ import annotations

import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    numbered,
    make_edge_case_corpus,
    generate_text,
    read_stored_rows,
)
from tidetable.llm import jobs
from tidetable.llm.batches import text_bytes
from tidetable.llm.substring_dedup import (
    GEAR_TABLE,
    find_chunk_starts,
    gear_hashes,
    remove_repeated_passages,
)


def chunk_texts(*texts: str) -> list[tuple[bytes, int]]:
    data, offsets = text_bytes(pa.array(texts))
    starts, word_counts = find_chunk_starts(data, offsets, reach=3)
    return [
        (data[a:b].tobytes(), n)
        for (a, b), n in zip(pairwise([*starts, len(data)]), word_counts)
    ]


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(generate_text("gear", 40).encode(), np.uint8)
    expected = [0]
    for byte in data:
        expected.append((2 * expected[-1] + int(GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(data).tolist() == expected[1:]


@pytest.mark.parametrize("separator", [" ", ""])
def test_insertion_changes_only_adjacent_chunks(separator):
    text = generate_text("shift", 2000).replace(" ", separator)
    before = chunk_texts(text)
    after = chunk_texts(f"{text[:5000]}inserted{text[5000:]}")
    assert "".join(chunk.decode() for chunk, _ in before) == text
    assert len(before) > 200 and len(set(before) - set(after)) <= 3


def test_repetitive_text_produces_short_chunks():
    assert (
        max(n_words for _, n_words in chunk_texts("spam " * 500, "buy this now " * 500))
        < 10
    )


def test_chunks_are_short_enough_to_detect_fifty_word_passages():
    lengths = sorted(
        n_words for _, n_words in chunk_texts(generate_text("lengths", 30_000))[1:-1]
    )
    assert 50 - sum(lengths[-2:]) >= 20 and np.mean(lengths) > 5


def test_chunking_is_independent_of_batching():
    texts = [generate_text(n, n * 7).replace(" ", " " * (n % 3)) for n in range(20)]
    assert chunk_texts(*texts) == [
        chunk for text in texts for chunk in chunk_texts(text)
    ]


def test_dedup_job_matches_sequential_reference(spark, tiny_dir, as_on_a_cluster):
    seen, expected = set(), []
    for document in sorted(
        read_stored_rows(tiny_dir), key=lambda document: document["doc_id"]
    ):
        chunks, deduped = chunk_texts(document["text"]), b""
        for is_duplicate, run in groupby(chunks, lambda chunk: chunk[0] in seen):
            texts, word_counts = zip(*run)
            deduped += (
                b"" if is_duplicate and sum(word_counts) >= 20 else b"".join(texts)
            )
        seen.update(text for text, _ in chunks)
        removed_bytes = len(document["text"].encode()) - len(deduped)
        expected.append((document["doc_id"], deduped.decode(), removed_bytes))
    assert_rows_equal(
        jobs.repeated_passages(spark, tiny_dir).drop("removed_spans"), expected
    )


def test_removes_duplicate_fifty_word_passages_and_keeps_short_phrases(spark):
    rng = random.Random(3)

    def add_random_context(passage: str) -> str:
        return f"{generate_text(rng.random(), rng.randint(0, 80))} {passage} {generate_text(rng.random(), 30)}"

    passages = [generate_text(n, 50) for n in range(150)]
    texts = [
        *map(add_random_context, passages * 2),
        *[add_random_context(generate_text("phrase", 12)) for _ in range(50)],
    ]
    for doc_id, deduped, removed_bytes, spans in collect_tuples(
        remove_repeated_passages(numbered(spark, texts))
    ):
        if 150 <= doc_id < 300:
            [span] = spans
            removed_text = texts[doc_id].encode()[span["start"] : span["end"]].decode()
            assert removed_text.strip() in passages[doc_id - 150] and deduped == texts[
                doc_id
            ].replace(removed_text, "")
        else:
            assert (deduped, removed_bytes, spans) == (texts[doc_id], 0, [])


def test_deduplicates_within_documents_only_when_enabled(spark):
    passage = generate_text("again", 80)
    docs = numbered(spark, [f"{passage} {generate_text('between', 20)} {passage}"])
    for within_documents, expected_count in ((False, 2), (True, 1)):
        result = remove_repeated_passages(docs, within_documents=within_documents)
        assert result.first().text.count(passage) == expected_count


def test_removes_passage_from_duplicate_rows_across_partitions(spark):
    passage = generate_text("copied", 80)
    first_row = (1, passage)
    later_row = (
        2,
        f"{generate_text('before', 30)} {passage} {generate_text('after', 30)}",
    )
    baseline = sorted(
        collect_tuples(
            remove_repeated_passages(make_corpus(spark, [first_row, later_row]))
        )
    )
    assert passage not in baseline[1][1]
    duplicated_df = make_corpus(spark, [first_row, later_row]).union(
        make_corpus(spark, [later_row])
    )
    assert_rows_equal(remove_repeated_passages(duplicated_df), [*baseline, baseline[1]])


def test_distinguishes_null_id_texts_on_hash_collision(spark):
    passage = generate_text("copied", 60)

    def make_hashed_variants(text: str):
        numbered_text = concat_ws(" ", lit(text), "id")
        return spark.range(200_000).select(
            F.hash(numbered_text).alias("hash"), numbered_text
        )

    _, duplicate_text, unique_text = (
        make_hashed_variants(passage)
        .join(make_hashed_variants(generate_text("own", 60)), "hash")
        .first()
    )
    docs = make_corpus(
        spark, [(1, passage), (None, duplicate_text), (None, unique_text)]
    )
    deduped_texts = [
        text for (text,) in collect_tuples(remove_repeated_passages(docs)[["text"]])
    ]
    assert unique_text in deduped_texts and duplicate_text not in deduped_texts


def test_edge_case_rows_and_empty_input(spark):
    expected = [
        (row[0], "" if row == EDGE_CASE_ROWS[5] else row[1] or "")
        for row in EDGE_CASE_ROWS
    ]
    for docs in (
        make_edge_case_corpus(spark).repartition(9),
        make_edge_case_corpus(spark).coalesce(1),
    ):
        assert_rows_equal(remove_repeated_passages(docs)[["doc_id", "text"]], expected)
    assert remove_repeated_passages(numbered(spark, [])).isEmpty()
