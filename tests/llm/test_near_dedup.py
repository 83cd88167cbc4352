from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    numbered,
    make_edge_case_corpus,
    generate_text,
    split_into_words,
)
from tidetable.llm import jobs, jobs_sql, near_dedup
from tidetable.llm.components import connected_components
from tidetable.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tidetable.llm.shingles import Similarity
from tidetable.scratch import literal_table, materialize


def brute_force_groups(texts: list[str], threshold: str) -> list[tuple]:
    word_lists = [[word.lower() for word in split_into_words(text)] for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in word_lists
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and len(shingles[i] & shingles[j]) >= Fraction(threshold) * len(
            shingles[i] | shingles[j]
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(i, len(shingles[i]), labels[i], labels[i] == i) for i in range(len(texts))]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_borderline_texts() -> list[str]:
    """Build near-threshold star and chain clusters, texts sharing a passage, and short texts."""
    rng = random.Random(1)
    star = [
        apply_random_edits(generate_text("star", 200), rng.randint(0, 6), rng)
        for _ in range(70)
    ]
    chain = [generate_text("chain", 150)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    overlapping = [
        f"{generate_text('passage', 100)} {generate_text(n, n)}" for n in range(1, 60)
    ]
    short = ["a b", "A\tb ", "a b c", "b a", "a b c d e", "a b c d e f"]
    short += ["É b", "é b", "x " * 40, "x"]
    return rng.sample(texts := star + chain + overlapping + short, len(texts))


def test_job_matches_reference_sql(spark, tiny_dir):
    groups_df = jobs.near_duplicates(spark, tiny_dir)
    assert_matches_sql(groups_df, jobs_sql.NEAR_DUPLICATE_GROUPS, tiny_dir)


def test_groups_spanning_multiple_blocks_match_brute_force(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 50_000)
    texts = make_borderline_texts()
    groups_df = near_duplicate_groups(numbered(spark, texts), Similarity(0.85))
    assert_rows_equal(groups_df, brute_force_groups(texts, "0.85"))


@pytest.mark.parametrize("threshold", ["0.6", "0.8", "0.85", "1"])
def test_single_block_matches_brute_force(threshold):
    texts = make_borderline_texts()
    similarity = Similarity(float(threshold))
    all_rows_mask = np.ones(len(texts), bool)
    labels = similarity.merge_linked(
        pa.array(texts), np.arange(len(texts)), all_rows_mask
    )
    assert labels.tolist() == [row[2] for row in brute_force_groups(texts, threshold)]


@pytest.mark.parametrize(("shingles", "labels"), [(17, [0, 0]), (16, [0, 1])])
def test_similarity_threshold_is_inclusive(shingles, labels):
    texts = pa.array(
        [generate_text("edge", 20 + 4), generate_text("edge", shingles + 4)]
    )
    assert (
        Similarity(0.85).merge_linked(texts, np.arange(2), np.ones(2, bool)).tolist()
        == labels
    )


def test_sketches_are_independent_of_batching():
    texts = ["", "one two", generate_text("sketch", 300), " "]
    shingle_counts, sketches = Similarity().sketches(pa.array(texts))
    unbatched = [
        Similarity().sketches(pa.array([text]))[1][0].as_py() for text in texts
    ]
    assert shingle_counts == [0, 1, 296, 0] and sketches.to_pylist() == unbatched
    assert (
        unbatched[2]
        == Similarity(sketch_size=300).sketches(pa.array(texts))[1][2].as_py()[:64]
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 120)],
        (7, 7),
        (200, 100),
    ]
    components_df = connected_components(
        literal_table(spark, edges, "a long, b long"), materialize
    )
    assert_rows_equal(
        components_df,
        [(n, 0) for n in range(1, 40)] + [(n, 100) for n in (*range(101, 120), 200)],
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark)
    min_id = -(2**63)
    max_id = 2**63 - 1
    singletons = [(1, 0), (2, 0), (3, 0), (None, 66), (min_id, 1), (max_id, 59_996)]
    duplicates = [(4, 86, 4, True), (4, 86, 4, True), (None, 86, 4, False)]
    assert_rows_equal(
        near_duplicate_groups(docs),
        [(n, size, n, True) for n, size in singletons] + duplicates,
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df[["doc_id"]], zip([1, 2, 3, 4, 4, None, min_id, max_id])
    )


def test_empty_input_and_invalid_arguments(spark):
    assert near_duplicate_groups(numbered(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="larger sketch_size"):
        Similarity(0.1)
