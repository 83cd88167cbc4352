from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.helpers import assert_rows_equal, get_physical_plan, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    numbered,
    make_edge_case_corpus,
    generate_text,
    split_into_words,
)
from tidetable.llm.fingerprints import (
    Winnowing,
    format_fingerprint,
    jaccard_similarity,
    match_fingerprints,
)
from tidetable.scratch import literal_table


def reference_fingerprint(text: str | None, k: int = 5, window: int = 8) -> list[dict]:
    """Compute a winnowing fingerprint using a rolling hash over word k-grams."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 64 - bits) % 2**64

    word_hashes = [
        xxhash.xxh64_intdigest(word, seed=42)
        for word in split_into_words((text or "").lower())
    ]
    kgram_hashes, rolling_hash = [], 0
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (rotate_left(word_hashes[i - k], k) if i >= k else 0)
        )
        if i + 1 >= min(k, len(word_hashes)):
            kgram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    starts = range(max(len(kgram_hashes) - window + 1, bool(kgram_hashes)))
    windows = [range(start, min(start + window, len(kgram_hashes))) for start in starts]
    selected_positions = {
        min(reversed(positions), key=kgram_hashes.__getitem__) for positions in windows
    }
    return [
        {"hash": kgram_hashes[i], "position": i} for i in sorted(selected_positions)
    ]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 3)])
def test_fingerprints_match_rolling_hash_with_rightmost_tiebreak(spark, k, window):
    rng = random.Random(5)
    texts = [generate_text(n, n) for n in range(30)] + ["a " * 30]
    texts += [" ".join(rng.choices("aB", k=n)) for n in range(40)]
    fingerprints_df = Winnowing(k, window).fingerprint_documents(numbered(spark, texts))
    assert_rows_equal(
        fingerprints_df,
        [(n, reference_fingerprint(t, k, window)) for n, t in enumerate(texts)],
    )


def test_twelve_word_overlap_guarantees_shared_hash_at_same_offset(spark):
    texts = [
        f"{generate_text(n, n % 17)} {generate_text(1000 + n // 2, 12)} {generate_text(-n, 9)}"
        for n in range(200)
    ]
    fingerprints = dict(
        collect_tuples(Winnowing().fingerprint_documents(numbered(spark, texts)))
    )
    aligned = [
        {(entry["hash"], entry["position"] - n % 17) for entry in fingerprints[n]}
        for n in range(200)
    ]
    assert all(left & right for left, right in zip(aligned[::2], aligned[1::2]))


def test_jaccard_similarity_and_fingerprint_equality(spark):
    text = generate_text("like", 400)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F90)))
    pairs = [
        (text, text.upper().replace(" ", "\n ")),
        (None, " "),
        (text, generate_text("other", 400)),
    ]
    pairs += [
        (text, ""),
        (text, generate_text("like", 200)),
        (cjk_text, cjk_text[:200]),
    ]
    left, right = (Winnowing().fingerprint(col(name)) for name in "ab")
    pairs_df = literal_table(spark, pairs, "a string, b string")
    rows = collect_tuples(
        pairs_df.select(
            jaccard_similarity(left, right),
            format_fingerprint(left) == format_fingerprint(right),
        )
    )
    half_overlap = (pytest.approx(0.5, abs=0.1), False)
    assert rows == [
        (1.0, True),
        (1.0, True),
        (0.0, False),
        (0.0, False),
        half_overlap,
        half_overlap,
    ]


def test_match_fingerprints_returns_earliest_positions_in_both_texts(spark):
    passage = generate_text("shared", 40)
    pairs = [
        (
            f"{generate_text(1, 7)} {passage}",
            f"{generate_text(2, 30)} {passage} {generate_text(3, 5)}",
        )
    ]
    pairs += [
        (f"{passage} {passage}", f"a {passage} b {passage}"),
        ("a " * 40, "a " * 30),
    ]
    pairs += [(passage, generate_text("other", 40)), (None, passage), ("", "")]
    left, right = (Winnowing().fingerprint(col(name)) for name in "ab")
    pairs_df = literal_table(spark, pairs, "a string, b string")
    actual = [
        matches
        for (matches,) in collect_tuples(
            pairs_df.select(match_fingerprints(left, right))
        )
    ]
    for texts, matches in zip(pairs, actual, strict=True):
        a, b = (
            {
                entry["hash"]: entry["position"]
                for entry in reference_fingerprint(t)[::-1]
            }
            for t in texts
        )
        expected = sorted(
            (a[hash_value], b[hash_value], hash_value)
            for hash_value in a.keys() & b.keys()
        )
        assert [tuple(match.values()) for match in matches] == expected
    assert {match["second"] - match["first"] for match in actual[0]} == {23}


def test_edge_case_rows_and_empty_input(spark):
    fingerprints_df = Winnowing().fingerprint_documents(make_edge_case_corpus(spark))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(fingerprints_df)
    )
    assert_rows_equal(
        fingerprints_df,
        [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    assert Winnowing().fingerprint_documents(numbered(spark, [])).isEmpty()
