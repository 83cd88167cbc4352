from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    numbered,
    make_edge_case_corpus,
    generate_text,
)
from tidetable.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deletion_deltas,
    inserted,
    update_deltas,
)
from tidetable.llm.tokenizing import Vocabulary
from tidetable.scratch import literal_table
from tidetable.sources import saved

COUNTS_SCHEMA = """source string, lang string, tokenizer_version string,
            n_documents long, n_tokens long, n_bytes long"""


@pytest.fixture
def counts(spark):
    """Return a factory for count DataFrames from (source, lang, n_tokens) rows, at 4 bytes per token."""
    return lambda *rows: literal_table(
        spark,
        [(source, lang, "v1", 1, n, 4 * n) for source, lang, n in rows],
        COUNTS_SCHEMA,
    )


def test_rollup_applies_inserts_updates_and_deletes_idempotently(
    spark, tmp_path, counts
):
    old_counts = counts(("web", None, 7), ("web", "en", 5))
    batches = [
        inserted(
            counts(
                ("web", "en", 10), ("web", "en", 5), ("web", None, 7), (None, "de", 1)
            )
        ),
        update_deltas(old_counts, counts(("web", "fr", 8), ("web", "en", 6))),
        deletion_deltas(counts(("web", "en", 10))),
    ]
    for batch_id, is_new in [(0, True), (1, True), (1, False), (2, True), (0, False)]:
        assert (
            TokenRollup(spark, tmp_path).commit(batch_id, batches[batch_id]) == is_new
        )
    rollup = TokenRollup(spark, tmp_path)
    other_totals = [("web", "fr", 1, 8, 32), (None, "de", 1, 1, 4)]
    assert_rows_equal(
        rollup.totals().drop("tokenizer_version"),
        [("web", "en", 1, 6, 24), *other_totals],
    )
    assert_rows_equal(
        rollup.totals(1).drop("tokenizer_version"),
        [("web", "en", 2, 16, 64), *other_totals],
    )


def test_invalid_or_interrupted_commit_leaves_totals_unchanged(
    spark, tmp_path, counts, monkeypatch
):
    rollup = TokenRollup(spark, tmp_path)
    doc_counts = counts(("web", "en", 10))
    rollup.commit(0, inserted(doc_counts))
    for batch_id, deltas, message in [
        (2, inserted(doc_counts), "before batch 1"),
        (0, inserted(counts(("web", "en", 11))), "other changes"),
        (1, deletion_deltas(counts(("web", "de", 1))), "never inserted"),
        (1, deletion_deltas(counts(("web", "en", 9))), "never inserted"),
    ]:
        with pytest.raises(ValueError, match=message):
            rollup.commit(batch_id, deltas)

    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(saved, "publish_text", fail_publish)
        rollup.commit(1, inserted(doc_counts))
    assert rollup.commit(1, inserted(doc_counts))
    assert_rows_equal(rollup.totals(), [("web", "en", "v1", 2, 20, 80)])


def test_edge_case_rows_and_empty_input(spark, tmp_path, vocabulary, token_ids):
    rollup = TokenRollup(spark, tmp_path)
    rollup.commit(0, inserted(count_tokens(numbered(spark, []), vocabulary)))
    assert rollup.totals().isEmpty()
    rollup.commit(1, inserted(count_tokens(make_edge_case_corpus(spark), vocabulary)))
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source in EDGE_CASE_ROWS:
        totals[source, lang] += (
            1,
            len(token_ids(text or "")),
            len((text or "").encode()),
        )
    expected = [
        (*group, vocabulary.version, *group_totals.tolist())
        for group, group_totals in totals.items()
    ]
    assert_rows_equal(rollup.totals(), expected)


def test_other_tokenizer_encodes_full_texts_and_has_distinct_version(vocabulary):
    other_vocab = Vocabulary.load("word_bpe_49k.json")
    texts = pa.array([generate_text("other", 50).title() + "  it's\n 12", ""])
    assert not other_vocab.wordwise
    for full_text_output, wordwise_output in zip(
        other_vocab.encode(texts), replace(other_vocab, wordwise=True).encode(texts)
    ):
        assert full_text_output.tolist() == wordwise_output.tolist()
    assert replace(other_vocab, name=vocabulary.name).version != vocabulary.version
