from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    make_corpus,
    numbered,
    make_edge_case_corpus,
    generate_text,
    read_stored_rows,
)
from tidetable.scratch import materialize
from tidetable.sources.catalog import table_path


def test_each_stage_processes_previous_stage_output(spark, sample_dir, token_ids):
    # The toxic text is synthetic test data.
    injected_rows = [
        (10, f"{generate_text('rude', 60)} idiot moron stupid loser"),
        (11, generate_text("near", 300)),
    ]
    injected_rows += [
        (12, generate_text("near", 300)),
        (13, generate_text("near", 290)),
    ]
    docs = make_edge_case_corpus(spark).unionByName(
        make_corpus(spark, injected_rows), allowMissingColumns=True
    )
    input_dtypes = docs.dtypes
    id_counts = [Counter(doc_id for (doc_id,) in collect_tuples(docs[["doc_id"]]))]
    *selection_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_dtypes
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs[["doc_id"]]))
        )
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [{10}, {2, 4, None, 12}, {13}]
    assert (
        id_counts[4].keys() <= id_counts[3].keys()
        and id_counts[4][4] == max(id_counts[4].values()) == 2
    )

    token_counts = Counter()
    for doc_id, text in collect_tuples(docs[["doc_id", "text"]]):
        token_counts[doc_id] += len(token_ids(text)) + 1
    assert (
        dict(
            collect_tuples(
                pack(spark, docs, sample_dir).groupBy("doc_id").sum("length")
            )
        )
        == token_counts
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_run_packs_deduplicated_texts(spark, tiny_dir, tmp_path, is_empty):
    numbered(spark, []).write.parquet(table_path(tmp_path, "documents"))
    labels_df = spark.range(0).selectExpr("id AS doc_id", "0 AS toxic")
    labels_df.write.parquet(table_path(tmp_path, "labels"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path) if is_empty else tiny_dir)
    packed_ids = {doc_id for (doc_id,) in collect_tuples(chunks_df[["doc_id"]])}
    texts = {
        row["text"] for row in read_stored_rows(tiny_dir) if row["doc_id"] in packed_ids
    }
    assert len(texts) == len(packed_ids) and (
        not packed_ids if is_empty else len(packed_ids) > 100
    )
