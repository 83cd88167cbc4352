from __future__ import annotations

import runpy
from collections import Counter

import numpy as np

from tests.helpers import assert_rows_equal, collect_tuples
from tests.llm.corpora import numbered, generate_text
from tidetable.cli import run_job
from tidetable.llm import jobs
from tidetable.sources.catalog import table_path


def test_cli_lists_all_jobs_and_excludes_helpers(capsys, monkeypatch):
    monkeypatch.setattr("sys.argv", ["tidetable.llm"])
    runpy.run_module("tidetable.llm", run_name="__main__")
    job_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert (
        len(job_names) == 12
        and "near_duplicates" in job_names
        and "toxicity_model" not in job_names
    )


def test_packed_sequences_have_configured_length_and_preserve_tokens(
    spark, tmp_path, token_ids
):
    texts = [generate_text(n, 3 * n) for n in range(12)]
    numbered(spark, texts).write.parquet(table_path(tmp_path, "documents"))
    io_dirs = str(tmp_path), str(tmp_path / "out")
    sequences_df = run_job(
        spark, jobs.packed_sequences, *io_dirs, {"sequence_tokens": 64}
    )
    ids = np.stack(
        [np.frombuffer(row, "<u4") for (row,) in collect_tuples(sequences_df[["ids"]])]
    )
    assert ids.shape[1] == 64
    assert Counter(ids[ids > 0].tolist()) == Counter(
        n for text in texts for n in token_ids(text)
    )


def test_token_total_updates_are_idempotent_and_support_removal(spark, tmp_path):
    for batch_name, texts in {
        "first": ["one", "one two"],
        "second": ["one two three four"],
    }.items():
        numbered(spark, texts).write.parquet(
            table_path(tmp_path / batch_name, "documents")
        )
    for batch_name, options, expected in [
        ("first", {}, (2, 3)),
        ("second", {"batch": 1}, (3, 7)),
        ("second", {"batch": 1}, (3, 7)),
        ("first", {"batch": 2, "remove": True}, (1, 4)),
    ]:
        io_dirs = str(tmp_path / batch_name), str(tmp_path / "out")
        totals_df = run_job(spark, jobs.updated_token_totals, *io_dirs, options)
        assert_rows_equal(totals_df[["n_documents", "n_tokens"]], [expected])
