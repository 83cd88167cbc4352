from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql.functions import length

from tests.helpers import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpora import numbered, make_edge_case_corpus
from tidetable.llm import jobs, jobs_sql, key_filter
from tidetable.llm.corpus import content_hash, lower_ascii
from tidetable.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    groups_df = jobs.exact_duplicates(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(groups_df))
    assert_matches_sql(groups_df, jobs_sql.EXACT_DUPLICATE_GROUPS, sample_dir)


def test_normalization_lowercases_only_ascii_letters(spark):
    docs = numbered(spark, ["Éa", "ÉA", "éa", "AB", "ab", "ab "])
    groups_df = exact_duplicate_groups(docs, lower_ascii, keep="largest")
    normalized_texts = ["Éa", "Éa", "éa", "ab", "ab", "ab "]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in normalized_texts]
    expected = zip(range(6), [1, 1, 2, 4, 4, 5], [2, 2, 1, 2, 2, 1], digests)
    assert_rows_equal(groups_df.drop("kept"), expected)


@pytest.mark.parametrize("digest", [content_hash, length])
def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, as_on_a_cluster, digest
):
    docs = numbered(spark, ["aa", "bb", "aa", "cc", "bb", "xyz", "xyz", "q"])
    groups_df = exact_duplicate_groups(docs, digest=digest).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_rows_equal(
        groups_df, zip(range(8), [0, 1, 0, 3, 1, 5, 5, 7], [2, 2, 2, 1, 2, 2, 2, 1])
    )
    assert_rows_equal(
        drop_exact_duplicates(docs, digest=digest)[["doc_id"]], zip([0, 1, 3, 5, 7])
    )


def test_handles_hot_key_and_saturated_key_filter(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 1)
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    summary_df = exact_duplicate_groups(docs).groupBy("group_size", "kept").count()
    assert_rows_equal(
        summary_df, [(1, True, 6000), (3000, True, 1), (3000, False, 2999)]
    )
    assert (
        "Partial" in get_physical_plan(drop_exact_duplicates(docs)).split("Exchange")[1]
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark)
    min_id = -(2**63)
    max_id = 2**63 - 1
    singletons = [(n, n, 1, True) for n in (3, None, min_id, max_id)]
    duplicates = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        *[(4, 4, 3, True)] * 2,
        (None, 4, 3, False),
    ]
    assert_rows_equal(
        exact_duplicate_groups(docs).drop("text_sha256"), singletons + duplicates
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df[["doc_id", "hash"]],
        [(n, "extra") for n in (1, 3, 4, None, min_id, max_id)],
    )


def test_empty_input_and_invalid_arguments(spark):
    docs = numbered(spark, [])
    assert (
        exact_duplicate_groups(docs).isEmpty() and drop_exact_duplicates(docs).isEmpty()
    )
    with pytest.raises(ValueError, match="keep must be"):
        exact_duplicate_groups(docs, keep="newest")
