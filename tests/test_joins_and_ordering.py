from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.helpers import assert_rows_equal, get_physical_plan, collect_tuples
from tidetable.operators import ordering
from tidetable.operators.joins import align_series, lookup_join, with_group_total
from tidetable.scratch import literal_table


def max_partition_size(df) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.fixture
def skewed(spark):
    """Return 30,000 skewed rows: a third have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN int(id % 2000) + 1 END AS key"
    return spark.range(30_000, numPartitions=16).selectExpr("id", key_expr)


def test_small_lookup_table_is_broadcast(spark, skewed):
    lookup_df = literal_table(spark, [(0, "zero")], "key int, name string")
    plan = get_physical_plan(lookup_join(skewed, lookup_df, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_on_a_cluster, how):
    lookup_df = spark.range(3000).selectExpr("double(id % 1500) AS code", "id AS label")
    joined_df = lookup_join(skewed, lookup_df, {"key": "code"}, how)
    assert "_salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df, collect_tuples(skewed.join(lookup_df, expr("key = code"), how))
    )


def test_salting_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, as_on_a_cluster
):
    lookup_df = spark.range(1500).selectExpr("int(id) AS key")
    assert max_partition_size(skewed.join(lookup_df, "key", "left")) > 10_000
    assert max_partition_size(lookup_join(skewed, lookup_df, ["key"])) < 10_000


def test_null_safe_join_is_opt_in_and_duplicate_column_names_get_suffixes(spark):
    df = literal_table(spark, [(None, "a"), (1, "b")], "key int, name string")
    joined_df = lookup_join(df, df, ["key"])
    assert joined_df.columns == ["key", "name_x", "name_y"]
    assert_rows_equal(joined_df, [(None, "a", None), (1, "b", "b")])
    null_safe_df = lookup_join(df, df, ["key"], match_nulls=True)
    assert_rows_equal(null_safe_df, [(None, "a", "a"), (1, "b", "b")])


def test_align_series_keeps_keys_from_both_sides(spark):
    left_df = literal_table(spark, [(1, 10), (2, 20)], "day int, v int")
    right_df = literal_table(spark, [(2, 5), (3, 6)], "day int, v int")
    assert_rows_equal(
        align_series(left_df, right_df, ["day"]),
        [(1, 10, None), (2, 20, 5), (3, None, 6)],
    )


def test_group_totals_treat_null_as_a_group(spark):
    df = literal_table(spark, [("a", 1), (None, 2), (None, 3)], "g string, n int")
    assert_rows_equal(
        with_group_total(df, "n", "t", ["g"]), [("a", 1, 1), (None, 2, 5), (None, 3, 5)]
    )
    assert_rows_equal(with_group_total(df, "n", "t").select("t"), [(6,)] * 3)


def test_sort_puts_nulls_last_and_splits_equal_keys_across_partitions(
    skewed, as_on_a_cluster
):
    sorted_df = ordering.sort_rows(skewed.select("key"), "key")
    keys = [math.inf if key is None else key for (key,) in collect_tuples(sorted_df)]
    assert keys == sorted(keys) and len(keys) == 30_000
    assert max_partition_size(sorted_df) < 10_000


def test_first_n_per_group_limits_before_shuffle_for_small_n(skewed):
    plan = get_physical_plan(ordering.first_n_per_group(skewed, 5, ["id"], ["key"]))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_first_n_per_group_is_exact_for_large_n(skewed):
    first_n_df = ordering.first_n_per_group(
        skewed.filter("key = 0"), 1500, [desc("id")], ["key"]
    )
    assert_rows_equal(first_n_df, [(30_000 - 3 * n, 0, n) for n in range(1, 1501)])


def test_ranking_skips_missing_values_and_breaks_ties_by_earliest_period(spark):
    rows = [(1, None), (2, 0.3), (3, 0.1 + 0.2), (4, math.nan), (5, -1.0), (6, -1.0)]
    periods_df = literal_table(spark, rows, "period int, v double")
    best_df = ordering.flag_extreme_period(periods_df, "best", "v", "period").filter(
        "best"
    )
    assert collect_tuples(best_df.select("period")) == [(2,)]
    assert_rows_equal(
        ordering.top_k(periods_df, 1, "v", "period").select("period"), [(3,)]
    )
    assert_rows_equal(
        ordering.top_k(periods_df, 1, "v", "period", lowest=True).select("period"),
        [(5,)],
    )


def test_sample_depends_on_seed_but_not_row_order(skewed):
    def collect_sample(df, seed):
        return sorted(
            collect_tuples(
                ordering.sample_rows(df, 400, ["id"], seed).select("id", "position")
            )
        )

    sample = collect_sample(skewed, 1)
    assert (
        sample == collect_sample(skewed.repartition(5), 1) != collect_sample(skewed, 2)
    )
    assert sum(key for key, _ in sample) / 400 == pytest.approx(15_000, abs=1_500)
