"""Tests that keyed joins match standard Spark joins regardless of join strategy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, get_executed_plan
from varloom.operators import keyed
from varloom.operators.joins import join_listing
from varloom.operators.keyed import KeyedJoin, JoinSide


def table(spark, num_rows: int, key: str, *columns: str):
    return spark.range(0, num_rows, numPartitions=6).selectExpr(
        f"string({key}) AS k", *columns
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_matches_standard_join_with_skew_on_either_or_both_sides(
    spark, as_if_large, how
):
    # Key 1 is skewed on the left, 2 in the lookups, 3 on all sides. Key 4 and null are unmatched.
    left = table(
        spark,
        80,
        "CASE WHEN id < 40 THEN array(1, 3, 4, NULL)[id % 4] ELSE id - 40 END",
    )
    left = left.selectExpr("k", "string(monotonically_increasing_id() % 2) AS side")
    lookup_a = table(spark, 60, "if(id < 30, 2 + id % 2, 2 * id - 61)", "id AS a")
    lookup_b = table(
        spark, 40, "if(id < 30, 2 + id % 2, NULL)", "'0' AS side", "id % 14 AS b"
    )

    joined = KeyedJoin(
        "k",
        JoinSide(left),
        JoinSide(lookup_a),
        JoinSide(lookup_b, "distinct", also_on=["side"]),
        how=how,
    )
    expected = left.join(lookup_a, "k", how).join(
        lookup_b.distinct(), ["k", "side"], how
    )
    assert joined.multiplies
    assert_tables_equal(joined.rows, expected)


def test_false_positive_skewed_key_preserves_unmatched_rows(spark, as_if_large):
    left = table(spark, 5, "id")
    lookup = table(spark, 1, "0", "id AS a")
    joined = KeyedJoin(
        "k", JoinSide(left), JoinSide(lookup, like=table(spark, 15, "1"))
    )
    assert_tables_equal(joined.rows, left.join(lookup, "k", "left"))


def test_inputs_are_deduplicated_before_tiling(spark, as_if_large):
    left = table(spark, 90, "id % 3")
    lookup = table(spark, 90, "id % 2", "id % 4 AS a")
    joined = KeyedJoin(
        "k",
        JoinSide(left, "distinct"),
        JoinSide(lookup, "greatest"),
        JoinSide(lookup, "distinct", counted_as="versions"),
    )
    assert not joined.multiplies
    assert sorted(joined.rows.collect()) == [
        ("0", 2, 2),
        ("1", 3, 2),
        ("2", None, None),
    ]


def test_skewed_key_is_spread_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(keyed, "CROWDED_ROWS", 100)
    monkeypatch.setattr(keyed, "TASK_ROWS", 1_000)
    left = table(spark, 9_000, "if(id % 3 = 0, 0, id)", "id")
    joined = KeyedJoin(
        "k", JoinSide(left), JoinSide(table(spark, 3_000, "id", "1 AS a"), "greatest")
    ).rows
    partition_stats = (
        joined.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count("a")).collect()
    )
    assert max(size for _, size, _ in partition_stats) < 1_500


def test_many_to_many_key_is_partitioned_evenly_with_default_limits(spark):
    left = table(spark, 9_000, "if(id < 3000, '.', string(id))", "1 AS a")
    lookup = table(spark, 9_000, "if(id < 3000, '.', string(id))", "id AS b")
    joined = KeyedJoin("k", JoinSide(left), JoinSide(lookup)).rows
    partition_stats = (
        joined.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("b")).collect()
    )
    _, sizes, sums = zip(*partition_stats)
    assert sum(sizes) == 3_000**2 + 6_000
    assert sum(sums) == 3_000 * sum(range(3_000)) + sum(range(3_000, 9_000))
    assert max(sizes) <= 2 * sum(sizes) / len(sizes)


def test_small_left_side_prefilters_large_lookup_with_semi_join(spark, as_if_large):
    left = table(spark, 10, "id * 7")
    lookup = table(spark, 60, "id", "id AS a")
    joined = KeyedJoin("k", JoinSide(left), JoinSide(lookup)).rows
    assert "LeftSemi" in get_executed_plan(joined)
    assert_tables_equal(joined, left.join(lookup, "k", "left"))


def test_unskewed_tables_are_shuffled_once_each(spark, as_if_large):
    left = table(spark, 30, "id", "'x' AS side")
    lookup_a = table(spark, 30, "id", "id AS a")
    lookup_b = table(spark, 30, "id", "string(id) AS side")
    joined = KeyedJoin(
        "k",
        JoinSide(left, "distinct"),
        JoinSide(lookup_a, "greatest"),
        JoinSide(lookup_b, "distinct", also_on=["side"]),
    )
    assert get_executed_plan(joined.rows).count("Exchange") == 3


@pytest.mark.parametrize("length", [5, 6])
def test_join_listing_collects_only_small_lookups(spark, as_if_large, length):
    left = table(spark, 20, "id % 8")
    lookup = table(spark, length, "id", "id AS a")
    joined = join_listing(left, lookup, ["k"])
    assert ("LocalTableScan" in get_executed_plan(joined)) == (length == 5)
    assert_tables_equal(joined, left.join(lookup, "k", "left"))
