"""Tests comparing the generic operators with brute-force results, with execution forced across multiple partitions."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dealhouse.operators.gaps import fill_gaps
from dealhouse.operators.itemsets import frequent_itemsets
from dealhouse.operators.numbering import (
    assign_surrogate_keys,
    number_rows,
    number_within_groups,
    rank_descending,
)
from dealhouse.operators.versions import top_row_per_key
from tests.support.compare import rows


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize("count, partitions", [(0, 2), (3, 1), (5000, 1), (5000, 7)])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, count, partitions
):
    values = random.Random(count).sample(range(-(2**61), 2**61), count)
    numbered_df = number_rows(
        spark.createDataFrame(zip(values), "value long").repartition(partitions),
        ["value"],
        "n",
    )
    assert rows(numbered_df, "n", "value") == list(enumerate(sorted(values), start=1))


@pytest.mark.parametrize("stored, first", [([], 1), ([-2], 1), ([-2, 3, 40, 40], 41)])
def test_surrogate_keys_start_after_max_existing_key(spark, stored, first):
    keyed_df = assign_surrogate_keys(
        spark.range(3), ["id"], spark.createDataFrame(zip(stored), "key long"), "key"
    )
    assert rows(keyed_df) == [(0, first), (1, first + 1), (2, first + 2)]


def test_row_numbers_within_groups_are_consecutive_across_blocks(spark):
    rng = random.Random(0)
    positions = {
        "dense": range(65_000, 66_000),
        "sparse": rng.sample(range(-(2**40), 2**40), 50),
        "single": [9],
    }
    lines_df = spark.createDataFrame(
        [(name, pos) for name in positions for pos in positions[name]],
        "file string, place long",
    )
    expected = [
        (name, pos, n)
        for name in positions
        for n, pos in enumerate(sorted(positions[name]), start=1)
    ]
    assert rows(
        number_within_groups(lines_df, "file", "place", "n"), "file", "place", "n"
    ) == sorted(expected)


def test_ties_share_rank_across_partitions(spark):
    rng = random.Random(0)
    scores = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice([0, 0, rng.randrange(50)]), row_id)
        for row_id in range(600)
    ]
    ranked_df = rank_descending(
        spark.createDataFrame(scores, "year int, score int, who int"),
        "year",
        "score",
        "who",
        "rank",
    )
    expected = [
        (*row, 1 + sum(year == row[0] and score > row[1] for year, score, _ in scores))
        for row in scores
    ]
    assert rows(ranked_df, "year", "score", "who", "rank") == sorted(expected)


def test_top_row_per_key_selects_whole_row_and_ranks_nulls_lowest(spark):
    versions = [
        (1, 1, "z", 9),
        (1, 2, None, 9),
        (1, 2, "\U0001f600", None),
        (1, 2, "\uff21", 5),
        (2, 1, None, None),
    ]
    versions_df = spark.createDataFrame(
        versions, "key int, rank int, name string, size int"
    )
    top_df = top_row_per_key(
        versions_df, ["key"], [F.col("rank")], ["name", "size"], seen=F.count("*")
    )
    assert rows(top_df) == [(1, "\U0001f600", None, 4), (2, None, None, 1)]


def test_frequent_itemsets_respect_max_size_for_large_duplicate_baskets(spark):
    items_df = spark.range(5 * 60).selectExpr("id DIV 60 AS n", "id % 60 AS item")
    assert frequent_itemsets(items_df, "n", "item", 5, 4).count() == sum(
        math.comb(60, size) for size in (1, 2, 3, 4)
    )


def test_fills_gaps_per_series_and_extends_to_explicit_bounds(spark):
    sparse_df = spark.createDataFrame(
        [("a", 2, 5), ("a", 4, 7), (None, 1, 3)], "key string, step int, y long"
    )
    assert rows(fill_gaps(sparse_df, ["key"], "step", ["y"])) == [
        (None, 1, 3),
        ("a", 2, 5),
        ("a", 3, 0),
        ("a", 4, 7),
    ]
    padded_df = fill_gaps(
        sparse_df, ["key"], "step", ["y"], start=F.lit(1), end=F.lit(5)
    )
    assert [y for *_, y in rows(padded_df)] == [3, 0, 0, 0, 0, 0, 5, 0, 7, 0]


@pytest.mark.parametrize("min_count, max_size", [(5, 4), (30, 3), (1000, 2)])
def test_frequent_itemsets_match_brute_force_counts(spark, min_count, max_size):
    rng = random.Random(0)
    baskets = [
        set(
            rng.choices(
                range(-3, 30), [1 / rank for rank in range(1, 34)], k=rng.randint(1, 8)
            )
        )
        for _ in range(300)
    ]
    baskets += [set(range(100, 112))] * 5 + [set(range(20, 45))]
    items_df = spark.createDataFrame(
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
        "n long, item long",
    )
    counts = Counter(
        itemset
        for items in baskets
        for size in range(max_size)
        for itemset in combinations(sorted(items), size + 1)
    )
    itemsets_df = frequent_itemsets(items_df, "n", "item", min_count, max_size)
    assert rows(itemsets_df, "items", "baskets") == sorted(
        (list(itemset), n) for itemset, n in counts.items() if n >= min_count
    )
