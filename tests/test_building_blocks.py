"""Tests for the distributed algorithms against brute-force references on small random inputs."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, line
from tillroll.operators import graphs, running
from tillroll.operators.baskets import _extend_prefixes, frequent_itemsets
from tillroll.operators.overlaps import overlapping_members
from tillroll.operators.relational import repeat_rows
from tillroll.operators.running import (
    Aggregate,
    exact_percentiles,
    with_running_aggregates,
)


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that groups span multiple tasks."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("groups", [[], ["team"]], ids=["ungrouped", "grouped"])
def test_running_aggregates_match_window_functions(spark, many_partitions, rng, groups):
    teams = rng.choices(["large", None, *"abcdefgh"], weights=[20, 8, *[1] * 8], k=600)
    amounts = [rng.choice([None, rng.randint(-99, 99)]) for _ in teams]
    df = create_df(
        spark,
        zip(teams, itertools.count(), amounts),
        "team string, step int, amount int",
    )
    agg_funcs = {"sum": F.sum, "min": F.min, "max": F.max}

    window = Window.partitionBy(groups).orderBy(F.desc("step"))
    expected_columns = {
        f"{prefix}_{name}": agg_func("amount").over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for name, agg_func in agg_funcs.items()
        for prefix, frame_end in {
            "earlier": -1,
            "running": 0,
            "overall": Window.unboundedFollowing,
        }.items()
    }
    aggregates = {
        name: Aggregate(agg_func, F.col("amount"))
        for name, agg_func in agg_funcs.items()
    }
    actual_df = with_running_aggregates(df, [F.desc("step")], aggregates, groups)
    assert_same_rows(actual_df, df.withColumns(expected_columns))


def test_slice_count_and_size_are_bounded_for_billions_of_rows(spark):
    sampled_ids_df = spark.range(0, 2 * 2**33, 2**20)
    slices = sampled_ids_df.groupBy(running._slice_id(F.col("id"), 40).alias("slice"))
    slice_bounds = sorted(slices.agg(F.min("id"), F.max("id")).collect())
    assert slice_bounds[-1].slice - 2**33 < 600
    assert all(max_id - min_id < 0.04 * 2**33 for _, min_id, max_id in slice_bounds)
    assert all(
        previous[2] < current[1]
        for previous, current in itertools.pairwise(slice_bounds)
    )


def test_exact_percentiles_use_nearest_rank(spark, many_partitions, rng):
    samples = {
        size: sorted(rng.choices(range(50), k=size)) for size in (1, 2, 10, 100, 333)
    }
    df = create_df(
        spark, [(n, value) for n in samples for value in samples[n]], "n int, value int"
    )
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = [
        (
            n,
            n,
            sum(values),
            *(values[math.ceil(p * n / 100) - 1] for p in percentiles.values()),
        )
        for n, values in samples.items()
    ]
    assert_same_rows(exact_percentiles(df, ["n"], "value", percentiles), expected)


def test_rows_are_repeated_across_chunks(spark):
    counts_df = create_df(spark, [(1,), (3,), (7,)], "n int")
    repeated_df = repeat_rows(counts_df, F.col("n"), "no", chunk_size=3)
    assert_same_rows(repeated_df, [(n, i) for n in (1, 3, 7) for i in range(1, n + 1)])


@pytest.mark.parametrize("min_shared", [1, 3, 14, 16])
def test_overlaps_are_exact_for_tiled_and_probed_groups(spark, rng, min_shared):
    sizes = [40, 40, 35, *rng.choices([1, 2, 5, 12, 25], k=70)]
    groups = [sorted(rng.sample(range(40), size)) for size in sizes]
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]

    member_counts = Counter(member for _, member in memberships)
    pair_counts = Counter(
        pair for group in groups for pair in itertools.combinations(group, 2)
    )
    expected = [
        (a, b, n, member_counts[a], member_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    df = create_df(spark, memberships, "basket int, item int")
    assert expected
    assert_same_rows(overlapping_members(df, min_shared, tile_size=6), expected)


def test_single_large_basket_avoids_pair_explosion(spark):
    """Expanding a basket of 200,000 members would produce 20 billion pairs."""
    large_basket_df = spark.range(200_000).select(F.lit(-1).alias("basket"), "id")
    small_baskets_df = spark.range(200_000).select(F.floor(F.col("id") / 2), "id")
    pairs_df = overlapping_members(
        large_basket_df.union(small_baskets_df), min_shared=2
    )
    assert_same_rows(pairs_df, [(a, a + 1, 2, 2, 2) for a in range(0, 200_000, 2)])


def test_finds_frequent_itemsets_of_every_size(spark, rng):
    baskets = [rng.sample("abcdefghij", rng.randint(1, 5)) for _ in range(90)]
    baskets += [list("abcde")] * 10
    lines = [
        line(str(invoice_no), code)
        for invoice_no, basket in enumerate(baskets)
        for code in basket * 2
    ]
    null_key_lines = [line(None, "a"), line("empty", None)]

    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 6)
        for itemset in itertools.combinations(sorted(basket), size)
    )
    expected = [
        (list(items), len(items), n, n / 100)
        for items, n in itemset_counts.items()
        if n >= 7
    ]
    actual_df = frequent_itemsets(
        create_df(spark, lines + null_key_lines), min_baskets=2, min_support=0.07
    )
    assert_same_rows(actual_df, expected)


def test_large_basket_expansion_is_spread_across_partitions(spark):
    codes = [f"{n:03}" for n in range(512)]
    basket_df = create_df(
        spark, [([], codes, 1)], "prefix array<string>, tail array<string>, baskets int"
    )
    prefixes_df = _extend_prefixes(basket_df)
    assert_same_rows(
        prefixes_df, [([code], codes[n + 1 :], 1) for n, code in enumerate(codes)]
    )
    partition_counts_df = prefixes_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= len(codes) / 4


def test_connected_components_handles_long_chains_and_large_stars(spark, rng):
    nodes = rng.sample(range(1000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise(ring * 2),
    ]
    components = (chain, star, ring)
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(create_df(spark, edges, "a int, b int")), expected
    )


def test_page_rank_is_unchanged_by_sharding_high_degree_nodes(spark, rng):
    pairs = {(0, node) for node in range(1, 30)} | {
        (n, rng.randint(n + 1, 40)) for n in range(35)
    }
    edges = [(a, b, rng.randint(1, 9)) for a, b in sorted(pairs)]
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight

    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(6):
        contributions = {
            node: scores[node] / sum(adjacency[node].values()) for node in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(contributions[n] * w for n, w in adjacency[node].items())
            for node in adjacency
        }
    ranks_df = graphs.page_rank(
        create_df(spark, edges, "a int, b int, w int"), 6, edges_per_shard=4
    )
    assert_same_rows(
        ranks_df, [(node, len(adjacency[node]), scores[node]) for node in adjacency]
    )


def test_multiple_large_baskets_avoid_pair_explosion(spark):
    """Each member is in one of 20 large baskets; expanding them would produce a billion pairs."""
    members_df = spark.range(200_000)
    large_baskets_df = members_df.select(
        (-1 - F.floor(F.col("id") / 10_000)).alias("basket"), "id"
    )
    pairs_df = overlapping_members(
        large_baskets_df.union(members_df.selectExpr("id DIV 2", "id")), min_shared=2
    )
    assert_same_rows(pairs_df, [(a, a + 1, 2, 2, 2) for a in range(0, 200_000, 2)])
