"""Check the large-group operators against brute-force results, using many small partitions."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support import assert_same_rows, create_df, rows_of
from waybill.operators.cooccurrence import (
    find_frequent_pairs,
    compute_partial_pair_counts,
)
from waybill.operators.graphs import connected_components, follow_chains
from waybill.operators.joins import join_ranges
from waybill.operators.ordered import (
    rank_values_descending,
    compute_exact_medians,
    add_running_sum,
)
from waybill.operators.sampling import stratified_sample


@pytest.fixture(autouse=True)
def many_partitions(configured):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture
def groups():
    """Return skewed data: one hot key with many ties, plus several tiny groups."""
    rng = random.Random(1)
    hot_values = [
        rng.choice([0.0, 0.0, rng.random(), rng.random() * 1e9]) for _ in range(900)
    ]
    return {
        "hot": hot_values,
        "one": [3.0],
        "two": [1.0, 2.0],
        "tied": [5.0] * 4,
        "odd": [1.0, 1.0, 9.0],
    }


def groups_to_df(spark, groups):
    rows = [(key, i, x) for key, values in groups.items() for i, x in enumerate(values)]
    return create_df(spark, rows, "key string, at int, x double")


@pytest.mark.parametrize("span", [None, 50])
def test_running_sum(spark, groups, span):
    slice_by = floor(col("at") / span) if span else None
    result_df = add_running_sum(
        groups_to_df(spark, groups), ["key"], ["at"], col("x"), slice_by
    )
    assert_same_rows(
        rows_of(result_df, "key", "at", "sum_before", "group_sum"),
        [
            (k, i, sum(xs[:i], 0.0), sum(xs))
            for k, xs in groups.items()
            for i in range(len(xs))
        ],
    )


def test_ranks_and_medians(spark, groups):
    df = groups_to_df(spark, groups)
    assert_same_rows(
        rows_of(rank_values_descending(df, ["key"], "x")),
        [
            (k, x, 1 + sum(y > x for y in xs))
            for k, xs in groups.items()
            for x in set(xs)
        ],
    )
    with_nulls_df = df.unionByName(groups_to_df(spark, {"one": [None], "none": [None]}))
    assert_same_rows(
        rows_of(compute_exact_medians(with_nulls_df, ["key"], "x")),
        [(key, statistics.median(xs), len(xs)) for key, xs in groups.items()],
    )


def test_range_join(spark):
    ranges = [(1, 0, 0), (2, -15, 25), (3, 10, 19), (4, 9, 8), (5, None, 30)]
    ranges_df = create_df(spark, ranges, "no int, low int, high int")
    joined_df = join_ranges(
        spark.range(-20, 40), "id", ranges_df, "low", "high", width=10
    )
    assert_same_rows(
        rows_of(joined_df, "no", "id"),
        [
            (range_id, key)
            for range_id, low, high in ranges
            if low is not None
            for key in range(low, high + 1)
        ],
    )


def test_connected_components_on_long_path_hub_and_random_edges(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1300), 300)
    edges = list(zip(path, path[1:])) + [(5000, leaf) for leaf in range(2000, 2400)]
    edges += [(rng.randrange(-50, 150), rng.randrange(-50, 150)) for _ in range(120)]
    edges += [(9000, 9000), *edges[:5]]

    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_df(spark, [*edges, (1, None)], "a int, b int"), "a", "b"
    )
    min_ids = {node: min(component) for node, component in components.items()}
    assert dict(rows_of(result_df)) == {
        node: min_id for node, min_id in min_ids.items() if node != min_id
    }


def test_follow_chains_handles_merges_terminal_nodes_and_cycles(spark):
    rng = random.Random(3)
    targets = {node: node + 1 for node in range(70)} | {
        80: 80,
        81: 82,
        82: 81,
        83: 81,
        84: None,
    }
    targets |= {node: rng.randrange(130) for node in range(90, 125)}

    def traverse(node):
        visited = []
        while targets.get(node) is not None:
            if node in visited:
                return None, None
            visited.append(node)
            node = targets[node]
        return node, len(visited)

    result_df = follow_chains(
        create_df(spark, targets.items(), "a int, b int"), "a", "b"
    )
    assert_same_rows(
        rows_of(result_df),
        [(n, *traverse(n)) for n in targets if targets[n] is not None],
    )


@pytest.mark.parametrize(
    ("least", "tiling"),
    [(5, {}), (5, {"block_items": 7}), (3, {"block_items": 4}), (1, {})],
)
def test_frequent_pairs_are_independent_of_block_size(spark, least, tiling):
    rng = random.Random(4)
    items = [f"m{i}" for i in range(40)] + ["", "😀", "～"]
    baskets = {
        ("GT", i): set(rng.sample(items, rng.randrange(1, 7))) for i in range(120)
    }
    baskets |= {("GT", 200 + i): set(rng.sample(items, 43 - 5 * i)) for i in range(6)}
    baskets |= {("EC", i): {"a", "b"} for i in range(5)}
    baskets |= {("PE", i): {"a", "b"} for i in range(2)}

    basket_counts = Counter(country for country, _ in baskets)
    support = Counter(
        (country, item) for (country, _), itemset in baskets.items() for item in itemset
    )
    pair_counts = Counter(
        (country, *pair)
        for (country, _), itemset in baskets.items()
        for pair in combinations(sorted(itemset), 2)
    )
    rows = [
        (*basket, item) for basket, itemset in baskets.items() for item in itemset
    ] * 2
    rows = create_df(spark, rows, "country string, basket bigint, item string")
    assert_same_rows(
        rows_of(
            find_frequent_pairs(rows, "country", "basket", "item", least, **tiling)
        ),
        [
            (
                country,
                a,
                b,
                n,
                n
                * basket_counts[country]
                / (support[country, a] * support[country, b]),
            )
            for (country, a, b), n in pair_counts.items()
            if n >= least
        ],
    )


def test_huge_baskets_and_many_shards_yield_few_partial_counts(spark):
    rng, popular_items = random.Random(5), range(16)
    small_rows = [
        (i, item) for i in range(3_000) for item in rng.sample(popular_items, 3)
    ]
    # Each rare item appears in four of six huge baskets and one single-item basket, so it meets
    # the minimum support but none of its pairs do.
    huge_rows = [
        (-1 - i, item) for item in range(16, 400) for i in rng.sample(range(6), 4)
    ]
    singleton_rows = [(10_000 + item, item) for item in range(16, 400)]
    df = create_df(
        spark, small_rows + huge_rows + singleton_rows, "basket int, no int"
    ).withColumn("group", lit(1))

    counts = rows_of(compute_partial_pair_counts(df, 5, 16), "no_a", "no_b", "count")
    num_shards = max(Counter(row[:2] for row in counts).values())
    assert num_shards > 30 and {row[:2] for row in counts} == set(
        combinations(popular_items, 2)
    )
    assert len(counts) < len(small_rows) and sum(row[2] for row in counts) == 3 * 3_000


def test_stratified_sample_sizes_weights_and_determinism(spark):
    values = [("big", i % 70) for i in range(300)] + [("copies", 1)] * 500
    values += [("small", 1), ("small", 1), ("small", None), (None, 2)]
    schema = "stratum string, value int"
    sample = rows_of(
        stratified_sample(create_df(spark, values, schema), ["stratum"], 10, seed=1)
    )
    assert Counter(
        (stratum, row_count, weight) for stratum, _, row_count, weight in sample
    ) == {
        ("big", 300, 30.0): 10,
        ("copies", 500, 50.0): 10,
        ("small", 3, 1.0): 3,
        (None, 1, 1.0): 1,
    }
    assert Counter(row[:2] for row in sample) <= Counter(values)

    reordered_df = create_df(spark, values[::-1], schema).repartition(5)
    assert rows_of(stratified_sample(reordered_df, ["stratum"], 10, seed=1)) == sample
    assert rows_of(stratified_sample(reordered_df, ["stratum"], 10, seed=2)) != sample


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    num_strata = 1500
    size = 5
    values = [0] * 30 + [1] * 3 + list(range(2, 19))
    df = create_df(
        spark, [(i, x) for i in range(num_strata) for x in values], "stratum int, x int"
    )
    sample_counts = defaultdict(Counter)
    for stratum, value in rows_of(
        stratified_sample(df, ["stratum"], size, 7), "stratum", "x"
    ):
        sample_counts[value][stratum] += 1

    for value, frequency in Counter(values).items():
        fraction = frequency / len(values)
        variance = (
            size * fraction * (1 - fraction) * (len(values) - size) / (len(values) - 1)
        )
        assert (
            abs(sample_counts[value].total() - num_strata * size * fraction)
            < 4 * (num_strata * variance) ** 0.5
        )
