"""Test skew-resistant operators against brute force, with low thresholds to cover every path."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import desc

from tests.building import make_df
from tests.comparing import assert_same_rows
from tillhouse.operators.clipping import clip_outliers
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import count_cooccurrences
from tillhouse.operators.heavy_hitters import estimate_heavy_hitters
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.regression import fit_linear


def table(spark, rows, *columns):
    return make_df(spark, **dict(zip(columns, zip(*rows))))


def contents(spark, baskets):
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    return table(spark, rows, "basket", "item")


def test_running_totals_accumulate_across_range_partitions(spark, setting):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["cold", None]), n, rng.randint(0, 9))
        for n in range(400)
    ]
    expected = []
    for group in ("hot", "cold", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        totals = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group_rows, totals)
        ]
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        df = table(spark, rows, "shop", "place", "amount")
        result = with_running_totals(df, ["shop"], [desc("place")], ["amount"])
        assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    ("min_shared", "small_basket"), [(1, 4), (3, 4), (4, 1), (3, 100)]
)
def test_cooccurrence_counts_are_exact_for_each_strategy(
    spark, min_shared, small_basket
):
    rng = random.Random(2)
    sizes = [40, 38, 30, 30, 12, 9] + [rng.randint(1, 4) for _ in range(60)]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= min_shared]
    result = count_cooccurrences(contents(spark, baskets), min_shared, small_basket)
    assert_same_rows(result.collect(), expected)


def test_cooccurrences_avoid_pair_explosion_for_huge_baskets(spark):
    # Enumerating the five billion pairs in these baskets would be prohibitively slow.
    baskets = [range(100_000), range(100_000), [3, 7], [7, 100_001]]
    assert_same_rows(
        count_cooccurrences(contents(spark, baskets), 3).collect(), [(3, 7, 3)]
    )


def test_frequent_itemsets_of_every_size(spark):
    rng = random.Random(3)
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 7))) for _ in range(50)]
    baskets += [list(range(6))] * 4 + [list(range(12))]
    subsets = (
        s for items in baskets for n in range(2, 13) for s in combinations(items, n)
    )
    expected = [
        (list(items), count) for items, count in Counter(subsets).items() if count >= 5
    ]
    assert max(len(items) for items, _ in expected) == 6
    assert_same_rows(frequent_itemsets(contents(spark, baskets), 5).collect(), expected)


@pytest.mark.parametrize("edges_at_once", [3, 10_000])
def test_connected_components_of_chain_hub_and_small_subgraphs(spark, edges_at_once):
    chain = [(n, n + 1) for n in range(300)]
    hub = [(1000, n) for n in range(1001, 1200)]
    edges = [*chain, *hub, (-1, -2), (-2, -1), (5000, 5000)]
    random.Random(4).shuffle(edges)
    nodes_by_component = defaultdict(list)
    labels = connected_components(table(spark, edges, "a", "b"), edges_at_once)
    for node, component in labels.collect():
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    expected = [[-2, -1], list(range(301)), list(range(1000, 1200)), [5000]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def reference_sigma_clip(values):
    values, steps = [Fraction(str(value)) for value in values], 0
    initial_stats = (len(values), float(sum(values) / len(values)))
    while True:
        mean = sum(values) / len(values)
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return (
                *initial_stats,
                steps,
                len(inliers),
                float(mean),
                float(max(inliers)),
            )
        values, steps = inliers, steps + 1


@pytest.mark.parametrize("bins", [16, 2**17])
def test_clipping_matches_exact_reference(spark, bins):
    rng = random.Random(5)
    groups = {
        "skewed": [round(rng.lognormvariate(3, 1), 2) for _ in range(600)],
        None: [1000 + rng.randint(0, 50) / 100 for _ in range(200)]
        + [0.01, 900.0, 1e12],
        "equal": [0.1] * 30,
        "equal but one": [0.1] * 30 + [5.0],
        "on the limit": [100.01] * 9 + [100.02],
        "single": [7.0],
    }
    df = table(
        spark, [(name, x) for name, values in groups.items() for x in values], "g", "x"
    )
    expected = [
        (name, *reference_sigma_clip(values)) for name, values in groups.items()
    ]
    assert_same_rows(clip_outliers(df, "g", "x", bins=bins).collect(), expected)


@pytest.mark.parametrize("heavy_first", [True, False])
def test_heavy_hitter_estimates_stay_within_error_bound(spark, setting, heavy_first):
    rng = random.Random(6)
    rows = [
        (n % 2, f"item {int(rng.paretovariate(0.3))}", rng.randint(1, 5))
        for n in range(4000)
    ]
    weights, totals = Counter(), Counter()
    for group, item, weight in rows:
        weights[group, item] += weight
        totals[group] += weight
    rows.sort(key=lambda row: weights[row[:2]], reverse=heavy_first)
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        df = table(spark, rows, "shop", "name", "units")
        actual = estimate_heavy_hitters(
            df, "shop", "name", "units", counters=19
        ).collect()
    assert {(row.shop, row.total) for row in actual} == set(totals.items())
    estimates = {(row.shop, row.name): row.estimate for row in actual}
    assert len(estimates) < len(weights) / 4
    for key, weight in weights.items():
        assert 0 <= weight - estimates.get(key, 0) <= totals[key[0]] / 20


def test_least_squares_handles_all_zero_feature(spark):
    rows = [(1.0, float(x), 0.0, 2.5 * x - 1) for x in range(20)]
    fitted = fit_linear(
        table(spark, rows, "one", "x", "zero", "y"), ["one", "x", "zero"], "y"
    )
    assert fitted == {"one": -1.0, "x": 2.5, "zero": 0.0}


def test_clipping_removes_outlier_whose_square_overflows(spark):
    rows = [("a", 10.0 + i % 3) for i in range(51)] + [("a", 1e200)]
    (result,) = clip_outliers(
        table(spark, rows, "kind", "value"), "kind", "value"
    ).collect()
    assert (result.steps, result.kept_count, result.kept_mean, result.kept_max) == (
        1,
        51,
        11,
        12,
    )
