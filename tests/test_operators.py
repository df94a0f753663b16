"""Tests for large-group operators against naive Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

from stockloom import limits
from stockloom.operators.allocation import allocate_fifo
from stockloom.operators.ancestry import trace_roots
from stockloom.operators.cooccurrence import find_frequent_pairs
from stockloom.operators.ordered import add_running_aggregates, measure_groups
from tests.support.frames import make_df, sort_rows, collect_sorted
from tests.support.sessions import with_settings

GROUPED_SCHEMA = "team string, place int, amount int"


def make_skewed_rows(seed):
    """Generate rows skewed towards one hot key, including null keys and null amounts."""
    rng = random.Random(seed)
    group_keys = ["hot"] * 6 + ["a", "b", None]
    amounts = [None, None, *range(-6, 6)]
    return [
        (rng.choice(group_keys), position, rng.choice(amounts))
        for position in range(200)
    ]


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_sum_and_forward_fill_preceding_rows(large_spark, split):
    rows = make_skewed_rows(seed=1)
    running_totals = Counter()
    last_matches = {}
    expected = []
    for key, position, amount in rows:
        expected.append(
            (key, position, amount, running_totals[key], last_matches.get(key))
        )
        running_totals[key] += amount or 0
        if amount == 5:
            last_matches[key] = position

    result_df = add_running_aggregates(
        make_df(large_spark, GROUPED_SCHEMA, rows),
        ["team"],
        ["place"],
        totals={"so_far": "amount"},
        latest={"last_five": "if(amount = 5, place, NULL)"},
        split=split,
    )
    assert collect_sorted(result_df) == sort_rows(expected)


@pytest.mark.parametrize(
    ("largest", "loners", "needs_split"),
    [(0, 0, False), (3, 0, False), (4, 0, True), (4, 99, False)],
)
def test_group_is_split_when_over_row_limit_and_large_relative_to_average_task(
    spark, largest, loners, needs_split
):
    session = with_settings(spark, {limits.MAX_GROUP_ROWS.setting: "3"})
    df = make_df(
        session, "team int", [(key,) for key in [*[None] * largest, *range(loners)]]
    )
    assert measure_groups(df, ["team"]) == (largest, needs_split)


def test_fifo_allocation_matches_unit_by_unit_reference(either_spark):
    rows = [*make_skewed_rows(seed=2), ("no supply", 1, -2), ("no demand", 1, 2)]
    supply_queues = defaultdict(list)
    for key, position, amount in rows:
        supply_queues[key].extend([position] * (amount or 0))
    expected_allocations = Counter(
        (key, supply_queues[key].pop(0) if supply_queues[key] else None, position)
        for key, position, amount in rows
        for _ in range(-(amount or 0))
    )

    result_df = allocate_fifo(
        make_df(either_spark, GROUPED_SCHEMA, rows),
        ["team"],
        ["place"],
        "amount",
        ["place"],
    )
    assert collect_sorted(
        result_df, "team", "supply.place", "demand.place", "quantity"
    ) == sort_rows(
        (*allocation_key, quantity)
        for allocation_key, quantity in expected_allocations.items()
    )


def test_trace_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain_rows = [("long", node, node - 1) for node in range(1, 301)]
    cyclic_rows = [
        ("loop", 1, 2),
        ("loop", 2, 3),
        ("loop", 3, 1),
        ("loop", 4, 1),
        ("loop", 5, 5),
    ]
    acyclic_rows = [("loop", 6, None), ("loop", 7, 6), ("loop", 8, 300)]
    nodes_df = make_df(
        spark,
        "scope string, node int, parent int",
        chain_rows + cyclic_rows + acyclic_rows,
    )

    result_df = trace_roots(
        nodes_df,
        ["scope"],
        "node",
        "parent",
        starts="scope = 'loop' OR node > 298",
        details=["node"],
    )

    assert collect_sorted(result_df, "scope", "node", "root.node", "hops") == [
        ("long", 299, 1, 298),
        ("long", 300, 1, 299),
        *(("loop", node, None, None) for node in range(1, 6)),
        ("loop", 6, 6, 0),
        ("loop", 7, 6, 1),
        ("loop", 8, 8, 0),
    ]


@pytest.mark.parametrize(
    ("min_baskets", "block_items"), [(3, 6), (1, 6), (3, 1), (3, 100)]
)
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets, block_items):
    rng = random.Random(4)
    basket_sizes = [40, 35, 30, 12, 9, *(rng.randint(1, 5) for _ in range(100))]
    baskets = {
        (shop, basket_no): sorted(rng.sample(range(40), size))
        for shop in "ab"
        for basket_no, size in enumerate(basket_sizes)
    }
    basket_items = [
        (*basket, item) for basket, items in baskets.items() for item in items
    ]
    item_counts = Counter((shop, item) for shop, _, item in basket_items)
    pair_counts = Counter(
        (shop, *pair)
        for (shop, _), items in baskets.items()
        for pair in combinations(items, 2)
    )

    result_df = find_frequent_pairs(
        make_df(spark, "shop string, number int, item int", basket_items),
        ["shop"],
        ["shop", "number"],
        "item",
        min_baskets,
        block_items,
    )

    assert collect_sorted(result_df) == sort_rows(
        (
            shop,
            a,
            b,
            pair_count,
            item_counts[shop, a],
            item_counts[shop, b],
            len(basket_sizes),
        )
        for (shop, a, b), pair_count in pair_counts.items()
        if pair_count >= min_baskets
    )
