"""Exact co-occurrence counts for frequent item pairs in baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockloom.functions.sql import comma_separated
from stockloom.operators.joins import lookup
from stockloom.operators.relational import aggregate, derive, project, top_per_key
from stockloom.sources.scratch import materialize

# Larger baskets are split into blocks of about this many items, which are paired in separate tasks.
BLOCK_ITEMS = 128
# Maximum large baskets per scope treated as oversized: one for each bit of a positive bigint.
_MAX_OVERSIZED_BASKETS = 63


def find_frequent_pairs(
    basket_items_df: DataFrame,
    scope_keys: Sequence[str],
    basket_keys: Sequence[str],
    item_col: str,
    min_baskets: int,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Find item pairs that co-occur in at least `min_baskets` baskets within a scope.

    `basket_items_df` must have one row per basket and item, and is read several times.
    `basket_keys` identify a basket and must include `scope_keys`.

    Returns `scope_keys`, `item_a` < `item_b`, and the basket counts for the pair, each item and
    the whole scope: `pair_baskets`, `a_baskets`, `b_baskets` and `all_baskets`.

    Generates far fewer pairs than full enumeration, without truncating any basket:

    - Items in fewer than `min_baskets` baskets are pruned, as they cannot be in a frequent pair.
    - Each item has a bitmask of the oversized baskets containing it, so a pair's shared oversized
      baskets can be counted wherever the pair is generated. Oversized baskets only need to
      generate pairs that occur nowhere else. Such pairs must share `min_baskets` oversized
      baskets, so each item is skipped in its first `min_baskets` - 1, and a lone oversized basket
      generates no pairs.
    - The remaining items of a large basket are paired by block, so no task holds the whole basket.
    """
    size_summary_df = _summarize_basket_sizes(
        basket_items_df, scope_keys, basket_keys, block_items
    )
    large_df = project(size_summary_df.filter("large IS NOT NULL"), "large.*")
    ranked_df = top_per_key(
        large_df,
        scope_keys,
        ["blocks DESC", *basket_keys],
        _MAX_OVERSIZED_BASKETS,
        "size_rank",
    )
    oversized_df = project(
        ranked_df, *basket_keys, giant_bit="shiftleft(1L, size_rank - 1)"
    )
    flagged_df = lookup(
        lookup(basket_items_df, large_df, basket_keys), oversized_df, basket_keys
    )

    frequent_items_df = aggregate(
        flagged_df,
        [*scope_keys, item_col],
        baskets="count(*)",
        giants="bit_or(coalesce(giant_bit, 0))",
    ).filter(f"baskets >= {min_baskets}")
    is_candidate = (
        f"giant_bit IS NULL OR bit_count(giants & (giant_bit - 1)) >= {min_baskets - 1}"
    )
    candidate_items_df = project(
        lookup(flagged_df, frequent_items_df, [*scope_keys, item_col], "inner").filter(
            is_candidate
        ),
        *basket_keys,
        is_giant="giant_bit IS NOT NULL",
        entrant=f"struct({item_col} AS item, baskets, giants)",
        blocks="coalesce(blocks, 1)",
    )
    candidate_pairs_df = _generate_pairs_by_block(
        candidate_items_df, [*basket_keys, "is_giant"]
    )
    pair_counts_df = aggregate(
        candidate_pairs_df,
        [*scope_keys, "a", "b"],
        ordinary_baskets="count_if(NOT is_giant)",
    )
    pairs_df = project(
        pair_counts_df,
        *scope_keys,
        item_a="a.item",
        item_b="b.item",
        pair_baskets="ordinary_baskets + bit_count(a.giants & b.giants)",
        a_baskets="a.baskets",
        b_baskets="b.baskets",
    )
    totals_df = aggregate(size_summary_df, scope_keys, all_baskets="sum(baskets)")
    return lookup(
        pairs_df.filter(f"pair_baskets >= {min_baskets}"), totals_df, scope_keys
    )


def _summarize_basket_sizes(
    basket_items_df: DataFrame,
    scope_keys: Sequence[str],
    basket_keys: Sequence[str],
    block_items: int,
) -> DataFrame:
    """Return one row per `large` basket with its block count, and one per scope for the rest."""
    sizes_df = aggregate(
        basket_items_df, basket_keys, blocks=f"int(ceil(count(*) / {block_items}))"
    )
    flagged_df = derive(
        sizes_df,
        large=f"if(blocks > 1, struct({comma_separated(basket_keys)}, blocks), NULL)",
    )
    return materialize(
        aggregate(flagged_df, [*scope_keys, "large"], baskets="count(*)")
    )


def _generate_pairs_by_block(
    candidate_items_df: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    """Generate the item pairs `a` < `b` in each basket, grouping at most two blocks at a time."""
    blocked_df = derive(candidate_items_df, block="pmod(hash(entrant.item), blocks)")
    replicated_df = derive(
        project(blocked_df, "*", other="explode(sequence(0, blocks - 1))"),
        low="least(block, other)",
        high="greatest(block, other)",
    )
    block_pairs_df = aggregate(
        replicated_df,
        [*basket_keys, "low", "high"],
        hosts="collect_list(entrant) FILTER (WHERE block = low)",
        guests="collect_list(entrant) FILTER (WHERE block != low)",
    )
    exploded_df = project(block_pairs_df, "*", "posexplode(hosts) AS (place, host)")
    # Within a block, pair each item with the later items; across blocks, take the cross product.
    pairs_df = project(
        exploded_df,
        *basket_keys,
        "host",
        guest="explode(if(low = high, slice(hosts, place + 2, size(hosts)), guests))",
    )
    return project(
        pairs_df, *basket_keys, a="least(host, guest)", b="greatest(host, guest)"
    )
