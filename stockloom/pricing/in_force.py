"""Prices in effect on the reporting date.

The price list encodes "no end date" and "any variant" in several ways, and each existing report
interprets them differently. These functions preserve each report's interpretation; only
`price_intervals` accepts every encoding.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockloom.functions.dates import EARLIEST_REAL_DATE, UNDATED, parse_date
from stockloom.functions.sql import literal, all_not_null
from stockloom.grains import ITEM, VARIANT
from stockloom.operators.joins import lookup
from stockloom.operators.relational import (
    derive,
    first_per_key,
    project,
    full_outer_join_all,
)

PUBLIC_SALES_CODE = "ALL"

# When several prices apply, the one with the highest values in these columns takes precedence.
PRIORITY = ("starts", "row_version", "batch_no")
PRIORITY_DESC = tuple(f"{name} DESC" for name in PRIORITY)


def public_prices(sales_price: DataFrame) -> DataFrame:
    """Return prices that apply to all customers, with dates parsed into `starts` and `ends`."""
    return project(
        sales_price.filter(f"sales_code = {literal(PUBLIC_SALES_CODE)}"),
        "*",
        starts=parse_date("starting_date"),
        ends=parse_date("ending_date"),
    )


def price_intervals(sales_price: DataFrame) -> DataFrame:
    """Return valid public prices as inclusive intervals from `valid_from` to `valid_to`.

    Item-level prices have the variant code ''. A missing, invalid or placeholder end date is
    treated as open-ended and becomes null.
    """
    return project(
        public_prices(sales_price).filter(
            all_not_null(["item_no", "starts", "unit_price"])
        ),
        *ITEM,
        *PRIORITY,
        "unit_price",
        "on_markdown",
        variant_code="coalesce(variant_code, '')",
        valid_from="starts",
        valid_to=f"if(ends >= {literal(EARLIEST_REAL_DATE)}, ends, NULL)",
    )


def current_prices(sales_price: DataFrame, as_of: date) -> DataFrame:
    """Return the variant dimension's price per variant code; a null code is an item-level price.

    A missing or invalid end date is open-ended, while a placeholder end date counts as expired.
    """
    current = public_prices(sales_price).filter(
        _in_effect_expr(as_of, open_ended="ends IS NULL")
    )
    return first_per_key(current, VARIANT, PRIORITY_DESC)


def active_variant_price(
    sales_price: DataFrame, dated_as_of: date | None = None
) -> DataFrame:
    """Return the stock mart's price and markdown flag per variant code.

    By default only undated prices qualify, and they never expire. With `dated_as_of`, prices are
    filtered by start and end date instead, as in `active_item_price`.
    """
    is_active = (
        _is_active_expr(dated_as_of) if dated_as_of else f"starts = {literal(UNDATED)}"
    )
    latest = first_per_key(
        public_prices(sales_price).filter(is_active), VARIANT, PRIORITY_DESC
    )
    return project(latest, *VARIANT, "unit_price", "on_markdown")


def active_item_price(sales_price: DataFrame, as_of: date) -> DataFrame:
    """Return the stock mart's price and markdown flag per item, from rows with a null variant code.

    A price must start on or before `as_of`, and end after it or on the placeholder 0001-01-01.
    """
    active = public_prices(sales_price).filter(
        f"variant_code IS NULL AND {_is_active_expr(as_of)}"
    )
    latest = first_per_key(active, ITEM, PRIORITY_DESC)
    return project(
        latest, *ITEM, "starting_date", "ending_date", "unit_price", "on_markdown"
    )


class PricedProducts(NamedTuple):
    """Variant and item lookup tables, each joined to its active prices."""

    per_variant: DataFrame
    per_item: DataFrame


def build_priced_products(
    items: DataFrame,
    sales_price: DataFrame,
    as_of: date,
    variants: DataFrame | None = None,
    use_intervals: bool = False,
) -> PricedProducts:
    """Pre-join prices to the master data, so that fact tables need two joins instead of four.

    Uses the stock mart's existing price rules, or `price_intervals` if `use_intervals` is set.
    """
    if use_intervals:
        as_of_sql = literal(as_of)
        is_active = (
            f"{as_of_sql} BETWEEN valid_from AND coalesce(valid_to, {as_of_sql})"
        )
        active_intervals = price_intervals(sales_price).filter(is_active)
        variant_prices = first_per_key(active_intervals, VARIANT, PRIORITY_DESC)
        item_prices = variant_prices.filter("variant_code = ''")
    else:
        variant_prices = active_variant_price(sales_price)
        item_prices = active_item_price(sales_price, as_of)
    price_struct = "struct(unit_price, on_markdown)"
    per_variant = project(variant_prices, *VARIANT, own=price_struct)
    if variants is not None:
        per_variant = full_outer_join_all([variants, per_variant], VARIANT)
    per_item = full_outer_join_all(
        [items, project(item_prices, *ITEM, inherited=price_struct)], ITEM
    )
    return PricedProducts(per_variant, per_item)


def with_products(df: DataFrame, products: PricedProducts) -> DataFrame:
    """Enrich each row with its item and variant columns, `active_price` and `on_markdown`.

    The variant's active price and flag take precedence over the item's. If neither has an active
    price, it falls back to the item master's `unit_price`, which is then dropped.
    """
    return derive(
        lookup(lookup(df, products.per_variant, VARIANT), products.per_item, ITEM),
        active_price="coalesce(own.unit_price, inherited.unit_price, unit_price)",
        on_markdown="coalesce(own.on_markdown, inherited.on_markdown)",
    ).drop("own", "inherited", "unit_price")


def _is_active_expr(as_of: date) -> str:
    return _in_effect_expr(as_of, open_ended=f"ends = {literal(UNDATED)}")


def _in_effect_expr(as_of: date, open_ended: str) -> str:
    return f"(starts <= {literal(as_of)} AND (ends > {literal(as_of)} OR {open_ended}))"
