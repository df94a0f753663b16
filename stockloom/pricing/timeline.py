"""Price history per item and variant, and point-in-time comparison with charged prices."""

from pyspark.sql import DataFrame

from stockloom.functions.dates import month_start, parse_date
from stockloom.functions.decimals import cast_to_total
from stockloom.grains import ITEM, VARIANT
from stockloom.operators.intervals import covering, flatten_intervals, overlaps
from stockloom.operators.joins import lookup
from stockloom.operators.relational import aggregate, derive, project
from stockloom.pricing.in_force import PRIORITY, price_intervals
from stockloom.sources.schemas import POS_SALE


def price_timeline(sales_price: DataFrame) -> DataFrame:
    """Build non-overlapping public price intervals for each item and variant.

    Item-level prices have the variant code ''. A missing, invalid or placeholder end date is
    open-ended. The latest start takes precedence, so an older price resumes when a promotion ends.
    """
    return flatten_intervals(
        price_intervals(sales_price), VARIANT, PRIORITY, "unit_price"
    )


def price_at_sale(pos_sale: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compare each POS line's charged price with the list price on its sale date.

    The variant's price takes precedence over the item's. Adding the month to the join key reduces
    skew from best sellers, and limits each line to one month of candidate prices regardless of
    the length of its item's history.
    """
    lines = project(
        pos_sale,
        *POS_SALE.key,
        "item_no",
        "price",
        sold_variant="coalesce(variant_code, '')",
        day=parse_date("sale_date"),
        month=month_start("day"),
    )
    join_keys = [*ITEM, "sold_variant", "month"]
    matched = derive(
        lookup(
            lines,
            _expand_prices_by_month(project(lines, *join_keys).distinct(), timeline),
            join_keys,
        ),
        winner=f"array_max({covering('offers', 'day')})",
    )
    return project(
        matched,
        *POS_SALE.key,
        charged_price="price",
        list_price="winner.unit_price",
        price_level="CASE winner.of_variant WHEN true THEN 'variant' WHEN false THEN 'item' END",
        price_gap=cast_to_total("price - winner.unit_price"),
    )


def _expand_prices_by_month(
    variant_months: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Collect the variant and item price intervals overlapping each month (at most two per day)."""
    lookup_keys = project(
        variant_months,
        "*",
        variant_code="explode(array_distinct(array(sold_variant, '')))",
    )
    overlaps_month = overlaps("month", "last_day(month)")
    price_struct = (
        "struct(variant_code != '' AS of_variant, valid_from, valid_to, unit_price)"
    )
    return aggregate(
        lookup(lookup_keys, timeline, VARIANT, "inner", where=overlaps_month),
        variant_months.columns,
        offers=f"collect_list({price_struct})",
    )
