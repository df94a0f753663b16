"""Item and variant dimensions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from stockloom.curated.extras import pack_extras, get_packed_columns, unpack_extras
from stockloom.functions.sql import is_in
from stockloom.grains import ITEM, VARIANT
from stockloom.operators.joins import lookup
from stockloom.operators.relational import project
from stockloom.pricing.in_force import current_prices

ITEM_COLUMNS = (
    "item_key",
    "company",
    "item_no",
    "item_description",
    "division",
    "category",
    "subcategory",
    "unit_price",
    "unit_cost",
    "current_active_price",
)


def dim_item(item: DataFrame) -> DataFrame:
    """Rename the item master's leading columns by position and pass the rest through."""
    return item.toDF(*ITEM_COLUMNS, *item.columns[len(ITEM_COLUMNS) :])


def dim_item_variant(
    item_variant: DataFrame,
    sales_price: DataFrame,
    as_of: date,
    markdown_flags: Collection[str] = ("TRUE",),
) -> DataFrame:
    """Build the variant dimension with the current public price and a Y/N markdown flag.

    Price and flag each fall back from the variant-level price record to the item-level one. Only
    values in `markdown_flags` count as a markdown. Extra source columns are appended last.
    """
    prices = current_prices(sales_price, as_of)
    price_struct = "struct(unit_price, on_markdown)"
    variant_prices = project(prices, *VARIANT, own=price_struct)
    item_prices = project(
        prices.filter("variant_code IS NULL"), *ITEM, inherited=price_struct
    )
    is_on_markdown = is_in(
        "coalesce(own.on_markdown, inherited.on_markdown)", markdown_flags
    )
    variants = pack_extras(item_variant, "variant")
    dimension = project(
        lookup(lookup(variants, variant_prices, VARIANT), item_prices, ITEM),
        "variant_key",
        *VARIANT,
        "colour",
        "size_code",
        "barcode",
        "web_description",
        *get_packed_columns(variants, "variant"),
        variant_unit_price="coalesce(own.unit_price, inherited.unit_price)",
        option_on_markdown=f"if({is_on_markdown}, 'Y', 'N')",
    )
    return unpack_extras(dimension, "variant")
