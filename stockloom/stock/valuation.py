"""Stock valuation by location and by age."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions.decimals import (
    VALUE,
    extended,
    or_zero,
    safe_divide,
    sum_or_zero,
)
from stockloom.functions.sql import all_not_null
from stockloom.grains import ITEM, LOCATION, STOCK_KEY
from stockloom.operators.joins import lookup
from stockloom.operators.relational import (
    aggregate,
    derive,
    project,
    full_outer_join_all,
)
from stockloom.pricing.in_force import build_priced_products, with_products
from stockloom.stock.ledger import ledger_summary, quantity_on_hand, with_ageing


def stock_valuation(
    item_ledger: DataFrame,
    in_transit: DataFrame,
    item: DataFrame,
    sales_price: DataFrame,
    as_of: date,
) -> DataFrame:
    """Value on-hand and in-transit stock at unit cost and active price, by location and division.

    A missing cost or price counts as zero. `unpriced_keys` counts the stock keys with no price.
    """
    on_hand = quantity_on_hand(item_ledger)
    stock = full_outer_join_all([on_hand, in_transit], STOCK_KEY).filter(
        all_not_null(STOCK_KEY)
    )
    priced_stock = with_products(stock, build_priced_products(item, sales_price, as_of))

    def total_value_expr(quantity: str, unit_amount: str) -> str:
        return f"CAST({or_zero(f'sum({extended(quantity, unit_amount)})')} AS {VALUE})"

    return aggregate(
        priced_stock,
        [*LOCATION, "division"],
        qty_on_hand=sum_or_zero("qty_on_hand"),
        cost_on_hand=total_value_expr("qty_on_hand", "unit_cost"),
        retail_on_hand=total_value_expr("qty_on_hand", "active_price"),
        qty_in_transit=sum_or_zero("qty_in_transit"),
        cost_in_transit=total_value_expr("qty_in_transit", "unit_cost"),
        retail_in_transit=total_value_expr("qty_in_transit", "active_price"),
        unpriced_keys="count_if(active_price IS NULL)",
    )


def aged_stock_summary(
    item_ledger: DataFrame, value_entry: DataFrame, item: DataFrame, as_of: date
) -> DataFrame:
    """Summarize stock on hand, cost and sell-through by division and ageing band."""
    in_stock = ledger_summary(item_ledger, value_entry).filter(
        f"qty_on_hand > 0 AND {all_not_null(STOCK_KEY)}"
    )
    sum_columns = ("qty_on_hand", "cost_total", "qty_received", "qty_sold")
    summary = aggregate(
        with_ageing(lookup(in_stock, project(item, *ITEM, "division"), ITEM), as_of),
        ["company", "division", "receipt_ageing", "sold_ageing"],
        key_count="count(*)",
        **{name: sum_or_zero(name) for name in sum_columns},
    )
    return derive(summary, sell_through=safe_divide("qty_sold", "qty_received"))
