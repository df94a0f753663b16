"""Stock replenishment: weeks of cover, reorder quantities and rebalancing between locations."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions.dates import is_date_between
from stockloom.functions.decimals import (
    cast_to_total,
    or_zero,
    safe_divide,
    sum_or_zero,
)
from stockloom.functions.sql import all_not_null
from stockloom.grains import STOCK_KEY, VARIANT
from stockloom.operators.allocation import allocate_fifo
from stockloom.operators.relational import (
    aggregate,
    derive,
    project,
    full_outer_join_all,
)
from stockloom.sales.till import TRAILING_DAYS, trailing_start
from stockloom.sources.scratch import materialize
from stockloom.stock.ledger import IS_SALE, quantity_on_hand


def weeks_of_cover(
    trailing_sales: DataFrame,
    item_ledger: DataFrame,
    in_transit: DataFrame,
    on_order: DataFrame,
) -> DataFrame:
    """Compute weeks of cover at the trailing sales rate for each stock key with positive sales.

    `qty_to_order` is the quantity needed, beyond on-hand and inbound stock, to cover another
    trailing period of sales.
    """
    on_hand = quantity_on_hand(item_ledger)
    measures = full_outer_join_all(
        [trailing_sales, on_hand, in_transit, on_order], STOCK_KEY
    )
    stock_with_sales = project(
        measures.filter(f"qty_sold_56_days > 0 AND {all_not_null(STOCK_KEY)}"),
        *STOCK_KEY,
        qty_sold_56_days=cast_to_total("qty_sold_56_days"),
        qty_on_hand=cast_to_total(or_zero("qty_on_hand")),
        qty_inbound=cast_to_total(
            f"{or_zero('qty_in_transit')} + {or_zero('qty_on_order')}"
        ),
    )
    period_weeks = TRAILING_DAYS // 7
    shortfall = "qty_sold_56_days - qty_on_hand - qty_inbound"
    return derive(
        stock_with_sales,
        weeks_of_cover=safe_divide(
            f"{period_weeks} * greatest(qty_on_hand, 0)", "qty_sold_56_days"
        ),
        qty_to_order=f"CAST(greatest(ceil({shortfall}), 0) AS bigint)",
    )


def stock_rebalancing_plan(item_ledger: DataFrame, as_of: date) -> DataFrame:
    """Plan transfers of each variant from locations with a surplus to those with a shortfall.

    Demand is a location's sales in the trailing period. The largest surplus is allocated to the
    largest shortfall first, until either side is exhausted.
    """
    is_recent_sale = (
        f"{IS_SALE} AND {is_date_between('posting_date', trailing_start(as_of), as_of)}"
    )
    stock = sum_or_zero("quantity")
    demand = sum_or_zero(f"if({is_recent_sale}, -quantity, 0)")
    balances = aggregate(
        item_ledger.filter(all_not_null(STOCK_KEY)),
        STOCK_KEY,
        surplus=cast_to_total(f"greatest({stock}, 0) - greatest({demand}, 0)"),
    )
    imbalances = materialize(balances.filter("surplus != 0"))
    transfers = allocate_fifo(
        derive(imbalances, largest_first="-abs(surplus)"),
        VARIANT,
        order=["largest_first", "location_code"],
        quantity="surplus",
        details=["location_code"],
    )
    return project(
        transfers.filter("supply IS NOT NULL"),
        *VARIANT,
        from_code="supply.location_code",
        to_code="demand.location_code",
        quantity=cast_to_total("quantity"),
    )
