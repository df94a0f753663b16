"""Impact of each item's first markdown on its sales and stock."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions.dates import (
    EARLIEST_REAL_DATE,
    is_date_between,
    days_since,
    parse_date,
)
from stockloom.functions.decimals import or_zero, safe_divide, sum_or_zero
from stockloom.functions.sql import is_in
from stockloom.grains import ITEM
from stockloom.operators.joins import BloomKeySplitter, lookup
from stockloom.operators.relational import aggregate, derive, project, union_by_name
from stockloom.pricing.in_force import public_prices
from stockloom.sales.till import filter_lines_by_date
from stockloom.sources.scratch import materialize_lookup

# Length of the before and after comparison periods. The after period includes the markdown date.
_PERIOD_DAYS = 28
_MARKDOWN_FLAGS = ("TRUE", "True")

_TILL_AMOUNTS = {
    "qty": "-quantity",
    "sales": "-net_amount",
    "margin": f"{or_zero('cost_amount')} - {or_zero('net_amount')}",
}
_PERIOD_RANGES = {
    "before": f"BETWEEN -{_PERIOD_DAYS} AND -1",
    "after": f"BETWEEN 0 AND {_PERIOD_DAYS - 1}",
}


def markdown_results(
    sales_price: DataFrame, pos_sale: DataFrame, item_ledger: DataFrame, as_of: date
) -> DataFrame:
    """Sum units, sales and margin over the four weeks before and after each item's first markdown.

    Only valid, non-placeholder dates up to `as_of` count, so a recent markdown has fewer
    `days_after`. `uplift` compares units per day, and `sell_through` is the units sold in the
    after period divided by the opening stock on the markdown date.

    Facts are pre-filtered to marked-down items before the join, which can split a skewed item's
    rows. They are aggregated directly by item, as there are nearly as many item-days as rows.
    """
    markdown_prices = public_prices(sales_price).filter(
        f"""item_no IS NOT NULL AND {is_in("on_markdown", _MARKDOWN_FLAGS)}
            AND {is_date_between("starting_date", EARLIEST_REAL_DATE, as_of)}"""
    )
    markdowns = materialize_lookup(
        aggregate(markdown_prices, ITEM, markdown_date="min(starts)")
    )
    sales = project(
        filter_lines_by_date(pos_sale, EARLIEST_REAL_DATE, as_of),
        *ITEM,
        "day",
        **_TILL_AMOUNTS,
    )
    ledger_entries = item_ledger.filter(
        is_date_between("posting_date", EARLIEST_REAL_DATE, as_of)
    )
    movements = project(
        ledger_entries, *ITEM, day=parse_date("posting_date"), stock="quantity"
    )
    facts = BloomKeySplitter(markdowns, ITEM, markdowns.count()).candidates(
        union_by_name([sales, movements])
    )

    day_offset = "datediff(day, markdown_date)"
    results = aggregate(
        union_by_name([markdowns, lookup(facts, markdowns, ITEM, "inner")]),
        [*ITEM, "markdown_date"],
        days_after=f"least({days_since('markdown_date', as_of)} + 1, {_PERIOD_DAYS})",
        opening_stock=sum_or_zero(f"if({day_offset} < 0, stock, NULL)"),
        **{
            f"{metric}_{period}": sum_or_zero(
                f"if({day_offset} {period_range}, {metric}, NULL)"
            )
            for metric in _TILL_AMOUNTS
            for period, period_range in _PERIOD_RANGES.items()
        },
    )
    return derive(
        results,
        uplift=f"{safe_divide('qty_after', 'qty_before')} * {_PERIOD_DAYS} / days_after",
        sell_through=safe_divide("qty_after", "opening_stock"),
    )
