"""Sales performance reports: margin, growth, ABC classification and top sellers."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions.dates import financial_year, month_start, parse_date
from stockloom.functions.decimals import (
    cast_to_total,
    or_zero,
    safe_divide,
    sum_or_zero,
)
from stockloom.functions.sql import CUMULATIVE_FRAME, over
from stockloom.grains import ITEM, PRODUCT_HIERARCHY, RECEIPT, STORE
from stockloom.operators.joins import lookup
from stockloom.operators.ordered import add_running_aggregates, measure_groups
from stockloom.operators.relational import aggregate, derive, project, top_per_key
from stockloom.sales.till import filter_lines_by_date, trailing_start
from stockloom.sources.scratch import materialize

_DEPTHS = {name: depth for depth, name in enumerate(PRODUCT_HIERARCHY, start=1)}

# An item qualifies for a class if higher-ranked items total less than this share of net sales.
_CLASS_A_SHARE = "0.80"
_CLASS_B_SHARE = "0.95"


def sales_margin_rollup(pos_sale: DataFrame, item: DataFrame) -> DataFrame:
    """Roll up monthly sales, discount, margin and receipts to each product hierarchy `depth`.

    Depth 0 is the company total. Lines without a valid date are grouped under a null month, and
    lines for unknown items under a null division, so every depth sums to the same amounts.
    """
    month_keys = ["company", "sale_month"]
    lines = lookup(
        derive(pos_sale, sale_month=month_start(parse_date("sale_date"))),
        project(item, *ITEM, *PRODUCT_HIERARCHY),
        ITEM,
    )
    receipt_subtotals = aggregate(
        lines,
        [*RECEIPT, "sale_month", *PRODUCT_HIERARCHY],
        qty_sold="sum(-quantity)",
        net_sales="sum(-net_amount)",
        discount="sum(discount_amount)",
        cost="sum(-cost_amount)",
    )
    sum_exprs = {
        name: sum_or_zero(name)
        for name in ("qty_sold", "net_sales", "discount", "cost")
    }
    leaf_totals = aggregate(
        derive(receipt_subtotals, counts_from=_first_uncounted_depth()),
        [*month_keys, *PRODUCT_HIERARCHY, "counts_from"],
        **sum_exprs,
        receipts="count(*)",
    )
    exploded_by_depth = derive(
        project(
            leaf_totals, "*", depth=f"explode(sequence(0, {len(PRODUCT_HIERARCHY)}))"
        ),
        **{
            name: f"if(depth >= {depth}, {name}, NULL)"
            for name, depth in _DEPTHS.items()
        },
    )
    return aggregate(
        exploded_by_depth,
        [*month_keys, "depth", *PRODUCT_HIERARCHY],
        qty_sold=sum_exprs["qty_sold"],
        net_sales=sum_exprs["net_sales"],
        discount=sum_exprs["discount"],
        margin=sum_or_zero("net_sales - cost"),
        receipts="sum(if(depth >= counts_from, receipts, 0))",
    )


def _first_uncounted_depth() -> str:
    """Build SQL for the first depth where a receipt's subcategory row differs from the prior row.

    From that depth down, the row is the receipt's first in its branch. Counting these rows
    gives distinct receipts at every depth, without shuffling the lines once per depth.
    """
    receipt_window = over([*RECEIPT, "sale_month"], PRODUCT_HIERARCHY)
    when_clauses = " ".join(
        f"WHEN NOT {name} <=> lag({name}) {receipt_window} THEN {depth}"
        for name, depth in _DEPTHS.items()
    )
    return f"CASE WHEN row_number() {receipt_window} = 1 THEN 0 {when_clauses} END"


def sales_versus_last_year(pos_sale: DataFrame, year_start_month: int) -> DataFrame:
    """Return each store's monthly net sales with financial year-to-date and prior-year values."""
    monthly_sales = aggregate(
        derive(filter_lines_by_date(pos_sale), sale_month=month_start("day")),
        [*STORE, "sale_month"],
        net_sales=sum_or_zero("-net_amount"),
    )
    ytd_window = over(
        [*STORE, financial_year("sale_month", year_start_month)],
        ["sale_month"],
        CUMULATIVE_FRAME,
    )
    prior_year_window = over(
        STORE,
        ["year(sale_month) * 12 + month(sale_month)"],
        "RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING",
    )
    return project(
        derive(monthly_sales, last_year=f"max(net_sales) {prior_year_window}"),
        *monthly_sales.columns,
        year_to_date=cast_to_total(f"sum(net_sales) {ytd_window}"),
        net_sales_last_year="last_year",
        growth=safe_divide("net_sales - last_year", "last_year"),
    )


def abc_classification(pos_sale: DataFrame) -> DataFrame:
    """Rank each company's items by net sales and classify them as A, B or C by cumulative share."""
    totals = aggregate(
        pos_sale.filter("item_no IS NOT NULL"),
        ITEM,
        net_sales=sum_or_zero("-net_amount"),
    )
    item_sales = materialize(totals.filter("net_sales > 0"))
    ranked = add_running_aggregates(
        derive(item_sales, best_first="-net_sales"),
        ["company"],
        ["best_first", "item_no"],
        totals={"items_ahead": "1", "sales_ahead": "net_sales"},
        split=measure_groups(item_sales, ["company"]).needs_split,
    )
    company_totals = aggregate(
        item_sales, ["company"], company_sales=sum_or_zero("net_sales")
    )
    preceding_sales = cast_to_total("sales_ahead")
    return project(
        lookup(ranked, company_totals, ["company"], "inner"),
        *ITEM,
        "net_sales",
        sales_rank="items_ahead + 1",
        cumulative_sales=cast_to_total("sales_ahead + net_sales"),
        abc_class=f"""CASE WHEN {preceding_sales} < company_sales * {_CLASS_A_SHARE} THEN 'A'
                           WHEN {preceding_sales} < company_sales * {_CLASS_B_SHARE} THEN 'B'
                           ELSE 'C' END""",
    )


def top_sellers(
    pos_sale: DataFrame, item_ledger: DataFrame, as_of: date, top_n: int = 10
) -> DataFrame:
    """Return each store's top items by trailing-period net sales, with company-wide stock."""
    item_sales = aggregate(
        filter_lines_by_date(
            pos_sale.filter("item_no IS NOT NULL"), trailing_start(as_of), as_of
        ),
        [*STORE, "item_no"],
        qty_sold=sum_or_zero("-quantity"),
        net_sales=sum_or_zero("-net_amount"),
    )
    top_items = top_per_key(
        item_sales.filter("net_sales > 0"),
        STORE,
        ["net_sales DESC", "item_no"],
        top_n,
        "sales_rank",
    )
    stock = aggregate(item_ledger, ITEM, stock="sum(quantity)")
    return project(
        top_items.join(stock, list(ITEM), "left"),
        *STORE,
        "sales_rank",
        "item_no",
        "qty_sold",
        "net_sales",
        company_stock=cast_to_total(or_zero("stock")),
    )
