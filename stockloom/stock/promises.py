"""Available-to-promise dates for open sales orders, based on stock on hand and open purchases."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions.dates import EARLIEST_REAL_DATE, is_date_between, parse_date
from stockloom.functions.decimals import AMOUNT, total, sum_or_zero
from stockloom.functions.sql import literal, all_not_null
from stockloom.grains import STOCK_KEY, TYPED_DOCUMENT
from stockloom.operators.allocation import allocate_fifo
from stockloom.operators.joins import lookup
from stockloom.operators.relational import aggregate, derive, project, union_by_name
from stockloom.sources.scratch import materialize
from stockloom.stock.ledger import quantity_on_hand
from stockloom.stock.orders import IS_RELEASED, get_latest_versions


def open_sales_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the outstanding item lines of orders whose latest version is released.

    `location_code` and `due` come from the header. `due` is null for invalid or placeholder dates.
    """
    has_valid_due_date = is_date_between("due_date", EARLIEST_REAL_DATE)
    released_orders = project(
        get_latest_versions(headers).filter(
            f"{IS_RELEASED} AND document_type = 'Order'"
        ),
        *TYPED_DOCUMENT,
        "location_code",
        due=f"if({has_valid_due_date}, {parse_date('due_date')}, NULL)",
    )
    outstanding_lines = project(
        lines.filter("line_type = 'Item' AND outstanding_quantity > 0"),
        *TYPED_DOCUMENT,
        "line_no",
        "item_no",
        "variant_code",
        "outstanding_quantity",
    )
    return lookup(outstanding_lines, released_orders, TYPED_DOCUMENT, "inner")


def promise_sales_orders(
    sales_lines: DataFrame,
    purchase_lines: DataFrame,
    item_ledger: DataFrame,
    as_of: date,
) -> DataFrame:
    """Allocate stock and purchases to `open_sales_lines` and compute each line's promise date.

    Lines are allocated in due date order, nulls last. Stock on hand is used first, then
    `open_purchase_lines` as they fall due, but no earlier than `as_of`. A line that is not fully
    covered has a null `promise_date`, and a stock key containing a null gets no supply.
    """
    as_of_literal = literal(as_of)
    in_stock = quantity_on_hand(item_ledger).filter("qty_on_hand > 0")
    scheduled_receipts = aggregate(
        derive(purchase_lines, day=f"greatest(due, {as_of_literal})", is_bought="true"),
        [*STOCK_KEY, "day", "is_bought"],
        quantity=total("outstanding_quantity"),
    )
    on_hand = project(
        in_stock,
        *STOCK_KEY,
        day=as_of_literal,
        is_bought="false",
        quantity="qty_on_hand",
    )
    supply = union_by_name([on_hand, scheduled_receipts]).filter(
        all_not_null(STOCK_KEY)
    )
    line_key = ["document_no", "line_no"]
    demand = project(
        sales_lines, *STOCK_KEY, *line_key, day="due", quantity="-outstanding_quantity"
    )

    sort_columns = ["is_undated", "day", "is_bought", *line_key]
    movements = materialize(
        derive(union_by_name([supply, demand]), is_undated="day IS NULL")
    )
    allocations = project(
        allocate_fifo(
            movements,
            STOCK_KEY,
            order=sort_columns,
            quantity="quantity",
            details=sort_columns,
        ),
        "*",
        "demand.document_no",
        "demand.line_no",
        due_date="demand.day",
    )
    return aggregate(
        allocations,
        ["company", *line_key, "location_code", "item_no", "variant_code", "due_date"],
        outstanding_quantity=f"CAST(sum(quantity) AS {AMOUNT})",
        qty_from_stock=sum_or_zero("if(NOT supply.is_bought, quantity, NULL)"),
        qty_from_purchases=sum_or_zero("if(supply.is_bought, quantity, NULL)"),
        qty_short=sum_or_zero("if(supply IS NULL, quantity, NULL)"),
        promise_date="if(every(supply IS NOT NULL), max(supply.day), NULL)",
    )
