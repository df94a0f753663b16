"""Quantities on open transfer, sales and purchase documents, per stock key."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions.dates import EARLIEST_REAL_DATE, days_since, parse_date
from stockloom.functions.decimals import (
    VALUE,
    select_arithmetic,
    exact_total,
    to_whole_number,
    total,
)
from stockloom.functions.sql import is_in, literal
from stockloom.grains import DOCUMENT, STOCK_KEY, TYPED_DOCUMENT
from stockloom.operators.joins import lookup
from stockloom.operators.relational import aggregate, derive, first_per_key, project

IS_RELEASED = "status = 'Released'"

# Retail statuses of purchase orders that are still awaiting delivery.
ON_ORDER_STATUSES = ("New", "Part. receipt", "Sent")

_VALUATION_COLUMNS = ("outstanding_quantity", "unit_cost", "unit_price")


def transfers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join transfer lines to their headers, adding `status` and `header_to_code`."""
    header_lookup = project(headers, *DOCUMENT, "status", header_to_code="to_code")
    return lookup(lines, header_lookup, DOCUMENT, "inner")


def outbound_transfer_quantity(transfer_lines: DataFrame) -> DataFrame:
    """Sum unshipped quantities on released `transfers` by source location, dropping zero totals."""
    released_lines = derive(
        transfer_lines.filter(IS_RELEASED), location_code="from_code"
    )
    outstanding_expr = exact_total(released_lines, "outstanding_quantity")
    return aggregate(
        released_lines, STOCK_KEY, qty_on_transfer=outstanding_expr
    ).filter("qty_on_transfer != 0")


def unshipped_inbound_lines(transfer_lines: DataFrame) -> DataFrame:
    """Return original lines of released `transfers` that are not fully shipped, in whole units."""
    arithmetic = select_arithmetic(transfer_lines, "quantity", "quantity_shipped")
    unshipped_expr = arithmetic.added("quantity", less=["quantity_shipped"])
    return project(
        transfer_lines.filter(
            f"{IS_RELEASED} AND derived_from_line_no = 0 AND {unshipped_expr} != 0"
        ),
        "company",
        "document_no",
        "line_no",
        "to_code AS location_code",
        "item_no",
        "variant_code",
        qty_unshipped=to_whole_number(unshipped_expr),
    )


def in_transit_quantity(transfer_lines: DataFrame) -> DataFrame:
    """Sum shipped minus received quantities on `transfers` by destination, keeping zero totals."""
    inbound_lines = derive(
        transfer_lines, location_code="coalesce(header_to_code, to_code)"
    )
    arithmetic = select_arithmetic(
        inbound_lines, "quantity_shipped", "quantity_received"
    )
    in_transit_expr = arithmetic.total("quantity_shipped", less="quantity_received")
    return aggregate(inbound_lines, STOCK_KEY, qty_in_transit=in_transit_expr)


def empty_transfers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return headers that have no lines, with the same header columns as `transfers`."""
    unmatched_headers = headers.join(
        project(lines, *DOCUMENT).distinct(), list(DOCUMENT), "left_anti"
    )
    return project(unmatched_headers, *DOCUMENT, "status", header_to_code="to_code")


def get_latest_versions(sales_header: DataFrame) -> DataFrame:
    """Return the latest stored version of each sales document."""
    return first_per_key(sales_header, TYPED_DOCUMENT, ["row_version DESC"])


def open_sales_quantity(
    headers: DataFrame, lines: DataFrame, join_on_full_key: bool = False
) -> DataFrame:
    """Sum outstanding items on released sales orders, net of return orders, by header location.

    Each header row joins to lines on the document number, or on the full document key if
    `join_on_full_key` is set. Stock keys whose gross quantity (orders plus returns) is zero are
    dropped.

    Both sides are pre-aggregated so that multiple document versions do not fan out the join.
    """
    join_keys = TYPED_DOCUMENT if join_on_full_key else ("document_no",)
    documents = aggregate(
        headers.filter(f"{IS_RELEASED} AND document_type IN ('Order', 'Return Order')"),
        [*TYPED_DOCUMENT, "location_code"],
        versions="count(*)",
    )
    item_totals = aggregate(
        lines.filter("line_type = 'Item'"),
        [*join_keys, "item_no", "variant_code"],
        outstanding=exact_total(lines, "outstanding_quantity"),
    )
    arithmetic = select_arithmetic(item_totals, "outstanding")
    signed_versions = "if(document_type = 'Return Order', -versions, versions)"
    open_quantity = aggregate(
        lookup(item_totals, documents, join_keys, "inner"),
        STOCK_KEY,
        qty_on_sales_order=arithmetic.total("outstanding", times=signed_versions),
        before_netting=arithmetic.total("outstanding", times="versions"),
    )
    return open_quantity.filter("before_netting != 0").drop("before_netting")


def purchase_return_quantity(
    headers: DataFrame, lines: DataFrame, join_on_full_key: bool = False
) -> DataFrame:
    """Sum line quantities on released purchase return orders, dropping zero totals.

    Unless `join_on_full_key` is set, lines with the return's number match regardless of document
    type.
    """
    join_keys = TYPED_DOCUMENT if join_on_full_key else DOCUMENT
    return_headers = project(
        headers.filter(f"{IS_RELEASED} AND document_type = 'Return Order'"), *join_keys
    )
    return_totals = aggregate(
        lookup(lines, return_headers, join_keys, "left_semi"),
        STOCK_KEY,
        qty_purchase_return=exact_total(lines, "quantity"),
    )
    return return_totals.filter("qty_purchase_return != 0")


def on_order(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum the outstanding quantity and its exact cost and retail value on released purchase orders.

    If any amount has 20 decimal places, all sums use that scale, and each line's value is rounded
    to it, half away from zero.
    """
    outstanding_lines = lookup(
        lines.filter("outstanding_quantity > 0"),
        project(_filter_open_purchase_headers(headers), *TYPED_DOCUMENT),
        TYPED_DOCUMENT,
        "left_semi",
    )
    arithmetic = select_arithmetic(lines, *_VALUATION_COLUMNS)
    return aggregate(
        _with_outstanding_values(outstanding_lines),
        STOCK_KEY,
        qty_on_order=arithmetic.total("outstanding_quantity"),
        cost_on_order=arithmetic.total_value("at_cost"),
        retail_on_order=arithmetic.total_value("at_retail"),
    )


def open_purchase_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines included in `on_order`, with their header's `vendor_no` and `due` date."""
    open_headers = project(
        _filter_open_purchase_headers(headers),
        *TYPED_DOCUMENT,
        vendor_no="party_no",
        due=parse_date("due_date"),
    )
    return lookup(
        lines.filter("outstanding_quantity > 0"), open_headers, TYPED_DOCUMENT, "inner"
    )


def overdue_purchases(headers: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open purchase lines that were due before `as_of` by vendor.

    Loads do not propagate deletes, so an order deleted at the source stays open indefinitely.
    This report surfaces those stale orders as well as late vendors.
    """
    overdue_lines = open_purchase_lines(headers, lines).filter(
        f"due BETWEEN {literal(EARLIEST_REAL_DATE)} AND date_sub({literal(as_of)}, 1)"
    )
    return aggregate(
        _with_outstanding_values(overdue_lines),
        ["company", "vendor_no"],
        orders="count(DISTINCT document_no)",
        qty_overdue=total("outstanding_quantity"),
        cost_overdue=f"CAST(sum(at_cost) AS {VALUE})",
        most_days_late=days_since("min(due)", as_of),
    )


def _filter_open_purchase_headers(purchase_header: DataFrame) -> DataFrame:
    return purchase_header.filter(
        f"{IS_RELEASED} AND document_type = 'Order' AND {is_in('retail_status', ON_ORDER_STATUSES)}"
    )


def _with_outstanding_values(lines: DataFrame) -> DataFrame:
    product = select_arithmetic(lines, *_VALUATION_COLUMNS).product
    return derive(
        lines,
        at_cost=product("outstanding_quantity", "unit_cost"),
        at_retail=product("outstanding_quantity", "unit_price"),
    )
