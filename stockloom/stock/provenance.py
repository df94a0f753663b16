"""Stock provenance: match issues to receipts and trace transfers to their origin."""

from pyspark.sql import DataFrame

from stockloom.functions.decimals import cast_to_total
from stockloom.grains import STOCK_KEY
from stockloom.operators.allocation import allocate_fifo
from stockloom.operators.ancestry import trace_roots
from stockloom.operators.relational import project
from stockloom.stock.ledger import filter_valid_entries


def fifo_issue_matching(item_ledger: DataFrame) -> DataFrame:
    """Allocate each issue to receipts with the same stock key in FIFO order.

    An issue may match a later receipt, which makes `days_held` negative. Any unmatched quantity
    is returned as an extra row with a null receipt.
    """
    sort_columns = ["day", "entry_no"]
    entries = project(
        filter_valid_entries(item_ledger), *STOCK_KEY, *sort_columns, "quantity"
    )
    return project(
        allocate_fifo(
            entries,
            STOCK_KEY,
            order=sort_columns,
            quantity="quantity",
            details=sort_columns,
        ),
        *STOCK_KEY,
        issue_entry_no="demand.entry_no",
        receipt_entry_no="supply.entry_no",
        quantity=cast_to_total("quantity"),
        days_held="datediff(demand.day, supply.day)",
    )


def trace_stock_origin(item_ledger: DataFrame) -> DataFrame:
    """Trace each transfer receipt back to its originating ledger entry, with no depth limit."""
    traced = trace_roots(
        item_ledger,
        ["company"],
        node="entry_no",
        parent="nullif(applies_to_entry, 0)",
        starts="entry_type = 'Transfer' AND quantity > 0",
        details=["entry_no", "entry_type", "location_code"],
    )
    return project(
        traced,
        "company",
        "entry_no",
        origin_entry_no="root.entry_no",
        origin_entry_type="root.entry_type",
        origin_location_code="root.location_code",
        hops="CAST(hops AS int)",
        in_loop="root IS NULL",
    )
