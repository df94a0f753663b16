"""Tests for syncing order lines from full extracts: deletes, reinserts and restarts."""

from stockloom.curated.tables import from_staging
from stockloom.plans.full_extracts import MirroredLines
from stockloom.sources.schemas import DOC_LINE
from stockloom.sources.staging import read_staged_validated
from stockloom.stock.orders import open_sales_quantity
from tests.support.frames import collect_sorted

RESULT_COLUMNS = ("line_no", "added_in", "removed_in", "quantity")


def add_full_extract(extracts, batch_no: int, lines: dict[int, tuple]) -> None:
    """Add a full extract of one order from a map of line number to (row_version, quantity)."""
    order = {"doc_family": "sales", "document_type": "Order", "document_no": "S1"}
    for line_no, (row_version, quantity) in lines.items():
        metadata = {"batch_no": batch_no, "row_version": row_version}
        extracts.add(
            "doc_line", **order, line_no=line_no, quantity=quantity, **metadata
        )


def test_deleted_line_is_excluded_from_open_sales_quantity(spark, extracts, warehouse):
    retained_line, deleted_line = (
        {"line_no": n, "outstanding_quantity": n} for n in (1, 20)
    )
    extracts.document(
        "sales",
        "Order",
        "S1",
        retained_line,
        deleted_line,
        retained_line | {"batch_no": 2},
    )
    mirrored_lines = MirroredLines(
        read_staged_validated(spark, extracts.deliver(), DOC_LINE), warehouse
    )
    mirrored_lines.catch_up()
    merged_tables = from_staging(spark, extracts.folder)

    for tables, expected_quantity in (
        (merged_tables, 21),
        (mirrored_lines.as_curated(), 1),
    ):
        orders_df = open_sales_quantity(
            merged_tables["sales_header"], tables["sales_line"]
        )
        assert collect_sorted(orders_df, "qty_on_sales_order") == [(expected_quantity,)]
