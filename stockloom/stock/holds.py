"""Ledger stock that is unavailable for sale: on quality hold, reserved, or sold but unposted."""

from pyspark.sql import DataFrame

from stockloom.functions.decimals import select_arithmetic, exact_total
from stockloom.functions.sql import literal, over
from stockloom.grains import LOCATION, STOCK_KEY, STORE, POS_LINE, POS_BUCKET_KEY
from stockloom.operators.joins import exclude_not_in, left_join_copartitioned, lookup
from stockloom.operators.relational import aggregate, derive, project, union_by_name
from stockloom.sales.till import POSTED
from stockloom.stock.orders import IS_RELEASED

# The legacy mart joins POS lines to statuses on the bucket key and these columns, not the terminal.
_ITEM_VARIANT_KEY = ("item_no", "variant_code")


def quality_hold_quantity(lot: DataFrame) -> DataFrame:
    """Sum the quantity of lots awaiting quality control, at their last known location."""
    held_lots = derive(
        lot.filter("qc_required = 'True'"), location_code="last_location_code"
    )
    return aggregate(
        held_lots, STOCK_KEY, qty_quality_hold=exact_total(held_lots, "quantity")
    )


def reserved_quantity(
    reservation: DataFrame,
    transfer_header: DataFrame,
    sales_header: DataFrame,
    match_on_company: bool = False,
) -> DataFrame:
    """Sum reserved demand that matches no released transfer or sales document, omitting zeros.

    Unless `match_on_company` is set, a reservation can match a document from any company, and one
    with a null source is excluded whenever any document is released (SQL NOT IN semantics).
    """
    released_documents = union_by_name(
        project(headers.filter(IS_RELEASED), "company", source_id="document_no")
        for headers in (transfer_header, sales_header)
    )
    demand = reservation.filter("is_positive = 'False'")
    if match_on_company:
        unmatched_demand = lookup(
            demand, released_documents.distinct(), ["company", "source_id"], "left_anti"
        )
    else:
        unmatched_demand = exclude_not_in(demand, released_documents, "source_id")
    arithmetic = select_arithmetic(unmatched_demand, "quantity")
    reserved_expr = arithmetic.magnitude(arithmetic.total("quantity"))
    return aggregate(unmatched_demand, STOCK_KEY, qty_reserved=reserved_expr).filter(
        "qty_reserved != 0"
    )


def with_unposted_count(
    pos_sale: DataFrame, pos_status: DataFrame, match_on_pos_line: bool = False
) -> DataFrame:
    """Add `times_unposted`, the number of times each POS line counts as not posted to the ledger.

    By default, as in the legacy mart, a line counts once if no status row matches, otherwise once
    per match whose status is neither null nor posted. With `match_on_pos_line`, a line counts once
    unless its own status row is posted.

    Both tables are bucketed by `POS_BUCKET_KEY`, and every step here partitions by that key alone
    to avoid a shuffle. Each bucket key value has at most one row per terminal in its store.
    """
    if match_on_pos_line:
        posted = pos_status.filter(f"status = {literal(POSTED)}")
        statuses = project(posted, *POS_LINE, pending="0")
        extra_join_keys = ["terminal_no"]
    else:
        statuses = _count_pending_statuses(pos_status)
        extra_join_keys = _ITEM_VARIANT_KEY
    lines = left_join_copartitioned(pos_sale, statuses, POS_BUCKET_KEY, extra_join_keys)
    return derive(lines, times_unposted="coalesce(pending, 1)").drop("pending")


def _count_pending_statuses(pos_status: DataFrame) -> DataFrame:
    """Count `pending` status rows per bucket key, item and variant, partitioned by bucket key."""
    bucket_window = over(POS_BUCKET_KEY, _ITEM_VARIANT_KEY)
    peer_window = over(
        POS_BUCKET_KEY, _ITEM_VARIANT_KEY, "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    )
    pending_counts = project(
        pos_status,
        *POS_BUCKET_KEY,
        *_ITEM_VARIANT_KEY,
        pending=f"count_if(status != {literal(POSTED)}) {peer_window}",
        is_first=f"rank() {bucket_window} = row_number() {bucket_window}",
    )
    return pending_counts.filter("is_first").drop("is_first")


def join_locations_by_store_no(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join POS lines to every location dimension row whose code equals their store number."""
    return lines.join(
        project(locations, *LOCATION, store_no="location_code"), list(STORE), "left"
    )


def unposted_quantity(lines: DataFrame) -> DataFrame:
    """Sum the signed unposted quantity of POS lines that have `times_unposted` and a location."""
    unposted = lines.filter("times_unposted > 0")
    unposted_expr = select_arithmetic(unposted, "quantity").total(
        "quantity", times="times_unposted"
    )
    return aggregate(unposted, STOCK_KEY, qty_unposted=unposted_expr)
