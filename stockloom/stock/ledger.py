"""Balances, costs, movement dates and ageing from the item ledger and value entries.

The item ledger holds signed movements, and the value entries hold the cost of each movement.
"""

from calendar import MONDAY
from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions.dates import (
    is_date_between,
    days_since,
    parse_date,
    week_start,
    weeks_since,
)
from stockloom.functions.decimals import select_arithmetic, exact_total, total
from stockloom.functions.sql import (
    any_of,
    is_in,
    comma_separated,
    literal,
    all_not_null,
)
from stockloom.grains import ENTRY, STOCK_KEY
from stockloom.operators.joins import left_join_copartitioned
from stockloom.operators.relational import aggregate, derive, project

_VALUE_COLUMNS = (
    "valued_quantity",
    "ledger_quantity",
    "invoiced_quantity",
    "cost_actual",
    "cost_expected",
    "cost_posted",
    "expected_posted",
    "cost_actual_acy",
    "cost_expected_acy",
    "cost_posted_acy",
    "expected_posted_acy",
)


def _movement_condition(entry_type: str, *document_types: str) -> str:
    """Build a SQL predicate matching the entry type and, if given, any of the document types."""
    type_condition = f"entry_type = {literal(entry_type)}"
    return (
        f"{type_condition} AND {is_in('document_type', document_types)}"
        if document_types
        else type_condition
    )


# Movement type predicates. Labels must match the source values exactly, including escapes.
# The last receipt date and the received quantity intentionally define a receipt differently.
_IS_TRANSFER_IN = _movement_condition("Transfer", "Transfer_x0020_Receipt")
_IS_RECEIPT_FOR_DATE = any_of(
    [
        _movement_condition("Purchase", " "),
        _IS_TRANSFER_IN,
        _movement_condition("Positive_x0020_Adjmt_x002E_"),
    ]
)
_IS_RECEIPT_FOR_QUANTITY = any_of(
    [
        _movement_condition("Purchase"),
        _IS_TRANSFER_IN,
        _movement_condition("Positive_x0020_Adjmt_x002E_", " "),
    ]
)
_IS_SALE_FOR_DATE = _movement_condition("Sale", "_x0020_", "Sales_x0020_Shipment")
_IS_TRANSFER_OUT = _movement_condition("Transfer", "Transfer_x0020_Shipment")
IS_SALE = _movement_condition("Sale")
IS_PURCHASE = _movement_condition("Purchase")

# Ageing bands keyed by inclusive upper bound in days. Anything older falls into OLDEST_BAND.
AGE_BANDS = {
    30: "0-30D",
    90: "1-3M",
    180: "4-6M",
    270: "7-9M",
    364: "10-12M",
    544: "13-18M",
    728: "18-24M",
}
OLDEST_BAND = "24M+"

# Ageing column -> (source date column, label prefix, label for a null date).
_AGEING_SPECS = {
    "receipt_ageing": ("last_receipt_date", "L_Rec", "Not received yet"),
    "sold_ageing": ("last_sold_date", "L_Sold", "Not sold yet"),
    "transfer_ageing": ("last_transfer_date", "L_TROut", "Not transferred yet"),
}
_AGEING_COLUMNS = tuple(
    name for label in _AGEING_SPECS for name in (label, f"{label}_rank")
)

_COST_COLUMNS = ("cost_actual", "cost_expected")


def _balance_aggregations(entries: DataFrame) -> dict[str, str]:
    arithmetic = select_arithmetic(
        entries, "quantity", "remaining_quantity", *_COST_COLUMNS
    )
    return {
        "qty_on_hand": arithmetic.total("quantity"),
        "qty_remaining": arithmetic.total("remaining_quantity"),
        **{name: arithmetic.total(name) for name in _COST_COLUMNS},
        "cost_total": arithmetic.total(*_COST_COLUMNS),
    }


def _movement_aggregations(entries: DataFrame) -> dict[str, str]:
    arithmetic = select_arithmetic(entries, "quantity")
    return {
        "first_receipt_date": "min(day) FILTER (WHERE quantity > 0)",
        "last_receipt_date": f"max(day) FILTER (WHERE {_IS_RECEIPT_FOR_DATE})",
        "last_sold_date": f"max(day) FILTER (WHERE {_IS_SALE_FOR_DATE})",
        "last_transfer_date": f"max(day) FILTER (WHERE {_IS_TRANSFER_OUT})",
        "qty_received": arithmetic.total(
            f"if({_IS_RECEIPT_FOR_QUANTITY}, quantity, NULL)"
        ),
        "qty_sold": arithmetic.total(less=f"if({IS_SALE}, quantity, NULL)"),
    }


def filter_valid_entries(item_ledger: DataFrame, last: date | None = None) -> DataFrame:
    """Keep entries with a complete stock key and a valid date up to `last`, parsed into `day`."""
    is_valid = (
        f"{all_not_null(STOCK_KEY)} AND {is_date_between('posting_date', last=last)}"
    )
    return project(item_ledger.filter(is_valid), "*", day=parse_date("posting_date"))


def ledger_entry_costs(value_entry: DataFrame) -> DataFrame:
    """Sum quantities and costs by ledger entry and the stock key they were posted to."""
    sum_exprs = {name: exact_total(value_entry, name) for name in _VALUE_COLUMNS}
    return aggregate(
        value_entry,
        [*STOCK_KEY, "ledger_entry_no"],
        **sum_exprs,
        expected_cost=sum_exprs["cost_expected"],
    )


def costs_by_entry(value_entry: DataFrame) -> DataFrame:
    """Sum actual and total cost per ledger entry across all stock keys, treating nulls as zero."""
    return aggregate(
        project(
            value_entry,
            "company",
            "cost_actual",
            "cost_expected",
            entry_no="ledger_entry_no",
        ),
        ["entry_no", "company"],
        cost_actual=total("coalesce(cost_actual, 0)"),
        cost_total=total("coalesce(cost_actual, 0) + coalesce(cost_expected, 0)"),
    )


def quantity_on_hand(item_ledger: DataFrame) -> DataFrame:
    """Sum the quantity per stock key to four decimal places, without joining costs."""
    return aggregate(item_ledger, STOCK_KEY, qty_on_hand=total("quantity"))


def stock_on_hand(item_ledger: DataFrame, value_entry: DataFrame) -> DataFrame:
    """Sum quantity and cost per stock key over all entries, regardless of date.

    A cost is included only if its stock key matches its ledger entry's. The total cost excludes
    entries with a null actual or expected cost. If any amount has 20 decimal places, all sums
    use that scale.
    """
    entries = _join_costs_on_stock_key(item_ledger, value_entry)
    return aggregate(entries, STOCK_KEY, **_balance_aggregations(entries))


def movement_history(item_ledger: DataFrame, as_of: date) -> DataFrame:
    """Return receipt, sale and outbound transfer dates and lifetime quantities per stock key."""
    entries = derive(item_ledger, day=parse_date("posting_date"))
    return with_recency(
        aggregate(entries, STOCK_KEY, **_movement_aggregations(entries)), as_of
    )


def ledger_summary(item_ledger: DataFrame, value_entry: DataFrame) -> DataFrame:
    """Compute `stock_on_hand` and the dates and quantities of `movement_history` in one scan."""
    entries = _join_costs_on_stock_key(
        derive(item_ledger, day=parse_date("posting_date")), value_entry
    )
    return aggregate(
        entries,
        STOCK_KEY,
        **_balance_aggregations(entries),
        **_movement_aggregations(entries),
    )


def weekly_summary(
    item_ledger: DataFrame, value_entry: DataFrame, first_week: date
) -> DataFrame:
    """Compute `ledger_summary` per week, so closing stock history can reuse the same scan.

    Like the item ledger, the result has `quantity` and `posting_date` columns. The date is the week
    start, or null for undated entries. Entries before `first_week` are assigned to that week.
    """
    entries = derive(
        _join_costs_on_stock_key(item_ledger, value_entry),
        day=parse_date("posting_date"),
    )
    week_expr = (
        f"greatest({week_start('day', first_week.weekday())}, {literal(first_week)})"
    )
    weekly_df = derive(
        entries, posting_date=f"if(day IS NULL, NULL, string({week_expr}))"
    )
    summary = aggregate(
        weekly_df,
        [*STOCK_KEY, "posting_date"],
        **_balance_aggregations(weekly_df) | _movement_aggregations(weekly_df),
    )
    return derive(summary, quantity="qty_on_hand")


def roll_up_weekly_summary(weekly_df: DataFrame) -> DataFrame:
    """Roll up a `weekly_summary` into the equivalent `ledger_summary`."""

    def build_agg_expr(name: str) -> str:
        if name.endswith("_date"):
            return f"min({name})" if name.startswith("first_") else f"max({name})"
        return exact_total(weekly_df, name)

    measure_columns = weekly_df.drop(*STOCK_KEY, "posting_date", "quantity").columns
    return aggregate(
        weekly_df, STOCK_KEY, **{name: build_agg_expr(name) for name in measure_columns}
    )


def with_recency(
    movements: DataFrame, as_of: date, first_weekday: int = MONDAY
) -> DataFrame:
    """Add the days or weeks elapsed since each movement date."""
    return derive(
        movements,
        days_since_sold=days_since("last_sold_date", as_of),
        days_since_transfer=days_since("last_transfer_date", as_of),
        weeks_exposed=weeks_since("first_receipt_date", as_of, first_weekday),
        weeks_since_receipt=weeks_since("last_receipt_date", as_of, first_weekday),
    )


def with_ageing(movements: DataFrame, as_of: date) -> DataFrame:
    """Add an ageing band label and a sort rank for the last receipt, sale and transfer.

    Future dates fall in the first band, and null dates rank after the last band.
    """
    bands = [*AGE_BANDS.values(), OLDEST_BAND]
    columns = {}
    for name, (date_column, prefix, null_label) in _AGEING_SPECS.items():
        age_days = days_since(date_column, as_of)
        band_index = " + ".join(
            f"int({age_days} > {max_days})" for max_days in AGE_BANDS
        )
        labels = [*(f"{prefix} ({band})" for band in bands), null_label]
        columns[f"{name}_rank"] = f"coalesce(1 + {band_index}, {len(labels)})"
        columns[name] = f"elt({name}_rank, {comma_separated(map(literal, labels))})"
    # Drop existing ageing columns first, or the labels would resolve against stale ranks.
    return derive(movements.drop(*columns), **columns)


def stock_ageing(item_ledger: DataFrame, as_of: date) -> DataFrame:
    """Return ageing labels and ranks for every stock key in the ledger."""
    ageing_df = with_ageing(movement_history(item_ledger, as_of), as_of)
    return project(ageing_df, *STOCK_KEY, *_AGEING_COLUMNS)


def _join_costs_on_stock_key(entries: DataFrame, value_entry: DataFrame) -> DataFrame:
    arithmetic = select_arithmetic(value_entry, *_COST_COLUMNS)
    costs = aggregate(
        derive(value_entry, entry_no="ledger_entry_no"),
        ["entry_no", *STOCK_KEY],
        **{name: arithmetic.total(name) for name in _COST_COLUMNS},
    )
    return left_join_copartitioned(entries, costs, ENTRY, STOCK_KEY)
