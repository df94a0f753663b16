"""Monthly stock roll-forward: opening balance, movements by type and closing balance."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions.dates import EARLIEST_REAL_DATE, month_start, parse_date
from stockloom.functions.decimals import (
    cast_to_total,
    or_zero,
    safe_divide,
    sum_or_zero,
)
from stockloom.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    is_in,
    literal,
    over,
)
from stockloom.grains import ENTRY, ITEM, LOCATION
from stockloom.operators.joins import join_one_to_one, lookup
from stockloom.operators.relational import aggregate, derive, project, union_by_name

_ACCOUNT_KEY = (*LOCATION, "division")
_ITEMIZED_ENTRY_TYPES = ("Purchase", "Sale", "Transfer")
_MOVEMENT_TYPES = (*map(str.lower, _ITEMIZED_ENTRY_TYPES), "other")
_MEASURES = ("qty", "cost")


def stock_roll_forward(
    item_ledger: DataFrame, value_entry: DataFrame, item: DataFrame, as_of: date
) -> DataFrame:
    """Roll quantity and cost forward per location, division and month, through the `as_of` month.

    Each account has a row for every month since its first dated entry. Entries without a valid date
    count toward its opening balance. Costs take their date and location from the value entry and
    their movement type from the ledger entry. `stock_turn` is the cost of sales divided by the
    month's average stock cost.
    """
    as_of_month = literal(as_of.replace(day=1))
    movements = _monthly_movements(item_ledger, value_entry, item, as_of)
    running_totals = {}
    for measure in _MEASURES:
        net_change = f"sum({' + '.join(f'{measure}_{movement_type}' for movement_type in _MOVEMENT_TYPES)})"
        running_totals[f"{measure}_before"] = or_zero(
            f"{net_change} {over(_ACCOUNT_KEY, ['month'], PRECEDING_FRAME)}"
        )
        running_totals[f"{measure}_after"] = (
            f"{net_change} {over(_ACCOUNT_KEY, ['month'], CUMULATIVE_FRAME)}"
        )
    balances = derive(
        movements,
        **running_totals,
        following=f"lead(month) {over(_ACCOUNT_KEY, ['month'])}",
    )

    # Forward-fill months with no movements. Undated entries get their own row only if the account
    # has no dated entries.
    fill_start = f"coalesce(month, {as_of_month})"
    fill_end = f"coalesce(add_months(following, -1), {as_of_month})"
    filled_balances = project(
        balances.filter("month IS NOT NULL OR following IS NULL"),
        "*",
        stock_month=f"explode(sequence({fill_start}, {fill_end}, INTERVAL 1 MONTH))",
    )
    columns = {}
    for measure in _MEASURES:
        columns[f"{measure}_opening"] = (
            f"if(stock_month = month, {measure}_before, {measure}_after)"
        )
        for movement_type in _MOVEMENT_TYPES:
            columns[f"{measure}_{movement_type}"] = (
                f"if(stock_month = month, {measure}_{movement_type}, 0)"
            )
        columns[f"{measure}_closing"] = f"{measure}_after"
    totals = {name: cast_to_total(expression) for name, expression in columns.items()}
    return derive(
        project(filled_balances, *_ACCOUNT_KEY, "stock_month", **totals),
        stock_turn=f"2 * {safe_divide('-cost_sale', 'cost_opening + cost_closing')}",
    )


def _monthly_movements(
    item_ledger: DataFrame, value_entry: DataFrame, item: DataFrame, as_of: date
) -> DataFrame:
    """Sum quantity and cost by movement type per account and `month` (null for undated entries)."""
    posting_columns = (*LOCATION, "item_no", "posting_date")
    costs = aggregate(
        derive(value_entry, entry_no="ledger_entry_no"),
        ["entry_no", *posting_columns],
        cost=f"sum({or_zero('cost_actual')} + {or_zero('cost_expected')})",
    )
    typed_costs = join_one_to_one(
        costs, project(item_ledger, *ENTRY, "entry_type"), ENTRY
    )
    entries = derive(
        union_by_name(
            [
                project(item_ledger, *posting_columns, "entry_type", qty="quantity"),
                typed_costs,
            ]
        ),
        day=parse_date("posting_date"),
        month=f"if(day >= {literal(EARLIEST_REAL_DATE)}, {month_start('day')}, NULL)",
        kind=f"if({is_in('entry_type', _ITEMIZED_ENTRY_TYPES)}, lower(entry_type), 'other')",
    )
    month_end = as_of.replace(day=monthrange(as_of.year, as_of.month)[1])
    movement_sums = {
        f"{measure}_{movement_type}": f"sum(if(kind = {literal(movement_type)}, {measure}, NULL))"
        for measure in _MEASURES
        for movement_type in _MOVEMENT_TYPES
    }
    by_item = aggregate(
        entries.filter(f"day IS NULL OR day <= {literal(month_end)}"),
        [*LOCATION, "item_no", "month"],
        **movement_sums,
    )
    with_division = lookup(by_item, project(item, *ITEM, "division"), ITEM)
    return aggregate(
        with_division,
        [*_ACCOUNT_KEY, "month"],
        **{name: sum_or_zero(name) for name in movement_sums},
    )
