"""Stock history: weekly closing balances and stockout periods.

Entries are pre-aggregated by stock key and week or day before any window function, so even a
heavily skewed key sends at most one row per calendar period to a task.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from stockloom.dimensions.conformed import Dimensions
from stockloom.functions.dates import (
    date_id,
    date_of_id,
    id_of_date,
    start_of_week,
    week_start,
    weekly_dates,
)
from stockloom.functions.decimals import (
    cast_to_total,
    round_to_two_places,
    total,
    sum_or_zero,
)
from stockloom.functions.sql import CUMULATIVE_FRAME, literal, over
from stockloom.grains import ENTRY, ITEM, LOCATION, STOCK_KEY, VARIANT
from stockloom.operators.joins import join_one_to_one, lookup
from stockloom.operators.keys import UNKNOWN_KEY, key_or_unknown
from stockloom.operators.relational import aggregate, derive, project
from stockloom.pricing.weekly import lowest_weekly_prices
from stockloom.sales.velocity import recent_weeks
from stockloom.stock.ledger import costs_by_entry, filter_valid_entries


def get_history_weeks(dimensions: Dimensions, history_start: date) -> list[date]:
    """Return the start date of each week spanning `history_start` through the reporting date."""
    as_of = dimensions.as_of
    first_weekday = dimensions.first_weekday
    if history_start > as_of:
        raise ValueError(
            f"the history starts on {history_start}, after the reporting date {as_of}"
        )
    return weekly_dates(
        first_weekday, start_of_week(history_start, first_weekday), as_of
    )


def closing_stock_intervals(
    item_ledger: DataFrame,
    history_weeks: Sequence[date],
    flow_columns: Sequence[str] = (),
    start_week_column: str | None = None,
) -> DataFrame:
    """Compute run-length encoded closing stock: one row per stock key and week with entries.

    `history_weeks` comes from `get_history_weeks`; earlier entries form the opening balance of its
    first week. `closing_stock` is valid for `weeks` weeks from the start date `week`. Each of
    `flow_columns` is summed over that week's entries only. `start_week_column` optionally names
    a column holding a later first week for each stock key.
    """
    first_week = history_weeks[0]
    next_week = history_weeks[-1] + timedelta(weeks=1)
    entries = filter_valid_entries(item_ledger, last=next_week - timedelta(days=1))
    entry_week = week_start("day", first_week.weekday())
    weekly_changes = aggregate(
        derive(
            entries,
            week=f"greatest({entry_week}, {start_week_column or literal(first_week)})",
        ),
        [*STOCK_KEY, "week"],
        change=sum_or_zero("quantity"),
        **{name: sum_or_zero(f"if(day >= week, {name}, 0)") for name in flow_columns},
    )
    interval_end = f"lead(week, 1, {literal(next_week)}) {over(STOCK_KEY, ['week'])}"
    intervals = derive(
        weekly_changes,
        closing_stock=cast_to_total(
            f"sum(change) {over(STOCK_KEY, ['week'], CUMULATIVE_FRAME)}"
        ),
        weeks=f"CAST(datediff({interval_end}, week) div 7 AS int)",
    )
    return intervals.drop("change")


def weekly_stock_to_intervals(weekly_stock: DataFrame) -> DataFrame:
    """Convert `weekly_closing_stock` rows to the `closing_stock_intervals` format."""
    return project(
        weekly_stock, *STOCK_KEY, "closing_stock", week=date_of_id("date_id"), weeks="1"
    )


def weekly_closing_stock(dimensions: Dimensions, history_start: date) -> DataFrame:
    """Compute weekly net movement, cost, closing stock and prices per stock key.

    Each key has a row for every week since its first entry. Weeks are keyed by their start date
    and use the lowest weekly price as of their Saturday.
    """
    tables = dimensions.tables
    history_weeks = get_history_weeks(dimensions, history_start)
    entries = with_entry_costs(tables["item_ledger"], tables["value_entry"])
    return weekly_closing_stock_from_entries(dimensions, entries, history_weeks)


def filter_to_weeks(weekly_stock: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Filter `weekly_closing_stock` rows to the first through the last of `weeks`, inclusive."""
    return weekly_stock.filter(
        f"date_id BETWEEN {id_of_date(weeks[0])} AND {id_of_date(weeks[-1])}"
    )


def with_entry_costs(item_ledger: DataFrame, value_entry: DataFrame) -> DataFrame:
    """Add `cost_actual` and `cost_total` to ledger entries."""
    return join_one_to_one(item_ledger, costs_by_entry(value_entry), ENTRY)


def opening_balance_entries(weekly_stock: DataFrame) -> DataFrame:
    """Build a backdated entry per stock key holding its opening balance for the week `since`.

    `weekly_stock` holds the stored rows plus each key's `since`. A key with no row in the
    preceding week has no earlier entries.
    """
    previous_week_stock = weekly_stock.filter(
        f"date_id = {date_id('date_sub(since, 7)')}"
    )
    entry_columns = {
        "posting_date": "string(date_sub(since, 1))",
        "quantity": "closing_stock",
    }
    return project(previous_week_stock, *STOCK_KEY, "since", **entry_columns)


def weekly_closing_stock_from_entries(
    dimensions: Dimensions,
    entries: DataFrame,
    history_weeks: Sequence[date],
    start_week_column: str | None = None,
) -> DataFrame:
    """Compute `weekly_closing_stock` from the output of `with_entry_costs`.

    Opening balances are handled as in `closing_stock_intervals`.
    """
    tables = dimensions.tables
    flow_columns = ("quantity", "cost_total", "cost_actual")
    intervals = closing_stock_intervals(
        entries, history_weeks, flow_columns, start_week_column
    )
    first_week = history_weeks[0]
    last_day = history_weeks[-1] + timedelta(days=6)
    weekly_prices = lowest_weekly_prices(
        tables["item_variant"],
        tables["item"],
        tables["sales_price"],
        first_week,
        last_day,
    )
    locations = project(
        dimensions.location_lookup, *LOCATION, "location_key"
    ).distinct()
    intervals = lookup(intervals, locations, LOCATION)
    intervals = lookup(intervals, project(tables["item"], *ITEM, "item_key"), ITEM)
    intervals = lookup(intervals, weekly_prices, VARIANT)
    weekly_stock = derive(
        project(intervals, "*", later="explode(sequence(0, weeks - 1))"),
        first_day="date_add(week, 7 * later)",
        week_no=f"int(datediff(first_day, {literal(first_week)}) div 7)",
    )
    return project(
        weekly_stock,
        *STOCK_KEY,
        date_id=date_id("first_day"),
        **{
            key: key_or_unknown(key)
            for key in ("location_key", "item_key", "variant_key")
        },
        **{name: cast_to_total(f"if(later = 0, {name}, 0)") for name in flow_columns},
        closing_stock="closing_stock",
        variant_price="variant_prices[week_no]",
        item_price="item_prices[week_no]",
    )


def closing_stock_pivot(intervals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Pivot `closing_stock_intervals` into one column per recent week.

    Also computes the average closing stock and the number of weeks in stock over all weeks.
    Only stock keys with a known location, item and variant are included. A key is counted once
    for each store that shares its location.
    """
    pivoted = closing_stock_by_location(intervals, dimensions)
    for table_name, natural_key in (("item_variant", VARIANT), ("item", ITEM)):
        known_keys = project(dimensions.tables[table_name], *natural_key)
        pivoted = lookup(pivoted, known_keys, natural_key, "left_semi")
    return pivoted


def closing_stock_by_location(
    intervals: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Like `closing_stock_pivot`, but keep unknown products for callers that join to products."""
    week_columns = {
        f"closing_week_{weeks_ago}": sum_or_zero(
            f"if({literal(week_date)} BETWEEN week AND last_week, closing_stock, NULL)"
        )
        for weeks_ago, week_date in enumerate(
            recent_weeks(dimensions.as_of, dimensions.first_weekday)
        )
    }
    with_last_week = derive(intervals, last_week="date_add(week, 7 * (weeks - 1))")
    locations = dimensions.location_lookup.filter(f"location_key != {UNKNOWN_KEY}")
    return aggregate(
        lookup(with_last_week, project(locations, *LOCATION), LOCATION, "inner"),
        STOCK_KEY,
        **week_columns,
        closing_avg=round_to_two_places(
            f"{total('closing_stock * weeks')} / int(sum(weeks))"
        ),
        weeks_with_stock="sum(if(closing_stock > 0, weeks, 0))",
    )


def stockout_spells(item_ledger: DataFrame, as_of: date) -> DataFrame:
    """Find the periods up to `as_of` in which a previously stocked key was out of stock."""
    entries = filter_valid_entries(item_ledger, last=as_of)
    daily_changes = aggregate(
        entries, [*STOCK_KEY, "day"], change=sum_or_zero("quantity")
    )
    cumulative_window = over(STOCK_KEY, ["day"], CUMULATIVE_FRAME)
    balances = derive(
        daily_changes,
        balance=f"sum(change) {cumulative_window}",
        next_day=f"lead(day) {over(STOCK_KEY, ['day'])}",
    )
    # Gaps and islands: all days in one stockout share the same running count of in-stock days.
    with_spell_ids = derive(
        balances, spell=f"count_if(balance > 0) {cumulative_window}"
    )
    spells = aggregate(
        with_spell_ids.filter("balance <= 0 AND spell > 0"),
        [*STOCK_KEY, "spell"],
        out_date="min(day)",
        restock_date="max_by(next_day, day)",
        lowest_balance=cast_to_total("min(balance)"),
    )
    exclusive_end = literal(as_of + timedelta(days=1))
    return project(
        spells,
        *STOCK_KEY,
        "out_date",
        "restock_date",
        f"datediff(coalesce(restock_date, {exclusive_end}), out_date) AS days_out",
        "lowest_balance",
    )
