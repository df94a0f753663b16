"""Recent units sold per stock key, over the trailing period and by week."""

from calendar import MONDAY
from datetime import date, timedelta

from pyspark.sql import DataFrame

from stockloom.functions.dates import end_of_week, start_of_week, week_start
from stockloom.functions.decimals import select_arithmetic, negated_total
from stockloom.functions.sql import literal
from stockloom.grains import STOCK_KEY, STORE
from stockloom.operators.relational import aggregate, derive, project
from stockloom.sales.till import filter_lines_by_date, trailing_start

# The number of weeks pivoted into columns, including the current week.
PIVOT_WEEKS = 8
# Full weeks before the current week that weekly sales cover: one more than the pivot shows.
WEEKS_BACK = 8

# Placeholder location for sales whose store is unknown or has no default location.
UNKNOWN_LOCATION = "(unknown)"


def recent_start(as_of: date, first_weekday: int = MONDAY) -> date:
    """Return the earliest date needed for weekly or trailing sales."""
    first_week = start_of_week(as_of, first_weekday) - timedelta(weeks=WEEKS_BACK)
    return min(first_week, trailing_start(as_of))


def join_linked_locations(
    pos_sale: DataFrame, stores: DataFrame, locations: DataFrame
) -> DataFrame:
    """Repeat each POS line in full for every `location_code` of its store (null if it has none)."""
    with_store = pos_sale.join(
        project(stores, *STORE, "store_key"), list(STORE), "left"
    )
    return with_store.join(
        project(locations, "store_key", "location_code"), "store_key", "left"
    )


def join_default_location(pos_sale: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's default location as `location_code`, keeping one row per POS line."""
    default_locations = project(stores, *STORE, location_code="default_location")
    return pos_sale.join(default_locations, list(STORE), "left")


def trailing_net_sales(
    located_sales: DataFrame, credit_memos: DataFrame, as_of: date
) -> DataFrame:
    """Sum units sold per stock key since the start of the trailing period, net of credited items.

    `located_sales` holds POS lines with a location. Lines dated after `as_of` are included.
    """
    start_date = trailing_start(as_of)
    sale_lines = filter_lines_by_date(located_sales, start_date)
    credit_lines = credit_memos.filter(f"""posting_date >= {literal(start_date)}
            AND line_type = 'Item' AND quantity != 0 AND location_code != ''""")
    all_lines = project(sale_lines, *STOCK_KEY, "quantity").union(
        project(credit_lines, *STOCK_KEY, "quantity")
    )
    return aggregate(
        all_lines, STOCK_KEY, qty_sold_56_days=negated_total(all_lines, "quantity")
    )


def weekly_sales(
    located_sales: DataFrame,
    as_of: date,
    weeks_back: int = WEEKS_BACK,
    first_weekday: int = MONDAY,
    whole_weeks: bool = False,
) -> DataFrame:
    """Sum weekly units sold per stock key for the week of `as_of` and `weeks_back` prior weeks.

    `located_sales` holds POS lines with a location. A week that spans two years produces a row
    per year, unless `whole_weeks` assigns it entirely to the year of its first day.
    """
    start_date = start_of_week(as_of, first_weekday) - timedelta(weeks=weeks_back)
    lines = filter_lines_by_date(
        located_sales, start_date, end_of_week(as_of, first_weekday)
    )
    year_expr = "year(week_start)" if whole_weeks else "year(day)"
    weekly_totals = aggregate(
        derive(
            lines, week_start=week_start("day", first_weekday), sales_year=year_expr
        ),
        [*STOCK_KEY, "week_start", "sales_year"],
        qty_sold=negated_total(lines, "quantity"),
    )
    return project(
        weekly_totals,
        *STOCK_KEY,
        "week_start",
        "weekofyear(date_add(week_start, 3)) AS week_number",
        "sales_year",
        "concat('Week_', date_format(week_start, 'MM_dd_yyyy')) AS week_label",
        "qty_sold",
    )


def recent_weeks(as_of: date, first_weekday: int) -> list[date]:
    """Return the start dates of the pivoted weeks, most recent first."""
    current_week = start_of_week(as_of, first_weekday)
    return [
        current_week - timedelta(weeks=weeks_ago) for weeks_ago in range(PIVOT_WEEKS)
    ]


def weekly_sales_pivot(
    weekly_totals: DataFrame, as_of: date, first_weekday: int = MONDAY
) -> DataFrame:
    """Pivot `weekly_sales` into one column per recent week.

    The total, mean and count of selling weeks cover all input weeks, even those not pivoted.
    """
    arithmetic = select_arithmetic(weekly_totals, "qty_sold")
    week_columns = {
        f"sold_week_{weeks_ago}": arithmetic.total(
            f"if(week_start = {literal(week)}, qty_sold, 0)"
        )
        for weeks_ago, week in enumerate(recent_weeks(as_of, first_weekday))
    }
    return aggregate(
        weekly_totals,
        STOCK_KEY,
        **week_columns,
        sold_total=arithmetic.total("qty_sold"),
        sold_weekly_avg=arithmetic.mean("qty_sold"),
        weeks_with_sales="count_if(qty_sold > 0)",
    )
