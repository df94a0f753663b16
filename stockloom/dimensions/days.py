"""Daily calendar and date dimension."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions import dates
from stockloom.functions.sql import literal, over
from stockloom.operators.relational import derive, project


def build_calendar_days(
    df: DataFrame, date_column: str, year_start_month: int
) -> DataFrame:
    """Build one row per day for every year from the earliest to the latest in `date_column`.

    A financial year is named for the year in which it ends. Trading periods contain whole weeks:
    each week is assigned to the month and year of its Thursday.
    """
    year = f"year({dates.parse_date(date_column)})"
    year_range = project(
        df.filter(dates.is_date_between(date_column, dates.EARLIEST_REAL_DATE)),
        first_year=f"min({year})",
        last_year=f"max({year})",
    )
    years = project(year_range, year="explode(sequence(first_year, last_year))")
    days = project(
        years,
        date_day="explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31)))",
    )
    thursday = f"date_add({dates.week_start('date_day')}, 3)"
    return project(
        days,
        date_id=dates.date_id("date_day"),
        date_day="date_day",
        day_of_week_id="weekday(date_day) + 1",
        week_start=dates.week_start("date_day"),
        month_id=dates.month_id("date_day"),
        financial_year=dates.financial_year("date_day", year_start_month),
        financial_month=dates.financial_month("date_day", year_start_month),
        trading_year=f"year({thursday})",
        trading_month_id=dates.month_id(thursday),
    )


def dim_date(calendar: DataFrame, as_of: date) -> DataFrame:
    """Build the date dimension with trading month position, a today flag and prior-year month end.

    The prior financial year's month end is populated only on the last day of a month. Accepts any
    calendar with the columns of `build_calendar_days`, even if `date_day` is a string.
    """
    if dict(calendar.dtypes)["date_day"] == "string":
        calendar = derive(calendar, date_day=dates.parse_calendar_date("date_day"))
    trading_month_keys = ["trading_year", "trading_month_id"]
    prior_year_window = over(
        ["financial_month", "ends_month"],
        ["financial_year"],
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING",
    )
    with_prior_year = derive(
        derive(calendar, ends_month="date_day = last_day(date_day)"),
        last_year=f"if(ends_month, max(struct(date_day, date_id)) {prior_year_window}, NULL)",
    )
    return project(
        with_prior_year,
        "date_id",
        "date_day",
        "financial_year",
        "financial_month",
        *trading_month_keys,
        week_of_year="weekofyear(date_day)",
        days_in_trading_month=f"CAST(count(*) {over(trading_month_keys)} AS int)",
        trading_day_of_month=f"row_number() {over(trading_month_keys, ['date_id'])}",
        month_end_last_year="last_year.date_day",
        month_end_last_year_id="last_year.date_id",
        leap_date="0",
        is_today=f"if(date_day = {literal(as_of)}, 1, 0)",
    )


def build_calendar_periods(calendar: DataFrame) -> DataFrame:
    """Derive each day's calendar, financial and trading period IDs and labels for drill-down.

    Financial weeks are seven-day blocks from the first day of the financial year. For a year with
    a different start, such as a tax year, apply this to a separate `build_calendar_days` result.
    """
    financial_year_start = "add_months(trunc(date_day, 'month'), 1 - financial_month)"
    return project(
        calendar,
        "date_id",
        "date_day",
        "day_of_week_id",
        day_name="dayname(date_day)",
        is_weekend="int(day_of_week_id >= 6)",
        day_of_month="day(date_day)",
        day_of_quarter="datediff(date_day, trunc(date_day, 'quarter')) + 1",
        day_of_year="dayofyear(date_day)",
        week_of_month="int(ceil(day_of_month / 7))",
        month_id="month_id",
        month_of_quarter="(month(date_day) - 1) % 3 + 1",
        month_label="concat(monthname(date_day), ' ', year(date_day))",
        quarter_id="year(date_day) * 10 + quarter(date_day)",
        quarter_label="concat('Q', quarter(date_day), ' ', year(date_day))",
        civil_year="year(date_day)",
        financial_week=f"int(datediff(date_day, {financial_year_start}) div 7) + 1",
        financial_month_id="financial_year * 100 + financial_month",
        financial_quarter="int(ceil(financial_month / 3))",
        financial_quarter_label="concat('FY', financial_year, ' Q', financial_quarter)",
        financial_year="financial_year",
        trading_week_id="trading_year * 100 + weekofyear(date_day)",
        trading_week_label="format_string('%d-W%02d', trading_year, weekofyear(date_day))",
        trading_month_id="trading_month_id",
        same_weekday_last_year="date_sub(date_day, 364)",
    )
