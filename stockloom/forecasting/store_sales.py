"""Four-week forecast of daily net sales per store, with prediction intervals."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.forecasting.horizon import HORIZON_DAYS, horizon_end
from stockloom.functions.dates import days_since
from stockloom.functions.decimals import (
    cast_to_total,
    or_zero,
    safe_divide,
    sum_or_zero,
)
from stockloom.functions.sql import literal, over
from stockloom.grains import STORE
from stockloom.operators.relational import aggregate, derive, project, union_by_name
from stockloom.sales.till import filter_lines_by_date, aggregate_sales_by_store_day
from stockloom.sources.scratch import materialize

# Lookback windows for estimating a store's current sales level and standard deviation.
_LEVEL_DAYS = 28
_STDDEV_DAYS = 84
# At this many trading days, a store's weekday seasonality and the all-store one have equal weight.
_SHRINKAGE_DAYS = 364

# The half-width of a 95% interval, in standard deviations.
_INTERVAL_Z_SCORE = 1.96

# Window over a store's seven weekdays, ordered so that floating-point sums are deterministic.
_ALL_WEEKDAYS_WINDOW = over(
    STORE, ["weekday"], "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def forecast_store_sales(pos_sale: DataFrame, cut_off: date) -> DataFrame:
    """Forecast daily sales after the cut-off for every store that has traded, alongside actuals.

    The forecast is the store's recent sales level times a weekday seasonality factor estimated
    from its full history. The prediction interval is based on the store's recent residuals and
    is wider on busier weekdays.
    """
    daily_sales = materialize(
        aggregate_sales_by_store_day(
            filter_lines_by_date(pos_sale, last=horizon_end(cut_off))
        )
    )
    weekday_stats = _aggregate_by_weekday(
        daily_sales.filter(f"day <= {literal(cut_off)}"), cut_off
    )
    model = _with_error_stddev(_with_level_and_factor(weekday_stats))
    forecasts = derive(
        project(model, "*", weeks_ahead=f"explode(sequence(1, {HORIZON_DAYS // 7}))"),
        day=f"date_add({literal(cut_off)}, 7 * weeks_ahead - weekday)",
    )
    return project(
        forecasts.join(daily_sales, [*STORE, "day"], "left"),
        *STORE,
        sales_date="day",
        actual=cast_to_total(or_zero("net_sales")),
        forecast="forecast",
        lower=f"forecast - {_INTERVAL_Z_SCORE} * spread",
        upper=f"forecast + {_INTERVAL_Z_SCORE} * spread",
    )


def _aggregate_by_weekday(daily_sales: DataFrame, cut_off: date) -> DataFrame:
    """Compute exact sums for all seven weekdays of each store; the cut-off falls on weekday 0."""
    with_weekday = derive(
        daily_sales, age=days_since("day", cut_off), weekday="age % 7"
    )
    weekday_spine = project(
        project(daily_sales, *STORE).distinct(),
        *STORE,
        weekday="explode(sequence(0, 6))",
    )
    squared_sales = "CAST(pow(net_sales, 2) AS decimal(38,4))"
    return aggregate(
        union_by_name([with_weekday, weekday_spine]),
        [*STORE, "weekday"],
        oldest="max(age)",
        trading_days="count(age)",
        pattern_sales=sum_or_zero("greatest(net_sales, 0)"),
        level_sales=sum_or_zero(f"if(age < {_LEVEL_DAYS}, net_sales, NULL)"),
        spread_sales=sum_or_zero(f"if(age < {_STDDEV_DAYS}, net_sales, NULL)"),
        spread_squares=or_zero(
            f"double(sum(if(age < {_STDDEV_DAYS}, {squared_sales}, NULL)))"
        ),
    )


def _with_level_and_factor(weekday_stats: DataFrame) -> DataFrame:
    """Add the weekday `factor` and the `forecast`.

    The factor shrinks the store's weekday seasonality towards that of all stores. The more days
    a store has traded, the more weight its own seasonality gets.
    """
    all_store_sales = aggregate(
        weekday_stats, ["weekday"], group_sales="sum(pattern_sales)"
    )
    with_totals = derive(
        weekday_stats.join(all_store_sales, "weekday"),
        days_open=f"max(oldest) {_ALL_WEEKDAYS_WINDOW} + 1",
        days_traded=f"sum(trading_days) {_ALL_WEEKDAYS_WINDOW}",
        own_week=f"sum(pattern_sales) {_ALL_WEEKDAYS_WINDOW}",
        group_week=f"sum(group_sales) {_ALL_WEEKDAYS_WINDOW}",
        recent_sales=f"sum(level_sales) {_ALL_WEEKDAYS_WINDOW}",
    )
    return derive(
        with_totals,
        group_share=f"coalesce({safe_divide('group_sales', 'group_week')}, 1 / 7)",
        own_share=f"coalesce({safe_divide('pattern_sales', 'own_week')}, group_share)",
        trust=f"days_traded / (days_traded + {_SHRINKAGE_DAYS})",
        factor="7 * (trust * own_share + (1 - trust) * group_share)",
        forecast=f"factor * double(recent_sales) / least(days_open, {_LEVEL_DAYS})",
    )


def _with_error_stddev(weekday_stats: DataFrame) -> DataFrame:
    """Add the standard deviation of the daily error, treating missing days as zero sales."""
    errors = derive(
        weekday_stats,
        days_seen=f"least(days_open, {_STDDEV_DAYS})",
        times_seen="(days_seen - weekday + 6) div 7",
        squared_error="spread_squares - forecast * (2 * spread_sales - times_seen * forecast)",
    )
    variance = f"greatest(sum(squared_error) {_ALL_WEEKDAYS_WINDOW}, 0) / greatest(days_seen - 1, 1)"
    level_uncertainty_factor = f"1 + 1 / least(days_open, {_LEVEL_DAYS})"
    return derive(
        errors, spread=f"sqrt({variance} * factor * ({level_uncertainty_factor}))"
    )
