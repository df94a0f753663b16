"""Four-week unit demand forecast per item."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.forecasting.horizon import HORIZON_DAYS, horizon_end
from stockloom.forecasting.linear import fit_linear_predictor
from stockloom.functions.dates import days_since
from stockloom.functions.decimals import sum_or_zero
from stockloom.functions.sql import literal, over
from stockloom.grains import ITEM
from stockloom.operators.relational import aggregate, derive, project
from stockloom.sales.till import units_sold
from stockloom.sources.scratch import materialize

# Aggregation periods for units sold, as inclusive ranges of days before the cut-off (day 0).
_PERIODS = {
    "actual_units": (-HORIZON_DAYS, -1),
    "last_week": (0, 6),
    "last_fortnight": (0, 13),
    "recent_units": (0, 27),
    "month_before": (28, 55),
    "two_months_before": (56, 83),
}

_LEVEL = "double(1 + recent_units)"

# The label is actual / (actual + scale), so its odds are actual / scale. It is nearly linear for
# typical changes and stays below 1 for outliers, such as a barcode scanned as a quantity, so no
# training examples need to be clipped or dropped.
_OUTCOME_SCALE = f"(10 * {_LEVEL})"
_LABEL = f"actual_units / (actual_units + {_OUTCOME_SCALE})"

_FEATURES = (
    *(
        f"ln((1 + {run_rate}) / {_LEVEL})"
        for run_rate in (
            "4 * last_week",
            "2 * last_fortnight",
            "month_before",
            "two_months_before",
        )
    ),
    f"1 / {_LEVEL}",
    *(f"days_on_sale < {threshold}" for threshold in (14, 28, 56, 112, 224)),
)


def forecast_item_demand(pos_sale: DataFrame, cut_off: date) -> DataFrame:
    """Forecast units for each item that sold in the twelve weeks up to the cut-off.

    A fractional logistic regression, trained on all items and all earlier four-week periods,
    predicts the period-over-period sales ratio from the recent trend and the item's time on sale.
    If no model can be fitted, the forecast falls back to the last period's units.
    """
    snapshots = materialize(_build_snapshots(pos_sale, cut_off))
    predictor = fit_linear_predictor(
        snapshots.filter("periods_back > 0"),
        "binomial",
        label=_LABEL,
        features=_FEATURES,
        weight=f"ln(1 + {_LEVEL})",
    )
    forecast = (
        f"{_OUTCOME_SCALE} * exp({predictor})" if predictor else "double(recent_units)"
    )
    return project(
        snapshots.filter("periods_back = 0"),
        *ITEM,
        "recent_units",
        "actual_units",
        forecast_units=forecast,
    )


def _build_snapshots(pos_sale: DataFrame, cut_off: date) -> DataFrame:
    """Build feature snapshots of recently sold items at the cut-off and `periods_back` before it."""
    sales_lines = units_sold(pos_sale).filter(f"day <= {literal(horizon_end(cut_off))}")
    # All periods are whole weeks aligned to the cut-off, so pre-aggregating by week is lossless.
    weekly_sales = aggregate(
        derive(sales_lines, age=days_since("day", cut_off), week="floor(age / 7)"),
        [*ITEM, "week"],
        units="sum(units)",
        age="max(age)",
    )
    # Each week contributes to the label of one cut-off and to the features of the next three.
    label_period = f"int(floor(age / {HORIZON_DAYS})) + 1"
    with_launch_age = derive(weekly_sales, launch_age=f"max(age) {over(ITEM)}")
    weeks_by_cut_off = derive(
        project(
            with_launch_age,
            "*",
            periods_back=f"explode(sequence({label_period} - 3, {label_period}))",
        ),
        age=f"age - periods_back * {HORIZON_DAYS}",
    )
    snapshots = aggregate(
        weeks_by_cut_off.filter("periods_back >= 0"),
        [*ITEM, "periods_back"],
        days_on_sale=f"max(launch_age - periods_back * {HORIZON_DAYS})",
        **{
            name: sum_or_zero(f"if(age BETWEEN {min_age} AND {max_age}, units, NULL)")
            for name, (min_age, max_age) in _PERIODS.items()
        },
    )
    return snapshots.filter("recent_units + month_before + two_months_before > 0")
