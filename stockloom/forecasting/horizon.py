"""The forecast horizon shared by all forecasts."""

from datetime import date, timedelta

HORIZON_DAYS = 28


def horizon_end(cut_off: date) -> date:
    """Return the last day of the forecast horizon for a cut-off."""
    return cut_off + timedelta(days=HORIZON_DAYS)


def backtest_cut_off(as_of: date) -> date:
    """Return the latest cut-off whose forecasts can be compared with actuals on `as_of`."""
    return as_of - timedelta(days=HORIZON_DAYS)
