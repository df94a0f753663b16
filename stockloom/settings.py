"""Business defaults for the entry points. Each one can be overridden by an argument."""

from datetime import date
from types import MappingProxyType

# The as-of date for reports. No job reads the system clock, so reruns are deterministic.
REPORTING_DATE = date(2024, 6, 12)

# Weekly price and stock histories begin with the week containing this date.
HISTORY_START = date(2023, 6, 1)

FINANCIAL_YEAR_START_MONTH = 3

# The catalog database in which stored tables are registered.
NAMESPACE = "retail"

# The store whose daily sales feed the sales time series.
FLAGSHIP_STORE = "5600"

# Short company names used in reports.
COMPANY_ALIASES = MappingProxyType(
    {
        "Ozmerra Apparel PROD": "Ozmerra",
        "Brindlevo Shoes PROD": "Brindlevo",
        "Kestwyth Outdoor PROD": "Kestwyth",
    }
)
