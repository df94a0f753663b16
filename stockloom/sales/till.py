"""Point-of-sale (POS) line filters and aggregations shared by several reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from stockloom.functions.dates import is_date_between, parse_date
from stockloom.functions.decimals import sum_or_zero
from stockloom.grains import STORE
from stockloom.operators.relational import aggregate, project

POSTED = "Posted"

# The length of the lookback period for "recent sales".
TRAILING_DAYS = 56


def trailing_start(as_of: date) -> date:
    """Return the first day of the trailing period that ends on `as_of`."""
    return as_of - timedelta(days=TRAILING_DAYS - 1)


def filter_lines_by_date(
    pos_sale: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep lines with a valid date within the given inclusive bounds, and parse it into `day`."""
    filtered_lines = pos_sale.filter(is_date_between("sale_date", first, last))
    return project(filtered_lines, "*", day=parse_date("sale_date"))


def units_sold(pos_sale: DataFrame) -> DataFrame:
    """Return item sale lines with a valid date, adding positive `units`. Refunds are excluded."""
    sales = filter_lines_by_date(
        pos_sale.filter("quantity < 0 AND item_no IS NOT NULL")
    )
    return project(sales, "*", units="-quantity")


def aggregate_sales_by_store_day(lines: DataFrame) -> DataFrame:
    """Compute `net_sales` per store and `day`. Days without lines are omitted."""
    return aggregate(lines, [*STORE, "day"], net_sales=sum_or_zero("-net_amount"))
