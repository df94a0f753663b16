"""Daily store sales aggregates and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions.dates import EARLIEST_REAL_DATE, parse_date
from stockloom.functions.decimals import cast_to_total, total
from stockloom.functions.sql import literal, over
from stockloom.grains import STORE
from stockloom.operators.relational import aggregate, derive, project
from stockloom.sales.till import filter_lines_by_date, aggregate_sales_by_store_day

_MALFORMED_DATE = "(sale_date IS NOT NULL AND sales_date IS NULL)"

# Number of preceding weeks in the same-weekday baseline. Must be even for `_median_expr`.
_HISTORY_WEEKS = 8


def get_store_lines(pos_sale: DataFrame, stores: DataFrame, store_no: str) -> DataFrame:
    """Return POS lines of all known stores matching `store_no`, with `store_key` and `sales_date`."""
    lines = pos_sale.filter(f"store_no = {literal(store_no)}")
    matched = lines.join(project(stores, *STORE, "store_key"), list(STORE))
    return derive(matched, sales_date=parse_date("sale_date"))


def find_malformed_dates(lines: DataFrame) -> DataFrame:
    """Return the `get_store_lines` rows that `daily_store_sales` rejects for a malformed date."""
    return lines.filter(_MALFORMED_DATE).drop("sales_date")


def aggregate_daily_with_rejects(lines: DataFrame) -> DataFrame:
    """Aggregate `get_store_lines` output by day, grouping malformed dates into `rejected` rows."""
    return aggregate(
        derive(lines, rejected=_MALFORMED_DATE),
        ["store_key", "company", "sales_date", "rejected"],
        qty_sold=total("-quantity"),
        net_sales=total("-net_amount"),
        line_count="count(*)",
    )


def daily_store_sales(daily_totals: DataFrame) -> DataFrame:
    """Return daily units and net sales from `aggregate_daily_with_rejects`, excluding rejects.

    Lines with a null date are grouped into one row.
    """
    return daily_totals.filter("NOT rejected").drop("rejected", "line_count")


def daily_sales_series(daily_sales: DataFrame) -> DataFrame:
    """Format `daily_store_sales` as a time series: timezone-naive timestamp, value and series ID."""
    return project(
        daily_sales,
        "CAST(sales_date AS timestamp_ntz) AS sales_time",
        "net_sales",
        "store_key",
        "company",
    )


def store_sales_anomalies(
    pos_sale: DataFrame, as_of: date, mad_threshold: int = 6
) -> DataFrame:
    """Return store days whose net sales are more than `mad_threshold` MADs from the expected value.

    `expected` is the median of the same weekday over the previous eight weeks and `spread` is the
    median absolute deviation (MAD), so an earlier outlier does not mask a later one. Lines are
    pre-aggregated by day, which limits each window partition to one row per date.
    """
    daily_sales = _fill_missing_days(
        aggregate_sales_by_store_day(
            filter_lines_by_date(pos_sale, EARLIEST_REAL_DATE, as_of)
        )
    )
    history_window = over(
        [*STORE, "weekday(sales_date)"],
        ["sales_date"],
        f"ROWS BETWEEN {_HISTORY_WEEKS} PRECEDING AND 1 PRECEDING",
    )
    with_history = derive(
        daily_sales, history=f"collect_list(net_sales) {history_window}"
    )
    scored = derive(
        with_history.filter(f"size(history) = {_HISTORY_WEEKS}"),
        levels="sort_array(history)",
        expected=_median_expr("levels"),
        distances="sort_array(transform(history, level -> abs(level - expected)))",
        spread=_median_expr("distances"),
    )
    return project(
        scored.filter(
            f"spread > 0 AND abs(net_sales - expected) > {mad_threshold} * spread"
        ),
        *STORE,
        "sales_date",
        "net_sales",
        expected="CAST(expected AS double)",
        spread="CAST(spread AS double)",
        direction="if(net_sales > expected, 'high', 'low')",
    )


def _fill_missing_days(daily_sales: DataFrame) -> DataFrame:
    """Return one row per store and `sales_date`, filling date gaps with zero sales."""
    with_gaps = derive(
        daily_sales, gap=f"coalesce(datediff(lead(day) {over(STORE, ['day'])}, day), 1)"
    )
    return project(
        project(with_gaps, "*", later="explode(sequence(0, gap - 1))"),
        *STORE,
        sales_date="date_add(day, later)",
        net_sales=cast_to_total("if(later = 0, net_sales, 0)"),
    )


def _median_expr(sorted_array: str) -> str:
    """Return SQL for the exact median of a sorted array of `_HISTORY_WEEKS` values."""
    midpoint = _HISTORY_WEEKS // 2
    return (
        f"(get({sorted_array}, {midpoint - 1}) + get({sorted_array}, {midpoint})) * 0.5"
    )
