"""Entry points that report on sales from a loaded warehouse or a staging area."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.tables import read_curated_tables, read_pos_lines_since
from stockloom.dimensions.conformed import Dimensions
from stockloom.parallel import run_concurrently
from stockloom.sales import (
    credit_memos,
    daily,
    documents,
    performance,
    receipts,
    shoppers,
    velocity,
)
from stockloom.sales.till import trailing_start
from stockloom.settings import (
    FINANCIAL_YEAR_START_MONTH,
    FLAGSHIP_STORE,
    REPORTING_DATE,
)
from stockloom.sources.scratch import materialize, create_scratch_dir
from stockloom.sources.stored import StoredTable
from stockloom.sources.views import publish

log = logging.getLogger(__name__)


def credit_memo_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish credit memos and their lines as a view, with blank locations filled in."""
    tables = read_curated_tables(spark, source_dir)
    fact = credit_memos.credit_memo_fact(
        tables["credit_header"], tables["credit_line"], *Dimensions(tables).places
    )
    return publish(fact, "credit_memo_fact")


def daily_store_sales(
    spark: SparkSession, source_dir: str, store_no: str = FLAGSHIP_STORE
) -> DataFrame:
    """Publish daily units and net sales for one store number as a view.

    Lines with a malformed date are excluded. Their count is logged as a warning, and they are
    published as the view `daily_store_sales_rejects`.
    """
    lines = _load_store_lines(spark, source_dir, store_no)
    publish(daily.find_malformed_dates(lines), "daily_store_sales_rejects")
    daily_totals = materialize(daily.aggregate_daily_with_rejects(lines))
    if (
        rejected_count := daily_totals.filter("rejected")
        .selectExpr("sum(line_count)")
        .first()[0]
    ):
        log.warning(
            "store %s: %d till lines rejected for a malformed date",
            store_no,
            rejected_count,
        )
    return publish(daily.daily_store_sales(daily_totals), "daily_store_sales")


def daily_sales_series(
    spark: SparkSession, source_dir: str, store_no: str = FLAGSHIP_STORE
) -> DataFrame:
    """Publish the daily net sales time series for one store number as a view."""
    daily_totals = daily.aggregate_daily_with_rejects(
        _load_store_lines(spark, source_dir, store_no)
    )
    return publish(
        daily.daily_sales_series(daily.daily_store_sales(daily_totals)),
        "daily_sales_series",
    )


def store_sales_anomalies(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find store days far from the recent weekday baseline, e.g. promotions or missing extracts."""
    return daily.store_sales_anomalies(
        read_curated_tables(spark, source_dir)["pos_sale"], as_of
    )


def trailing_net_sales(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return units sold in the last 56 days, net of credit memos, per location and variant."""
    tables = read_curated_tables(spark, source_dir)
    dimensions = Dimensions(tables)
    located_sales = _get_located_sales_since(dimensions, trailing_start(as_of))
    credit_lines = credit_memos.credit_memo_lines(
        tables["credit_header"], tables["credit_line"], *dimensions.places
    )
    return velocity.trailing_net_sales(located_sales, credit_lines, as_of)


def weekly_sales(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return units sold per location, variant and week, for this week and the previous eight."""
    dimensions = Dimensions(read_curated_tables(spark, source_dir))
    return velocity.weekly_sales(
        _get_located_sales_since(dimensions, velocity.recent_start(as_of)), as_of
    )


def weekly_sales_pivot(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Pivot recent weekly sales to columns, with their total, mean and count of selling weeks."""
    return velocity.weekly_sales_pivot(weekly_sales(spark, source_dir, as_of), as_of)


def sales_margin_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up monthly units, sales, discount and margin to every product hierarchy level."""
    tables = read_curated_tables(spark, source_dir)
    return performance.sales_margin_rollup(tables["pos_sale"], tables["item"])


def sales_versus_last_year(
    spark: SparkSession,
    source_dir: str,
    year_start_month: int = FINANCIAL_YEAR_START_MONTH,
) -> DataFrame:
    """Return each store's monthly and year-to-date sales, with monthly year-over-year growth."""
    pos_sale = read_curated_tables(spark, source_dir)["pos_sale"]
    return performance.sales_versus_last_year(pos_sale, year_start_month)


def abc_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each company's items as A, B or C by cumulative share of net sales."""
    return performance.abc_classification(
        read_curated_tables(spark, source_dir)["pos_sale"]
    )


def top_sellers(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each store's top ten items of the last 56 days, with their company-wide stock."""
    tables = read_curated_tables(spark, source_dir)
    recent_sales = read_pos_lines_since(tables, trailing_start(as_of))
    return performance.top_sellers(recent_sales, tables["item_ledger"], as_of)


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find item pairs that share at least three receipts, with their support and lift."""
    return receipts.basket_pairs(read_curated_tables(spark, source_dir)["pos_sale"])


def approx_distinct_shoppers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch of loyalty shoppers per store and month, then roll up the sketches."""
    table = StoredTable(
        spark, f"{warehouse_dir or create_scratch_dir(spark)}/gold/shopper_sketches"
    )
    table.replace(
        receipts.shopper_sketches(read_curated_tables(spark, source_dir)["pos_sale"])
    )
    return receipts.distinct_shoppers(table.read())


def approx_receipt_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of receipt value per store."""
    return receipts.receipt_quantiles(
        read_curated_tables(spark, source_dir)["pos_sale"]
    )


def shopper_value_scores(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score loyalty shoppers from 1 to 5 on recency, frequency and spend (RFM) for campaigns."""
    return shoppers.shopper_value_scores(
        read_curated_tables(spark, source_dir)["pos_sale"], as_of
    )


def document_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the status periods of each sales document, with the current one flagged."""
    return documents.document_status_history(
        read_curated_tables(spark, source_dir)["sales_header"]
    )


def _get_located_sales_since(dimensions: Dimensions, first: date) -> DataFrame:
    recent_sales, stores_and_locations = run_concurrently(
        dimensions.spark,
        lambda: read_pos_lines_since(dimensions.tables, first),
        lambda: dimensions.places,
    )
    return velocity.join_linked_locations(recent_sales, *stores_and_locations)


def _load_store_lines(spark: SparkSession, source_dir: str, store_no: str) -> DataFrame:
    tables = read_curated_tables(spark, source_dir)
    return daily.get_store_lines(
        tables["pos_sale"], materialize(Dimensions(tables).stores), store_no
    )
