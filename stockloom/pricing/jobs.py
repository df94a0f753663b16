"""Entry points for pricing jobs, which read from a loaded warehouse or a staging area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.tables import read_curated_tables
from stockloom.functions.dates import one_month_after
from stockloom.pricing import elasticity, in_force, markdowns, timeline, weekly
from stockloom.settings import HISTORY_START, REPORTING_DATE
from stockloom.sources.views import publish


def active_variant_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the undated public price and markdown flag per variant, as used by the stock mart."""
    return in_force.active_variant_price(
        read_curated_tables(spark, source_dir)["sales_price"]
    )


def active_item_price(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the item-level public price and markdown flag in effect on the reporting date."""
    return in_force.active_item_price(
        read_curated_tables(spark, source_dir)["sales_price"], as_of
    )


def weekly_item_pricing(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORTING_DATE,
    history_start: date = HISTORY_START,
    latest_only: bool = False,
) -> DataFrame:
    """Publish a view of every variant's public prices on each Saturday, up to a month ahead."""
    tables = read_curated_tables(spark, source_dir)
    prices = weekly.weekly_item_pricing(
        tables["item_variant"],
        tables["item"],
        tables["sales_price"],
        history_start,
        one_month_after(as_of),
        latest_only,
    )
    return publish(prices, "weekly_item_pricing")


def price_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the public price list into non-overlapping intervals per item and variant."""
    return timeline.price_timeline(
        read_curated_tables(spark, source_dir)["sales_price"]
    )


def price_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each POS line's charged price with the public price on its sale date."""
    tables = read_curated_tables(spark, source_dir)
    price_history = timeline.price_timeline(tables["sales_price"])
    return timeline.price_at_sale(tables["pos_sale"], price_history)


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly unit sales per division, for markdown planning."""
    tables = read_curated_tables(spark, source_dir)
    return elasticity.price_elasticity(tables["pos_sale"], tables["item"])


def markdown_results(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report units, sales, margin and sell-through around each item's first markdown."""
    tables = read_curated_tables(spark, source_dir)
    return markdowns.markdown_results(
        tables["sales_price"], tables["pos_sale"], tables["item_ledger"], as_of
    )
