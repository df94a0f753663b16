"""Entry points for inventory queries against a loaded warehouse or a staging area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.tables import Tables, read_curated_tables
from stockloom.dimensions.conformed import Dimensions
from stockloom.operators.relational import union_by_name
from stockloom.plans.gold import current_weekly_stock
from stockloom.settings import HISTORY_START, REPORTING_DATE
from stockloom.sources.views import publish
from stockloom.stock import (
    average_cost,
    history,
    holds,
    ledger,
    ledger_fact,
    mart,
    orders,
    position,
    promises,
    provenance,
    replenishment,
    roll_forward,
    valuation,
)
from stockloom.stock.measures import StockMeasures
from stockloom.stock.rules import CORRECTED


def current_stock(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the stock mart (position, prices, ageing and recent sales) as a view."""
    dimensions = Dimensions(read_curated_tables(spark, source_dir), as_of)
    return publish(mart.current_stock(dimensions), "current_stock")


def current_stock_corrected(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the stock mart with all corrections: one row per stock key, safe to aggregate."""
    dimensions = Dimensions(read_curated_tables(spark, source_dir), as_of)
    return publish(mart.current_stock(dimensions, CORRECTED), "current_stock_corrected")


def current_stock_precise(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish the stock mart at the source's full 20 decimal places, for reconciliation."""
    dimensions = Dimensions(read_curated_tables(spark, source_dir), as_of)
    return publish(mart.current_stock_precise(dimensions), "current_stock_precise")


def current_stock_detail(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORTING_DATE,
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Publish the stock mart, enriched with names and weekly closing stock, as a view.

    Reuses the warehouse's persisted weekly history if it is up to date.
    """
    dimensions = Dimensions(read_curated_tables(spark, source_dir), as_of)
    weekly_stock = current_weekly_stock(source_dir, dimensions, history_start)
    detail = mart.current_stock_detail(dimensions, history_start, weekly_stock)
    return publish(detail, "current_stock_detail")


def available_stock(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return stock net of holds, commitments and unposted sales, using the mart's rules."""
    return position.available_stock(
        Dimensions(read_curated_tables(spark, source_dir), as_of)
    )


def available_stock_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return available stock without double counting and net of purchase returns."""
    return position.available_stock_corrected(
        Dimensions(read_curated_tables(spark, source_dir))
    )


def stock_on_hand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the on-hand quantity and its actual and expected cost per location and variant."""
    tables = read_curated_tables(spark, source_dir)
    return ledger.stock_on_hand(tables["item_ledger"], tables["value_entry"])


def ledger_entry_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish total quantities and costs per stock movement as a view."""
    costs = ledger.ledger_entry_costs(
        read_curated_tables(spark, source_dir)["value_entry"]
    )
    return publish(costs, "ledger_entry_costs")


def item_ledger_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish stock movements with dimension keys, type IDs and costs as a view."""
    fact = ledger_fact.item_ledger_fact(
        Dimensions(read_curated_tables(spark, source_dir))
    )
    return publish(fact, "item_ledger_fact")


def movement_history(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return last receipt, sale and transfer dates and lifetime totals per location and variant."""
    return ledger.movement_history(
        read_curated_tables(spark, source_dir)["item_ledger"], as_of
    )


def stock_ageing(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return ageing bands for the last receipt, sale and transfer per location and variant."""
    return ledger.stock_ageing(
        read_curated_tables(spark, source_dir)["item_ledger"], as_of
    )


def outbound_transfer_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unshipped quantities on released transfers by source location."""
    return orders.outbound_transfer_quantity(
        _transfers(read_curated_tables(spark, source_dir))
    )


def unshipped_inbound_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inbound transfer lines that have not been fully shipped."""
    return orders.unshipped_inbound_lines(
        _transfers(read_curated_tables(spark, source_dir))
    )


def in_transit_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return in-transit quantities by destination. Transfers without lines have a null item."""
    tables = read_curated_tables(spark, source_dir)
    empty_transfers = orders.empty_transfers(
        tables["transfer_header"], tables["transfer_line"]
    )
    return orders.in_transit_quantity(
        union_by_name([_transfers(tables), empty_transfers])
    )


def open_sales_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return outstanding quantities on released sales orders, net of return orders."""
    tables = read_curated_tables(spark, source_dir)
    return orders.open_sales_quantity(tables["sales_header"], tables["sales_line"])


def purchase_return_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quantity on released purchase return orders per location and variant."""
    tables = read_curated_tables(spark, source_dir)
    return orders.purchase_return_quantity(
        tables["purchase_header"], tables["purchase_line"]
    )


def on_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return outstanding purchase quantities with their cost and retail value."""
    tables = read_curated_tables(spark, source_dir)
    return orders.on_order(tables["purchase_header"], tables["purchase_line"])


def overdue_purchases(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return overdue purchase totals and the maximum days overdue per vendor."""
    tables = read_curated_tables(spark, source_dir)
    return orders.overdue_purchases(
        tables["purchase_header"], tables["purchase_line"], as_of
    )


def quality_hold_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quantity on quality hold per location and variant."""
    return holds.quality_hold_quantity(read_curated_tables(spark, source_dir)["lot"])


def reserved_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return reserved stock not already covered by a released transfer or sales document."""
    tables = read_curated_tables(spark, source_dir)
    return holds.reserved_quantity(
        tables["reservation"], tables["transfer_header"], tables["sales_header"]
    )


def unposted_pos_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return POS quantities not yet posted to the item ledger."""
    tables = read_curated_tables(spark, source_dir)
    lines = holds.with_unposted_count(tables["pos_sale"], tables["pos_status"])
    return holds.unposted_quantity(
        holds.join_locations_by_store_no(lines, Dimensions(tables).location_lookup)
    )


def closing_stock_pivot(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORTING_DATE,
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Pivot the last eight weeks of closing stock into columns, with a count of weeks in stock."""
    dimensions = Dimensions(read_curated_tables(spark, source_dir), as_of)
    weekly_stock = current_weekly_stock(source_dir, dimensions, history_start)
    if weekly_stock is None:
        weeks = history.get_history_weeks(dimensions, history_start)
        intervals = history.closing_stock_intervals(
            dimensions.tables["item_ledger"], weeks
        )
    else:
        intervals = history.weekly_stock_to_intervals(weekly_stock)
    return history.closing_stock_pivot(intervals, dimensions)


def stockout_spells(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return stockout periods for variants that a location previously stocked."""
    return history.stockout_spells(
        read_curated_tables(spark, source_dir)["item_ledger"], as_of
    )


def stock_valuation(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Value on-hand and in-transit stock at cost and at retail per location and division."""
    tables = read_curated_tables(spark, source_dir)
    in_transit = orders.in_transit_quantity(_transfers(tables))
    return valuation.stock_valuation(
        tables["item_ledger"], in_transit, tables["item"], tables["sales_price"], as_of
    )


def aged_stock_summary(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return stock value and sell-through by division and ageing band."""
    tables = read_curated_tables(spark, source_dir)
    return valuation.aged_stock_summary(
        tables["item_ledger"], tables["value_entry"], tables["item"], as_of
    )


def weeks_of_cover(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return weeks of cover at the recent sales rate and the order quantity for eight weeks."""
    tables = read_curated_tables(spark, source_dir)
    measures = StockMeasures(Dimensions(tables, as_of))
    return replenishment.weeks_of_cover(
        measures.trailing_sales(),
        tables["item_ledger"],
        measures.in_transit(),
        measures.on_order(),
    )


def stock_rebalancing_plan(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Propose transfers from overstocked to understocked locations, based on their sales."""
    item_ledger = read_curated_tables(spark, source_dir)["item_ledger"]
    return replenishment.stock_rebalancing_plan(item_ledger, as_of)


def promise_sales_orders(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Allocate stock and purchases to open sales order lines, with a promise date or shortfall."""
    tables = read_curated_tables(spark, source_dir)
    return promises.promise_sales_orders(
        promises.open_sales_lines(tables["sales_header"], tables["sales_line"]),
        orders.open_purchase_lines(tables["purchase_header"], tables["purchase_line"]),
        tables["item_ledger"],
        as_of,
    )


def stock_roll_forward(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the monthly stock roll-forward and turnover per location and division."""
    tables = read_curated_tables(spark, source_dir)
    return roll_forward.stock_roll_forward(
        tables["item_ledger"], tables["value_entry"], tables["item"], as_of
    )


def fifo_issue_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match stock issues to receipts in FIFO order and compute the days held."""
    return provenance.fifo_issue_matching(
        read_curated_tables(spark, source_dir)["item_ledger"]
    )


def trace_stock_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each transfer receipt back to its original inbound ledger entry."""
    return provenance.trace_stock_origin(
        read_curated_tables(spark, source_dir)["item_ledger"]
    )


def moving_average_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the perpetual weighted-average unit cost and cost of sales per item."""
    tables = read_curated_tables(spark, source_dir)
    return average_cost.moving_average_cost(
        tables["item_ledger"], tables["value_entry"]
    )


def _transfers(tables: Tables) -> DataFrame:
    return orders.transfers(tables["transfer_header"], tables["transfer_line"])
