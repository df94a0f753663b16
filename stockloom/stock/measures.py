"""Builds each stock measure from its curated tables with the configured corrections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stockloom.curated.tables import read_pos_lines_since
from stockloom.dimensions.conformed import Dimensions
from stockloom.functions.dates import is_date_between
from stockloom.functions.decimals import exact_total
from stockloom.grains import STORE
from stockloom.operators.relational import aggregate, derive
from stockloom.parallel import locked_cached_property
from stockloom.sales import velocity
from stockloom.sales.credit_memos import credit_memo_lines
from stockloom.sources.scratch import materialize
from stockloom.stock import history, holds, ledger, orders
from stockloom.stock.rules import ESTABLISHED, Corrections


class StockMeasures:
    """Stock measures computed from curated tables, with the configured corrections applied.

    Each method returns at most one row per stock key and reads only the data it needs.
    """

    def __init__(
        self, dimensions: Dimensions, corrections: Corrections = ESTABLISHED
    ) -> None:
        self.dimensions = dimensions
        self.corrections = corrections
        self._tables = dimensions.tables
        self._recent_start = velocity.recent_start(
            dimensions.as_of, dimensions.first_weekday
        )

    def on_hand(self) -> DataFrame:
        """Return on-hand balances and costs."""
        return ledger.stock_on_hand(
            self._tables["item_ledger"], self._tables["value_entry"]
        )

    def ledger(self) -> DataFrame:
        """Return balances, costs and movement dates."""
        return ledger.ledger_summary(
            self._tables["item_ledger"], self._tables["value_entry"]
        )

    def ledger_and_closing_stock(self, weeks: Sequence[date]) -> list[DataFrame]:
        """Compute the `ledger` measures and the closing stock pivot in one scan of the ledgers."""
        ledgers = self._tables["item_ledger"], self._tables["value_entry"]
        summary = materialize(ledger.weekly_summary(*ledgers, weeks[0]))
        intervals = history.closing_stock_intervals(summary, weeks)
        pivot = history.closing_stock_by_location(intervals, self.dimensions)
        return [ledger.roll_up_weekly_summary(summary), pivot]

    def on_transfer(self) -> DataFrame:
        """Return the quantity awaiting shipment to another location."""
        return orders.outbound_transfer_quantity(self.transfers)

    def in_transit(self) -> DataFrame:
        """Return the quantity in transit from another location."""
        return orders.in_transit_quantity(self.transfers)

    def quality_hold(self) -> DataFrame:
        """Return the quantity on quality hold."""
        return holds.quality_hold_quantity(self._tables["lot"])

    def on_sales_order(self) -> DataFrame:
        """Return the quantity committed to open sales orders."""
        return orders.open_sales_quantity(
            self._sales_header,
            self._tables["sales_line"],
            self.corrections.whole_document_key,
        )

    def on_order(self) -> DataFrame:
        """Return the quantity and value outstanding on purchase orders."""
        return orders.on_order(
            self._tables["purchase_header"], self._tables["purchase_line"]
        )

    def purchase_returns(self) -> DataFrame:
        """Return the quantity on purchase return orders."""
        return orders.purchase_return_quantity(
            self._tables["purchase_header"],
            self._tables["purchase_line"],
            self.corrections.whole_document_key,
        )

    def reserved(self) -> DataFrame:
        """Return the reserved quantity not covered by released documents."""
        return holds.reserved_quantity(
            self._tables["reservation"],
            self._tables["transfer_header"],
            self._sales_header,
            self.corrections.own_company_reservations,
        )

    def unposted(self) -> DataFrame:
        """Return POS sales not yet posted to the ledger."""
        if self.corrections.unposted_by_till_line:
            lines_with_location = velocity.join_default_location(
                self._counted_lines, self._tables["store"]
            )
        else:
            lines_with_location = holds.join_locations_by_store_no(
                self._counted_lines, self.dimensions.location_lookup
            )
        return holds.unposted_quantity(lines_with_location)

    def weekly_sales(self) -> DataFrame:
        """Pivot recent POS sales into one column per week."""
        as_of = self.dimensions.as_of
        first_weekday = self.dimensions.first_weekday
        pivot_weeks_only = self.corrections.only_weeks_shown
        weeks_back = (
            velocity.PIVOT_WEEKS - 1 if pivot_weeks_only else velocity.WEEKS_BACK
        )
        weekly_df = velocity.weekly_sales(
            self._located_sales,
            as_of,
            weeks_back,
            first_weekday,
            self.corrections.whole_weeks,
        )
        return velocity.weekly_sales_pivot(weekly_df, as_of, first_weekday)

    def trailing_sales(self) -> DataFrame:
        """Return net units sold in the trailing period."""
        credit_lines = credit_memo_lines(
            self._tables["credit_header"],
            self._tables["credit_line"],
            self.dimensions.store_lookup,
            self.locations,
        )
        return velocity.trailing_net_sales(
            self._located_sales, credit_lines, self.dimensions.as_of
        )

    @locked_cached_property
    def locations(self) -> DataFrame:
        """Location keys and names, duplicated per linked store unless `one_row_per_key` is set."""
        locations = self.dimensions.location_lookup.drop("store_key")
        return locations.distinct() if self.corrections.one_row_per_key else locations

    @locked_cached_property
    def transfers(self) -> DataFrame:
        """Transfer lines with their header's status and destination."""
        return self._transfers()

    def _transfers(self) -> DataFrame:
        return orders.transfers(
            self._tables["transfer_header"], self._tables["transfer_line"]
        )

    @locked_cached_property
    def _sales_header(self) -> DataFrame:
        headers = self._tables["sales_header"]
        return (
            orders.get_latest_versions(headers)
            if self.corrections.latest_sales_header
            else headers
        )

    @property
    def _counted_lines(self) -> DataFrame:
        pos_tables = self._tables["pos_sale"], self._tables["pos_status"]
        return holds.with_unposted_count(
            *pos_tables, self.corrections.unposted_by_till_line
        )

    @property
    def _recent_lines(self) -> DataFrame:
        return read_pos_lines_since(self._tables, self._recent_start)

    @locked_cached_property
    def _located_sales(self) -> DataFrame:
        if self.corrections.sales_at_default_location:
            lines_with_location = velocity.join_default_location(
                self._recent_lines, self._tables["store"]
            )
            return lines_with_location.fillna(
                velocity.UNKNOWN_LOCATION, "location_code"
            )
        return velocity.join_linked_locations(
            self._recent_lines, *self.dimensions.places
        )


class SharedStockMeasures(StockMeasures):
    """Stock measures that materialize shared inputs once, for computing several together."""

    def _transfers(self) -> DataFrame:
        return materialize(super()._transfers())

    @locked_cached_property
    def _counted_lines(self) -> DataFrame:
        # Pre-aggregate POS lines in one scan to a grain shared by unposted, weekly and trailing sales.
        is_recent = is_date_between("sale_date", self._recent_start)
        lines = derive(
            super()._counted_lines, sale_date=f"if({is_recent}, sale_date, NULL)"
        )
        filtered_lines = lines.filter("times_unposted > 0 OR sale_date IS NOT NULL")
        grain = [*STORE, "item_no", "variant_code", "sale_date", "times_unposted"]
        return materialize(
            aggregate(
                filtered_lines, grain, quantity=exact_total(filtered_lines, "quantity")
            )
        )

    @property
    def _recent_lines(self) -> DataFrame:
        return self._counted_lines
