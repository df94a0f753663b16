"""Defines the reporting (gold) tables and refreshes them from the curated layer."""

from collections.abc import Callable, Sequence
from datetime import date
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.entities import ENTITIES
from stockloom.curated.tables import Tables
from stockloom.dimensions.conformed import Dimensions
from stockloom.functions.dates import id_of_date, one_month_after
from stockloom.functions.decimals import total
from stockloom.operators.relational import aggregate
from stockloom.parallel import parallel_map
from stockloom.plans.closing_weeks import restate_weeks
from stockloom.plans.fact_months import store_ledger_fact
from stockloom.plans.freshness import (
    AS_OF,
    BUILT_FROM,
    LEDGERS,
    PLACES,
    PRODUCTS,
    Origin,
    first_repriced_day,
    recorded_origin,
)
from stockloom.plans.mart_refresh import restate_mart
from stockloom.pricing.weekly import price_dates, weekly_item_pricing
from stockloom.sales.credit_memos import credit_memo_fact
from stockloom.sources.stored import StoredTable
from stockloom.stock.history import (
    get_history_weeks,
    filter_to_weeks,
    weekly_closing_stock,
)

LAYER = "gold"

CURRENT_STOCK = "current_stock"
LEDGER_FACT = "item_ledger_fact"
WEEKLY_PRICING = "weekly_item_pricing"
WEEKLY_STOCK = "weekly_closing_stock"

# The curated source tables of each gold table, with the slowest builds listed first.
SOURCES = {
    WEEKLY_STOCK: (*LEDGERS, *PLACES, *PRODUCTS, "sales_price"),
    WEEKLY_PRICING: (*PRODUCTS, "sales_price"),
    CURRENT_STOCK: tuple(ENTITIES),
    LEDGER_FACT: (*LEDGERS, *PLACES, *PRODUCTS),
    "credit_memo_fact": ("credit_header", "credit_line", *PLACES),
    "dim_item_variant": ("item_variant", "sales_price"),
    "dim_item": ("item",),
    "dim_location": PLACES,
    "dim_store": ("company", "store"),
    "dim_company": ("company",),
}

# Builders for tables that are refreshed incrementally by stock key.
INCREMENTAL_BUILDERS = {WEEKLY_STOCK: restate_weeks, CURRENT_STOCK: restate_mart}

# Builders for tables that are fully overwritten on refresh.
_FULL_REFRESH_BUILDERS: dict[str, Callable[[Dimensions], DataFrame]] = {
    "credit_memo_fact": lambda dimensions: credit_memo_fact(
        dimensions.tables["credit_header"],
        dimensions.tables["credit_line"],
        *dimensions.places,
    ),
    "dim_item_variant": attrgetter("variants"),
    "dim_item": attrgetter("items"),
    "dim_location": attrgetter("locations"),
    "dim_store": attrgetter("stores"),
    "dim_company": attrgetter("companies"),
}


def gold_table(spark: SparkSession, warehouse_dir: str, table_name: str) -> StoredTable:
    """Return a handle to a gold table in the warehouse."""
    return StoredTable(spark, f"{warehouse_dir}/{LAYER}/{table_name}")


def store_weekly_pricing(
    table: StoredTable,
    curated_tables: Tables,
    start_date: date,
    end_date: date,
    origin: Origin | None = None,
) -> None:
    """Overwrite only the price partitions for the Saturdays from `start_date` to `end_date`."""
    prices_df = weekly_item_pricing(
        curated_tables["item_variant"],
        curated_tables["item"],
        curated_tables["sales_price"],
        start_date,
        end_date,
    )
    table.replace_partitions(
        prices_df, "price_date", price_dates(start_date, end_date), {BUILT_FROM: origin}
    )


def pricing_control_totals(prices_df: DataFrame) -> DataFrame:
    """Return row counts and price sums per Saturday and company, for reconciling runs."""
    return aggregate(
        prices_df,
        ["price_date", "company"],
        row_count="count(*)",
        priced_rows="count(variant_price)",
        item_price_sum=total("item_price"),
        variant_price_sum=total("variant_price"),
    )


def store_weekly_stock(
    table: StoredTable, dimensions: Dimensions, start_date: date
) -> None:
    """Overwrite only the closing stock partitions from the week of `start_date` onwards."""
    week_ids = map(id_of_date, get_history_weeks(dimensions, start_date))
    table.replace_partitions(
        weekly_closing_stock(dimensions, start_date), "date_id", week_ids
    )


def current_weekly_stock(
    warehouse_dir: str, dimensions: Dimensions, history_start: date
) -> DataFrame | None:
    """Return the stored closing stock if it is current for these dates and sources, else None."""
    table = gold_table(dimensions.spark, warehouse_dir, WEEKLY_STOCK)
    previous_origin = recorded_origin(table)
    if not previous_origin or previous_origin != build_origin(
        WEEKLY_STOCK, dimensions, history_start
    ):
        return None
    return filter_to_weeks(table.read(), get_history_weeks(dimensions, history_start))


def build_gold(
    warehouse_dir: str,
    dimensions: Dimensions,
    history_start: date,
    table_names: Sequence[str] = tuple(SOURCES),
) -> dict[str, StoredTable]:
    """Refresh gold tables from a warehouse's curated tables and return them by name.

    Tables with unchanged sources and settings are skipped. The stock mart and stock history are
    recomputed only for stale stock keys, weekly prices from the first stale week, and the ledger
    fact for stale months. Each table is updated atomically, so a failed build leaves its previous
    version readable.
    """
    spark = dimensions.spark
    curated_tables = dimensions.tables

    def refresh_table(table_name: str) -> StoredTable:
        table = gold_table(spark, warehouse_dir, table_name)
        previous_origin = recorded_origin(table)
        origin = build_origin(table_name, dimensions, history_start)
        if previous_origin == origin:
            return table
        if table_name in INCREMENTAL_BUILDERS:
            restatement = INCREMENTAL_BUILDERS[table_name](table, dimensions, origin)
            restatement.store(restatement.after)
        elif table_name == LEDGER_FACT:
            store_ledger_fact(table, dimensions, origin)
        elif table_name == WEEKLY_PRICING:
            start_date = first_repriced_day(curated_tables, previous_origin, origin)
            store_weekly_pricing(
                table,
                curated_tables,
                start_date,
                one_month_after(dimensions.as_of),
                origin,
            )
        else:
            table.replace(
                _FULL_REFRESH_BUILDERS[table_name](dimensions),
                progress={BUILT_FROM: origin},
            )
        return table

    return dict(
        zip(table_names, parallel_map(spark, refresh_table, table_names), strict=True)
    )


def build_origin(
    table_name: str, dimensions: Dimensions, history_start: date
) -> Origin:
    """Return the current source versions and settings that a gold table depends on."""
    as_of = dimensions.as_of
    date_settings = {
        WEEKLY_STOCK: {"first": history_start, "last": as_of},
        WEEKLY_PRICING: {"first": history_start, "last": one_month_after(as_of)},
        **dict.fromkeys([CURRENT_STOCK, "dim_item_variant"], {AS_OF: as_of}),
    }
    return {
        **dimensions.tables.versions(SOURCES[table_name]),
        **{
            setting: day.isoformat()
            for setting, day in date_settings.get(table_name, {}).items()
        },
        "company_aliases": dict(dimensions.company_aliases),
        "excluded_location_keys": sorted(dimensions.excluded_location_keys),
        "first_weekday": int(dimensions.first_weekday),
    }
