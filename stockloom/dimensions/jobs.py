"""Entry points that each build one dimension and publish it as a view of the same name.

`source_dir` can be a loaded warehouse or a staging area.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.tables import read_curated_tables
from stockloom.dimensions import days, organisation
from stockloom.dimensions.conformed import Dimensions
from stockloom.quality.constraints import require_unique
from stockloom.settings import (
    COMPANY_ALIASES,
    FINANCIAL_YEAR_START_MONTH,
    REPORTING_DATE,
)
from stockloom.sources.schemas import ITEM_LEDGER
from stockloom.sources.scratch import create_scratch_dir
from stockloom.sources.staging import read_staged
from stockloom.sources.stored import StoredTable
from stockloom.sources.views import publish


def dim_company(
    spark: SparkSession, source_dir: str, aliases: Mapping[str, str] = COMPANY_ALIASES
) -> DataFrame:
    """Publish the company dimension with the short names used in reports."""
    dimensions = Dimensions(
        read_curated_tables(spark, source_dir), company_aliases=aliases
    )
    return publish(dimensions.companies, "dim_company")


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the store dimension with company and open/closed status, plus an unknown member."""
    return publish(
        Dimensions(read_curated_tables(spark, source_dir)).stores, "dim_store"
    )


def dim_store_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the bridge table between stores and locations."""
    store_location = read_curated_tables(spark, source_dir)["store_location"]
    return publish(
        organisation.dim_store_location(store_location), "dim_store_location"
    )


def dim_location(
    spark: SparkSession, source_dir: str, excluded_keys: Collection[int] = ()
) -> DataFrame:
    """Publish the location dimension: one row per store-location pair, plus an unknown member."""
    dimensions = Dimensions(
        read_curated_tables(spark, source_dir), excluded_location_keys=excluded_keys
    )
    return publish(dimensions.locations, "dim_location")


def dim_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the item dimension with the item master's values unchanged."""
    return publish(Dimensions(read_curated_tables(spark, source_dir)).items, "dim_item")


def dim_item_variant(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Publish item variants (colour and size) with their current public price and markdown flag."""
    dimensions = Dimensions(read_curated_tables(spark, source_dir), as_of)
    return publish(dimensions.variants, "dim_item_variant")


def build_calendar(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    year_start_month: int = FINANCIAL_YEAR_START_MONTH,
) -> DataFrame:
    """Write a calendar table covering every year the staged ledger spans, and read it back."""
    table = StoredTable(
        spark, f"{warehouse_dir or create_scratch_dir(spark)}/silver/calendar"
    )
    table.replace(
        _build_ledger_calendar(spark, staging_dir, year_start_month),
        check=lambda df: require_unique(df, ["date_id"]),
    )
    return table.read()


def dim_date(
    spark: SparkSession,
    staging_dir: str,
    as_of: date = REPORTING_DATE,
    year_start_month: int = FINANCIAL_YEAR_START_MONTH,
) -> DataFrame:
    """Publish the ledger's date dimension, with trading month and prior-year attributes."""
    calendar = _build_ledger_calendar(spark, staging_dir, year_start_month)
    return publish(days.dim_date(calendar, as_of), "dim_date")


def calendar_periods(
    spark: SparkSession,
    staging_dir: str,
    year_start_month: int = FINANCIAL_YEAR_START_MONTH,
) -> DataFrame:
    """Publish week, month and quarter IDs and labels for each day in the ledger's years."""
    calendar = _build_ledger_calendar(spark, staging_dir, year_start_month)
    return publish(days.build_calendar_periods(calendar), "calendar_periods")


def _build_ledger_calendar(
    spark: SparkSession, staging_dir: str, year_start_month: int
) -> DataFrame:
    staged_ledger = read_staged(spark, staging_dir, ITEM_LEDGER)
    return days.build_calendar_days(staged_ledger, "posting_date", year_start_month)
