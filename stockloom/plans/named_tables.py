"""Registers a warehouse's tables as catalog views for SQL-only consumers."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.entities import COMPANY, ENTITIES, LOCATION, POS_SALE
from stockloom.curated.tables import from_warehouse
from stockloom.curated.units import build_org_units_sql
from stockloom.functions.sql import quoted
from stockloom.parallel import parallel_map
from stockloom.plans.gold import SOURCES, WEEKLY_STOCK, gold_table
from stockloom.quality.dictionary import data_dictionary
from stockloom.sources.views import publish_view

BUSINESS_UNITS = "companies_and_locations"
# A second view of POS sales that exposes the sale month (e.g. 202406) for partition pruning.
TILL_MONTHS = "pos_sale_by_month"
SALE_MONTH = "sale_month"

# The output of each load, plus the weekly stock history.
DOCUMENTED_TABLES = (
    BUSINESS_UNITS,
    *(name for name in ENTITIES if name not in (COMPANY.name, LOCATION.name)),
    WEEKLY_STOCK,
)


def publish_views(spark: SparkSession, warehouse_dir: str, namespace: str) -> list[str]:
    """Register a view for each existing curated and gold table, and return the view names.

    This reads no rows and writes nothing to the warehouse, so applications without a persistent
    catalog can also use it to restore the views. The views reflect loads and refreshes that use the
    same catalog. Call it again to expose new source columns. If the POS source already has a
    `sale_month` column, the partition pruning column gets a trailing underscore.
    """
    tables = dict(from_warehouse(spark, warehouse_dir).stored)
    tables |= {name: gold_table(spark, warehouse_dir, name) for name in SOURCES}
    view_names = [name for name, table in tables.items() if table.exists]
    parallel_map(spark, lambda name: tables[name].publish(namespace, name), view_names)
    if COMPANY.name in view_names and LOCATION.name in view_names:
        master_views = (
            f"{quoted(namespace)}.{entity.name}" for entity in (COMPANY, LOCATION)
        )
        publish_view(
            spark, namespace, BUSINESS_UNITS, build_org_units_sql(*master_views)
        )
        view_names.append(BUSINESS_UNITS)
    if POS_SALE.name in view_names:
        pos_table = tables[POS_SALE.name]
        month_column = SALE_MONTH
        while month_column in map(str.lower, pos_table.schema.names):
            month_column += "_"
        pos_table.publish(namespace, TILL_MONTHS, month_column)
        view_names.append(TILL_MONTHS)
    return sorted(view_names)


def describe_views(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the `data_dictionary` of the documented catalog views, excluding surrogate keys."""

    def read_view(view_name: str) -> DataFrame:
        df = spark.table(f"{quoted(namespace)}.{view_name}")
        return df.drop(*(column for column in df.columns if column.endswith("_key")))

    return data_dictionary(
        dict(
            zip(
                DOCUMENTED_TABLES,
                parallel_map(spark, read_view, DOCUMENTED_TABLES),
                strict=True,
            )
        )
    )
