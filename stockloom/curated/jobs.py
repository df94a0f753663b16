"""Entry points that each load a curated table and return its persisted contents.

Each job merges only the batches not yet applied to `warehouse_dir`, so it is safe to rerun after
an interruption or when a new extract arrives. If `warehouse_dir` is omitted, a new warehouse is
created in a scratch directory. Set `wide` to also keep undeclared staging columns.
"""

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated import entities
from stockloom.curated.entities import Entity
from stockloom.curated.loader import Loader
from stockloom.curated.units import build_org_units_sql
from stockloom.parallel import parallel_map
from stockloom.sources.scratch import create_scratch_dir


def _load(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None,
    entity: Entity,
    wide: bool,
) -> DataFrame:
    warehouse_dir = warehouse_dir or create_scratch_dir(spark)
    return Loader.open(
        spark, staging_dir, warehouse_dir, entity, extra_columns=wide
    ).load()


def load_companies_and_locations(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert company and location master data and return their union with stable surrogate keys."""
    companies_df, locations_df = parallel_map(
        spark,
        lambda entity: _load(spark, staging_dir, warehouse_dir, entity, wide),
        [entities.COMPANY, entities.LOCATION],
    )
    org_units_sql = build_org_units_sql("{companies}", "{locations}")
    return spark.sql(org_units_sql, companies=companies_df, locations=locations_df)


def load_item_ledger(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert stock movements (last write wins), unescaping spaces in `item_tracking`."""
    return _load(spark, staging_dir, warehouse_dir, entities.ITEM_LEDGER, wide)


def load_value_entry(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert cost entries (last write wins), including those with no matching stock movement."""
    return _load(spark, staging_dir, warehouse_dir, entities.VALUE_ENTRY, wide)


def load_pos_sale(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert POS lines (last write wins), leaving source dates and times unchanged."""
    return _load(spark, staging_dir, warehouse_dir, entities.POS_SALE, wide)


def load_pos_status(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert POS line posting statuses, writing only new and changed rows."""
    return _load(spark, staging_dir, warehouse_dir, entities.POS_STATUS, wide)


def load_lot(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert stock lots (last write wins), always inserting rows with a null key column."""
    return _load(spark, staging_dir, warehouse_dir, entities.LOT, wide)


def load_reservation(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert reservations, keeping the demand and supply sides of an entry as separate rows."""
    return _load(spark, staging_dir, warehouse_dir, entities.RESERVATION, wide)


def load_sales_price(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert sales prices (last write wins), always inserting rows with a null key column."""
    return _load(spark, staging_dir, warehouse_dir, entities.SALES_PRICE, wide)


def load_item(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert item master data (last write wins), assigning stable surrogate keys on insert."""
    return _load(spark, staging_dir, warehouse_dir, entities.ITEM, wide)


def load_item_variant(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert variants, updating on any change and assigning stable surrogate keys on insert."""
    return _load(spark, staging_dir, warehouse_dir, entities.ITEM_VARIANT, wide)


def load_store(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert stores with stable surrogate keys, updating only when a tracked column changes."""
    return _load(spark, staging_dir, warehouse_dir, entities.STORE, wide)


def load_store_location(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert store-to-location links, writing only new and changed rows."""
    return _load(spark, staging_dir, warehouse_dir, entities.STORE_LOCATION, wide)


def load_purchase_header(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert purchase headers, updating only when the incoming version is newer."""
    return _load(spark, staging_dir, warehouse_dir, entities.PURCHASE_HEADER, wide)


def load_purchase_line(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert purchase lines, updating only when the incoming version is newer."""
    return _load(spark, staging_dir, warehouse_dir, entities.PURCHASE_LINE, wide)


def load_sales_header(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert sales headers, keeping every version and overwriting redelivered versions."""
    return _load(spark, staging_dir, warehouse_dir, entities.SALES_HEADER, wide)


def load_sales_line(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert sales lines, updating only when the incoming version is newer."""
    return _load(spark, staging_dir, warehouse_dir, entities.SALES_LINE, wide)


def load_transfer_header(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert transfer headers (last write wins), even when the incoming version is older."""
    return _load(spark, staging_dir, warehouse_dir, entities.TRANSFER_HEADER, wide)


def load_transfer_line(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert transfer lines, updating only when the incoming version is newer."""
    return _load(spark, staging_dir, warehouse_dir, entities.TRANSFER_LINE, wide)


def load_credit_header(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert credit memo headers, preserving the externally maintained `gross_profit` column."""
    return _load(spark, staging_dir, warehouse_dir, entities.CREDIT_HEADER, wide)


def load_credit_line(
    spark: SparkSession,
    staging_dir: str,
    warehouse_dir: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Upsert credit memo lines that are new or have changed in any column."""
    return _load(spark, staging_dir, warehouse_dir, entities.CREDIT_LINE, wide)
