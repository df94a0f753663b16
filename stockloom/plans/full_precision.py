"""Loads amounts and computes stock on hand and on order, preserving 20 decimal places."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.entities import (
    ITEM_LEDGER,
    PURCHASE_HEADER,
    PURCHASE_LINE,
    VALUE_ENTRY,
    Entity,
)
from stockloom.curated.tables import from_warehouse
from stockloom.functions.precise import PRECISE_DECIMAL
from stockloom.grains import STOCK_KEY
from stockloom.operators.relational import derive, full_outer_join_all
from stockloom.plans.refresh import Staged, load_curated
from stockloom.stock.ledger import stock_on_hand
from stockloom.stock.orders import on_order

REQUIRED_ENTITIES = (ITEM_LEDGER, VALUE_ENTRY, PURCHASE_HEADER, PURCHASE_LINE)


def carry_full_precision(
    spark: SparkSession, staged: Staged, warehouse_dir: str
) -> DataFrame:
    """Merge pending batches and return the full outer join of `stock_on_hand` and `on_order`.

    All amounts have scale 20, including those staged with scale 4. An amount is null if its side of
    the join lacks the stock key. The job fails if an amount exceeds 18 integer digits.
    """
    load_curated(spark, staged, warehouse_dir, entities=REQUIRED_ENTITIES)
    curated_tables = from_warehouse(spark, warehouse_dir)

    def read_with_full_precision(entity: Entity) -> DataFrame:
        df = curated_tables[entity.name]
        amount_columns = (name for name in entity.source.amounts if name in df.columns)
        return derive(
            df,
            **{name: f"CAST({name} AS {PRECISE_DECIMAL})" for name in amount_columns},
        )

    item_ledger_df, value_entries_df, headers_df, lines_df = map(
        read_with_full_precision, REQUIRED_ENTITIES
    )
    stock_dfs = [
        stock_on_hand(item_ledger_df, value_entries_df),
        on_order(headers_df, lines_df),
    ]
    return full_outer_join_all(stock_dfs, STOCK_KEY)
