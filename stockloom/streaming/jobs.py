"""Entry points that update a live table from a staging area and return its contents.

Each job processes the files not yet checkpointed in `state_dir` and then stops, so it can be run
whenever extracts arrive. Without `state_dir`, it starts with empty state in a scratch directory.
To stream from the staging area continuously, call `start` on the table itself.
"""

from pyspark.sql import DataFrame, SparkSession

from stockloom.sources.scratch import create_scratch_dir
from stockloom.streaming.tables import (
    HourlyStoreSales,
    OrderLines,
    StockOnHand,
    UnpostedLines,
)


def stream_merge_order_lines(
    spark: SparkSession, staging_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert sales, purchase and transfer lines, ignoring late-arriving older versions."""
    return OrderLines(spark, state_dir or create_scratch_dir(spark)).catch_up(
        staging_dir
    )


def stream_stock_on_hand(
    spark: SparkSession, staging_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update the balance per location and variant from new, duplicate and corrected entries."""
    return StockOnHand(spark, state_dir or create_scratch_dir(spark)).catch_up(
        staging_dir
    )


def stream_hourly_store_sales(
    spark: SparkSession, staging_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update sales per store and hour, handling late, duplicate and corrected POS lines."""
    return HourlyStoreSales(spark, state_dir or create_scratch_dir(spark)).catch_up(
        staging_dir
    )


def stream_unposted_lines(
    spark: SparkSession, staging_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update the backlog of unposted POS lines."""
    return UnpostedLines(spark, state_dir or create_scratch_dir(spark)).catch_up(
        staging_dir
    )
