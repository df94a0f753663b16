"""Maintains stock balances incrementally by batch, with a log of every change."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.entities import ITEM_LEDGER
from stockloom.curated.loader import Loader
from stockloom.functions.decimals import TOTAL
from stockloom.grains import STOCK_KEY
from stockloom.operators.merge import BATCH
from stockloom.operators.relational import project
from stockloom.sources.stored import BatchLog
from stockloom.streaming.totals import STOCK_BALANCE, RunningTotals

_LOG_SCHEMA = {BATCH: "int", **dict.fromkeys(STOCK_KEY, "string")} | dict.fromkeys(
    ["qty_before", "qty_after"], TOTAL
)


class BalanceLog:
    """Stores the loaded ledger, the balance per stock key and its change log in one directory.

    Each table has one partition per batch, derived from the same batch upstream. After an
    interrupted run, any lagging table catches up without processing a batch twice.
    """

    def __init__(self, spark: SparkSession, staging_dir: str, output_dir: str) -> None:
        self._loader = Loader.open(spark, staging_dir, output_dir, ITEM_LEDGER)
        self.balance = RunningTotals(
            spark, f"{output_dir}/balances", self._loader.table, STOCK_BALANCE
        )
        self._log = BatchLog(spark, f"{output_dir}/log")

    def update(self) -> DataFrame:
        """Apply pending ledger batches in order and return the full change log."""
        self._loader.load()
        self.balance.catch_up()
        balance_table = self.balance.table
        for batch_no in sorted(
            {*balance_table.batches} - {*self._log.partitions.numbers}
        ):
            updated_df = balance_table.through(batch_no).written_since(batch_no - 1)
            qty_exprs = {"qty_before": "before.qty_on_hand", "qty_after": "qty_on_hand"}
            changes_df = project(updated_df, *STOCK_KEY, **qty_exprs).filter(
                "qty_before != qty_after"
            )
            self._log.add(batch_no, changes_df)
        return self._log.read(_LOG_SCHEMA)
