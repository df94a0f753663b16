"""Entry points that fit a model on a loaded warehouse or a staging area.

The cut-off defaults to four weeks before the reporting date, so each forecast is backtested
against actuals. Pass the reporting date as `cut_off` to forecast future dates instead.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.tables import read_curated_tables
from stockloom.forecasting import item_demand, lifecycles, slow_stock, store_sales
from stockloom.forecasting.horizon import backtest_cut_off
from stockloom.settings import REPORTING_DATE

BACKTEST_CUT_OFF = backtest_cut_off(REPORTING_DATE)


def forecast_store_sales(
    spark: SparkSession, source_dir: str, cut_off: date = BACKTEST_CUT_OFF
) -> DataFrame:
    """Forecast daily net sales per store for four weeks, with 95% prediction intervals."""
    return store_sales.forecast_store_sales(
        read_curated_tables(spark, source_dir)["pos_sale"], cut_off
    )


def forecast_item_demand(
    spark: SparkSession, source_dir: str, cut_off: date = BACKTEST_CUT_OFF
) -> DataFrame:
    """Forecast four-week unit demand for each recently sold item, to guide buying decisions."""
    return item_demand.forecast_item_demand(
        read_curated_tables(spark, source_dir)["pos_sale"], cut_off
    )


def predict_slow_stock(
    spark: SparkSession,
    source_dir: str,
    cut_off: date = BACKTEST_CUT_OFF,
    training_cut_offs: int = 3,
) -> DataFrame:
    """Predict the risk that stock goes unsold for four weeks, to guide markdowns and transfers."""
    item_ledger = read_curated_tables(spark, source_dir)["item_ledger"]
    return slow_stock.predict_slow_stock(item_ledger, cut_off, training_cut_offs)


def cluster_item_lifecycles(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Cluster items by their sales curve over the 24 weeks from their first sale."""
    return lifecycles.cluster_item_lifecycles(
        read_curated_tables(spark, source_dir)["pos_sale"], as_of
    )
