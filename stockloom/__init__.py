"""Stockloom: a retail inventory data warehouse on Spark.

Staged ERP and point-of-sale (POS) extracts are merged into curated tables, which feed dimensions,
stock and price marts, sales reports and forecasts. Each domain package implements its logic as
DataFrame transformations and exposes runnable entry points in a `jobs` module.
"""
