"""Registry of job entry points, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockloom.curated import jobs as curated
from stockloom.dimensions import jobs as dimensions
from stockloom.forecasting import jobs as forecasting
from stockloom.plans import jobs as plans
from stockloom.pricing import jobs as pricing
from stockloom.quality import jobs as quality
from stockloom.sales import jobs as sales
from stockloom.stock import jobs as stock
from stockloom.streaming import jobs as streaming

# Each job takes a SparkSession and an input directory; all remaining parameters have defaults.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        curated,
        dimensions,
        pricing,
        sales,
        stock,
        quality,
        plans,
        streaming,
        forecasting,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
