"""Receipt analytics: distinct shopper counts, spend quantiles and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.dates import month_start
from stockloom.functions.decimals import sum_or_zero
from stockloom.grains import RECEIPT, STORE
from stockloom.operators.cooccurrence import find_frequent_pairs
from stockloom.operators.joins import lookup
from stockloom.operators.relational import aggregate, derive, project
from stockloom.sales.till import filter_lines_by_date
from stockloom.sources.scratch import materialize

# 2 ** 14 HLL registers give a standard error of 0.8% using at most 16 KB per sketch.
_SKETCH_PRECISION = 14
# The quantile rank error is at most a store's receipt count divided by this value.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def basket_pairs(pos_sale: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find item pairs bought together on at least `min_baskets` receipts, with their lift.

    A lift above 1 means that two items co-occur more often than if they were independent.
    """
    sale_lines = pos_sale.filter("quantity < 0 AND item_no IS NOT NULL")
    basket_items = materialize(project(sale_lines, *RECEIPT, "item_no").distinct())
    pairs = find_frequent_pairs(
        basket_items, ["company"], RECEIPT, "item_no", min_baskets
    )
    lift = "double(pair_baskets) * all_baskets / (double(a_baskets) * b_baskets)"
    return derive(pairs, lift=lift).drop("all_baskets")


def shopper_sketches(pos_sale: DataFrame) -> DataFrame:
    """Count loyalty lines and build a mergeable HLL sketch of customers per store and month."""
    loyalty_lines = filter_lines_by_date(pos_sale.filter("customer_no != ''"))
    return aggregate(
        derive(loyalty_lines, sale_month=month_start("day")),
        [*STORE, "sale_month"],
        line_count="count(*)",
        sketch=f"hll_sketch_agg(customer_no, {_SKETCH_PRECISION})",
    )


def distinct_shoppers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct shoppers from sketches per store and month, per month, and per company.

    A shopper seen in several stores or months counts once in a rolled-up row.
    """
    rolled_up = sketches.rollup("company", "sale_month", "store_no").agg(
        F.expr("sum(line_count) AS line_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS shoppers"),
    )
    per_company = rolled_up.filter("company IS NOT NULL")
    return project(per_company, *STORE, "sale_month", "line_count", "shoppers")


def receipt_quantiles(pos_sale: DataFrame) -> DataFrame:
    """Estimate each store's median, 90th and 99th percentile of positive receipt values.

    The sketch uses doubles, so each estimate is joined back to a receipt for its exact value.
    """
    receipts = aggregate(pos_sale, RECEIPT, value=sum_or_zero("-net_amount")).filter(
        "value > 0"
    )
    probabilities = f"array{tuple(_QUANTILES.values())}"
    estimates = aggregate(
        receipts,
        STORE,
        near=f"percentile_approx(double(value), {probabilities}, {_QUANTILE_ACCURACY})",
    )
    return aggregate(
        lookup(receipts, estimates, STORE, nulls_match=True),
        STORE,
        receipts="count(*)",
        **{
            name: f"min(value) FILTER (WHERE double(value) = near[{index}])"
            for index, name in enumerate(_QUANTILES)
        },
    )
