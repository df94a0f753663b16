"""Recency, frequency and monetary (RFM) scoring of loyalty shoppers within each company."""

from datetime import date

from pyspark.sql import DataFrame

from stockloom.functions.dates import EARLIEST_REAL_DATE, days_since
from stockloom.functions.decimals import cast_to_total, sum_or_zero
from stockloom.functions.sql import comma_separated, literal
from stockloom.operators.joins import lookup
from stockloom.operators.ordered import add_running_aggregates, measure_groups
from stockloom.operators.relational import aggregate, project
from stockloom.sales.till import filter_lines_by_date
from stockloom.sources.scratch import materialize

_NUM_SCORE_BUCKETS = 5

# The metric that each score ranks by, signed so that higher is better.
_SCORE_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "receipts",
    "spend_score": "net_spend",
}


def shopper_value_scores(pos_sale: DataFrame, as_of: date) -> DataFrame:
    """Compute each shopper's recency, frequency and spend up to `as_of`, each scored from 1 to 5.

    A score is a quintile based on the share of the company's shoppers ranked strictly lower, so
    ties score the same. Distinct values are ranked instead of shoppers, and are split into ranges
    if there are many.
    """
    loyalty_lines = filter_lines_by_date(
        pos_sale.filter("customer_no != ''"), EARLIEST_REAL_DATE, as_of
    )
    shoppers = materialize(
        aggregate(
            loyalty_lines,
            ["company", "customer_no"],
            first_date="min(day)",
            last_date="max(day)",
            recency_days=days_since("max(day)", as_of),
            receipts="count(DISTINCT store_no, terminal_no, transaction_no)",
            net_spend=sum_or_zero("-net_amount"),
        )
    )
    map_entries = comma_separated(
        f"{literal(score)}, {cast_to_total(metric)}"
        for score, metric in _SCORE_METRICS.items()
    )
    unpivoted = project(shoppers, "*", f"explode(map({map_entries})) AS (score, value)")

    group_keys = ["company", "score"]
    value_counts = aggregate(unpivoted, [*group_keys, "value"], holders="count(*)")
    needs_split = measure_groups(value_counts, group_keys).needs_split
    ranked = add_running_aggregates(
        value_counts,
        group_keys,
        ["value"],
        totals={"worse": "holders"},
        split=needs_split,
    )
    with_shopper_count = lookup(
        ranked, aggregate(shoppers, ["company"], everyone="count(*)"), ["company"]
    )
    quintiles = project(
        with_shopper_count,
        *group_keys,
        "value",
        grade=f"int(1 + {_NUM_SCORE_BUCKETS} * worse div everyone)",
    )
    return aggregate(
        lookup(unpivoted, quintiles, [*group_keys, "value"]),
        shoppers.columns,
        **{
            score: f"max(grade) FILTER (WHERE score = {literal(score)})"
            for score in _SCORE_METRICS
        },
    )
