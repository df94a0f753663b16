"""Tests that memory use for markdown results scales with item count, not trading days."""

from datetime import date, timedelta

from stockloom.pricing.jobs import markdown_results
from tests.support.frames import collect_plan_metric, collect_sorted


def test_aggregation_cardinality_is_bounded_by_marked_down_items(
    either_spark, extracts
):
    extracts.price(5, "2024-03-01", None, on_markdown="TRUE")
    for offset in range(-100, 100):
        day = (date(2024, 3, 1) + timedelta(days=offset)).isoformat()
        for item_no in ("I1", "FULL_PRICE"):
            extracts.sale(day, 1 if offset < 0 else 2, item_no=item_no)
            extracts.movement(day, 3, item_no=item_no)

    result_df = markdown_results(either_spark, extracts.deliver())

    columns = "item_no", "opening_stock", "qty_before", "qty_after", "uplift"
    assert collect_sorted(result_df, *columns) == [("I1", 300, 28, 56, 2)]
    assert max(collect_plan_metric(result_df, "HashAggregate", "numOutputRows")) < 20
