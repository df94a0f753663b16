"""Tests for pricing rules against hand-calculated results."""

from datetime import date

import pytest

from stockloom.curated.tables import from_staging
from stockloom.dimensions.products import dim_item_variant
from stockloom.pricing import jobs
from tests.support.frames import collect_sorted


def test_open_end_date_sentinel_differs_by_report(spark, extracts):
    for end_date in ["0001-01-01", "1753-01-01", "", "2024-06-12", "2024-06-13"]:
        extracts.add("item_variant", item_no=end_date)
        extracts.price(
            5,
            "2024-01-01",
            end_date,
            item_no=end_date,
            variant_code=None,
            on_markdown="True",
        )
    staging = extracts.deliver()
    tables = from_staging(spark, staging)

    def collect_priced_variants(**options):
        as_of = date(2024, 6, 12)
        variants_df = dim_item_variant(
            tables["item_variant"], tables["sales_price"], as_of, **options
        )
        return collect_sorted(
            variants_df.filter("variant_unit_price = 5"),
            "item_no",
            "option_on_markdown",
        )

    active_prices_df = jobs.active_item_price(spark, staging)
    assert collect_sorted(active_prices_df, "item_no") == [
        ("0001-01-01",),
        ("2024-06-13",),
    ]
    assert collect_priced_variants() == [("", "N"), ("2024-06-13", "N")]
    assert collect_priced_variants(markdown_flags=["True"]) == [
        ("", "Y"),
        ("2024-06-13", "Y"),
    ]


@pytest.mark.parametrize(
    ("latest_only", "overlapped"), [(False, [(22, 15, 10)]), (True, [])]
)
def test_weekly_pricing_handles_fallbacks_and_overlaps(
    spark, extracts, latest_only, overlapped
):
    extracts.add("item_card", unit_price=20)
    extracts.add("item_variant")
    extracts.price(15, "2024-06-08", "1753-01-01", variant_code="")
    extracts.price(99, "2024-06-15", "0001-01-01", row_version=0)
    extracts.price(10, "2024-06-15", "2024-06-22")
    extracts.price(None, "2024-06-22", "2024-06-22")

    prices_df = jobs.weekly_item_pricing(
        spark, extracts.deliver(), date(2024, 5, 30), date(2024, 6, 1), latest_only
    )

    assert collect_sorted(
        prices_df, "day(price_date)", "item_price", "variant_price"
    ) == [
        (1, 20, 20),
        (8, 15, 15),
        (15, 15, 10),
        *overlapped,
        (22, 15, 15),
        (29, 15, 15),
    ]


def test_previous_price_resumes_after_promotion(spark, extracts):
    extracts.price(10, "2024-02-01", None)
    extracts.price(7, "2024-03-01", "2024-03-10")
    extracts.price(10, "2024-04-01", "1753-01-01")
    extracts.price(12, "0001-01-01", "", variant_code=None)
    for day in ["2024-01-31", "2024-03-10", "2024-03-11", "2024-02-30"]:
        extracts.sale(day, 1, price=9)
    staging = extracts.deliver()

    timeline_df = jobs.price_timeline(spark, staging)
    assert collect_sorted(
        timeline_df, "variant_code", "valid_from", "valid_to", "unit_price"
    ) == [
        ("", date.min, None, 12),
        ("V1", date(2024, 2, 1), date(2024, 2, 29), 10),
        ("V1", date(2024, 3, 1), date(2024, 3, 10), 7),
        ("V1", date(2024, 3, 11), None, 10),
    ]
    priced_sales = collect_sorted(
        jobs.price_at_sale(spark, staging), "line_no", "price_level", "price_gap"
    )
    assert [row[1:] for row in priced_sales] == [
        ("item", -3),
        ("variant", 2),
        ("variant", -1),
        (None, None),
    ]


def test_elasticity_ignores_differences_between_items(spark, extracts):
    weekly_sales_by_item = {
        "cheap": [(1, 400), (2, 100)],
        "dear": [(50, 900), (150, 100)],
        "fixed": [(5, 1), (5, 9)],
    }
    for item_no, observations in weekly_sales_by_item.items():
        extracts.add(
            "item_card",
            item_no=item_no,
            division=None if item_no == "fixed" else "Shoes",
        )
        for day, (price, units) in zip(
            ["2024-06-09", "2024-06-10"], observations, strict=True
        ):
            extracts.sale(day, units, item_no=item_no, price=price)

    actual = collect_sorted(jobs.price_elasticity(spark, extracts.deliver()))

    assert actual == [(None, 1, 2, None), ("Shoes", 2, 4, pytest.approx(-2))]
