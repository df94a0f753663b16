"""Test the stock mart against hand-calculated cases, as of Wednesday 2001-06-13."""

from datetime import date, timedelta

import pytest
from stockloom.sales.velocity import UNKNOWN_LOCATION
from stockloom.sources.scratch import materialize
from stockloom.stock import history, jobs, ledger
from tests.support.extracts import ExtractBuilder
from tests.support.frames import make_df, collect_sorted

AS_OF = date(2001, 6, 13)


def add_rows_for_all_measures(extracts: ExtractBuilder) -> None:
    extracts.shop("L0")
    extracts.add("item_card", unit_cost=4, unit_price=12, current_active_price=11)
    extracts.add("item_variant", colour="red")
    extracts.price(9, "2001-01-01", "")

    receipt = extracts.movement("2001-01-10", 100, remaining_quantity=70)
    extracts.cost(receipt, 380)
    extracts.cost(receipt, 0, expected=20)
    extracts.cost(
        extracts.movement("2001-05-13", -10, "Transfer", "Transfer_x0020_Shipment"), -40
    )
    extracts.cost(extracts.movement("2001-05-14", -20, "Sale", "_x0020_"), -80)

    extracts.add("lot_info", last_location_code="L0", qc_required="True", quantity=5)
    extracts.document(
        "transfer", "", "OUT", {"from_code": "L0", "outstanding_quantity": 8}
    )
    extracts.document(
        "transfer", "", "IN", make_inbound_line(quantity=9, shipped=6, received=2)
    )
    extracts.document("sales", "Order", "SO", {"outstanding_quantity": 6})
    extracts.document("sales", "Return Order", "SR", {"outstanding_quantity": 2})
    extracts.document("purchase", "Return Order", "PR", {"quantity": 3})
    purchase_line = {"outstanding_quantity": 15, "unit_cost": 4, "unit_price": 12}
    extracts.document("purchase", "Order", "PO", purchase_line, retail_status="Sent")
    extracts.document("credit", "", "CM", {"quantity": 1}, posting_date="2001-06-01")
    extracts.add(
        "reservation_entry", is_positive="False", source_id="JOURNAL", quantity=-7
    )
    extracts.add("reservation_entry", is_positive="False", source_id="SO", quantity=-6)

    extracts.sale("2001-06-12", 2)
    extracts.sale("2001-05-14", 20, "Posted")
    extracts.sale("2001-04-17", 5, "Posted")


def make_inbound_line(quantity, shipped=0, received=0) -> dict:
    quantities = {
        "quantity": quantity,
        "quantity_shipped": shipped,
        "quantity_received": received,
    }
    return {"to_code": "L0", "derived_from_line_no": 0, **quantities}


def test_current_stock_computes_all_columns_for_single_key(spark, extracts):
    add_rows_for_all_measures(extracts)
    jobs.current_stock(spark, extracts.deliver(), AS_OF)

    (row,) = spark.table("current_stock").collect()

    assert row.asDict() == {
        "company": "C0",
        "location_code": "L0",
        "item_no": "I1",
        "variant_code": "V1",
        **dict.fromkeys(["location_key", "item_key", "variant_key"], 1),
        "unit_price": 9,
        "active_price": 12,
        "on_markdown": None,
        "qty_on_hand": 70,
        "qty_remaining": 70,
        "cost_actual": 260,
        "cost_expected": 20,
        "cost_total": 280,
        "qty_quality_hold": 5,
        "qty_on_transfer": 8,
        "qty_on_sales_order": 4,
        "qty_unposted": -2,
        "qty_purchase_return": 3,
        "qty_reserved": 7,
        "qty_available": 70 - 5 - 8 - 4 - 2 + 3 - 7,
        "has_stock": "YES",
        "qty_in_transit": 4,
        "cost_in_transit": 16,
        "retail_in_transit": 48,
        "qty_unshipped": 3,
        "cost_unshipped": 12,
        "retail_unshipped": 36,
        "qty_on_order": 15,
        "cost_on_order": 60,
        "retail_on_order": 180,
        "first_receipt_date": date(2001, 1, 10),
        "last_receipt_date": date(2001, 1, 10),
        "last_transfer_date": date(2001, 5, 13),
        "last_sold_date": date(2001, 5, 14),
        "days_since_sold": 30,
        "days_since_transfer": 31,
        "weeks_exposed": 22,
        "weeks_since_receipt": 22,
        "receipt_ageing": "L_Rec (4-6M)",
        "receipt_ageing_rank": 3,
        "sold_ageing": "L_Sold (0-30D)",
        "sold_ageing_rank": 1,
        "transfer_ageing": "L_TROut (1-3M)",
        "transfer_ageing_rank": 2,
        "qty_received": 100,
        "qty_sold": 20,
        "qty_sold_56_days": 21,
        **{
            f"sold_week_{weeks_ago}": units
            for weeks_ago, units in enumerate([2, 0, 0, 0, 20, 0, 0, 0])
        },
        "sold_total": 27,
        "sold_weekly_avg": 9,
        "weeks_with_sales": 3,
    }


@pytest.fixture(scope="module")
def double_counted(tmp_path_factory) -> str:
    """Stage the single-key data above, plus one example of each case the legacy mart miscounts."""
    extracts = ExtractBuilder(tmp_path_factory.mktemp("double_counted"))
    add_rows_for_all_measures(extracts)
    extracts.shop("L1", "L0")
    extracts.sale("2001-06-11", 100, "Posted", store_no="L1")
    extracts.document("sales", "Order", "SO")
    extracts.document(
        "sales", "Order", "SR", {"outstanding_quantity": 1}, company="Other"
    )
    extracts.document("transfer", "", "JOURNAL", company="Other")
    extracts.document("transfer", "", "IN2", make_inbound_line(quantity=10))
    extracts.price(8, "2001-02-01", "0001-01-01")
    return extracts.deliver()


def test_only_legacy_mart_duplicates_keys_per_unshipped_line_and_store(
    spark, double_counted
):
    columns = ("qty_unshipped", "active_price", "qty_available")
    location_filter = "company = 'C0' AND location_code = 'L0'"
    legacy_df = jobs.current_stock(spark, double_counted, AS_OF).filter(location_filter)
    corrected_df = jobs.current_stock_corrected(spark, double_counted, AS_OF).filter(
        location_filter
    )

    legacy_available = 70 - 5 - 8 - 9 - 4 + 3
    assert (
        collect_sorted(legacy_df, *columns)
        == [(3, 12, legacy_available)] * 2 + [(10, 12, legacy_available)] * 2
    )
    assert collect_sorted(corrected_df, *columns) == [
        (13, 8, 70 - 5 - 8 - 4 - 2 - 3 - 7)
    ]


def test_corrected_mart_preserves_prices_sales_and_cross_year_weeks(spark, extracts):
    extracts.shop("L0")
    extracts.unit("store", "S2")
    extracts.add("item_card", unit_price=12)
    extracts.price(11, "2024-01-01", "", variant_code="")
    end_dates = [
        None,
        "",
        "n/a",
        "0001-01-01",
        "1753-01-01",
        "2025-01-08",
        "2025-01-07",
    ]
    for i, end_date in enumerate(end_dates):
        extracts.price(i, "2024-01-01", end_date, variant_code=f"V{i}")
        extracts.movement("2024-01-01", 1, variant_code=f"V{i}")
    extracts.sale("2024-12-31", 4, "Posted")
    extracts.sale("2025-01-01", 6, "Posted")
    extracts.sale("2025-01-07", 2, "Posted", store_no="S2")
    extracts.sale("2025-01-07", 1, "Posted", store_no="no such store")
    staging_dir = extracts.deliver()

    corrected_df = materialize(
        jobs.current_stock_corrected(spark, staging_dir, date(2025, 1, 8))
    )

    in_stock_rows = collect_sorted(
        corrected_df.filter("qty_on_hand > 0"), "variant_code", "active_price"
    )
    assert [price for _, price in in_stock_rows] == [0, 1, 2, 3, 4, 5, 11]
    columns = ("location_code", "sold_total", "weeks_with_sales", "sold_weekly_avg")
    sales_rows = collect_sorted(corrected_df.filter("sold_total > 0"), *columns)
    assert sales_rows == [(UNKNOWN_LOCATION, 3, 1, 3), ("L0", 10, 1, 10)]


def test_available_stock_includes_only_active_keys(spark, extracts):
    extracts.shop("L0")
    extracts.movement("2001-01-10", -1, item_no="negative")
    extracts.movement("2001-01-10", 1, item_no="no variant", variant_code=None)
    extracts.movement("2001-01-10", 0, item_no="sold out")
    extracts.document(
        "transfer",
        "",
        "IN",
        {**make_inbound_line(2, 2, 2), "item_no": "fully received"},
    )
    purchase_line = {"outstanding_quantity": 1, "item_no": "only on order"}
    extracts.document("purchase", "Order", "PO", purchase_line, retail_status="New")
    extracts.sale("2001-06-12", 1, item_no="unposted lately")
    extracts.sale("2000-06-12", 1, item_no="unposted long ago")

    available_df = jobs.available_stock(spark, extracts.deliver(), AS_OF)

    assert collect_sorted(available_df, "item_no", "has_stock") == [
        ("fully received", "NO"),
        ("negative", "YES"),
        ("unposted lately", "NO"),
    ]


def test_ageing_buckets_include_upper_bound(spark):
    rank_by_age = {
        -5: 1,
        30: 1,
        31: 2,
        90: 2,
        91: 3,
        180: 3,
        181: 4,
        270: 4,
        271: 5,
        364: 5,
        365: 6,
    }
    rank_by_age |= {544: 6, 545: 7, 728: 7, 729: 8}
    rows = [(age, *[AS_OF - timedelta(days=age)] * 3) for age in rank_by_age] + [
        (None,) * 4
    ]
    schema = (
        "age int, last_receipt_date date, last_sold_date date, last_transfer_date date"
    )

    ageing_df = ledger.with_ageing(make_df(spark, schema, rows), AS_OF)

    assert dict(collect_sorted(ageing_df, "age", "sold_ageing_rank")) == {
        **rank_by_age,
        None: 9,
    }
    labels = dict(
        collect_sorted(
            ageing_df, "age", "struct(receipt_ageing, sold_ageing, transfer_ageing)"
        )
    )
    assert labels[729] == ("L_Rec (24M+)", "L_Sold (24M+)", "L_TROut (24M+)")
    assert labels[None] == ("Not received yet", "Not sold yet", "Not transferred yet")
