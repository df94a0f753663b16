"""Tests for fact tables, reports and audits on small inputs with hand-calculated results."""

from datetime import date
from decimal import Decimal

from stockloom.pricing import jobs as pricing
from stockloom.quality import jobs as quality
from stockloom.sales import jobs as sales
from stockloom.stock import jobs as stock
from tests.support.frames import collect_sorted


def test_ledger_fact_fans_out_by_cost_location_and_store(spark, extracts):
    extracts.shop("L0")
    extracts.shop("L1", "L0")
    extracts.add("item_card")
    matched_entry_no = extracts.movement("2024-01-05", 2, "Sale", "Sales Shipment")
    extracts.cost(matched_entry_no, 10, expected=1)
    extracts.cost(matched_entry_no, 5)
    extracts.cost(matched_entry_no, 7, expected=None, location_code="L9")
    extracts.cost(matched_entry_no, 99, item_no="another item")
    unmatched_entry_no = extracts.movement(
        "n/a", 1, "Sale ", "Sales_x0020_Shipment", company="Other"
    )

    fact_df = stock.item_ledger_fact(spark, extracts.deliver())

    key_columns = (
        "entry_no",
        "company_key",
        "item_key",
        "variant_key",
        "location_key > 0",
    )
    value_columns = (
        "posting_date_id",
        "entry_type_id",
        "document_type_id",
        "cost_actual",
        "cost_net",
    )
    assert collect_sorted(fact_df, *key_columns, *value_columns) == [
        *[(matched_entry_no, 1, 1, -9, True, "20240105", 1, 1, 7, None)] * 2,
        *[(matched_entry_no, 1, 1, -9, True, "20240105", 1, 1, 15, 16)] * 2,
        (unmatched_entry_no, -9, -9, -9, False, None, None, None, None, None),
    ]


def test_credit_location_uses_store_default_only_for_empty_string(spark, extracts):
    extracts.shop("S1")
    location_store_pairs = [
        ("", "S1"),
        (None, "S1"),
        (" ", "S1"),
        ("L7", "S1"),
        ("", "no such store"),
    ]
    lines = [
        {"line_no": line_no, "location_code": location, "store_code": store}
        for line_no, (location, store) in enumerate(location_store_pairs)
    ]
    extracts.document("credit", "", "CM", *lines, posting_date="2024-02-30")
    extracts.document("credit", "", "EMPTY", posting_date="1753-01-01")
    extracts.add(
        "doc_line", doc_family="credit", document_type="", document_no="HEADLESS"
    )

    fact_df = sales.credit_memo_fact(spark, extracts.deliver())

    assert collect_sorted(
        fact_df, "document_no", "line_no", "location_code", "posting_date"
    ) == [
        *(
            ("CM", line_no, code, None)
            for line_no, code in enumerate(["S1", None, " ", "L7", None])
        ),
        ("EMPTY", None, None, date(1753, 1, 1)),
    ]


def test_stock_valuation_uses_most_specific_price(spark, extracts):
    extracts.add("item_card", division="Shoes", unit_cost=4, unit_price=12)
    extracts.price(9, "0001-01-01", None)
    extracts.price(10, "2024-01-01", "0001-01-01", variant_code=None)
    extracts.movement("2024-01-01", 5)
    extracts.movement("2024-01-01", -1, variant_code="V2")
    extracts.movement("2024-01-01", 7, item_no="unknown")
    extracts.movement("2024-01-01", 100, variant_code=None)
    in_transit_line = {"to_code": "L0", "quantity_shipped": 3, "quantity_received": 1}
    extracts.document("transfer", "", "T", in_transit_line)

    assert collect_sorted(stock.stock_valuation(spark, extracts.deliver())) == [
        ("C0", "L0", None, 7, 0, 0, 0, 0, 0, 1),
        ("C0", "L0", "Shoes", 4, 16, 5 * 9 - 10, 2, 8, 18, 0),
    ]


def test_aged_stock_counts_only_keys_in_stock(spark, extracts):
    extracts.add("item_card", division="Shoes")
    for variant in ("V1", "V2"):
        receipt_entry_no = extracts.movement("2024-05-01", 10, variant_code=variant)
        extracts.cost(receipt_entry_no, 40, variant_code=variant)
        extracts.movement("2024-06-10", -2, "Sale", "_x0020_", variant_code=variant)
    extracts.movement("2024-06-10", -1, "Sale", "_x0020_", variant_code="oversold")
    extracts.movement("2024-06-10", 3, "Output", item_no="unknown")

    assert collect_sorted(stock.aged_stock_summary(spark, extracts.deliver())) == [
        ("C0", None, "Not received yet", "Not sold yet", 1, 3, 0, 0, 0, None),
        ("C0", "Shoes", "L_Rec (1-3M)", "L_Sold (0-30D)", 2, 16, 80, 20, 4, 0.2),
    ]


def test_weeks_of_cover_nets_credits_and_deducts_inbound_from_reorder(spark, extracts):
    extracts.shop("L0")
    extracts.sale("2024-04-18", 17)
    extracts.sale("2024-04-17", 100)
    extracts.document("credit", "", "CM", {"quantity": 1}, posting_date="2024-06-01")
    extracts.movement("2030-01-01", 4)
    extracts.document(
        "purchase", "Order", "PO", {"outstanding_quantity": 2.5}, retail_status="New"
    )
    extracts.sale("2024-06-01", 1, item_no="oversold")
    extracts.movement("2024-06-01", -3, item_no="oversold")
    extracts.sale("2024-06-01", -1, item_no="refunded")

    assert collect_sorted(stock.weeks_of_cover(spark, extracts.deliver())) == [
        ("C0", "L0", "I1", "V1", 16, 4, 2.5, 2, 10),
        ("C0", "L0", "oversold", "V1", 1, -3, 0, 0, 4),
    ]


def test_top_sellers_returns_top_ten_and_breaks_ties_by_item_no(spark, extracts):
    for item_no in "abcdefghijZ":
        extracts.sale("2024-06-12", 1, item_no=item_no, net_amount=-5)
    extracts.sale("2024-04-18", 2, item_no="j", net_amount=-1)
    extracts.sale("2024-06-13", 9, item_no="tomorrow", net_amount=-99)
    extracts.sale("2024-06-12", 1, item_no="free", store_no="S2")
    extracts.movement("n/a", 6, item_no="j", location_code="elsewhere")

    assert collect_sorted(sales.top_sellers(spark, extracts.deliver())) == [
        ("C0", "L0", 1, "j", 3, 6, 6),
        *(
            ("C0", "L0", rank, item_no, 1, 5, 0)
            for rank, item_no in enumerate("Zabcdefgh", 2)
        ),
    ]


def test_ytd_resets_in_march_and_growth_requires_positive_prior_year(spark, extracts):
    sales_by_date = {
        "2023-02-28": 100,
        "2023-03-01": -10,
        "2024-02-29": 150,
        "2024-03-31": 7,
        "n/a": 1,
    }
    for day, amount in sales_by_date.items():
        extracts.sale(day, 1, net_amount=-amount)

    assert collect_sorted(sales.sales_versus_last_year(spark, extracts.deliver())) == [
        ("C0", "L0", date(2023, 2, 1), 100, 100, None, None),
        ("C0", "L0", date(2023, 3, 1), -10, -10, None, None),
        ("C0", "L0", date(2024, 2, 1), 150, 140, 100, 0.5),
        ("C0", "L0", date(2024, 3, 1), 7, 7, -10, None),
    ]


def test_receipt_quantiles_preserve_18_digit_precision(spark, extracts):
    value = Decimal("12345678901234.5678")
    extracts.sale("2024-01-01", 1, net_amount=-value)
    quantiles_df = sales.approx_receipt_quantiles(spark, extracts.deliver())
    assert collect_sorted(quantiles_df) == [("C0", "L0", 1, value, value, value)]


def test_merge_audit_distinguishes_updates_from_ignored_rows(spark, extracts):
    order_key = {
        "doc_family": "purchase",
        "document_type": "Order",
        "document_no": "PO",
    }
    for batch_no, key, row_version in [
        (1, 1, 5),
        (1, 1, 5),
        (1, 1, 4),
        (2, 1, 3),
        (2, 2, 1),
    ]:
        load_metadata = {"batch_no": batch_no, "row_version": row_version}
        extracts.add("item_ledger", entry_no=key, **load_metadata)
        extracts.add("doc_line", line_no=key, **order_key, **load_metadata)

    assert collect_sorted(quality.merge_audit(spark, extracts.deliver())) == [
        ("load_item_ledger", 1, 3, 2, 1, 0, 0, 1),
        ("load_item_ledger", 2, 2, 0, 1, 1, 0, 2),
        ("load_purchase_line", 1, 3, 2, 1, 0, 0, 1),
        ("load_purchase_line", 2, 2, 0, 1, 0, 1, 2),
    ]


def test_orphan_audit_flags_padded_and_cross_company_keys_but_not_nulls(
    spark, extracts
):
    extracts.shop("L0")
    extracts.add("item_card")
    for item_no in ("I1", "I1 ", "I1 ", "i1", None):
        extracts.sale("2024-01-01", 1, item_no=item_no)
    extracts.cost(
        extracts.movement("2024-01-01", 1, location_code=""), 1, company="Other"
    )

    assert collect_sorted(
        quality.orphan_reference_audit(spark, extracts.deliver())
    ) == [
        ("item_ledger.item_no", "C0", 1, 0, 0, 0),
        ("item_ledger.location_code", "C0", 1, 0, 1, 1),
        ("pos_sale.item_no", "C0", 5, 1, 3, 2),
        ("pos_sale.store_no", "C0", 5, 0, 0, 0),
        ("value_entry.ledger_entry_no", "Other", 1, 0, 1, 1),
    ]


def test_pos_ledger_reconciliation_reports_only_mismatched_months(spark, extracts):
    extracts.sale("2024-01-03", 2, "Posted")
    extracts.movement("2024-01-31", -2, "Sale", "_x0020_")
    extracts.sale("2024-02-03", 5, "Posted")
    extracts.sale("2024-02-04", 50, "Items Posted")
    extracts.movement("2024-02-29", -4, "Sale", "")
    extracts.movement("2024-02-29", -70, "Sale", "Sales Shipment")
    extracts.sale("31/12/2023", 1, "Posted", variant_code=None)

    assert collect_sorted(
        quality.pos_ledger_reconciliation(spark, extracts.deliver())
    ) == [
        ("C0", "I1", None, None, -1, 0, -1),
        ("C0", "I1", "V1", date(2024, 2, 1), -5, -4, -1),
    ]


def test_purchase_is_overdue_from_day_after_valid_due_date(spark, extracts):
    line = {"outstanding_quantity": 2, "unit_cost": 3}
    for i, due_date in enumerate(
        ["2024-06-02", "2024-06-11", "2024-06-12", "1753-01-01", None]
    ):
        header = {"retail_status": "Sent", "party_no": "V", "due_date": due_date}
        extracts.document("purchase", "Order", f"PO{i}", line, line, **header)
    overdue_df = stock.overdue_purchases(spark, extracts.deliver())
    assert collect_sorted(overdue_df) == [("C0", "V", 2, 8, 24, 10)]


def test_recent_markdown_is_evaluated_on_daily_sales_rate(spark, extracts):
    for start_date in ("1753-01-01", "2024-06-06", "2024-06-10"):
        extracts.price(5, start_date, None, on_markdown="True")
    extracts.sale("2024-05-08", 100)
    extracts.sale("2024-05-09", 4, net_amount=-40, cost_amount=-16)
    extracts.sale("2024-06-06", 3, net_amount=-15)
    extracts.movement("2024-06-05", 12)
    extracts.movement("2024-06-06", 100)

    assert collect_sorted(pricing.markdown_results(spark, extracts.deliver())) == [
        ("C0", "I1", date(2024, 6, 6), 7, 12, 4, 3, 40, 15, 24, 15, 3, 0.25)
    ]


def test_stock_is_allocated_by_due_date_with_undated_orders_last(spark, extracts):
    extracts.movement("2024-01-01", 5)
    purchase_header = {"retail_status": "Sent", "due_date": "2024-07-01"}
    extracts.document(
        "purchase", "Order", "PO", {"outstanding_quantity": 4}, **purchase_header
    )
    for order_no, due_date in [
        ("A", "0001-01-01"),
        ("B", "2024-08-01"),
        ("C", "2024-06-20"),
    ]:
        extracts.document(
            "sales", "Order", order_no, {"outstanding_quantity": 4}, due_date=due_date
        )

    allocations_df = stock.promise_sales_orders(spark, extracts.deliver())

    columns = (
        "document_no",
        "qty_from_stock",
        "qty_from_purchases",
        "qty_short",
        "promise_date",
    )
    assert collect_sorted(allocations_df, *columns) == [
        ("A", 0, 1, 3, None),
        ("B", 1, 3, 0, date(2024, 7, 1)),
        ("C", 4, 0, 0, date(2024, 6, 12)),
    ]


def test_tied_customers_get_same_rfm_score(spark, extracts):
    for customer, amount in {
        "a": -5,
        "b": 10,
        "c": 10,
        "d": 20,
        "e": 30,
        "": 99,
    }.items():
        extracts.sale("2024-06-02", 1, customer_no=customer, net_amount=-amount)
    extracts.sale("2024-06-12", 1, customer_no="a")

    scores_df = sales.shopper_value_scores(spark, extracts.deliver())

    assert collect_sorted(
        scores_df, "customer_no", "recency_score", "frequency_score", "spend_score"
    ) == [
        ("a", 5, 5, 1),
        ("b", 1, 1, 2),
        ("c", 1, 1, 2),
        ("d", 1, 1, 4),
        ("e", 1, 1, 5),
    ]


def test_roll_forward_opens_with_undated_entries_and_fills_empty_months(
    spark, extracts
):
    extracts.movement("n/a", 1)
    extracts.cost(extracts.movement("2024-04-10", 10), 40, posting_date="2024-04-10")
    extracts.cost(
        extracts.movement("2024-06-30", -4, "Sale"), -16, posting_date="2024-06-30"
    )
    extracts.movement("2024-07-01", 100)

    roll_forward_df = stock.stock_roll_forward(spark, extracts.deliver())

    columns = (
        "qty_opening",
        "qty_purchase",
        "qty_sale",
        "qty_closing",
        "cost_closing",
        "stock_turn",
    )
    assert collect_sorted(roll_forward_df, "month(stock_month)", *columns) == [
        (4, 1, 10, 0, 11, 40, 0),
        (5, 11, 0, 0, 11, 40, 0),
        (6, 11, 0, -4, 7, 24, 0.5),
    ]
