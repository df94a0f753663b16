"""Tests for sales reports: rejected lines, hand-calculated cases and approximation error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

from stockloom.sales import jobs
from tests.support.compare import DuckDBReference
from tests.support.frames import sort_rows, collect_sorted


def test_daily_sales_rejects_malformed_dates_and_keeps_null_dates(
    spark, extracts, caplog
):
    extracts.shop("L0")
    for day, units in [
        ("2024-06-01", 2),
        ("2024-06-01", -1),
        (None, 4),
        ("01/06/2024", 8),
    ]:
        extracts.sale(day, units)

    daily_sales_df = jobs.daily_store_sales(spark, extracts.deliver(), store_no="L0")

    assert collect_sorted(daily_sales_df, "sales_date", "qty_sold") == [
        (None, 4),
        (date(2024, 6, 1), 1),
    ]
    assert collect_sorted(spark.table("daily_store_sales_rejects"), "sale_date") == [
        ("01/06/2024",)
    ]
    assert "1 till lines rejected" in caplog.text


def test_missing_sales_day_is_flagged_as_anomaly(spark, extracts):
    start_date = date(2024, 1, 1)
    for offset in set(range(70)) - {60}:
        day = start_date + timedelta(days=offset)
        extracts.sale(day.isoformat(), 1, net_amount=-100 - offset % 2)

    anomalies_df = jobs.store_sales_anomalies(spark, extracts.deliver())

    assert collect_sorted(
        anomalies_df, "sales_date", "net_sales", "expected", "spread", "direction"
    ) == [(start_date + timedelta(days=60), 0, 100.5, 0.5, "low")]


def test_recurring_status_starts_new_period(either_spark, extracts):
    for version, status in enumerate(["Open", "Open", None, None, "Open"], 1):
        version_fields = {
            "row_version": version,
            "modified_at": datetime(2024, 1, version),
        }
        extracts.document(
            "sales",
            "Order",
            "SO",
            status=status,
            batch_no=9 - version,
            **version_fields,
        )

    history_df = jobs.document_status_history(either_spark, extracts.deliver())

    columns = (
        "period_no",
        "status",
        "versions",
        "day(valid_from)",
        "day(valid_to)",
        "is_current",
    )
    assert collect_sorted(history_df, *columns) == [
        (1, "Open", 2, 1, 3, False),
        (2, None, 2, 3, 5, False),
        (3, "Open", 1, 5, None, True),
    ]


def test_abc_classes_change_at_exactly_80_and_95_percent(either_spark, extracts):
    sales = {"top": 80, "second": 14, "B": 1, "a": 1, "é": 1, "ﬁ": 1, "🧵": 1, "🧶": 1}
    for item_no, amount in {**sales, "refunded": -5, "free": 0, None: 50}.items():
        extracts.sale(None, 1, item_no=item_no, net_amount=-amount)

    classes_df = jobs.abc_classification(either_spark, extracts.deliver())

    assert collect_sorted(classes_df, "sales_rank", "item_no", "abc_class") == list(
        zip(range(1, 9), sales, "ABBCCCCC", strict=True)
    )


def test_rollup_counts_distinct_receipts_per_hierarchy_node(spark, extracts):
    hierarchy = {
        "boot": ("Shoes", "Boots"),
        "clog": ("Shoes", None),
        "hat": ("Hats", "Caps"),
    }
    for item_no, (division, category) in hierarchy.items():
        extracts.add("item_card", item_no=item_no, division=division, category=category)
    for transaction_no, item_no in [
        (1, "boot"),
        (1, "boot"),
        (1, "clog"),
        (1, "hat"),
        (2, "clog"),
    ]:
        extracts.sale("2024-06-01", 1, transaction_no=transaction_no, item_no=item_no)

    rollup_df = jobs.sales_margin_rollup(spark, extracts.deliver()).filter("depth < 3")

    assert collect_sorted(
        rollup_df, "depth", "division", "category", "qty_sold", "receipts"
    ) == [
        (0, None, None, 5, 2),
        (1, "Hats", None, 1, 1),
        (1, "Shoes", None, 4, 2),
        (2, "Hats", "Caps", 1, 1),
        (2, "Shoes", None, 2, 2),
        (2, "Shoes", "Boots", 2, 1),
    ]


def test_approx_distinct_shoppers_is_within_five_percent(spark, data_dir, warehouse):
    staging = f"{data_dir}/sf0.1"
    expected = DuckDBReference(staging).query(
        """SELECT company, store_no, date_trunc('month', day)::DATE AS month,
                  count(*), count(DISTINCT customer_no)
           FROM dated_till_lines WHERE day IS NOT NULL AND customer_no <> ''
           GROUP BY company, ROLLUP (month, store_no)"""
    )

    actual = collect_sorted(jobs.approx_distinct_shoppers(spark, staging, warehouse))

    for (*group, estimate), (*expected_group, exact_count) in zip(
        actual, sort_rows(expected.fetchall()), strict=True
    ):
        assert group == expected_group
        assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_receipt_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    staging = f"{data_dir}/sf0.1"
    receipts_by_store = DuckDBReference(staging).query(
        """SELECT company, store_no, list(value ORDER BY value)
           FROM (SELECT company, store_no, -sum(net_amount) AS value FROM load_pos_sale
                 GROUP BY company, store_no, terminal_no, transaction_no)
           WHERE value > 0 GROUP BY ALL ORDER BY company, store_no"""
    )

    actual = collect_sorted(jobs.approx_receipt_quantiles(spark, staging))

    for row, (company, store_no, values) in zip(
        actual, receipts_by_store.fetchall(), strict=True
    ):
        assert row[:3] == (company, store_no, len(values))
        for quantile, estimate in zip([0.5, 0.9, 0.99], row[3:], strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.005 * len(values) + 1
            )
