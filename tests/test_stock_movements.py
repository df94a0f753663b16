"""Test costing, matching and history of stock movements."""

from datetime import date
from itertools import groupby

from stockloom.stock import jobs
from tests.support.compare import DuckDBReference, assert_rows_close
from tests.support.frames import collect_sorted
from tests.support.messy import make_messy_staging

COSTED_MOVEMENTS_SQL = """
    SELECT e.company, e.item_no, entry_type, quantity,
           (SELECT sum(coalesce(cost_actual, 0) + coalesce(cost_expected, 0))
            FROM load_value_entry v WHERE v.company = e.company AND ledger_entry_no = e.entry_no)
    FROM dated_ledger_entries e
    WHERE day IS NOT NULL AND e.item_no IS NOT NULL AND quantity IS NOT NULL
    ORDER BY e.company, e.item_no, day, entry_no
"""


def reference_moving_average_cost(staging_dir):
    movements = DuckDBReference(staging_dir).query(COSTED_MOVEMENTS_SQL).fetchall()
    for item_key, item_movements in groupby(movements, key=lambda row: row[:2]):
        stock, average_cost, cost_of_sales = 0, None, 0
        for _, _, entry_type, quantity, cost in item_movements:
            if entry_type == "Purchase" and quantity > 0 and cost is not None:
                costed_qty = 0 if average_cost is None else max(stock, 0)
                average_cost = (costed_qty * (average_cost or 0) + cost) / (
                    costed_qty + quantity
                )
            elif entry_type == "Sale" and average_cost is not None:
                cost_of_sales -= quantity * average_cost
            stock += quantity
        yield (
            *item_key,
            stock,
            None if average_cost is None else float(average_cost),
            float(cost_of_sales),
        )


def test_average_cost_matches_reference_on_sample_ledger(spark, data_dir):
    staging_dir = f"{data_dir}/sf0.01"
    actual = collect_sorted(jobs.moving_average_cost(spark, staging_dir))
    assert_rows_close(actual, list(reference_moving_average_cost(staging_dir)))


def test_average_cost_matches_reference_when_computed_in_small_chunks(
    large_spark, tmp_path
):
    staging_dir = make_messy_staging(tmp_path, seed=2)
    actual = collect_sorted(jobs.moving_average_cost(large_spark, staging_dir))
    assert_rows_close(actual, list(reference_moving_average_cost(staging_dir)))


def test_average_cost_matches_hand_calculated_values(spark, extracts):
    extracts.movement("2024-01-01", 5, "Positive Adjustment")
    extracts.movement("2024-01-02", -1, "Sale")
    extracts.cost(extracts.movement("2024-01-03", 6), 60)
    extracts.cost(extracts.movement("2024-01-04", 10), 150, expected=50)
    extracts.movement("2024-01-05", -22, "Sale")
    extracts.cost(extracts.movement("2024-01-06", 4), 8)

    costs_df = jobs.moving_average_cost(spark, extracts.deliver())

    assert collect_sorted(costs_df, "stock", "average_cost", "cost_of_sales") == [
        (2, 2.0, 22 * 15.0)
    ]


def test_fifo_matches_earliest_receipts_even_if_dated_after_issue(
    either_spark, extracts
):
    for entry_no, (day, quantity) in enumerate(
        [(1, 5), (3, -2), (4, -6), (9, 2), (10, -4)], 1
    ):
        extracts.movement(f"2024-01-{day:02d}", quantity, entry_no=entry_no)

    matches_df = jobs.fifo_issue_matching(either_spark, extracts.deliver())

    assert collect_sorted(
        matches_df, "issue_entry_no", "receipt_entry_no", "quantity", "days_held"
    ) == [
        (2, 1, 2, 2),
        (3, None, 1, None),
        (3, 1, 3, 3),
        (3, 4, 2, -5),
        (5, None, 4, None),
    ]


def test_stockout_requires_prior_stock_and_uses_daily_closing_balance(spark, extracts):
    for day, quantity in [
        (1, -1),
        (2, 3),
        (3, -2),
        (4, -3),
        (6, 5),
        (7, -9),
        (7, 9),
        (10, -2),
    ]:
        extracts.movement(f"2024-06-{day:02d}", quantity)
    extracts.movement("2024-06-13", 50)

    stockouts_df = jobs.stockout_spells(spark, extracts.deliver(), date(2024, 6, 12))

    assert collect_sorted(
        stockouts_df, "out_date", "restock_date", "days_out", "lowest_balance"
    ) == [
        (date(2024, 6, 3), date(2024, 6, 6), 3, -3),
        (date(2024, 6, 10), None, 3, 0),
    ]


def test_rebalancing_allocates_largest_surplus_to_largest_shortfall(spark, extracts):
    for location, quantity in {"A": 4, "B": 6}.items():
        extracts.movement("2024-01-01", quantity, location_code=location)
    for location, quantity in {"X": -2, "Y": -7, "Z": -2}.items():
        extracts.movement("2024-06-01", quantity, "Sale", location_code=location)

    plan_df = jobs.stock_rebalancing_plan(spark, extracts.deliver())

    assert collect_sorted(plan_df, "from_code", "to_code", "quantity") == [
        ("A", "X", 2),
        ("A", "Y", 1),
        ("A", "Z", 1),
        ("B", "Y", 6),
    ]
