"""Tests for the stock mart with scale-20 amounts, using Python decimals as the reference."""

import random
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pytest

from stockloom.functions import precise
from stockloom.functions.decimals import SCALE_20_ARITHMETIC
from stockloom.operators.relational import aggregate, project
from stockloom.parallel import parallel_map
from stockloom.stock import jobs as stock
from tests.support.extracts import ExtractBuilder
from tests.support.frames import make_df, collect_sorted
from tests.support.sessions import with_settings

DECIMAL_ULP = Decimal("1e-20")
MAX_DECIMAL = Decimal("9" * 18 + "." + "9" * 20)


@pytest.fixture(scope="module", autouse=True)
def unlimited_digits():
    with localcontext(Context(prec=100, rounding=ROUND_HALF_UP)):
        yield


def stage_item_with_all_measures(extracts: ExtractBuilder) -> dict[str, Decimal]:
    """Stage every record type for one stock key and return its expected mart measures.

    Quantities that are only summed have 36 digits, more than Spark's unary minus preserves.
    """
    rng = random.Random(6)

    def random_amounts(digits: int, count: int) -> list[Decimal]:
        return [
            rng.randrange(10 ** (digits - 1), 10**digits) * DECIMAL_ULP
            for _ in range(count)
        ]

    def multiply(quantity: Decimal, price: Decimal) -> Decimal:
        return (quantity * price).quantize(DECIMAL_ULP)

    purchased, issued, posted, unposted, credited, sales_ordered, sales_returned = (
        random_amounts(36, 7)
    )
    outbound, purchase_returned, on_hold, reserved, cost_actual, cost_expected = (
        random_amounts(36, 6)
    )
    shipped, purchase_ordered, cost, price = random_amounts(28, 4)
    received = random_amounts(26, 1)[0]

    extracts.add("item_card", unit_cost=cost, current_active_price=price + 1)
    extracts.price(price, "0001-01-01", None)
    extracts.cost(
        extracts.movement("2024-01-01", purchased), cost_actual, cost_expected
    )
    extracts.movement("2024-02-01", -issued, "Sale")
    extracts.sale("2024-06-11", posted, "Posted")
    extracts.sale("2024-06-04", unposted)
    extracts.document(
        "credit", "", "M1", {"quantity": credited}, posting_date="2024-06-01"
    )
    for doc_type, quantity in {
        "Order": sales_ordered,
        "Return Order": sales_returned,
    }.items():
        extracts.document(
            "sales", doc_type, f"S {doc_type}", {"outstanding_quantity": quantity}
        )
    # A second released header version causes the order's lines to be counted twice.
    extracts.document("sales", "Order", "S Order")
    extracts.document(
        "transfer", "", "T1", {"from_code": "L0", "outstanding_quantity": outbound}
    )
    inbound_line = {
        "quantity_shipped": shipped,
        "quantity_received": received,
        "to_code": "L0",
    }
    inbound_line |= {
        "quantity": shipped + Decimal("7.5") - DECIMAL_ULP,
        "derived_from_line_no": 0,
    }
    extracts.document("transfer", "", "T2", inbound_line)
    purchase_line = {
        "outstanding_quantity": purchase_ordered,
        "unit_cost": cost,
        "unit_price": price,
    }
    extracts.document("purchase", "Order", "P1", purchase_line, retail_status="Sent")
    extracts.document("purchase", "Return Order", "P2", {"quantity": purchase_returned})
    extracts.add(
        "lot_info",
        lot_no="N",
        last_location_code="L0",
        qc_required="True",
        quantity=on_hold,
    )
    extracts.add(
        "reservation_entry", is_positive="False", source_id="J1", quantity=-reserved
    )

    on_sales_order = 2 * sales_ordered - sales_returned
    unavailable = unposted + on_hold + outbound + on_sales_order + reserved
    return {
        "unit_price": price + 1,
        "active_price": price,
        "qty_on_hand": purchased - issued,
        "cost_total": cost_actual + cost_expected,
        "qty_received": purchased,
        "qty_sold": issued,
        "qty_unposted": -unposted,
        "qty_on_sales_order": on_sales_order,
        "qty_available": purchased - issued + purchase_returned - unavailable,
        "cost_in_transit": multiply(shipped - received, cost),
        "retail_in_transit": multiply(shipped - received, price),
        "cost_unshipped": 7 * cost,
        "retail_unshipped": 7 * price,
        "cost_on_order": multiply(purchase_ordered, cost),
        "qty_sold_56_days": posted + unposted - credited,
        "sold_week_0": posted,
        "sold_week_1": unposted,
        "sold_week_2": Decimal(0),
        "sold_total": posted + unposted,
        "sold_weekly_avg": ((posted + unposted) / 2).quantize(Decimal("0.01")),
    }


@pytest.fixture(scope="module")
def marts(spark, tmp_path_factory, unlimited_digits):
    """Return the expected measures and the precise, published and detail mart rows by item."""
    extracts = ExtractBuilder(
        tmp_path_factory.mktemp("precise"), precise.PRECISE_DECIMAL
    )
    extracts.shop()
    expected = stage_item_with_all_measures(extracts)
    for item, remaining_qty in {"CRUMB": DECIMAL_ULP, "GONE": 0}.items():
        extracts.add("item_card", item_no=item)
        extracts.movement("2024-01-01", MAX_DECIMAL, item_no=item)
        extracts.movement("2024-01-02", remaining_qty - MAX_DECIMAL, item_no=item)
    staging = extracts.deliver()
    jobs = [
        stock.current_stock_precise,
        stock.current_stock,
        stock.current_stock_detail,
    ]
    results = parallel_map(spark, lambda job: job(spark, staging).collect(), jobs)
    return expected, *({row.item_no: row for row in rows} for rows in results)


def test_precise_mart_measures_are_exact(marts):
    expected, precise_mart, *_ = marts
    assert {name: precise_mart["I1"][name] for name in expected} == expected


def test_published_marts_round_each_measure_once(marts):
    expected, _, *published_marts = marts
    for mart in published_marts:
        actual = {name: mart["I1"][name] for name in expected}
        assert actual == {
            name: value.quantize(actual[name]) for name, value in expected.items()
        }


def test_has_stock_is_evaluated_at_full_precision(marts):
    _, precise_mart, *published_marts = marts
    assert precise_mart["CRUMB"].qty_available == DECIMAL_ULP
    for mart in (precise_mart, *published_marts):
        assert {item: row.has_stock for item, row in mart.items()} == {
            "I1": "YES",
            "CRUMB": "YES",
        }


def test_mean_avoids_double_rounding_near_ties(spark):
    groups = [
        [
            sign * (count * (integer_part + Decimal("0.125")) + offset),
            *[Decimal(0)] * (count - 1),
        ]
        for integer_part in (0, 10**17)
        for count in (1, 3, 7, 9)
        for offset in (-DECIMAL_ULP, 0, DECIMAL_ULP)
        for sign in (1, -1)
    ]
    rows = [
        (-1, None),
        *((n, value) for n, values in enumerate(groups) for value in values),
    ]

    input_df = make_df(spark, f"n int, a {precise.PRECISE_DECIMAL}", rows)
    result_df = aggregate(input_df, ["n"], mean=SCALE_20_ARITHMETIC.mean("a"))

    expected_means = [
        (sum(values) / len(values)).quantize(Decimal("0.01")) for values in groups
    ]
    assert collect_sorted(result_df) == [(-1, None), *enumerate(expected_means)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_raises_only_when_final_result_overflows(spark, ansi):
    session = with_settings(spark, {"spark.sql.ansi.enabled": ansi})
    schema = f"n bigint, a {precise.PRECISE_DECIMAL}"
    input_df = make_df(session, schema, [(1000, MAX_DECIMAL), (-999, MAX_DECIMAL)])

    assert collect_sorted(input_df, precise.total("a", times="n")) == [(MAX_DECIMAL,)]
    assert (
        collect_sorted(input_df, precise.added("a", "a", "a", less=["a", "a"]))
        == [(MAX_DECIMAL,)] * 2
    )
    with pytest.raises(Exception, match="18 whole digits"):
        project(input_df, precise.cast_to_precise(f"n * {10**15}BD")).collect()
