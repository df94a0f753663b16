"""Tests for scale-20 decimal arithmetic, using Python's decimal module as the reference."""

import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockloom.curated import jobs as loads
from stockloom.curated.loader import LoadError
from stockloom.functions import precise
from stockloom.operators.relational import aggregate, project
from stockloom.parallel import parallel_map
from stockloom.quality.jobs import stock_cost_reconciliation
from stockloom.stock import jobs as stock
from tests.support.extracts import ExtractBuilder
from tests.support.frames import get_final_plan, make_df, collect_sorted
from tests.support.sessions import with_settings

PAIR_SCHEMA = f"n int, a {precise.PRECISE_DECIMAL}, b {precise.PRECISE_DECIMAL}"
DECIMAL_ULP = Decimal("1e-20")
MAX_DECIMAL = Decimal("9" * 18 + "." + "9" * 20)


@pytest.fixture(autouse=True)
def unlimited_digits():
    with localcontext(Context(prec=100, rounding=ROUND_HALF_UP)):
        yield


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def session(request, spark):
    config_keys = (
        "spark.sql.ansi.enabled",
        "spark.sql.decimalOperations.allowPrecisionLoss",
    )
    return with_settings(spark, dict.fromkeys(config_keys, request.param))


def random_amount(rng: random.Random, integer_digits: int) -> Decimal:
    """Return a random signed decimal, biased toward digits that cause carries and rounding ties."""
    digits = rng.choice(["0123456789", "0123456789", "09", "49999", "50000"])
    unscaled = "".join(rng.choices(digits, k=integer_digits + 20))
    return rng.choice([1, -1]) * Decimal(unscaled) * DECIMAL_ULP


def test_product_rounds_once_to_scale_20(session):
    rng = random.Random(1)
    pairs = [
        (random_amount(rng, n % 19), random_amount(rng, 18 - n % 19))
        for n in range(4000)
    ]
    half = Decimal("0.5")
    below_half = Decimal("0.5") - DECIMAL_ULP
    pairs += [
        (sign * DECIMAL_ULP, factor)
        for sign in (1, -1)
        for factor in (half, below_half)
    ]
    pairs += [
        (MAX_DECIMAL, Decimal(-1)),
        (MAX_DECIMAL, 1 - DECIMAL_ULP),
        (MAX_DECIMAL, Decimal(0)),
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]

    result_df = project(
        make_df(session, PAIR_SCHEMA, [(-1, None, 1), *rows]),
        "n",
        precise.product("a", "b"),
    )

    assert collect_sorted(result_df) == [
        (-1, None),
        *((n, (a * b).quantize(DECIMAL_ULP)) for n, a, b in rows),
    ]


def test_total_is_exact_when_partial_sums_would_overflow(session):
    rng = random.Random(2)
    rows = [
        (n % 50, random_amount(rng, n % 17), random_amount(rng, n % 17))
        for n in range(2000)
    ]
    rows += (
        [(50, MAX_DECIMAL, MAX_DECIMAL)] * 30
        + [(50, -MAX_DECIMAL, -MAX_DECIMAL)] * 29
        + [(50, -MAX_DECIMAL, 0)]
    )
    rows += [
        (51, 10**18 - 1, 1),
        (51, -DECIMAL_ULP, 0),
        (52, 1, 2),
        (52, None, 4),
        (53, 8, None),
    ]

    result_df = aggregate(
        make_df(session, PAIR_SCHEMA, rows), ["n"], both=precise.total("a", "b")
    )

    group_terms = [
        [a + b for n, a, b in rows if n == group and None not in (a, b)]
        for group in range(54)
    ]
    assert collect_sorted(result_df) == [
        (n, sum(terms) if terms else None) for n, terms in enumerate(group_terms)
    ]


def test_sums_are_exact_at_small_and_large_amount_boundaries(session):
    boundaries = [Decimal(10) ** digits for digits in (7, 16)]
    magnitudes = [
        Decimal(0),
        DECIMAL_ULP,
        *boundaries,
        *(boundary - DECIMAL_ULP for boundary in boundaries),
    ]
    values = [sign * magnitude for magnitude in magnitudes for sign in (1, -1)]
    rows = [
        (n, a, b) for n, (a, b) in enumerate((a, b) for a in values for b in values)
    ]
    pairs_df = make_df(session, PAIR_SCHEMA, rows)

    totals_df = aggregate(
        pairs_df.union(pairs_df), ["n"], net=precise.total("a", less="b")
    )
    differences_df = project(pairs_df, "n", precise.added("a", less=["b"]))

    assert collect_sorted(totals_df) == [(n, 2 * (a - b)) for n, a, b in rows]
    assert collect_sorted(differences_df) == [(n, a - b) for n, a, b in rows]


def test_total_sums_small_amounts_without_splitting(session):
    pairs_df = make_df(session, PAIR_SCHEMA, [(1, 2, 3)])
    plan = get_final_plan(aggregate(pairs_df, ["n"], total=precise.total("a")))
    assert re.search(
        r"partial_sum\(if .*? cast\(a#\d+ as decimal\(27,20\)\) else", plan
    )


def test_sum_difference_and_abs_preserve_38_digit_precision(session):
    rng = random.Random(4)
    pairs = [(random_amount(rng, n % 18), random_amount(rng, 17)) for n in range(1000)]
    pairs += [
        (-MAX_DECIMAL, Decimal(0)),
        (-DECIMAL_ULP, DECIMAL_ULP),
        (Decimal(0), MAX_DECIMAL),
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    input_df = make_df(session, PAIR_SCHEMA, [(-1, None, 1), *rows])

    per_row_df = project(input_df, "n", precise.added("a", "b"), precise.magnitude("a"))
    net_df = aggregate(input_df, ["n"], net=precise.total("a", less="b"))

    assert collect_sorted(per_row_df) == [
        (-1, None, None),
        *((n, a + b, abs(a)) for n, a, b in rows),
    ]
    assert collect_sorted(net_df) == [(-1, None), *((n, a - b) for n, a, b in rows)]


def test_cost_and_quantity_jobs_preserve_scale_20(spark, tmp_path):
    rng = random.Random(5)
    extracts = ExtractBuilder(tmp_path / "staging", precise.PRECISE_DECIMAL)
    a, b, c = (abs(random_amount(rng, 17)) for _ in range(3))
    entry_no = extracts.movement("2024-01-01", a)
    for i, quantity in enumerate((a, b)):
        extracts.cost(entry_no, quantity, -c)
        shipped_line = {"outstanding_quantity": quantity, "quantity_shipped": quantity}
        extracts.document(
            "transfer", "", f"T{i}", shipped_line | {"quantity_received": c}
        )
        extracts.document("purchase", "Return Order", f"R{i}", {"quantity": quantity})
        extracts.add("lot_info", lot_no=f"N{i}", qc_required="True", quantity=quantity)
        extracts.add(
            "reservation_entry", is_positive="False", source_id="J1", quantity=-quantity
        )
    staging = extracts.deliver()
    expected = {
        (stock.ledger_entry_costs, "cost_actual"): a + b,
        (stock.item_ledger_fact, "cost_net"): a + b - 2 * c,
        (stock.outbound_transfer_quantity, "qty_on_transfer"): a + b,
        (stock.in_transit_quantity, "qty_in_transit"): a + b - 2 * c,
        (stock.purchase_return_quantity, "qty_purchase_return"): a + b,
        (stock.quality_hold_quantity, "qty_quality_hold"): a + b,
        (stock.reserved_quantity, "qty_reserved"): a + b,
    }

    def collect_measure(job_and_column: tuple) -> list[tuple]:
        job, column = job_and_column
        return collect_sorted(job(spark, staging), column)

    assert parallel_map(spark, collect_measure, expected) == [
        [(value,)] for value in expected.values()
    ]


def test_supports_amounts_widened_from_scale_4(session):
    narrow_df = make_df(session, "a decimal(18,4)", [(0,), ("-2.5",)])
    widened_df = project(narrow_df, a=f"CAST(a AS {precise.PRECISE_DECIMAL})")
    assert collect_sorted(widened_df, precise.product("a", "a")) == [(0,), (6.25,)]
    assert collect_sorted(widened_df, precise.total("a")) == [(-2.5,)]


@pytest.mark.parametrize("result", [precise.product, precise.total, precise.added])
def test_raises_when_result_exceeds_18_integer_digits(session, result):
    input_df = make_df(session, PAIR_SCHEMA, [(0, MAX_DECIMAL, 1 + DECIMAL_ULP)])
    with pytest.raises(Exception, match="18 whole digits|NUMERIC_VALUE_OUT_OF_RANGE"):
        project(input_df, result("a", "b")).collect()


def test_stored_table_rejects_mismatched_decimal_type(
    spark, extracts, tmp_path, warehouse
):
    extracts.movement("2024-01-01", 1)
    loads.load_item_ledger(spark, extracts.deliver(), warehouse)
    precise_extracts = ExtractBuilder(tmp_path / "later", precise.PRECISE_DECIMAL)
    precise_extracts.movement("2024-01-01", DECIMAL_ULP, batch_no=2)
    with pytest.raises(LoadError, match=r"quantity decimal\(18,4\)"):
        loads.load_item_ledger(spark, precise_extracts.deliver(), warehouse)
