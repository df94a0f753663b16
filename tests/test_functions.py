"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from stockloom.functions import dates, decimals, labels
from stockloom.functions.sql import is_in, literal
from tests.support.sessions import with_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Return a function that evaluates an expression builder on each input value."""
    settings = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "Asia/Tehran",
    }
    single_row_df = with_settings(spark, settings).range(1, numPartitions=1)

    def evaluate_expr(build_expr, values):
        row = single_row_df.selectExpr(
            *(build_expr(literal(value)) for value in values)
        ).first()
        return dict(zip(values, row, strict=True))

    return evaluate_expr


def test_literals_round_trip_through_sql(evaluate):
    values = [
        "it's",
        "back\\slash'",
        "${spark.app.name}",
        "two\nlines",
        "🧵",
        "",
        None,
        -7,
        0.1,
    ]
    values += [Decimal("1.50"), date.min]
    assert evaluate(str, values) == {value: value for value in values}


def test_is_in_returns_false_for_empty_list(evaluate):
    assert evaluate(lambda value: is_in(value, []), [1, None]) == {
        1: False,
        None: False,
    }


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2023-02-29",
        "2024-6-1",
        " 2024-06-01",
        "2024-06-01\n",
        "2024-06-01 10:00",
        "2024",
    ]
    invalid += ["0000-01-01", "٢٠٢٤-٠٦-٠١", "31/12/2023", "", None]
    expected = {text: date.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert evaluate(dates.parse_date, expected) == expected


def test_date_range_is_inclusive_and_rejects_invalid_dates(evaluate):
    expected = {
        "2024-01-31": False,
        "2024-02-01": True,
        "2024-02-30": False,
        "2024-03-01": True,
    }
    start, end = date(2024, 2, 1), date(2024, 3, 1)
    assert (
        evaluate(lambda text: dates.is_date_between(text, start, end), expected)
        == expected
    )


def test_truncate_to_hour_ignores_session_time_zone_dst_gap(evaluate):
    expected = {
        "00:30:00": datetime(2021, 3, 22),
        "23:59:59": datetime(2021, 3, 22, 23),
    }
    expected |= dict.fromkeys(["24:00:00", "10:60:00", "9:00:00", "", None])
    assert (
        evaluate(lambda time: dates.hour_start("'2021-03-22'", time), expected)
        == expected
    )


def test_weeks_since_counts_monday_boundaries(evaluate):
    expected = {date(2024, 6, 9): 1, date(2024, 6, 3): 1, date(2024, 6, 16): 0}
    expected[date(2024, 6, 17)] = -1
    assert (
        evaluate(lambda day: dates.weeks_since(day, date(2024, 6, 10)), expected)
        == expected
    )


def test_date_ids_round_trip(evaluate):
    assert evaluate(dates.date_id, [date(2024, 6, 1)]) == {date(2024, 6, 1): 20240601}
    assert evaluate(dates.date_of_id, [20240601]) == {20240601: date(2024, 6, 1)}


@pytest.mark.parametrize(
    ("start_month", "february", "march"),
    [(1, (2024, 2), (2024, 3)), (3, (2024, 12), (2025, 1))],
)
def test_financial_year_is_labelled_by_end_year(evaluate, start_month, february, march):
    def build_period_expr(day):
        year = dates.financial_year(day, start_month)
        return f"struct({year}, {dates.financial_month(day, start_month)})"

    expected = {date(2024, 2, 29): february, date(2024, 3, 1): march}
    assert evaluate(build_period_expr, expected) == expected


def test_one_month_after_clamps_to_month_end():
    assert dates.one_month_after(date(2024, 1, 31)) == date(2024, 2, 29)
    assert dates.one_month_after(date(2023, 12, 15)) == date(2024, 1, 15)


def test_multiplication_preserves_eight_decimal_places(evaluate):
    def build_amount_expr(quantity):
        return decimals.extended(
            decimals.cast_to_total(quantity), f"CAST(0.0003 AS {decimals.AMOUNT})"
        )

    expected = {Decimal("123456789012.0001"): Decimal("37037036.70360003"), None: None}
    assert evaluate(build_amount_expr, expected) == expected


def test_rounds_half_away_from_zero(evaluate):
    expected = {Decimal("2.5"): 3, Decimal("-2.5"): -3, Decimal("0.4999"): 0}
    assert evaluate(decimals.to_whole_number, expected) == expected


def test_flag_to_label_matches_only_exact_true_and_false(evaluate):
    expected = {"True": "YES", "False": "NO", "TRUE": None, "": None, None: None}
    assert (
        evaluate(lambda flag: labels.flag_to_label(flag, "YES", "NO"), expected)
        == expected
    )


def test_escapes_are_decoded_in_one_left_to_right_pass(evaluate):
    expected = {
        "Positive_x0020_Adjmt_x002E_": "Positive Adjmt.",
        "_x00e9__x20AC_🧵\n": "é€🧵\n",
        "_x005F_x0020_": "_x0020_",
        "_xD83D__x0041_": "_xD83D_A",
        "_X0020_ _x020_": "_X0020_ _x020_",
        "": "",
        None: None,
    }
    assert evaluate(labels.decode_escapes, expected) == expected
