"""Tests for dimension settings and edge cases."""

from datetime import date

from stockloom.dimensions import days, jobs
from stockloom.operators.relational import derive
from tests.support.frames import collect_sorted


def test_aliases_are_matched_exactly(spark, extracts):
    for name in ["O'Neill's", "o'neill's"]:
        extracts.unit("company", company=name)
    jobs.dim_company(spark, extracts.deliver(), aliases={"O'Neill's": "ON"})
    assert collect_sorted(spark.table("dim_company"), "short_name") == [
        ("ON",),
        ("o'neill's",),
    ]


def test_location_has_one_row_per_store_unless_excluded(spark, extracts):
    extracts.shop("S1", "SHAREDLBY")
    extracts.shop("S2", "SHAREDLBY")
    extracts.unit("location", location_code="NO STORE")
    staging = extracts.deliver()
    keys = dict(
        collect_sorted(
            jobs.dim_location(spark, staging), "location_code", "location_key"
        )
    )

    locations_df = jobs.dim_location(spark, staging, excluded_keys=[keys["S2"]])

    assert collect_sorted(locations_df, "location_code", "store_no", "is_layby") == [
        ("S1", "S1", "NO"),
        ("SHAREDLBY", "S1", "YES"),
        ("SHAREDLBY", "S2", "YES"),
        ("UnKnown", "", "UnKnown"),
    ]


def test_calendar_is_empty_with_only_placeholder_dates(spark, extracts):
    extracts.movement("1753-01-01", 1)
    assert jobs.build_calendar(spark, extracts.deliver()).isEmpty()


def test_dim_date_supports_custom_year_start_and_string_dates(spark, extracts):
    extracts.movement("2024-05-05", 1)
    extracts.movement("2025-05-05", 1)
    calendar_df = jobs.build_calendar(spark, extracts.deliver(), year_start_month=7)
    day_first = "concat_ws('/', day(date_day), month(date_day), year(date_day))"
    string_dates_df = derive(
        calendar_df, date_day=f"if(month_id < 202501, {day_first}, string(date_day))"
    )

    dim_date_df = days.dim_date(string_dates_df, as_of=date(2025, 2, 27))

    sample_df = dim_date_df.filter("date_id IN (20240630, 20250227, 20250228)")
    assert collect_sorted(
        sample_df, "date_day", "financial_year", "month_end_last_year", "is_today"
    ) == [
        (date(2024, 6, 30), 2024, None, 0),
        (date(2025, 2, 27), 2025, None, 1),
        (date(2025, 2, 28), 2025, date(2024, 2, 29), 0),
    ]
