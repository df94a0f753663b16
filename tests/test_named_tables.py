"""Tests for querying stored tables through published SQL views, and for their data dictionary."""

from datetime import date

from stockloom import limits
from stockloom.curated import jobs as loads
from stockloom.plans.named_tables import publish_views
from stockloom.quality.dictionary import data_dictionary
from stockloom.sources.stored import StoredTable
from stockloom.sources.views import FILES_DATABASE
from tests.support.frames import get_final_plan, make_df, collect_sorted
from tests.support.sessions import with_settings


def test_view_reflects_each_merge_without_a_shuffle(spark, extracts, warehouse):
    reader_session = spark.newSession()

    def load_and_query() -> list[tuple]:
        loads.load_item_ledger(spark, extracts.deliver(), warehouse)
        return collect_sorted(
            reader_session.sql("SELECT entry_no, quantity FROM following.item_ledger")
        )

    loads.load_item_ledger(spark, extracts.deliver(), warehouse)
    assert publish_views(spark, warehouse, "following") == ["item_ledger"]
    extracts.movement("2024-01-01", 5, entry_no=1)
    assert load_and_query() == [(1, 5)]
    extracts.movement("2024-01-01", 7, entry_no=1, batch_no=2)
    extracts.movement("2024-01-01", 9, entry_no=2, batch_no=2)
    assert load_and_query() == [(1, 7), (2, 9)]
    assert "Exchange" not in get_final_plan(
        reader_session.table("following.item_ledger")
    )


def test_session_that_read_empty_table_sees_entire_first_batch(
    spark, extracts, warehouse
):
    reader_session = spark.newSession()
    loads.load_item_ledger(spark, extracts.deliver(), warehouse)
    publish_views(spark, warehouse, "early")
    assert reader_session.table("early.item_ledger").count() == 0
    for _ in range(40):
        extracts.movement("2024-01-01", 1)
    writer_session = with_settings(spark, {limits.BUCKETS.setting: "32"})
    loads.load_item_ledger(writer_session, extracts.deliver(), warehouse)
    assert (
        reader_session.table("early.item_ledger")
        .groupBy("entry_no", "company")
        .count()
        .count()
        == 40
    )


def test_reporting_view_reflects_partition_and_full_overwrites(spark, warehouse):
    schema, (monday, tuesday) = "day date, value string", (
        date(2024, 6, day) for day in (10, 11)
    )
    table = StoredTable(spark, warehouse)
    reader_session = spark.newSession()
    table.replace_partitions(
        make_df(spark, schema, [(monday, "a"), (tuesday, "b")]), "day", None
    )
    table.publish("reports", "days")
    assert collect_sorted(reader_session.table("reports.days")) == [
        (monday, "a"),
        (tuesday, "b"),
    ]

    table = StoredTable(spark, warehouse)
    table.replace_partitions(make_df(spark, schema, [(tuesday, "c")]), "day", [tuesday])
    assert collect_sorted(reader_session.table("reports.days")) == [
        (monday, "a"),
        (tuesday, "c"),
    ]
    for value in "de":
        table.replace(make_df(spark, schema, [(monday, value)]))
        assert collect_sorted(spark.table("reports.days")) == [(monday, value)]


def test_data_dictionary_counts_exact_values_and_includes_empty_tables(spark):
    codes = ["a", "a", "A", "a ", "", None, None, "é", "é"]
    tables = {
        "codes": make_df(spark, "code string", [(code,) for code in codes]).toDF(
            "it's.odd"
        ),
        "empty": make_df(spark, "value decimal(18,4), position bigint", []),
    }
    assert collect_sorted(data_dictionary(tables)) == [
        ("codes", "it's.odd", "string", 9, 2, 6),
        ("empty", "position", "bigint", 0, 0, 0),
        ("empty", "value", "decimal(18,4)", 0, 0, 0),
    ]
