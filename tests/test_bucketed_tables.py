"""Tests for bucketed tables partitioned by batch: current rows, history and file layout."""

import random
from pathlib import Path

import pytest

from stockloom import limits
from stockloom.operators.merge import NullKeyPolicy
from stockloom.sources.bucketed import BucketedTable, TableLayout
from stockloom.sources.views import external_table_name
from tests.support.failures import crash_before_commit
from tests.support.frames import (
    get_final_plan,
    make_df,
    sort_rows,
    collect_plan_metric,
    collect_sorted,
)
from tests.support.sessions import with_settings

SCHEMA = "id int, part string, value string"
KEY = ("id", "part")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a 100% odd folder" / "table")


@pytest.mark.parametrize(
    ("layout", "ids"),
    [
        (TableLayout(KEY), range(4)),
        (TableLayout(KEY, bucket_by=("id",), month="length(value)"), range(4)),
        (TableLayout(KEY, NullKeyPolicy.EQUAL), [None, 0, 1]),
    ],
    ids=["by key", "by part of the key", "with null keys"],
)
def test_upserts_by_key_and_reads_without_shuffle(large_spark, path, layout, ids):
    rng = random.Random(5)
    table = BucketedTable(large_spark, path, layout)
    snapshots = {0: {}}
    for batch_no in (1, 2, 3, 4):
        keys = rng.sample(
            [(n, part) for n in ids for part in "ab"], 0 if batch_no == 3 else 4
        )
        rows = [(*key, "x" * rng.randint(1, 3)) for key in keys]
        table.add(batch_no, make_df(large_spark, SCHEMA, rows))
        snapshots[batch_no] = snapshots[batch_no - 1] | {
            row[:2]: (*row, batch_no) for row in rows
        }
        assert collect_sorted(table.current()) == sort_rows(
            snapshots[batch_no].values()
        )

    reopened = BucketedTable(large_spark, path, layout)
    old_rows = set(snapshots[2].values())
    current_rows = set(snapshots[4].values())
    assert collect_sorted(reopened.through(2).current()) == sort_rows(old_rows)
    assert collect_sorted(reopened.written_since(2)) == sort_rows(
        current_rows - old_rows
    )
    assert (
        collect_sorted(reopened.replaced_since(2))
        == sort_rows(old_rows - current_rows)
        != []
    )
    assert reopened.count_since(1) == 8
    assert "Exchange" not in get_final_plan(reopened.current())


@pytest.mark.parametrize(
    "code", ["id", "format_string('SO-%07d', id)"], ids=["number", "text"]
)
def test_sparse_key_lookup_avoids_full_scan(large_spark, path, code):
    df = large_spark.range(400_000).selectExpr(
        "'C0' AS company", f"{code} AS code", "id"
    )
    table = BucketedTable(large_spark, path, TableLayout(("company", "code")))
    table.add(1, df)

    matched_df = table.matching(df.filter("id % 20000 = 7"), 20)

    assert collect_sorted(matched_df, "id") == [
        (row_id,) for row_id in range(7, 400_000, 20_000)
    ]
    assert (
        20
        <= sum(collect_plan_metric(matched_df, "Scan parquet", "numOutputRows"))
        <= 400_000 / 10
    )


def test_distinct_policy_keeps_all_null_key_rows(spark, path):
    table = BucketedTable(spark, path, TableLayout(KEY, NullKeyPolicy.DISTINCT))
    for batch_no in (1, 2):
        table.add(
            batch_no,
            make_df(spark, SCHEMA, [(None, "a", "x"), (None, "a", "x"), (1, "a", "x")]),
        )
    table.publish("keyless", "kept")
    expected = [(None, 1), (None, 1), (None, 2), (None, 2), (1, 2)]
    assert collect_sorted(table.current(), "id", "batch_no") == expected
    assert collect_sorted(spark.table("keyless.kept"), "id", "batch_no") == expected


def test_reads_as_partitioned_parquet_without_uncommitted_rows(spark, path):
    table = BucketedTable(spark, path, TableLayout(KEY))
    table.add(1, make_df(spark, SCHEMA, [(1, "a", "first")]))
    snapshot_df = table.current()
    with crash_before_commit("table", 2):
        table.add(2, make_df(spark, SCHEMA, [(1, "a", "lost")]))
    table.add(2, make_df(spark, SCHEMA, [(1, "a", "second")]))

    assert collect_sorted(spark.read.parquet(path), "value", "batch_no") == [
        ("first", 1),
        ("second", 2),
    ]
    assert collect_sorted(snapshot_df, "value") == [("first",)]
    assert len(table.partitions.abandoned_drafts()) == 1


def test_rejects_duplicate_and_out_of_order_batches(spark, path):
    writer, stale_writer = (
        BucketedTable(spark, path, TableLayout(KEY)) for _ in range(2)
    )
    df = make_df(spark, SCHEMA, [(1, "a", "x")])
    writer.add(5, df)
    with pytest.raises(FileExistsError):
        stale_writer.add(5, df)
    with pytest.raises(ValueError, match="past batch 4"):
        writer.add(4, df)


def test_keeps_initial_bucket_count_with_one_file_per_bucket(spark, path):
    for batch_no, num_buckets in ((1, "3"), (2, "5")):
        session = with_settings(spark, {limits.BUCKETS.setting: num_buckets})
        BucketedTable(session, path, TableLayout(("id",))).add(
            batch_no, session.range(100)
        )
    assert len(list(Path(path).glob("batch_no=2/*.parquet"))) == 3


def test_bucket_count_scales_with_first_batch_size(spark, path):
    session = with_settings(spark, {limits.BUCKETS.setting: "0"})
    table = BucketedTable(session, path, TableLayout(("id",)))
    table.create(session.range(0), about_rows=10**10)
    table.publish("sized", "empty")
    table_metadata = collect_sorted(
        session.sql(f"DESCRIBE EXTENDED {external_table_name(f'file:{path}')}")
    )
    assert ("Num Buckets", "4096", "") in table_metadata


def test_reading_missing_table_raises(spark, path):
    with pytest.raises(FileNotFoundError):
        BucketedTable(spark, path, TableLayout(KEY)).current()
