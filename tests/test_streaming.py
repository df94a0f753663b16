"""Test streaming tables with out-of-order data, arbitrary micro-batch splits and crashes."""

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockloom.streaming import jobs
from stockloom.streaming.tables import (
    HourlyStoreSales,
    OrderLines,
    StockOnHand,
    UnpostedLines,
)
from tests.support.compare import CollectedResult, DuckDBReference
from tests.support.failures import crash_before_commit
from tests.support.frames import collect_sorted
from tests.support.messy import make_messy_staging


@pytest.fixture(scope="module")
def shuffled(tmp_path_factory):
    """Randomly split the messy staging data into three files per table."""
    source_dir = Path(make_messy_staging(tmp_path_factory.mktemp("whole"), seed=3))
    shuffled_dir = tmp_path_factory.mktemp("dealt")
    for table_path in source_dir.iterdir():
        rows = pq.read_table(table_path)
        indices = random.Random(7).sample(range(len(rows)), len(rows))
        (shuffled_dir / table_path.name).mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(indices[part::3]),
                shuffled_dir / table_path.name / f"{part}.parquet",
            )
    return str(shuffled_dir)


@pytest.mark.parametrize(
    ("live_table", "name", "crashing_table"),
    [
        (OrderLines, "stream_merge_order_lines", "lines"),
        (StockOnHand, "stream_stock_on_hand", "rows"),
        (HourlyStoreSales, "stream_hourly_store_sales", "totals"),
        (UnpostedLines, "stream_unposted_lines", "backlog"),
    ],
)
def test_stream_recovers_from_crash_in_second_micro_batch(
    large_spark, shuffled, warehouse, live_table, name, crashing_table
):
    with crash_before_commit(crashing_table, 1):
        live_table(large_spark, warehouse).catch_up(shuffled, files_per_increment=1)

    result_df = live_table(large_spark, warehouse).catch_up(
        shuffled, files_per_increment=1
    )

    CollectedResult(result_df).assert_equals(DuckDBReference(shuffled).of(name))


def test_correction_retracts_quantity_from_previous_key(spark, extracts, warehouse):
    def refresh_balances():
        balances_df = jobs.stream_stock_on_hand(spark, extracts.deliver(), warehouse)
        return collect_sorted(balances_df, "location_code", "entries", "qty_on_hand")

    assert refresh_balances() == []
    extracts.movement("2024-01-01", 5, entry_no=1, location_code=None, batch_no=2)
    assert refresh_balances() == [(None, 1, 5)]
    extracts.movement("2024-01-01", 7, entry_no=1, location_code="B", batch_no=3)
    assert refresh_balances() == [("B", 1, 7)]
    extracts.movement("2024-01-01", 9, entry_no=1, location_code="late", batch_no=1)
    assert refresh_balances() == [("B", 1, 7)]


def test_line_leaves_backlog_when_posted_and_reenters_when_status_cleared(
    spark, extracts, warehouse
):
    line_key = {"transaction_no": 1, "line_no": 1}

    def refresh_backlog():
        backlog_df = jobs.stream_unposted_lines(spark, extracts.deliver(), warehouse)
        return collect_sorted(backlog_df, "has_status", "status")

    extracts.sale("2024-06-01", 1, **line_key)
    assert refresh_backlog() == [(False, None)]
    extracts.add("pos_status", status="Posted", **line_key)
    assert refresh_backlog() == []
    extracts.add("pos_status", status=None, batch_no=2, **line_key)
    assert refresh_backlog() == [(True, None)]


def test_stream_ingests_file_with_old_modification_time(spark, extracts, warehouse):
    extracts.movement("2024-01-01", 5)
    jobs.stream_stock_on_hand(spark, extracts.deliver(), warehouse)
    extracts.movement("2024-01-01", 2)
    late_file = max(Path(extracts.deliver(), "item_ledger.parquet").iterdir())
    old_timestamp = datetime(2001, 1, 1).timestamp()
    os.utime(late_file, (old_timestamp, old_timestamp))

    balances_df = jobs.stream_stock_on_hand(spark, extracts.folder, warehouse)

    assert collect_sorted(balances_df, "qty_on_hand") == [(7,)]


def test_state_store_alone_detects_stale_version_after_restart(
    spark, extracts, warehouse
):
    def ingest_lines(*lines: dict) -> tuple[OrderLines, int, int]:
        extracts.document("sales", "Order", "S1", *lines)
        order_lines = OrderLines(spark, warehouse)
        query = order_lines.start(extracts.deliver())
        query.awaitTermination()
        (state_metrics,) = query.lastProgress.stateOperators
        return order_lines, state_metrics.numRowsTotal, state_metrics.numRowsUpdated

    ingest_lines(
        *(
            {"line_no": line_no, "row_version": 5, "quantity": 1}
            for line_no in range(20)
        )
    )
    stale_line = {"line_no": 0, "row_version": 4}
    newer_line = {"line_no": 1, "row_version": 6}

    order_lines, total_count, updated_count = ingest_lines(
        stale_line | {"quantity": 2}, newer_line | {"quantity": 3}
    )

    assert (total_count, updated_count) == (20, 2)
    assert collect_sorted(
        order_lines.table.written_since(0), "line_no", "quantity"
    ) == [(0, 1), (1, 3)]
    assert collect_sorted(order_lines.read(), "count(*)", "sum(quantity)") == [(20, 22)]


def test_catch_up_raises_if_table_is_ahead_of_checkpoint(spark, extracts, warehouse):
    extracts.document("sales", "Order", "S1", {"quantity": 1})
    order_lines = OrderLines(spark, warehouse)
    order_lines.apply(jobs.stream_merge_order_lines(spark, extracts.deliver()), 7)
    with pytest.raises(Exception, match="already past batch 0"):
        order_lines.catch_up(extracts.folder)


def test_running_stream_ingests_new_files(spark, extracts, warehouse):
    hourly_sales = HourlyStoreSales(spark, warehouse)
    query = hourly_sales.start(extracts.deliver(), every="100 milliseconds")
    try:
        extracts.sale("2024-06-01", 2, sale_time="09:59:59")
        extracts.deliver()
        while not any(progress.numInputRows for progress in query.recentProgress):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(hourly_sales.read(), "hour_start", "qty_sold") == [
        (datetime(2024, 6, 1, 9), 2)
    ]
