"""Test state store provider selection for streaming tables."""

from pathlib import Path

import pytest

from stockloom.streaming.jobs import stream_hourly_store_sales
from stockloom.streaming.live import STATE_STORE_CONFIG_KEY
from tests.support.frames import collect_sorted
from tests.support.sessions import with_settings

HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.mark.parametrize(
    "chosen", [None, HDFS_STATE_STORE_PROVIDER], ids=["unnamed", "named"]
)
def test_state_store_is_disk_backed_unless_stream_started_with_another_provider(
    spark, extracts, warehouse, chosen
):
    session = with_settings(
        spark,
        {
            STATE_STORE_CONFIG_KEY: HDFS_STATE_STORE_PROVIDER,
            "spark.sql.shuffle.partitions": "2",
        },
    )
    if not chosen:
        session.conf.unset(STATE_STORE_CONFIG_KEY)
    line_key = {"transaction_no": 1, "line_no": 1}
    extracts.sale("2024-06-01", 1, sale_time="09:30:00", **line_key)
    stream_hourly_store_sales(session, extracts.deliver(), warehouse)
    assert session.conf.get(STATE_STORE_CONFIG_KEY, None) == chosen

    session.conf.unset(STATE_STORE_CONFIG_KEY)
    extracts.sale("2024-06-01", 5, sale_time="10:30:00", batch_no=2, **line_key)
    hourly_sales_df = stream_hourly_store_sales(session, extracts.deliver(), warehouse)

    assert collect_sorted(
        hourly_sales_df, "hour(hour_start)", "line_count", "qty_sold"
    ) == [(10, 1, 5)]
    assert any(Path(warehouse, "checkpoint/state").rglob("*.delta")) == bool(chosen)
