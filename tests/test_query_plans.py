"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from stockloom.curated import entities
from stockloom.curated.loader import Loader
from stockloom.curated.tables import from_staging
from stockloom.operators.relational import project
from stockloom.pricing import jobs as pricing
from stockloom.sales import jobs as sales
from stockloom.sources.staging import read_staged_validated
from stockloom.stock import jobs as stock
from tests.support.frames import (
    get_final_plan,
    capture_executed_plans,
    collect_sorted,
    measure_shuffle_rows,
)
from tests.support.sessions import with_settings


@pytest.mark.parametrize("job", [stock.current_stock_detail, stock.available_stock])
def test_stock_mart_scans_large_tables_once_without_python_udfs(spark, data_dir, job):
    plans = capture_executed_plans(
        spark, lambda session: job(session, f"{data_dir}/sf0.001")
    )
    for table in ("pos_sale", "pos_status", "item_ledger", "value_entry"):
        assert plans.count(f"/{table}.parquet") == 1
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|SinglePartition|Coalesce 1", plans
    )
    for detail_only_fragment in (
        "doc_family,credit",
        "last_sold_date",
        "qty_sold_56_days",
    ):
        assert (detail_only_fragment in plans) == (job is not stock.available_stock)


def test_weekly_sales_skips_unused_store_and_company_surrogate_keys(spark, data_dir):
    plans = capture_executed_plans(
        spark, lambda session: sales.weekly_sales(session, f"{data_dir}/sf0.001")
    )
    hashed_columns = re.findall(
        r"md5\(cast\(concat_ws\(\|, (.*?)\)", re.sub(r"#\d+", "", plans)
    )
    assert set(hashed_columns) == {"company, location_code"}


def test_cost_join_reuses_partitioning_from_ledger_deduplication(large_spark, data_dir):
    plan = get_final_plan(stock.stock_on_hand(large_spark, f"{data_dir}/sf0.001"))
    ledger_subplan = plan[plan.index("SortMergeJoin") : plan.index("FileScan")]
    assert ledger_subplan.count("Exchange") == 1


def test_merge_reads_only_key_and_digest_from_wide_target(spark, data_dir, warehouse):
    session = with_settings(spark, {"spark.sql.maxMetadataStringLength": "9000"})
    lines_df = read_staged_validated(
        session, f"{data_dir}/sf0.001", entities.CREDIT_LINE.source
    )
    wide_df = project(
        lines_df, "*", **{f"extra_{n}": f"row_version % {n}" for n in range(1, 124)}
    )
    loader = Loader(wide_df, warehouse, entities.CREDIT_LINE)
    loader.load(through_batch=1)

    plan = get_final_plan(loader.changes(*min(loader.pending_batches().items())))

    (read_schema,) = re.findall(r"silver/credit_line.*ReadSchema: struct<(.*?)>", plan)
    assert (
        read_schema
        == "company:string,document_no:string,line_no:bigint,stockloom_digest:bigint"
    )


def test_small_batch_across_many_files_is_scanned_in_parallel(
    spark, extracts, warehouse
):
    for _ in range(6):
        extracts.movement("2024-01-01", 1)
        extracts.movement("2024-01-01", 1, batch_no=2)
        extracts.deliver()
    session = with_settings(spark, {"spark.sql.files.minPartitionNum": "6"})
    loader = Loader.open(session, extracts.folder, warehouse, entities.ITEM_LEDGER)
    loader.load(through_batch=1)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    sc.setLocalProperty("spark.jobGroup.id", warehouse)
    loader.merge(batch_no=2, staged=6)
    sc.setLocalProperty("spark.jobGroup.id", None)

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    (scan_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(warehouse))
    ).stageIds
    assert tracker.getStageInfo(scan_stage_id).numTasks == 6


def test_merge_shuffles_batch_once(spark, extracts, warehouse):
    for _ in range(200):
        extracts.sale("2024-06-01", 1)
    loader = Loader.open(spark, extracts.deliver(), warehouse, entities.POS_SALE)

    assert measure_shuffle_rows(
        spark, lambda: loader.merge(batch_no=1, staged=200)
    ) == [200]
    assert loader.table.current().count() == 200


def test_merge_deduplicates_hot_key_before_shuffle(large_spark, extracts, warehouse):
    for units in range(200):
        extracts.sale("2024-06-01", units, transaction_no=1, line_no=1)
    loader = Loader.open(large_spark, extracts.deliver(), warehouse, entities.POS_SALE)

    assert (
        max(
            measure_shuffle_rows(
                large_spark, lambda: loader.merge(batch_no=1, staged=200)
            )
        )
        == 1
    )
    assert collect_sorted(loader.table.current(), "-quantity") == [(199,)]


def test_duplicate_rows_are_dropped_before_shuffle(spark, data_dir):
    plan = get_final_plan(from_staging(spark, f"{data_dir}/sf0.001")["pos_status"])
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_variant_week_grid_is_not_shuffled(large_spark, data_dir):
    plan = get_final_plan(
        pricing.weekly_item_pricing(large_spark, f"{data_dir}/sf0.001")
    )
    assert "Exchange" not in plan[: plan.rindex("Generate")]
