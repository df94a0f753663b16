"""Tests for loading stored curated tables: interruptions, restarts, reports and invalid batches."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockloom.curated import entities, jobs
from stockloom.curated.loader import Loader, LoadError, MergeReport
from stockloom.curated.tables import from_staging, from_warehouse
from stockloom.operators.merge import NullKeyPolicy
from stockloom.operators.relational import derive
from stockloom.sources.staging import SchemaMismatchError
from tests.support.failures import crash_before_commit
from tests.support.frames import collect_sorted


@pytest.fixture
def three_batches(extracts):
    """Stage item variant batches: two inserts, an unchanged row, then an update and an insert."""
    for batch_no, code, colour, row_version in [
        (1, "V1", "red", 1),
        (1, "V1", "red", 1),
        (1, None, "blue", 1),
        (2, "V1", "red", 1),
        (3, "V1", "green", 2),
        (3, "V2", None, 1),
    ]:
        metadata = {"batch_no": batch_no, "row_version": row_version}
        extracts.add("item_variant", variant_code=code, colour=colour, **metadata)
    return extracts.deliver()


def test_crashed_load_resumes_without_skipping_or_repeating_batches(
    spark, three_batches, warehouse
):
    def open_loader():
        return Loader.open(spark, three_batches, warehouse, entities.ITEM_VARIANT)

    initial_rows = collect_sorted(open_loader().load(through_batch=1))
    with crash_before_commit("item_variant", 3):
        open_loader().load()
    assert (
        collect_sorted(from_warehouse(spark, warehouse)["item_variant"]) == initial_rows
    )
    assert open_loader().pending_batches() == {3: 2}

    final_rows = collect_sorted(open_loader().load())

    assert final_rows == collect_sorted(
        from_staging(spark, three_batches)["item_variant"]
    )
    assert {row[:4] for row in initial_rows} < {row[:4] for row in final_rows}
    assert collect_sorted(open_loader().load()) == final_rows
    assert open_loader().reports == [
        MergeReport(1, 3, 2),
        MergeReport(2, 1, 0),
        MergeReport(3, 2, 2),
    ]


def test_failed_merge_logs_table_and_batch(spark, three_batches, warehouse, caplog):
    with crash_before_commit("item_variant", 1):
        jobs.load_item_variant(spark, three_batches, warehouse)
    assert "item_variant: batch 1 was not merged" in caplog.text


def test_null_keys_match_under_equal_policy(either_spark, extracts, warehouse):
    for batch_no, colour in [(1, "red"), (1, "blue"), (2, "green")]:
        extracts.add(
            "item_variant", variant_code=None, colour=colour, batch_no=batch_no
        )
    rule = replace(entities.ITEM_VARIANT.rule, null_keys=NullKeyPolicy.EQUAL)
    entity = replace(entities.ITEM_VARIANT, rule=rule)

    loaded_df = Loader.open(either_spark, extracts.deliver(), warehouse, entity).load()

    assert collect_sorted(loaded_df, "variant_key", "colour") == [(1, "green")]


def test_batch_writes_only_its_own_rows(spark, extracts, warehouse):
    for entry_no in range(50):
        extracts.movement("2024-01-01", 1, entry_no=entry_no)
    extracts.movement(
        "2024-01-01", 9, entry_no=7, batch_no=2, item_tracking="Lot_x0020_No_x002E_"
    )
    loader = Loader.open(spark, extracts.deliver(), warehouse, entities.ITEM_LEDGER)

    assert collect_sorted(loader.load(), "count(*)", "sum(quantity)") == [(50, 58)]
    assert collect_sorted(loader.table.written_since(1), "item_tracking") == [
        ("Lot No_x002E_",)
    ]


def test_load_preserves_externally_written_gross_profit(spark, extracts, warehouse):
    extracts.document("credit", "", "CM1", party_no="first", gross_profit=1)
    loader = Loader.open(spark, extracts.deliver(), warehouse, entities.CREDIT_HEADER)
    loaded_df = loader.load()
    profit_df = derive(loaded_df, gross_profit="CAST(40 AS decimal(18,4))")
    loader.table.add(2, profit_df.select(loaded_df.columns))

    extracts.document(
        "credit", "", "CM1", party_no="second", gross_profit=2, batch_no=3
    )
    reloaded_df = jobs.load_credit_header(spark, extracts.deliver(), warehouse)

    assert collect_sorted(reloaded_df, "party_no", "gross_profit") == [("second", 40)]


def test_store_is_not_updated_when_only_untracked_columns_change(spark, extracts):
    extracts.unit("store", "S1", closed="False", row_version=1)
    extracts.unit("store", "S1", closed="True", row_version=None, city="", batch_no=2)
    extracts.unit("store", "S2", closed="False", row_version=1)
    extracts.unit("store", "S2", closed="True", row_version=1, city="Moved", batch_no=2)
    stores_df = jobs.load_store(spark, extracts.deliver())
    assert collect_sorted(stores_df, "store_no", "closed") == [
        ("S1", "False"),
        ("S2", "True"),
    ]


def test_rejects_out_of_order_batch(spark, extracts, warehouse):
    extracts.add("lot_info", batch_no=2)
    jobs.load_lot(spark, extracts.deliver(), warehouse)
    extracts.add("lot_info", batch_no=1)
    with pytest.raises(LoadError, match="after batch 2"):
        jobs.load_lot(spark, extracts.deliver(), warehouse)


def test_rejects_rows_added_to_already_merged_batch(spark, extracts, warehouse):
    extracts.add("lot_info")
    loader = Loader.open(spark, extracts.deliver(), warehouse, entities.LOT)
    loader.load()
    with pytest.raises(LoadError, match="not pending"):
        loader.merge(batch_no=1, staged=1)
    extracts.add("lot_info")
    with pytest.raises(LoadError, match="batch 1 has gained rows"):
        jobs.load_lot(spark, extracts.deliver(), warehouse)


def test_rejects_null_in_required_key(spark, extracts):
    extracts.add("item_card", item_no=None)
    with pytest.raises(LoadError, match="lacks one of"):
        jobs.load_item(spark, extracts.deliver())


def test_rejects_files_with_mismatched_schema(spark, tmp_path):
    pq.write_table(pa.table({"company": [1]}), tmp_path / "item_card.parquet")
    with pytest.raises(
        SchemaMismatchError, match="company is bigint.*item_no is missing"
    ):
        jobs.load_item(spark, str(tmp_path))


def test_table_is_empty_until_first_batch_is_loaded(spark, extracts, warehouse):
    assert collect_sorted(jobs.load_item(spark, extracts.deliver(), warehouse)) == []
    extracts.add("item_card")
    assert collect_sorted(
        jobs.load_item(spark, extracts.deliver(), warehouse), "item_key"
    ) == [(1,)]
