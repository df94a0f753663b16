"""Tests for extract file ingestion, quarantine tables and constraint checks."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockloom.quality import jobs
from stockloom.sources.delimited import write_extracts
from stockloom.sources.schemas import ITEM_CARD
from stockloom.sources.staging import SchemaMismatchError, read_staged
from stockloom.sources.stored import StoredTable
from tests.support.compare import DuckDBReference
from tests.support.frames import collect_sorted

HEADER = ",".join(ITEM_CARD.columns)


def ingest_via_files(spark, extracts, tmp_path):
    staged_df = read_staged(spark, extracts.deliver(), ITEM_CARD)
    write_extracts(staged_df, str(tmp_path / "files"))
    return staged_df, jobs.ingest_item_files(spark, str(tmp_path / "files"))


def test_extract_file_round_trip_preserves_values(large_spark, extracts, tmp_path):
    # Synthetic text, deliberately full of tokens with special meaning in delimited formats.
    tokens = ['"', '""', ",", "\\", "\n", "\r", "\r\n", " ", "\t", "#", "é🧵", "\\N"]
    tokens += ["null", "\0", "\N{ZERO WIDTH NO-BREAK SPACE}"]
    rng = random.Random(6)
    texts = [None, "", *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(400)]
    timestamps = [None, datetime(2023, 9, 3, 0, 30, 0, 1), datetime.min, datetime.max]
    for text in texts:
        extracts.add(
            "item_card",
            company=rng.choice(texts),
            description=text,
            subcategory=rng.choice(texts),
            unit_price=rng.choice([None, 0, "0.0001", "-99999999999999.9999"]),
            modified_at=rng.choice(timestamps),
            batch_no=rng.randint(1, 3),
        )

    staged_df, ingested_df = ingest_via_files(large_spark, extracts, tmp_path)

    assert collect_sorted(ingested_df, "row_version", "*") == collect_sorted(
        staged_df, "row_version", "*", "NULL"
    )


def test_reject_reason_is_first_column_exceeding_max_length(spark, extracts, tmp_path):
    extracts.add("item_card", item_no="fits", description="🧵" * 100)
    extracts.add("item_card", item_no="padded", description="x" * 100 + " ")
    extracts.add("item_card", item_no="w" * 21, description="x" * 101)

    _, ingested_df = ingest_via_files(spark, extracts, tmp_path)

    assert collect_sorted(
        ingested_df, "item_no", "length(description)", "reject_reason"
    ) == [
        ("fits", 100, None),
        ("padded", 101, "description"),
        ("w" * 21, 101, "item_no"),
    ]


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path, warehouse):
    # The last two records are deliberately corrupted.
    records = [
        "C0,good,,,,,1,1,1,1,1,",
        "C0,bad price,,,,,cheap,1,1,1,1,",
        "C0,cut short",
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "items.csv").write_text("\n".join([HEADER, *records]))

    ingested_df = jobs.ingest_item_files(spark, str(tmp_path / "files"), warehouse)

    assert collect_sorted(ingested_df, "item_no", "reject_reason") == [
        ("bad price", "malformed"),
        ("cut short", "malformed"),
        ("good", None),
    ]
    quarantined_df = StoredTable(spark, f"{warehouse}/quarantine/item_card").read()
    assert collect_sorted(quarantined_df, "unparsed_record") == [
        (record,) for record in records[1:]
    ]


def test_ingest_supports_crlf_line_endings(spark, tmp_path):
    record = 'C0,I1,"two\r\nlines",,,,1,1,1,1,1,2024-06-12T10:30:00'
    (tmp_path / "items.csv").write_bytes(f"{HEADER}\r\n{record}\r\n".encode())

    ingested_df = jobs.ingest_item_files(spark, str(tmp_path), line_end="\r\n")

    assert collect_sorted(
        ingested_df, "description", "modified_at", "reject_reason"
    ) == [("two\r\nlines", datetime(2024, 6, 12, 10, 30), None)]


def test_ingest_rejects_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "items.csv").write_text(HEADER.replace("unit_cost", "margin") + "\n")
    with pytest.raises(Exception, match="items.csv"):
        jobs.ingest_item_files(spark, str(tmp_path))


def test_pos_lines_are_partitioned_by_company_and_month_or_quarantined(
    spark, extracts, warehouse
):
    companies = ["", "Sør/Øst: 100%", "商店" * 15]
    for company in companies:
        extracts.sale("2024-05-31", 1, company=company, net_amount=-5)
    extracts.sale("31/05/2024", 1, item_no="")
    extracts.sale("2024-06-01", 1, item_no="")
    extracts.sale("2024-06-01", 1)
    staging = extracts.deliver()

    for _ in range(2):
        totals_df = jobs.conform_pos_sales(spark, staging, warehouse)

    typed_df = StoredTable(spark, f"{warehouse}/silver/typed_pos_sale").read()
    quarantined_df = StoredTable(spark, f"{warehouse}/quarantine/pos_sale").read()
    assert collect_sorted(totals_df, "sum(line_count)") == [(6,)]
    assert collect_sorted(typed_df, "company", "sale_date") == [
        (company, date(2024, 5, 31)) for company in companies
    ]
    assert [Path(file).parent.name for file in typed_df.inputFiles()] == [
        "sale_month=2024-05-01"
    ] * 3
    assert collect_sorted(quarantined_df, "reject_reason", "sale_date") == [
        ("bad_date", "31/05/2024"),
        ("no_amount", "2024-06-01"),
        ("no_item", "2024-06-01"),
    ]


def test_cost_reconciliation_matches_value_ledger_and_stock_on_hand(spark, data_dir):
    staging = f"{data_dir}/sf0.01"
    expected_totals = DuckDBReference(staging).query(
        """SELECT (SELECT sum(cost_actual) + sum(cost_expected) FROM load_value_entry),
                  (SELECT sum(cost_total) FROM stock_on_hand)"""
    )
    reconciliation_df = jobs.stock_cost_reconciliation(spark, staging)
    counted_cost_expr = "sum(cost_total) FILTER (WHERE outcome = 'counted')"
    assert (
        collect_sorted(reconciliation_df, "sum(cost_total)", counted_cost_expr)
        == expected_totals.fetchall()
    )


def test_constraint_report_includes_empty_tables(spark, extracts):
    extracts.add("lot_info", lot_no=None)
    extracts.add("lot_info", lot_no=None)
    extracts.add("lot_info", lot_no="", variant_code="x" * 11)

    check_results = collect_sorted(jobs.check_constraints(spark, extracts.deliver()))

    assert ("pos_sale", "unique_key", "", 0, 0) in check_results
    assert [row for row in check_results if row[3]] == [
        ("lot_info", "max_length", "variant_code", 1, 3),
        ("lot_info", "not_null", "lot_no", 2, 3),
        ("lot_info", "unique_key", "", 1, 3),
    ]


def test_constraint_check_raises_on_missing_column(spark, extracts):
    (file,) = Path(extracts.deliver(), "doc_line.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns("amount"), file)
    with pytest.raises(SchemaMismatchError, match="doc_line: amount is missing"):
        jobs.check_constraints(spark, extracts.folder)
