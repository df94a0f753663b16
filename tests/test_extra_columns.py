"""Tests for propagating undeclared source columns from staging to dimensions and facts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockloom.curated import jobs
from stockloom.curated.entities import COMPANY, LOCATION, STORE, STORE_LOCATION
from stockloom.curated.loader import LoadError
from tests.support.frames import collect_sorted


def add_extra_columns(staging: str, table: str, extra_columns: dict) -> None:
    """Append constant-valued columns to a table's latest Parquet file."""
    latest_file = max(Path(staging, f"{table}.parquet").iterdir())
    arrow_table = pq.read_table(latest_file)
    for name, value in extra_columns.items():
        arrow_table = arrow_table.append_column(
            name, pa.repeat(value, len(arrow_table))
        )
    pq.write_table(arrow_table, latest_file)


def test_row_is_updated_when_only_an_extra_column_changes(spark, extracts, warehouse):
    def load_batch(batch_no: int, wide: bool = True, **extra_columns):
        line = {
            "doc_family": "credit",
            "document_type": "",
            "document_no": "CM",
            "line_no": 1,
        }
        extracts.add("doc_line", **line, row_version=1, batch_no=batch_no)
        add_extra_columns(extracts.deliver(), "doc_line", extra_columns)
        return jobs.load_credit_line(spark, extracts.folder, warehouse, wide)

    load_batch(1)
    assert collect_sorted(load_batch(2, reason="damaged"), "batch_no", "reason") == [
        (2, "damaged")
    ]
    assert collect_sorted(load_batch(3, reason="damaged"), "batch_no", "reason") == [
        (2, "damaged")
    ]
    with pytest.raises(LoadError, match="lacks the stored columns"):
        load_batch(4, wide=False)
