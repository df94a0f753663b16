"""Builder for populating a test staging area row by row."""

from collections import defaultdict
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from stockloom.functions.decimals import AMOUNT
from stockloom.sources.schemas import STAGING_TABLES
from stockloom.sources.staging import staging_path
from tests.support.frames import make_arrow_table

_TABLES = {table.name: table for table in STAGING_TABLES}

# Defaults for columns that a test does not set; columns without a default are null.
_DEFAULT_VALUES = {
    "company": "C0",
    "location_code": "L0",
    "item_no": "I1",
    "variant_code": "V1",
    "store_no": "L0",
    "terminal_no": "T1",
    "line_type": "Item",
    "sales_code": "ALL",
    "batch_no": 1,
}
# Incremented for every row, so rows are unique unless a test creates duplicates on purpose.
_AUTO_INCREMENT_COLUMNS = ("row_version", "entry_no", "transaction_no", "line_no")


class ExtractBuilder:
    def __init__(self, staging_dir: Path, amount_type: str = AMOUNT) -> None:
        self.folder = str(staging_dir)
        self._amount_type = amount_type
        self._waiting = defaultdict(list)
        self._serial = count(1)

    def add(self, table: str, **values) -> dict:
        columns = _TABLES[table].columns
        assert values.keys() <= columns.keys(), values.keys() - columns.keys()
        row = (
            _DEFAULT_VALUES
            | dict.fromkeys(_AUTO_INCREMENT_COLUMNS, next(self._serial))
            | values
        )
        self._waiting[table].append(row)
        return row

    def deliver(self) -> str:
        """Flush buffered rows to new Parquet files and return the staging directory."""
        file_name = f"part-{next(self._serial):06d}.parquet"
        for table in STAGING_TABLES:
            table_dir = Path(staging_path(self.folder, table))
            if table.name in self._waiting or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                rows = self._waiting.pop(table.name, [])
                # Spark ignores underscore-prefixed files, so it never reads a partial write.
                temp_path = table_dir / f"_{file_name}"
                columns = table.columns | dict.fromkeys(
                    table.amounts, self._amount_type
                )
                pq.write_table(make_arrow_table(columns, rows), temp_path)
                temp_path.rename(table_dir / file_name)
        return self.folder

    def unit(
        self, kind: str, store_no: str = "", location_code: str = "", **values
    ) -> None:
        codes = {"store_no": store_no, "location_code": location_code}
        self.add("org_unit", unit_kind=kind, **codes, **values)

    def shop(self, store_no: str = "L0", *extra_locations: str) -> None:
        """Add a store with its company and locations; the default location uses the store code."""
        self.unit("company")
        self.unit("store", store_no, default_location=store_no)
        for code in (store_no, *extra_locations):
            self.unit("location", location_code=code, unit_name=f"Location {code}")
            self.unit("link", store_no, code)

    def movement(
        self, day, quantity, entry_type="Purchase", document_type=" ", **values
    ) -> int:
        """Add an item ledger entry and return its entry number."""
        type_fields = {"entry_type": entry_type, "document_type": document_type}
        row = self.add(
            "item_ledger", posting_date=day, quantity=quantity, **type_fields, **values
        )
        return row["entry_no"]

    def cost(self, entry_no: int, actual, expected=0, **values) -> None:
        amounts = {"cost_actual": actual, "cost_expected": expected}
        self.add("value_entry", ledger_entry_no=entry_no, **amounts, **values)

    def sale(self, day: str | None, units, status: str | None = None, **values) -> dict:
        """Add a POS sale line for `units`, plus a status row if `status` is given."""
        line = self.add("pos_sale", sale_date=day, quantity=-units, **values)
        if status:
            shared_columns = line.keys() & _TABLES["pos_status"].columns.keys()
            self.add(
                "pos_status",
                status=status,
                **{name: line[name] for name in shared_columns},
            )
        return line

    def document(
        self, family: str, kind: str, document_no: str, *lines: dict, **header
    ) -> None:
        """Add a document header and its lines. The status defaults to Released."""
        key = {"doc_family": family, "document_type": kind, "document_no": document_no}
        key["company"] = header.pop("company", _DEFAULT_VALUES["company"])
        self.add("doc_header", **key, **{"status": "Released", **header})
        for line in lines:
            self.add("doc_line", **key, **line)

    def price(self, unit_price, start: str, end: str | None, **values) -> None:
        validity = {"starting_date": start, "ending_date": end}
        self.add("sales_price", unit_price=unit_price, **validity, **values)
