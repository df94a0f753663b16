"""Synthetic staging data with frequent key collisions, duplicates and missing values.

Values are sampled from very small pools so that random rows hit each rule's edge cases. The data
meets only the guarantees of real extracts: declared key columns are non-null, and rows with the
same key, batch and version are exact duplicates.
"""

import random
from collections.abc import Collection
from datetime import datetime
from pathlib import Path

from stockloom.functions.decimals import AMOUNT
from stockloom.sources.schemas import STAGING_TABLES, StagingTable
from tests.support.extracts import ExtractBuilder

_ROW_COUNTS = {
    "org_unit": 160,
    "item_card": 14,
    "item_variant": 60,
    "sales_price": 260,
    "pos_sale": 900,
    "pos_status": 900,
    "item_ledger": 500,
    "value_entry": 900,
    "doc_header": 260,
    "doc_line": 700,
    "lot_info": 80,
    "reservation_entry": 120,
}

# The last six are deliberately malformed.
_DATES = [
    *(
        "0001-01-01",
        "1753-01-01",
        "2022-06-14",
        "2022-06-15",
        "2023-05-28",
        "2023-05-29",
    ),
    *(
        "2023-06-03",
        "2023-12-31",
        "2024-02-29",
        "2024-04-14",
        "2024-04-15",
        "2024-04-17",
    ),
    *(
        "2024-04-18",
        "2024-05-13",
        "2024-06-08",
        "2024-06-12",
        "2024-06-16",
        "2024-06-17",
    ),
    *("", "2023-02-30", "2024-6-1", "2024-06-01 ", "2024-06-01T10:00", "31/12/2023"),
]
_LOCATION_CODES = ["5600", "5600", "A1", "A1LBY", "", "a1"]
_FLAGS = ["True", "True", "False", "TRUE", ""]
_LEDGER_DOCUMENT_TYPES = [
    *("", " ", "_x0020_", "Sales_x0020_Shipment", "Sales Shipment"),
    *(
        "Transfer_x0020_Receipt",
        "Transfer_x0020_Shipment",
        "_x005F_x0020_",
        "_xD83D__x00e9_",
    ),
]
_VALUE_POOLS = {
    "company": ["North", "North", "North", "Ozmerra Apparel PROD", "Sør/Øst & Co", ""],
    "unit_kind": ["company", *["store", "location", "link"] * 9],
    "item_no": ["I1", "I1", "I2", "i2", "", "🧵"],
    "variant_code": ["", "", "V1", "V1", "V2"],
    "terminal_no": ["T1", "T2"],
    "transaction_no": range(4),
    "line_no": range(4),
    "sales_code": ["ALL", "ALL", "ALL", "all"],
    "starting_date": [*_DATES, *["0001-01-01"] * 4],
    "ending_date": [*_DATES, *["0001-01-01", "1753-01-01", "9999-12-31"] * 4],
    "sale_time": ["00:00:00", "09:15:00", "23:59:59", "24:00:00", "9:15:00", ""],
    "entry_type": [
        *("Purchase", "Sale", "Sale", "Transfer", "Transfer"),
        *("Positive_x0020_Adjmt_x002E_", "Negative Adjmt."),
    ],
    "doc_family": ["sales", "purchase", "transfer", "credit"],
    "document_type": ["Order", "Order", "Return Order", ""],
    "document_no": ["D1", "D2", "D3", "D4", "D5", "D6", "D7"],
    "source_id": ["D1", "D2", "JOURNAL", ""],
    "status": ["Released", "Released", "Released", "Posted", "Posted", "", " "],
    "retail_status": ["New", "Sent", "Closed"],
    "line_type": ["Item", "Item", "Item", "Charge"],
    "is_positive": ["False", "False", "True"],
    "description": ["", 'a "long", odd\\name\n' * 6],
    "batch_no": [1, 1, 2, 5],
    "row_version": range(4),
    "modified_at": [datetime(1900, 1, 1), datetime(2023, 9, 3, 0, 30, 0, 123456)],
    "derived_from_line_no": [0, 0, 0, 1],
    **dict.fromkeys(["entry_no", "ledger_entry_no", "applies_to_entry"], range(70)),
    **dict.fromkeys(
        ["store_no", "location_code", "default_location", "store_code"], _LOCATION_CODES
    ),
    **dict.fromkeys(["from_code", "to_code", "last_location_code"], _LOCATION_CODES),
    **dict.fromkeys(
        ["closed", "use_as_in_transit", "use_adcs", "is_warehouse"], _FLAGS
    ),
    **dict.fromkeys(["on_markdown", "qc_required"], _FLAGS),
}
_AMOUNTS = ["0", "1", "-1", "-1", "2.5", "-2.5", "0.0001", "7", "-0.335", "123456.7891"]
_NULLABLE_KEYS = ("item_variant", "sales_price", "lot_info")


def make_messy_staging(staging_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    extracts = ExtractBuilder(staging_dir)
    for table in STAGING_TABLES:
        for row in _rows(table, rng):
            extracts.add(table.name, **row)
    return extracts.deliver()


def make_sparsely_changed_staging(
    staging_dir: Path,
    seed: int,
    tables: Collection[str] = tuple(_ROW_COUNTS),
    repeats: int = 6,
) -> str:
    """Stage independent copies of a messy first batch, each with a small one-table second batch.

    Changes are sparse so that a missed downstream update is not masked by another change.
    """
    rng = random.Random(seed)
    extracts = ExtractBuilder(staging_dir)
    selected_tables = [table for table in STAGING_TABLES if table.name in tables]
    first_batch = {}
    for table in selected_tables:
        rows = [
            row | {"batch_no": 1}
            for row in _rows(table, rng)
            if row["company"] == "North"
        ]
        dedup_columns = _identifying_columns(table)
        first_batch[table.name] = list(
            {tuple(map(row.get, dedup_columns)): row for row in rows}.values()
        )

    def add_to_copy(copy_id: int, table: StagingTable, row: dict) -> None:
        columns_to_suffix = (
            name for name in ("company", "document_no", "source_id") if row.get(name)
        )
        extracts.add(
            table.name,
            **row | {name: f"{row[name]}{copy_id}" for name in columns_to_suffix},
        )

    for copy_id, changed_table in enumerate(selected_tables * repeats):
        for table in selected_tables:
            for row in first_batch[table.name]:
                add_to_copy(copy_id, table, row)
        for version, row in enumerate(rng.sample(_rows(changed_table, rng), 6), 100):
            key_source = (
                rng.choice(first_batch[changed_table.name]) if version % 3 else row
            )
            overrides = {"company": "North", "batch_no": 2, "row_version": version}
            add_to_copy(
                copy_id,
                changed_table,
                row
                | {name: key_source[name] for name in changed_table.key}
                | overrides,
            )
    return extracts.deliver()


def _rows(table: StagingTable, rng: random.Random) -> list[dict]:
    required = _required_columns(table)

    def sample_value(name: str):
        if name not in required and rng.random() < 0.12:
            return None
        return rng.choice(_get_value_pool(table, name))

    rows, first_seen = [], {}
    for _ in range(_ROW_COUNTS[table.name]):
        if rows and rng.random() < 0.35:
            resampled_columns = ["batch_no", rng.choice(list(table.columns))]
            row = rng.choice(rows) | {
                name: sample_value(name) for name in resampled_columns
            }
        else:
            row = {name: sample_value(name) for name in table.columns}
        dedup_key = tuple(row[name] for name in _identifying_columns(table))
        rows.append(first_seen.setdefault(dedup_key, row))
    return rows


def _get_value_pool(table: StagingTable, column: str):
    if (table.name, column) == ("item_ledger", "document_type"):
        return _LEDGER_DOCUMENT_TYPES
    if (table.name, column) == ("sales_price", "row_version"):
        return range(60)
    if column in _VALUE_POOLS:
        return _VALUE_POOLS[column]
    if table.columns[column] == AMOUNT:
        return _AMOUNTS
    return _DATES if column.endswith("_date") else ["", "x"]


def _required_columns(table: StagingTable) -> set[str]:
    if table.name == "item_variant":
        return {"batch_no"}
    key = ["company"] if table.name in _NULLABLE_KEYS else table.key
    return {*key, "batch_no"} | (set() if table.name == "org_unit" else {"row_version"})


def _identifying_columns(table: StagingTable) -> list[str]:
    key = ["company"] if table.name == "sales_price" else table.key
    return [
        name for name in (*key, "batch_no", "row_version") if name != "document_type"
    ]
