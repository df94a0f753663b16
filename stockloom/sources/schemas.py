"""Schema definitions for the twelve staging tables.

Only the scale of amounts is inferred from the files: four decimal places or the source's twenty.
Dates and flags are strings, as sent by the source systems. A key identifies a source record but
is not unique in staging, which holds multiple versions of a record and may contain duplicates.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from stockloom.functions.decimals import AMOUNT
from stockloom.functions.precise import PRECISE_DECIMAL

# Maximum column lengths in Unicode code points, applied in every table that has the column.
MAX_LENGTHS = {
    "company": 30,
    "item_no": 20,
    "document_no": 20,
    "variant_code": 10,
    "location_code": 10,
    "store_no": 10,
    "description": 100,
    "web_description": 2048,
}

# Every table ends with the extract's batch number and the source's change-tracking columns.
DELIVERY_COLUMNS = {
    "batch_no": "int",
    "row_version": "bigint",
    "modified_at": "timestamp_ntz",
}

# Matches the document families for orders, as opposed to credit memos.
IS_ORDER = "doc_family IN ('sales', 'purchase', 'transfer')"


@dataclass(frozen=True)
class StagingTable:
    """A staging table definition: name, ordered column types and source record key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def max_lengths(self) -> dict[str, int]:
        """The length limits of this table's columns, in column order."""
        return {name: MAX_LENGTHS[name] for name in self.columns if name in MAX_LENGTHS}

    @property
    def amounts(self) -> list[str]:
        """The names of the quantity and monetary columns."""
        return [
            name
            for name, data_type in self.columns.items()
            if data_type in (AMOUNT, PRECISE_DECIMAL)
        ]

    def as_precise_as(self, actual_types: Mapping[str, str]) -> "StagingTable":
        """Return a copy with amounts widened to scale 20 where `actual_types` has that scale."""
        precise_columns = {
            name: PRECISE_DECIMAL
            for name in self.amounts
            if actual_types.get(name) == PRECISE_DECIMAL
        }
        return replace(self, columns={**self.columns, **precise_columns})


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def _amount_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, AMOUNT)


ORG_UNIT = StagingTable(
    "org_unit",
    _string_columns("company", "unit_kind", "store_no", "location_code", "unit_name")
    | _string_columns(
        "address", "city", "phone", "manager_id", "manager_name", "store_type"
    )
    | _string_columns(
        "default_location", "closed", "use_as_in_transit", "use_adcs", "is_warehouse"
    )
    | _string_columns("location_name", "sales_location")
    | DELIVERY_COLUMNS,
    key=("company", "unit_kind", "store_no", "location_code"),
)

ITEM_CARD = StagingTable(
    "item_card",
    _string_columns(
        "company", "item_no", "description", "division", "category", "subcategory"
    )
    | _amount_columns("unit_price", "unit_cost", "current_active_price")
    | DELIVERY_COLUMNS,
    key=("company", "item_no"),
)

ITEM_VARIANT = StagingTable(
    "item_variant",
    _string_columns("company", "item_no", "variant_code")
    | _string_columns("colour", "size_code", "barcode", "web_description")
    | DELIVERY_COLUMNS,
    key=("company", "item_no", "variant_code"),
)

SALES_PRICE = StagingTable(
    "sales_price",
    _string_columns("company", "item_no", "sales_type", "sales_code", "starting_date")
    | _string_columns("currency_code", "variant_code", "unit_code")
    | _amount_columns("minimum_quantity")
    | _string_columns("ending_date")
    | _amount_columns("unit_price")
    | _string_columns("on_markdown")
    | DELIVERY_COLUMNS,
    key=(
        "company",
        "item_no",
        "sales_type",
        "sales_code",
        "starting_date",
        "currency_code",
        "variant_code",
        "unit_code",
        "minimum_quantity",
    ),
)

POS_SALE = StagingTable(
    "pos_sale",
    _string_columns("company", "store_no", "terminal_no")
    | _bigint_columns("transaction_no", "line_no")
    | _string_columns(
        "item_no", "variant_code", "sale_date", "sale_time", "customer_no"
    )
    | _amount_columns(
        "quantity", "price", "discount_amount", "net_amount", "cost_amount"
    )
    | DELIVERY_COLUMNS,
    key=("company", "store_no", "terminal_no", "transaction_no", "line_no"),
)

POS_STATUS = StagingTable(
    "pos_status",
    _string_columns("company", "store_no", "terminal_no")
    | _bigint_columns("transaction_no", "line_no")
    | _string_columns("item_no", "variant_code", "status", "statement_no")
    | DELIVERY_COLUMNS,
    key=POS_SALE.key,
)

ITEM_LEDGER = StagingTable(
    "item_ledger",
    _string_columns("company")
    | _bigint_columns("entry_no")
    | _string_columns("item_no", "variant_code", "location_code", "posting_date")
    | _string_columns("entry_type", "document_type", "document_no")
    | _amount_columns("quantity", "remaining_quantity")
    | _bigint_columns("applies_to_entry")
    | _string_columns("item_tracking", "last_invoice_date", "expiration_date")
    | DELIVERY_COLUMNS,
    key=("company", "entry_no"),
)

VALUE_ENTRY = StagingTable(
    "value_entry",
    _string_columns("company")
    | _bigint_columns("entry_no", "ledger_entry_no")
    | _string_columns("item_no", "variant_code", "location_code", "posting_date")
    | _amount_columns("valued_quantity", "ledger_quantity", "invoiced_quantity")
    | _amount_columns("cost_actual", "cost_expected", "cost_posted", "expected_posted")
    | _amount_columns(
        "cost_actual_acy", "cost_expected_acy", "cost_posted_acy", "expected_posted_acy"
    )
    | DELIVERY_COLUMNS,
    key=("company", "entry_no"),
)

DOC_HEADER = StagingTable(
    "doc_header",
    _string_columns(
        "company",
        "doc_family",
        "document_type",
        "document_no",
        "status",
        "retail_status",
    )
    | _string_columns(
        "party_no", "location_code", "from_code", "to_code", "posting_date", "due_date"
    )
    | _amount_columns("gross_profit")
    | DELIVERY_COLUMNS,
    key=("company", "doc_family", "document_type", "document_no"),
)

DOC_LINE = StagingTable(
    "doc_line",
    _string_columns("company", "doc_family", "document_type", "document_no")
    | _bigint_columns("line_no")
    | _string_columns("line_type", "item_no", "variant_code")
    | _string_columns("location_code", "store_code", "from_code", "to_code")
    | _bigint_columns("derived_from_line_no")
    | _amount_columns(
        "quantity", "outstanding_quantity", "quantity_shipped", "quantity_received"
    )
    | _amount_columns("unit_cost", "unit_price", "amount")
    | DELIVERY_COLUMNS,
    key=(*DOC_HEADER.key, "line_no"),
)

LOT_INFO = StagingTable(
    "lot_info",
    _string_columns(
        "company",
        "item_no",
        "variant_code",
        "lot_no",
        "last_location_code",
        "qc_required",
    )
    | _amount_columns("quantity")
    | DELIVERY_COLUMNS,
    key=("company", "item_no", "variant_code", "lot_no"),
)

RESERVATION_ENTRY = StagingTable(
    "reservation_entry",
    _string_columns("company")
    | _bigint_columns("entry_no")
    | _string_columns(
        "is_positive", "item_no", "variant_code", "location_code", "source_id"
    )
    | _amount_columns("quantity")
    | DELIVERY_COLUMNS,
    key=("company", "entry_no", "is_positive"),
)

STAGING_TABLES = (
    ORG_UNIT,
    ITEM_CARD,
    ITEM_VARIANT,
    SALES_PRICE,
    POS_SALE,
    POS_STATUS,
    ITEM_LEDGER,
    VALUE_ENTRY,
    DOC_HEADER,
    DOC_LINE,
    LOT_INFO,
    RESERVATION_ENTRY,
)
