"""Star-schema fact table of stock movements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockloom.curated.extras import pack_extras, get_packed_columns, unpack_extras
from stockloom.dimensions.conformed import Dimensions
from stockloom.functions.dates import parse_date
from stockloom.functions.decimals import select_arithmetic
from stockloom.functions.labels import label_index
from stockloom.grains import ENTRY, ITEM, LOCATION, VARIANT
from stockloom.operators.joins import join_one_to_one, left_join_copartitioned, lookup
from stockloom.operators.keys import key_or_unknown
from stockloom.operators.relational import select_in_order, project
from stockloom.parallel import parallel_map
from stockloom.sources.scratch import materialize
from stockloom.stock.ledger import ledger_entry_costs

_DIMENSION_KEYS = {
    "company": ("company",),
    "item": ITEM,
    "variant": VARIANT,
    "location": LOCATION,
}

# The source system's option values. Each value's zero-based position is its ID.
ENTRY_TYPES = (
    "Purchase",
    "Sale",
    "Positive Adjustment",
    "Negative Adjustment",
    "Transfer",
    "Consumption",
    "Output",
)
DOCUMENT_TYPES = (
    "",
    "Sales Shipment",
    "Sales Invoice",
    "Sales Return Receipt",
    "Sales Credit Memo",
    "Purchase Receipt",
    "Purchase Invoice",
    "Purchase Return Shipment",
    "Purchase Credit Memo",
    "Transfer Shipment",
    "Transfer Receipt",
    "Service Shipment",
    "Service Invoice",
    "Service Credit Memo",
    "Posted Assembly",
    "Inventory Receipt",
    "Inventory Shipment",
    "Direct Transfer",
)
_COST_COLUMNS = ("cost_actual", "cost_expected")


def item_ledger_fact(dimensions: Dimensions) -> DataFrame:
    """Build the item ledger fact table with surrogate keys, date key, type IDs and costs.

    Unmatched keys map to the unknown member, and labels not listed above get a null ID. An entry
    fans out to one row per location its costs were posted to and per matching row in the
    location dimension. Extra source columns are appended last.
    """
    tables = dimensions.tables
    costs = project(
        ledger_entry_costs(tables["value_entry"]),
        *VARIANT,
        *_COST_COLUMNS,
        entry_no="ledger_entry_no",
    )
    ledger = pack_extras(tables["item_ledger"], "entry")
    extra_columns = get_packed_columns(ledger, "entry")
    entries = left_join_copartitioned(
        ledger.drop(*extra_columns), costs, ENTRY, VARIANT
    )
    dim_tables = {
        "company": dimensions.companies,
        "item": tables["item"],
        "variant": tables["item_variant"],
    }

    def build_key_lookup(dim_name: str, natural_key: Sequence[str]) -> DataFrame:
        # Materializing gives Spark accurate sizes, so the ledger is shuffled only for large lookups.
        columns = (*natural_key, f"{dim_name}_key")
        if dim_name == "location":
            return project(dimensions.location_lookup, *columns)
        return materialize(project(dim_tables[dim_name], *columns))

    for key_lookup in parallel_map(
        dimensions.spark, lambda spec: build_key_lookup(*spec), _DIMENSION_KEYS.items()
    ):
        entries = lookup(entries, key_lookup, key_lookup.columns[:-1])
    fact = project(
        entries,
        *(
            f"{key_or_unknown(f'{dim_name}_key')} AS {dim_name}_key"
            for dim_name in _DIMENSION_KEYS
        ),
        "company",
        "entry_no",
        "item_no",
        "variant_code",
        "location_code",
        f"replace(string({parse_date('posting_date')}), '-', '') AS posting_date_id",
        "entry_type",
        f"{label_index('entry_type', ENTRY_TYPES)} AS entry_type_id",
        "document_type",
        f"{label_index('document_type', DOCUMENT_TYPES)} AS document_type_id",
        "document_no",
        "quantity",
        "remaining_quantity",
        "applies_to_entry",
        "item_tracking",
        last_invoice_date=parse_date("last_invoice_date"),
        expiration_date=parse_date("expiration_date"),
        cost_expected="cost_expected",
        cost_actual="cost_actual",
        cost_net=select_arithmetic(entries, *_COST_COLUMNS).added(*_COST_COLUMNS),
    )
    if extra_columns:
        # Join the extra columns back last to keep them out of the lookup shuffles.
        fact_with_extras = join_one_to_one(
            fact, project(ledger, *ENTRY, *extra_columns), ENTRY
        )
        fact = select_in_order(fact_with_extras, [*fact.columns, *extra_columns])
    return unpack_extras(fact, "entry")
