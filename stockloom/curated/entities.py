"""Curated table definitions: the staging source and merge rule for each entity."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom import grains
from stockloom.functions.dates import partition_month
from stockloom.functions.labels import unescape_spaces
from stockloom.functions.sql import quoted
from stockloom.operators.merge import (
    VERSION,
    IfChanged,
    IfNewer,
    MergeRule,
    NullKeyPolicy,
)
from stockloom.sources import schemas
from stockloom.sources.bucketed import TableLayout
from stockloom.sources.schemas import StagingTable


@dataclass(frozen=True)
class Entity:
    """Definition of a curated table.

    Attributes:
        name: Table name.
        source: Source staging table.
        rule: Rule for merging staged rows into the table.
        where: SQL predicate that selects this entity's rows from a shared source.
        columns: Columns preceding the delivery metadata columns. Defaults to all source columns.
        cleaning: SQL expressions that replace a column's staged value on insert and update.
        extras: Undeclared source columns, appended after the delivery metadata columns.
        watches_extras: Whether change detection also compares the extra columns.
        bucket_by: Subset of the key used for bucketing. Defaults to the full key.
        monthly_by: Date column used to additionally partition the data by month.
    """

    name: str
    source: StagingTable
    rule: MergeRule
    where: str | None = None
    columns: tuple[str, ...] | None = None
    cleaning: Mapping[str, str] = field(default_factory=dict)
    extras: tuple[str, ...] = ()
    watches_extras: bool = True
    bucket_by: tuple[str, ...] = ()
    monthly_by: str | None = None

    @property
    def layout(self) -> TableLayout:
        """The table's storage layout."""
        month_expr = self.monthly_by and partition_month(self.monthly_by)
        return TableLayout(
            self.rule.key, self.rule.null_keys, self.bucket_by, month_expr
        )

    def widened_to(self, staged_df: DataFrame) -> "Entity":
        """Return a copy of this entity with the undeclared columns of `staged_df` as `extras`."""
        extra_columns = tuple(
            name for name in staged_df.columns if name not in self.source.columns
        )
        match_policy = self.rule.on_match
        if self.watches_extras and isinstance(match_policy, IfChanged):
            match_policy = IfChanged(
                (*match_policy.defaulted, *extra_columns), match_policy.strict
            )
        return replace(
            self, extras=extra_columns, rule=replace(self.rule, on_match=match_policy)
        )

    def incoming(self, staged_df: DataFrame) -> DataFrame:
        """Filter, project and clean staged rows to produce this entity's merge source."""
        df = staged_df.filter(self.where) if self.where else staged_df
        if self.columns:
            declared_columns = [*self.columns, *schemas.DELIVERY_COLUMNS]
            df = df.selectExpr(
                *declared_columns, *map(quoted, self.extras), *self.rule.tie_break
            )
        for name, expression in self.cleaning.items():
            df = df.withColumn(name, F.expr(expression))
        return df


_CHANGE_TRACKING_COLUMNS = (VERSION, "modified_at")
_ORG_UNIT_FLAGS = ("closed", "use_as_in_transit", "use_adcs", "is_warehouse")
_STORE_ATTRIBUTES = (
    "unit_name",
    "address",
    "city",
    "phone",
    "manager_id",
    "manager_name",
    "store_type",
)

COMPANY = Entity(
    "company",
    schemas.ORG_UNIT,
    MergeRule(
        ("company",),
        tie_break=("store_no", "location_code"),
        surrogate_key="company_key",
    ),
    where="unit_kind = 'company'",
    columns=("company", "unit_name", *_ORG_UNIT_FLAGS),
)

LOCATION = Entity(
    "location",
    schemas.ORG_UNIT,
    MergeRule(grains.LOCATION, tie_break=("store_no",), surrogate_key="location_key"),
    where="unit_kind = 'location'",
    columns=(*grains.LOCATION, "unit_name", *_ORG_UNIT_FLAGS),
)

# Changes to only a store's default location or closed flag do not trigger an update.
STORE = Entity(
    "store",
    schemas.ORG_UNIT,
    MergeRule(
        grains.STORE,
        IfChanged(defaulted=_STORE_ATTRIBUTES, strict=_CHANGE_TRACKING_COLUMNS),
        tie_break=("location_code",),
        surrogate_key="store_key",
    ),
    where="unit_kind = 'store'",
    columns=(*grains.STORE, *_STORE_ATTRIBUTES, "default_location", "closed"),
    watches_extras=False,
)

STORE_LOCATION = Entity(
    "store_location",
    schemas.ORG_UNIT,
    MergeRule(
        (*grains.STORE, "location_code"),
        IfChanged(
            defaulted=("sales_location", "modified_at"),
            strict=(VERSION, "unit_name", "location_name"),
        ),
    ),
    where="unit_kind = 'link'",
    columns=(
        *grains.STORE,
        "location_code",
        "unit_name",
        "location_name",
        "sales_location",
    ),
)

ITEM = Entity(
    "item", schemas.ITEM_CARD, MergeRule(grains.ITEM, surrogate_key="item_key")
)

ITEM_VARIANT = Entity(
    "item_variant",
    schemas.ITEM_VARIANT,
    MergeRule(
        grains.VARIANT,
        IfChanged(
            (
                "colour",
                "size_code",
                "barcode",
                "web_description",
                *_CHANGE_TRACKING_COLUMNS,
            )
        ),
        null_keys=NullKeyPolicy.DISTINCT,
        surrogate_key="variant_key",
    ),
)

SALES_PRICE = Entity(
    "sales_price",
    schemas.SALES_PRICE,
    MergeRule(schemas.SALES_PRICE.key, null_keys=NullKeyPolicy.DISTINCT),
)

ITEM_LEDGER = Entity(
    "item_ledger",
    schemas.ITEM_LEDGER,
    MergeRule(grains.ENTRY),
    cleaning={"item_tracking": unescape_spaces("item_tracking")},
)

VALUE_ENTRY = Entity("value_entry", schemas.VALUE_ENTRY, MergeRule(grains.ENTRY))

POS_SALE = Entity(
    "pos_sale",
    schemas.POS_SALE,
    MergeRule(grains.POS_LINE),
    bucket_by=grains.POS_BUCKET_KEY,
    monthly_by="sale_date",
)

POS_STATUS = Entity(
    "pos_status",
    schemas.POS_STATUS,
    MergeRule(
        grains.POS_LINE,
        IfChanged(
            (
                "item_no",
                "variant_code",
                "status",
                "statement_no",
                *_CHANGE_TRACKING_COLUMNS,
            )
        ),
    ),
    bucket_by=grains.POS_BUCKET_KEY,
)

LOT = Entity(
    "lot",
    schemas.LOT_INFO,
    MergeRule(schemas.LOT_INFO.key, null_keys=NullKeyPolicy.DISTINCT),
)

RESERVATION = Entity(
    "reservation", schemas.RESERVATION_ENTRY, MergeRule((*grains.ENTRY, "is_positive"))
)

_ORDER_KEY = ("company", "document_type", "document_no")
_HEADER_DATES = ("posting_date", "due_date")
_HEADER_ATTRIBUTES = ("party_no", "location_code", *_HEADER_DATES)
_LINE_ATTRIBUTES = ("line_type", "item_no", "variant_code", "location_code")
_LINE_AMOUNTS = ("unit_cost", "unit_price", "amount")
_ORDER_LINE_COLUMNS = (
    *_ORDER_KEY,
    "line_no",
    *_LINE_ATTRIBUTES,
    "quantity",
    "outstanding_quantity",
    *_LINE_AMOUNTS,
)
_CREDIT_LINE_ATTRIBUTES = (*_LINE_ATTRIBUTES, "store_code", "quantity", *_LINE_AMOUNTS)

PURCHASE_HEADER = Entity(
    "purchase_header",
    schemas.DOC_HEADER,
    MergeRule(grains.TYPED_DOCUMENT, IfNewer()),
    where="doc_family = 'purchase'",
    columns=(*_ORDER_KEY, "status", "retail_status", *_HEADER_ATTRIBUTES),
)

PURCHASE_LINE = Entity(
    "purchase_line",
    schemas.DOC_LINE,
    MergeRule((*grains.TYPED_DOCUMENT, "line_no"), IfNewer()),
    where="doc_family = 'purchase'",
    columns=_ORDER_LINE_COLUMNS,
)

SALES_HEADER = Entity(
    "sales_header",
    schemas.DOC_HEADER,
    MergeRule((*grains.TYPED_DOCUMENT, VERSION)),
    where="doc_family = 'sales'",
    columns=(*_ORDER_KEY, "status", *_HEADER_ATTRIBUTES),
)

SALES_LINE = Entity(
    "sales_line",
    schemas.DOC_LINE,
    MergeRule((*grains.TYPED_DOCUMENT, "line_no"), IfNewer()),
    where="doc_family = 'sales'",
    columns=_ORDER_LINE_COLUMNS,
)

TRANSFER_HEADER = Entity(
    "transfer_header",
    schemas.DOC_HEADER,
    MergeRule(grains.DOCUMENT),
    where="doc_family = 'transfer'",
    columns=(
        "company",
        "document_no",
        "status",
        "from_code",
        "to_code",
        *_HEADER_DATES,
    ),
)

TRANSFER_LINE = Entity(
    "transfer_line",
    schemas.DOC_LINE,
    MergeRule((*grains.DOCUMENT, "line_no"), IfNewer()),
    where="doc_family = 'transfer'",
    columns=(
        "company",
        "document_no",
        "line_no",
        "item_no",
        "variant_code",
        "from_code",
        "to_code",
        "derived_from_line_no",
        "quantity",
        "outstanding_quantity",
        "quantity_shipped",
        "quantity_received",
    ),
)

CREDIT_HEADER = Entity(
    "credit_header",
    schemas.DOC_HEADER,
    MergeRule(grains.DOCUMENT, preserved=("gross_profit",)),
    where="doc_family = 'credit'",
    columns=("company", "document_no", *_HEADER_ATTRIBUTES, "gross_profit"),
)

CREDIT_LINE = Entity(
    "credit_line",
    schemas.DOC_LINE,
    MergeRule(
        (*grains.DOCUMENT, "line_no"),
        IfChanged((*_CREDIT_LINE_ATTRIBUTES, *_CHANGE_TRACKING_COLUMNS)),
    ),
    where="doc_family = 'credit'",
    columns=("company", "document_no", "line_no", *_CREDIT_LINE_ATTRIBUTES),
)

# Ordered largest first so that large tables do not become stragglers in a parallel load.
ENTITIES = {
    entity.name: entity
    for entity in (
        POS_SALE,
        POS_STATUS,
        VALUE_ENTRY,
        ITEM_LEDGER,
        ITEM_VARIANT,
        ITEM,
        SALES_PRICE,
        SALES_LINE,
        SALES_HEADER,
        PURCHASE_LINE,
        PURCHASE_HEADER,
        TRANSFER_LINE,
        TRANSFER_HEADER,
        CREDIT_LINE,
        CREDIT_HEADER,
        RESERVATION,
        LOT,
        STORE,
        LOCATION,
        STORE_LOCATION,
        COMPANY,
    )
}
