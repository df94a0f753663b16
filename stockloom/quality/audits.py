"""Load audits, referential integrity checks and cross-table reconciliations."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from stockloom.curated.entities import Entity
from stockloom.curated.tables import Tables
from stockloom.functions.dates import month_start, parse_date
from stockloom.functions.decimals import cast_to_total, or_zero, sum_or_zero
from stockloom.functions.labels import decode_escapes, recode
from stockloom.functions.sql import (
    CUMULATIVE_FRAME,
    all_of,
    is_in,
    comma_separated,
    literal,
    over,
)
from stockloom.grains import ENTRY, STOCK_KEY, POS_LINE, VARIANT
from stockloom.operators.joins import join_one_to_one, lookup
from stockloom.operators.merge import BATCH, classify_merge_actions
from stockloom.operators.relational import aggregate, derive, project, union_by_name
from stockloom.sales.till import POSTED
from stockloom.stock.ledger import IS_SALE, ledger_entry_costs

# Maps (fact table, column) to the (table, column) it references within the same company.
FOREIGN_KEYS = {
    ("pos_sale", "item_no"): ("item", "item_no"),
    ("pos_sale", "store_no"): ("store", "store_no"),
    ("item_ledger", "item_no"): ("item", "item_no"),
    ("item_ledger", "location_code"): ("location", "location_code"),
    ("value_entry", "ledger_entry_no"): ("item_ledger", "entry_no"),
}

# POS sales have a blank document type, which the ledger encodes as any of these values.
_BLANK_DOCUMENT_TYPES = ("", " ", "_x0020_")

_ENTRY_TYPE_ABBREVIATIONS = {
    "Positive Adjmt.": "Positive Adjustment",
    "Negative Adjmt.": "Negative Adjustment",
}


def merge_audit(loads: Iterable[tuple[Entity, DataFrame]]) -> DataFrame:
    """Count merge actions per batch for each (entity, staging table) pair.

    Every staged row is superseded within its batch, inserted, updated or left unchanged.
    """
    events = []
    for entity, staged in loads:
        incoming = entity.incoming(staged)
        job_name = literal(f"load_{entity.name}")
        events.append(project(incoming, BATCH, action="'staged'", job_name=job_name))
        actions = classify_merge_actions(incoming, entity.rule)
        events.append(project(actions, BATCH, "action", job_name=job_name))
    batch_counts = aggregate(
        union_by_name(events),
        ["job_name", BATCH],
        staged="count_if(action = 'staged')",
        superseded="count_if(action = 'staged') - count_if(action != 'staged')",
        inserted="count_if(action = 'inserted')",
        updated="count_if(action = 'updated')",
        unchanged="count_if(action = 'unchanged')",
    )
    return derive(
        batch_counts,
        rows_after=f"sum(inserted) {over(['job_name'], [BATCH], CUMULATIVE_FRAME)}",
    )


def orphan_reference_audit(tables: Tables) -> DataFrame:
    """Count fact rows with null or orphaned references, per foreign key and company.

    Facts are pre-aggregated by key value, so a hot key is joined only once.
    """
    checks = []
    for (fact, column), (target, target_column) in FOREIGN_KEYS.items():
        join_keys = ["value", "company"]
        key_counts = aggregate(
            project(tables[fact], "company", value=column), join_keys, uses="count(*)"
        )
        target_keys = project(
            tables[target], "company", value=target_column, is_known="true"
        )
        checks.append(
            project(
                join_one_to_one(key_counts, target_keys, join_keys),
                "company",
                "uses",
                reference_name=literal(f"{fact}.{column}"),
                is_null="value IS NULL",
                is_orphan="value IS NOT NULL AND is_known IS NULL",
            )
        )
    return aggregate(
        union_by_name(checks),
        ["reference_name", "company"],
        rows_checked="sum(uses)",
        null_rows="sum(if(is_null, uses, 0))",
        orphan_rows="sum(if(is_orphan, uses, 0))",
        orphan_values="count_if(is_orphan)",
    )


def pos_ledger_reconciliation(
    pos_sale: DataFrame, pos_status: DataFrame, item_ledger: DataFrame
) -> DataFrame:
    """Return variants and months where posted POS quantities differ from the ledger's POS sales."""
    posted_statuses = pos_status.filter(f"status = {literal(POSTED)}")
    pos_lines = project(
        join_one_to_one(pos_sale, posted_statuses, POS_LINE, "left_semi"),
        *VARIANT,
        sale_month=month_start(parse_date("sale_date")),
        till_quantity="quantity",
    )
    ledger_entries = project(
        item_ledger.filter(
            f"{IS_SALE} AND {is_in('document_type', _BLANK_DOCUMENT_TYPES)}"
        ),
        *VARIANT,
        sale_month=month_start(parse_date("posting_date")),
        ledger_quantity="quantity",
    )
    monthly_totals = aggregate(
        union_by_name([pos_lines, ledger_entries]),
        [*VARIANT, "sale_month"],
        till_quantity=sum_or_zero("till_quantity"),
        ledger_quantity=sum_or_zero("ledger_quantity"),
    )
    compared = derive(
        monthly_totals, difference=cast_to_total("till_quantity - ledger_quantity")
    )
    return compared.filter("difference != 0")


def stock_cost_reconciliation(
    item_ledger: DataFrame, value_entry: DataFrame
) -> DataFrame:
    """Break down each company's value ledger cost by how it is treated in stock on hand.

    Only the 'counted' outcome is included in the total cost of stock on hand. The others are
    'unknown_movement' (no matching ledger entry), 'other_stock_key' (the stock key differs from
    the movement's or contains a null) and 'incomplete' (the actual or expected cost is null).
    """
    costs = derive(ledger_entry_costs(value_entry), entry_no="ledger_entry_no")
    movements = project(
        item_ledger, *ENTRY, movement=f"struct({comma_separated(STOCK_KEY)})"
    )
    keys_match = all_of(f"{name} = movement.{name}" for name in STOCK_KEY)
    classified = derive(
        lookup(costs, movements.hint("merge"), ENTRY),
        outcome=f"""CASE WHEN movement IS NULL THEN 'unknown_movement'
                         WHEN {keys_match} IS NOT TRUE THEN 'other_stock_key'
                         WHEN cost_actual + cost_expected IS NULL THEN 'incomplete'
                         ELSE 'counted' END""",
    )
    return aggregate(
        classified,
        ["company", "outcome"],
        bookings="count(*)",
        cost_total=sum_or_zero(
            f"{or_zero('cost_actual')} + {or_zero('cost_expected')}"
        ),
    )


def normalize_labels(item_ledger: DataFrame) -> DataFrame:
    """Unescape and trim `entry_type` and `document_type`, and expand entry type abbreviations."""
    trimmed = derive(
        item_ledger,
        entry_type=f"coalesce(trim({decode_escapes('entry_type')}), '')",
        document_type=f"coalesce(trim({decode_escapes('document_type')}), '')",
    )
    expanded_type = recode(
        "entry_type", _ENTRY_TYPE_ABBREVIATIONS, otherwise="entry_type"
    )
    return derive(trimmed, entry_type=expanded_type)


def decode_ledger_labels(item_ledger: DataFrame) -> DataFrame:
    """Return the entry count, quantity and number of raw spellings per normalized label pair.

    Entries are pre-aggregated by raw label, so `normalize_labels` decodes each spelling only once.
    """
    group_keys = ["company", "entry_type", "document_type"]
    raw_totals = aggregate(
        item_ledger, group_keys, entries="count(*)", quantity="sum(quantity)"
    )
    return aggregate(
        normalize_labels(raw_totals),
        group_keys,
        entries="sum(entries)",
        spellings="count(*)",
        quantity=sum_or_zero("quantity"),
    )
