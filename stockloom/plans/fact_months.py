"""Partitions the ledger fact by posting month, so that a refresh rewrites only affected months."""

from pyspark.sql import DataFrame

from stockloom.dimensions.conformed import Dimensions
from stockloom.functions.dates import UNDATED_MONTH, partition_month
from stockloom.functions.sql import is_in, comma_separated, literal
from stockloom.grains import ITEM, LOCATION, VARIANT
from stockloom.operators.joins import lookup, prefilter_by_ranges
from stockloom.operators.keys import UNKNOWN_KEY
from stockloom.operators.relational import derive, project, union_by_name
from stockloom.plans.freshness import (
    BUILT_FROM,
    Changes,
    Origin,
    continues,
    recorded_origin,
)
from stockloom.sources.partitions import MONTH
from stockloom.sources.stored import StoredTable
from stockloom.stock.ledger_fact import item_ledger_fact

_LOCATIONS = "locations"

_LEDGER_MONTH = partition_month("posting_date")
_FACT_MONTH = f"coalesce(int(left(posting_date_id, 6)), {UNDATED_MONTH})"

# (surrogate key, natural key) for each master table that contributes only a stable key to the fact.
_DIMENSION_KEYS = {
    "company": ("company_key", ("company",)),
    "item": ("item_key", ITEM),
    "item_variant": ("variant_key", VARIANT),
}


def store_ledger_fact(
    table: StoredTable, dimensions: Dimensions, origin: Origin
) -> None:
    """Atomically refresh the ledger fact from a warehouse's curated tables.

    A month is recomputed if any of its movements was inserted, deleted, updated or recosted, or if
    a late-arriving master record resolves one of its unknown keys. A new link between a store and
    a location duplicates movements, so it triggers a full refresh.
    """
    location_digest = _location_digest(dimensions)
    previous_origin = recorded_origin(table)
    stale_months = None
    if table.progress.get(_LOCATIONS) == location_digest and continues(
        previous_origin, origin
    ):
        stale_months = _find_stale_months(
            table, dimensions, Changes(dimensions.tables, previous_origin)
        )
    fact_df = item_ledger_fact(
        dimensions if stale_months is None else _narrowed(dimensions, stale_months)
    )
    progress = {BUILT_FROM: origin, _LOCATIONS: location_digest}
    table.replace_partitions(
        derive(fact_df, **{MONTH: _FACT_MONTH}), MONTH, stale_months, progress
    )


def _location_digest(dimensions: Dimensions) -> str:
    """Return a checksum of the location lookup used by the fact, including duplicate rows."""
    row_hash = f"xxhash64({comma_separated(LOCATION)}, location_key)"
    digest = f"string(sum(CAST({row_hash} AS decimal(38, 0))))"
    return project(dimensions.location_lookup, digest=digest).first().digest


def _find_stale_months(
    table: StoredTable, dimensions: Dimensions, changes: Changes
) -> list[int]:
    def find_months_with_resolved_keys(master_name: str) -> DataFrame:
        surrogate_key, natural_key = _DIMENSION_KEYS[master_name]
        unresolved_df = table.read().filter(f"{surrogate_key} = {UNKNOWN_KEY}")
        master_keys_df = project(changes.written(master_name), *natural_key)
        return project(
            lookup(unresolved_df, master_keys_df, natural_key, "left_semi"),
            month=_FACT_MONTH,
        )

    movement_dfs = [changes.touched("item_ledger"), changes.recosted_movements()]
    month_dfs = [project(df, month=_LEDGER_MONTH) for df in movement_dfs]
    month_dfs += map(
        find_months_with_resolved_keys, filter(changes.count, _DIMENSION_KEYS)
    )
    return sorted(row.month for row in union_by_name(month_dfs).distinct().collect())


def _narrowed(dimensions: Dimensions, months: list[int]) -> Dimensions:
    """Restrict `dimensions` to the movements in `months` and a superset of their value entries."""
    movements_df = dimensions.tables["item_ledger"].filter(is_in(_LEDGER_MONTH, months))
    if months and UNDATED_MONTH not in months:
        # A simple comparison allows predicate pushdown, so the scan skips older pages.
        year, month = divmod(min(months), 100)
        movements_df = movements_df.filter(
            f"posting_date >= {literal(f'{year:04d}-{month:02d}')}"
        )
    entry_keys_df = project(movements_df, ledger_entry_no="entry_no")
    value_entries_df = prefilter_by_ranges(
        dimensions.tables["value_entry"],
        entry_keys_df,
        "ledger_entry_no",
        entry_keys_df.count(),
    )
    return dimensions.narrowed_to(
        {"item_ledger": movements_df, "value_entry": value_entries_df}
    )
