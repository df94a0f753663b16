"""Access to curated tables by name, independent of their source.

Marts take a `Tables` mapping. It can be a persisted warehouse, a plain dict of DataFrames, or the
result of `from_staging`, which supports ad hoc queries without loading a warehouse first.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from stockloom import limits
from stockloom.curated.entities import ENTITIES, POS_SALE, Entity
from stockloom.functions.dates import is_date_between
from stockloom.functions.sql import literal
from stockloom.grains import STORE
from stockloom.operators.joins import prefilter_by_keys
from stockloom.operators.merge import BATCH, replay_batches
from stockloom.operators.relational import derive, project
from stockloom.sources.bucketed import BucketedTable
from stockloom.sources.folders import Folder
from stockloom.sources.staging import read_staged

Tables = Mapping[str, DataFrame]
# Maps curated table names to their latest batch ID, or None if a table has no batches.
Versions = Mapping[str, int | None]

CURATED_LAYER = "silver"


class _LazyTables[Opened](Mapping[str, Opened]):
    """A mapping that opens each table on first access and caches the result."""

    def __init__(
        self, opener: Callable[[str], Opened], names: Iterable[str] = ENTITIES
    ) -> None:
        self._open = cache(opener)
        self._opening = {name: Lock() for name in names}

    def __getitem__(self, name: str) -> Opened:
        with self._opening[name]:
            return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._opening)

    def __len__(self) -> int:
        return len(self._opening)


class StoredTables(_LazyTables[DataFrame]):
    """Current snapshots of a warehouse's curated tables. `stored` holds the underlying tables."""

    def __init__(self, open_table: Callable[[str], BucketedTable]) -> None:
        super().__init__(lambda name: self.stored[name].current())
        self.stored = _LazyTables(open_table)

    def versions(self, names: Iterable[str]) -> Versions:
        """Return the latest batch ID of each named table."""
        return {name: self.stored[name].version for name in names}

    def at(self, versions: Versions) -> "StoredTables":
        """Return the same tables, with those in `versions` read as of the given batch."""
        stored = self.stored
        return StoredTables(
            lambda name: (
                stored[name].through(versions[name])
                if name in versions
                else stored[name]
            )
        )


class _ReplayedTables(_LazyTables[DataFrame]):
    """Curated tables computed by replaying their staged batches."""

    def __init__(self, staged: Mapping[str, DataFrame]) -> None:
        super().__init__(
            lambda name: replay_batches(
                self.staged(ENTITIES[name]), ENTITIES[name].rule
            )
        )
        self._staged = staged

    def staged(self, entity: Entity) -> DataFrame:
        """Return all staged versions of an entity's rows."""
        return entity.incoming(self._staged[entity.source.name])


def get_entity_table(
    spark: SparkSession, warehouse_dir: str, entity: Entity
) -> BucketedTable:
    """Return a handle to an entity's curated table in the warehouse."""
    return BucketedTable(
        spark, f"{warehouse_dir}/{CURATED_LAYER}/{entity.name}", entity.layout
    )


def from_warehouse(spark: SparkSession, warehouse_dir: str) -> StoredTables:
    """Return the curated tables persisted by previous loads."""
    return StoredTables(
        lambda name: get_entity_table(spark, warehouse_dir, ENTITIES[name])
    )


def from_staging(spark: SparkSession, staging_dir: str) -> Tables:
    """Build the curated tables by replaying all staged batches, without persisting anything."""
    sources = {entity.source.name: entity.source for entity in ENTITIES.values()}
    staged = _LazyTables(
        lambda name: read_staged(spark, staging_dir, sources[name]), sources
    )
    return from_extracts(staged)


def from_extracts(staged: Mapping[str, DataFrame]) -> Tables:
    """Like `from_staging`, but for caller-supplied staging DataFrames keyed by table name."""
    return _ReplayedTables(staged)


def read_curated_tables(spark: SparkSession, source_dir: str) -> Tables:
    """Read the curated tables from either a loaded warehouse or a staging directory."""
    is_warehouse = Folder(spark, source_dir).exists(CURATED_LAYER)
    return (
        from_warehouse(spark, source_dir)
        if is_warehouse
        else from_staging(spark, source_dir)
    )


def read_pos_lines_since(tables: Tables, start_date: date) -> DataFrame:
    """Read the curated POS lines with a valid sale date on or after `start_date`.

    Older lines are filtered out before any shuffle. An update may move a line into or out of the
    date range, but the latest batch takes precedence. Batches before the first one with a date in
    range are therefore skipped. In a warehouse, that batch's files for earlier months are also
    pruned.

    In staging, rows are prefiltered to receipts with any version in range, and those versions are
    then replayed. If there are too many receipts to broadcast, the prefilter uses ranges of
    consecutive transaction numbers instead.
    """
    is_recent = is_date_between("sale_date", start_date)
    if isinstance(tables, StoredTables):
        recent_months_df = tables.stored[POS_SALE.name].current_from(
            start_date.year * 100 + start_date.month
        )
        return recent_months_df.filter(is_recent)
    if not isinstance(tables, _ReplayedTables):
        return tables[POS_SALE.name].filter(is_recent)
    staged_df = tables.staged(POS_SALE)
    key_count, first_batch = project(
        staged_df.filter(is_recent), "count(*)", f"min({BATCH})"
    ).first()
    staged_df = staged_df.filter(f"{BATCH} >= {literal(first_batch)}")
    range_size = math.ceil(
        (key_count + 1) / (limits.MAX_BROADCAST_KEYS.of(staged_df.sparkSession) + 1)
    )
    join_keys = ["_run", *STORE, "terminal_no"]
    staged_df = derive(staged_df, _run=f"transaction_no div {range_size}")
    recent_keys_df = staged_df.filter(is_recent).select(*join_keys)
    if range_size > 1:
        recent_keys_df = recent_keys_df.distinct()
        key_count = recent_keys_df.count()
    versions_df = prefilter_by_keys(
        staged_df, recent_keys_df, join_keys, key_count
    ).drop("_run")
    return replay_batches(versions_df, POS_SALE.rule).filter(is_recent)
