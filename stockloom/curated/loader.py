"""Incremental loader that merges staged batches into a curated table in order, exactly once."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.batches import STAGED, BadBatchError, pending_batches
from stockloom.curated.entities import Entity
from stockloom.curated.tables import get_entity_table
from stockloom.operators.merge import BATCH, NullKeyPolicy, merge_changes, with_digest
from stockloom.sources.partitions import INTERNAL_COLUMN_PREFIX, Metadata
from stockloom.sources.staging import read_staged_validated

log = logging.getLogger(__name__)

# Hash of a row's tracked columns, so a merge can detect changes without reading them.
DIGEST_COLUMN = f"{INTERNAL_COLUMN_PREFIX}digest"
_LAST_KEY = "last_key"


class LoadError(Exception):
    """Raised when a batch fails to merge. The target table is left unchanged by that batch."""


@dataclass(frozen=True)
class MergeReport:
    """Row counts for a merged batch: rows staged and rows written (inserted or updated)."""

    batch_no: int
    staged: int
    written: int


class Loader:
    """Incrementally loads staged rows into one curated table.

    A batch's rows, merge report and last surrogate key are committed atomically. A load can be
    interrupted at any point, and a new `Loader` resumes from the first uncommitted batch.

    Undeclared staging columns are also persisted. A column added later is null in earlier rows,
    and a load that omits an existing column or changes its type is rejected. Extra columns that
    collide with the surrogate key or start with `stockloom_` are prefixed with `source_`.
    """

    def __init__(self, staged: DataFrame, warehouse_dir: str, entity: Entity) -> None:
        self.entity = entity.widened_to(staged)
        self.table = get_entity_table(staged.sparkSession, warehouse_dir, entity)
        source_df = self.entity.incoming(staged)
        rule = self.entity.rule
        # Alias extra columns by position during the merge to avoid collisions with helper columns.
        aliases = {
            name: f"{INTERNAL_COLUMN_PREFIX}extra_{i}"
            for i, name in enumerate(self.entity.extras)
        }
        self._staged, self._rule = with_digest(
            _rename_columns(source_df, aliases), rule, DIGEST_COLUMN, aliases
        )
        self._stored_names = {
            alias: (
                f"source_{name}"
                if _is_reserved_column(name, rule.surrogate_key)
                else name
            )
            for name, alias in aliases.items()
        }

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        staging_dir: str,
        warehouse_dir: str,
        entity: Entity,
        extra_columns: bool = False,
    ) -> "Loader":
        """Create a loader for the files in a staging directory, validating their schema first."""
        staged = read_staged_validated(spark, staging_dir, entity.source, extra_columns)
        return cls(staged, warehouse_dir, entity)

    @property
    def reports(self) -> list[MergeReport]:
        """Merge reports for all committed batches, oldest first."""
        return list(map(self._report, self.table.batches))

    def load(self, through_batch: int | None = None) -> DataFrame:
        """Merge pending batches, up to `through_batch` if given, and return the current table."""
        for batch_no, staged_count in self.pending_batches().items():
            if through_batch is None or batch_no <= through_batch:
                self.merge(batch_no, staged_count)
        self.create_if_missing()
        return self.table.current()

    def create_if_missing(self) -> None:
        """Create an empty table if none exists, so that readers can resolve its schema."""
        if not self.table.exists:
            empty_df = merge_changes(None, self._staged.filter("false"), self._rule)
            self.table.create(
                _rename_columns(empty_df, self._stored_names), self._staged.count()
            )

    def pending_batches(self) -> dict[int, int]:
        """Return the row count of each unmerged staged batch, ordered by batch number."""
        required_columns = (
            self._rule.key if self._rule.null_keys is NullKeyPolicy.FORBIDDEN else ()
        )
        with self._reporting("staging cannot be loaded"):
            return pending_batches(
                self._staged, self.table.partitions, required_columns
            )

    def changes(self, batch_no: int, staged: int) -> DataFrame:
        """Return the rows to upsert for the first pending batch, whose row count is `staged`."""
        batch_df = self._staged.filter(f"{BATCH} = {batch_no}")
        needs_target = self.table.batches and self._rule.reads_stored_rows
        target_df = self.table.matching(batch_df, staged) if needs_target else None
        if not self._rule.surrogate_key:
            # Only align here: assigning surrogate keys would repartition the rows again.
            batch_df = self.table.aligned(batch_df, staged)
        changes_df = merge_changes(target_df, batch_df, self._rule, self._last_key)
        return _rename_columns(changes_df, self._stored_names)

    def merge(self, batch_no: int, staged: int) -> MergeReport:
        """Merge the first batch in `pending_batches`, whose row count is `staged`."""

        def build_metadata(top_key: int | None) -> Metadata:
            return {STAGED: staged, _LAST_KEY: max(self._last_key, top_key or 0)}

        with self._reporting(f"batch {batch_no} was not merged"):
            if any(applied_batch >= batch_no for applied_batch in self.table.batches):
                raise BadBatchError("it is not pending")
            changes_df = self.changes(batch_no, staged)
            self._require_stored_columns(changes_df)
            max_key_expr = f"max({self._rule.surrogate_key or 0})"
            self.table.add(
                batch_no,
                changes_df,
                build_metadata,
                about_rows=staged,
                top_key=max_key_expr,
            )
        report = self._report(batch_no)
        log.info("%s: merged %s", self.entity.name, report)
        return report

    @property
    def _last_key(self) -> int:
        batch_metadata = map(
            self.table.partitions.note_of, reversed(self.table.batches)
        )
        return next(
            (
                metadata[_LAST_KEY]
                for metadata in batch_metadata
                if _LAST_KEY in metadata
            ),
            0,
        )

    def _report(self, batch_no: int) -> MergeReport:
        metadata = self.table.partitions.note_of(batch_no)
        return MergeReport(batch_no, metadata.get(STAGED, 0), metadata["rows"])

    def _require_stored_columns(self, changes_df: DataFrame) -> None:
        fields = self.table.schema if self.table.batches else []
        target_dtypes = {
            (field.name, field.dataType.simpleString()) for field in fields
        }
        missing_columns = sorted(
            c
            for c in target_dtypes - set(changes_df.dtypes)
            if not c[0].startswith(INTERNAL_COLUMN_PREFIX)
        )
        if missing_columns:
            raise BadBatchError(
                f"it lacks the stored columns {', '.join(map(' '.join, missing_columns))}"
            )

    @contextmanager
    def _reporting(self, error_message: str) -> Iterator[None]:
        try:
            yield
        except Exception as cause:
            error = LoadError(f"{self.entity.name}: {error_message}: {cause}")
            log.error("%s", error)
            raise error from cause


def _is_reserved_column(name: str, surrogate_key: str | None) -> bool:
    return name.lower() == surrogate_key or name.lower().startswith(
        INTERNAL_COLUMN_PREFIX
    )


def _rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.toDF(*(mapping.get(name, name) for name in df.columns)) if mapping else df
